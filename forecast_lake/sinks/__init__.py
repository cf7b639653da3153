"""Data sinks: file, catalog and database tables with atomic commits."""
