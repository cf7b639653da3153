"""Data sources: lake tables, CSV files and web services."""
