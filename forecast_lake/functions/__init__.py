"""Column expressions: text, time, URLs, CSV records, HTML tables and geography."""
