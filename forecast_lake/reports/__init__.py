"""Reporting jobs: load audits and weather summaries."""
