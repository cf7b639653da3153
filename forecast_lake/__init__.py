"""Load scraped city lists and JSON weather forecasts into tables with Apache Spark."""

__version__ = "0.2.0"
