"""Spark ML models trained on the forecast table."""
