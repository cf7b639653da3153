"""Batch jobs: the daily loads, their individual tasks, and table maintenance."""
