"""Incremental jobs built on Structured Streaming.

Retries and loads can arrive days late and must still be processed, so no watermark could safely evict state.
The jobs therefore store state in date-partitioned tables, and a micro-batch reads and rewrites only the
affected days, or buckets within them. Its cost does not grow with the age of the stream.
Every commit is tagged with its micro-batch ID, so reprocessing a batch after a restart is idempotent.

A job's checkpoint and tables share one directory and must be kept together.
"""
