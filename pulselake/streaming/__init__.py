"""Structured Streaming jobs that incrementally update stored tables.

Phone uploads can arrive days late, so there are no watermarks and late data is never dropped. Each job stores its
checkpoint and tables in one directory and resumes from that checkpoint on restart. Spark may replay the last
micro-batch after a failure, so every write here is idempotent.
"""
