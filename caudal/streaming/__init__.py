"""Structured Streaming jobs.

Progress is tracked in Spark's checkpoint, and state is kept in Spark's on-disk state store. A bank must not drop
late data, so watermarks serve only as an event-time clock, and rows behind the watermark are still processed.
Results don't depend on micro-batch boundaries or restarts.

Each module builds a stream ``writer`` from any streaming DataFrame, and provides a job that streams a table
through it until all available data is processed.
"""
