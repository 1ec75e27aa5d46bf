"""Structured Streaming jobs that update tables incrementally.

Each ``keep_*`` function takes streaming DataFrames and returns the started query. None uses a
watermark, because late data must never be dropped. Results are independent of micro-batch
boundaries, arrival order and restarts.

Each ``stream_*`` job runs one of these queries on the new files in its ``inbox`` and returns the
table. Without an inbox, it builds a new table by replaying the source's history.
"""
