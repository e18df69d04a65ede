"""Streaming jobs that incrementally update tables from Parquet files in a landing directory.

Each job takes a ``Feed``, processes any new files and returns its table. Jobs can be stopped and restarted at any
time. Late data is never dropped, so no watermarks are used.
"""
