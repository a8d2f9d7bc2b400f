"""Streaming jobs that incrementally update stored tables as files and feed rows arrive.

Duplicate and late lines can arrive with unbounded delay, so no watermark could safely evict their state.
The jobs therefore keep state in their own Parquet tables instead of Spark's state store.
"""
