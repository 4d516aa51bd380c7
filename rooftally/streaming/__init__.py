"""Structured Streaming jobs that incrementally update result tables as data arrives.

Rows can arrive weeks late and must still be included, so a watermark could never evict state. The
jobs keep state in partitioned tables instead, and each batch rewrites only the affected partitions.
"""
