"""Structured Streaming jobs that update tables incrementally as files arrive.

Duplicate and late rows can arrive after any delay, so no watermark could safely evict entries
from a state store. These jobs keep their state in partitioned tables instead, and each
micro-batch reads and rewrites only the affected partitions.
"""
