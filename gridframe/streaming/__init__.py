"""Structured Streaming jobs that incrementally update tables from the feeds.

Grid feeds are revised days later, so late data must always be accepted and watermarks cannot be
used to evict state. To avoid an unbounded state store, each job keeps its state in tables
partitioned by day. A micro-batch appends only changed rows, which are merged by key on read.
"""
