"""Structured Streaming jobs that incrementally update stored tables.

Prices are revised days after delivery and late data is always accepted, so a watermark could never
evict state. The state is therefore kept in date-partitioned tables instead of the state store.
A micro-batch reads and rewrites only the affected dates, and every merge is resolved by sequence
numbers in the rows, so duplicates, replays and arrival order do not change the result.
"""
