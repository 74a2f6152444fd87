"""Structured Streaming jobs that incrementally update stored tables.

Every row is counted once no matter how late it arrives, so these jobs set no watermark. Deduplication state
is one key per image or event, kept in a RocksDB state store.
"""
