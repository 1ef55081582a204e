"""Structured Streaming jobs that incrementally update tables as files land in the input folders.

Rows can arrive months late and must still be processed, so no job uses a watermark. State is kept on disk in
RocksDB and holds only a few numbers per key, never full rows.
"""
