"""Incremental ingestion and streaming aggregates over landed order files.

Files land in a folder over time.  Structured Streaming's file source picks
them up in modification-time order, a bounded number per micro-batch, and
records in its checkpoint which files each batch took.  Every sink here is
idempotent by batch id, so a batch replayed after a stop writes the same
result again instead of a second copy: together they take each file exactly
once across stops and restarts.
"""
