"""Structured Streaming jobs: tick closes, payload ingestion, quality counts and warehouse loads.

Every job reads its table folder as a file stream, keeps progress in a
checkpoint and writes through ``foreachBatch`` with keyed or per-batch
replacement, so a replayed micro-batch after a restart writes the same rows
again instead of adding them twice.
"""
