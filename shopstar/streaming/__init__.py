"""Structured Streaming jobs: restartable ingest, upserts and running aggregates.

Every job reads raw rows from a landing folder as they arrive, keeps its progress in a
checkpoint folder (which must be on shared storage), and can be stopped and started again
without losing or doubling rows.
"""
