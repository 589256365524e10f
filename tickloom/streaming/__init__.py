"""Restartable Structured Streaming services.

Most services apply the batch operators to each micro-batch and store their small per-pair state in Parquet snapshots.
This avoids the skew of keyed state functions, which send all of a pair's new rows to one Python task: a high-volume
pair or a backfill can make up a third of a micro-batch. Aggregation-only services use Spark's built-in state store.
"""
