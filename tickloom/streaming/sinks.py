"""Idempotent streaming sinks: writing the same micro-batch twice has the same effect as writing it once."""

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tickloom.operators.revisions import upsert_rows
from tickloom.sources.files import Folder
from tickloom.sources.scratch import SnapshotStore, cached
from tickloom.sources.tables import PartitionedTable
from tickloom.streaming.service import MicroBatch

MergeStrategy = Callable[[DataFrame, DataFrame], DataFrame]


class TableMerger:
    """Merges micro-batches into a partitioned table, rewriting only the affected partitions.

    Parquet has no MERGE, so merged partitions are written once to a staging directory and then moved into place. If the
    job stops in between, the replayed micro-batch moves the remaining staged partitions, so no existing row is lost and
    no update is applied twice. The micro-batch that creates the table skips staging because table creation is atomic.

    A replaced partition is deleted if this instance wrote it. Otherwise it is retained under ``superseded`` in the
    staging directory, which must be on the same file system as the table.
    """

    def __init__(
        self,
        table: PartitionedTable,
        staging: SnapshotStore,
        merge_strategy: MergeStrategy,
    ):
        self._table = table
        self._staging = staging
        self._combine = merge_strategy
        self._own: set[str] = set()

    def merge(self, updates_df: DataFrame, batch: MicroBatch) -> None:
        spark = batch.spark
        creation_marker = Folder(
            spark, f"{self._staging.path}/founded-by-{batch.number}"
        )
        if not self._table.exists(spark):
            creation_marker.create()
        with cached(updates_df):
            if creation_marker.exists():
                self._table.create_if_absent(
                    self._combine(self._table.empty(spark), updates_df)
                )
                return
            merged_df = self._table.with_partitions(
                self._combine(self._table.read_touched(updates_df), updates_df)
            )
            staged_path = self._staging.write(
                batch.number, merged_df, list(self._table.partitions(spark))
            )
        self._move_in(
            spark, staged_path, f"{self._staging.path}/superseded/{uuid.uuid4().hex}"
        )

    def _move_in(self, spark: SparkSession, staged_path: str, backup_path: str) -> None:
        replaced = self._table.replace(spark, staged_path, backup_path)
        owned_paths = (
            [backup_path]
            if replaced <= self._own
            else [f"{backup_path}/{p}" for p in replaced & self._own]
        )
        for path in owned_paths:
            Folder(spark, path).remove()
        self._own |= replaced


def upsert_by_keys(keys: Sequence[str]) -> MergeStrategy:
    """Return a merge strategy that upserts on ``keys``. Updates must contain at most one row per key."""
    return lambda existing_df, updates_df: upsert_rows(existing_df, updates_df, keys)
