"""Shared utilities for exact full-table searches: size-bounded query blocks and running top-k lists."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import col, floor, row_number
from pyspark.sql.types import StructType

from tickloom.llm.words import distinct
from tickloom.operators.series import Series, running_sum
from tickloom.sources.files import Folder, write_if_absent
from tickloom.sources.scratch import materialize, new_run_dir, temporary_checkpoints
from tickloom.sources.tables import AppendLog

LOWEST = np.iinfo(np.int64).min
HIGHEST = np.iinfo(np.int64).max


def run_queries_in_blocks(
    queries: DataFrame,
    order_by: Sequence[str],
    size: Column,
    block_size: int,
    search_block: Callable[[pa.Table, Callable[[object], Broadcast]], DataFrame],
    schema: StructType,
) -> DataFrame:
    """Run all queries and return their persisted results. Each query is one row of the given ``size``.

    Queries are sorted by ``order_by`` and split into blocks that exceed ``block_size`` by less than their last query.
    ``search_block`` receives one block at a time, plus a function for broadcasting values derived from it. The searched
    table is therefore not shuffled, and broadcast size does not grow with either input.
    """
    spark = queries.sparkSession
    run_dir = new_run_dir(spark, "search")
    blocks_path = f"{run_dir}/queries"
    results = AppendLog(f"{run_dir}/answers", schema)
    with temporary_checkpoints():
        with_offsets = (
            Series.of(materialize(queries), [], order_by)
            .running(filled=running_sum(size))
            .to_frame()
        )
        block_id = floor((col("filled") - size) / block_size)
        write_if_absent(
            with_offsets.withColumn("block", block_id).drop("filled"),
            blocks_path,
            ["block"],
        )
    for partition in Folder(spark, blocks_path).find("block=*"):
        with _managed_broadcasts(spark) as broadcast:
            results.append(
                search_block(
                    spark.read.schema(queries.schema)
                    .parquet(f"{blocks_path}/{partition}")
                    .toArrow(),
                    broadcast,
                )
            )
    return results.read(spark)


@contextmanager
def _managed_broadcasts(spark: SparkSession) -> Iterator[Callable[[object], Broadcast]]:
    broadcasts: list[Broadcast] = []

    def broadcast(value: object) -> Broadcast:
        broadcasts.append(spark.sparkContext.broadcast(value))
        return broadcasts[-1]

    try:
        yield broadcast
    finally:
        for broadcast_var in broadcasts:
            broadcast_var.destroy()


def top_k_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the first ``k`` rows per key with a 1-based ``rank``. Spark drops the other rows before the shuffle."""
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("rank", rank).where(col("rank") <= k)


class TopKBuffer:
    """The running top ``size`` entries of multiple lists, each ordered by descending score, then ascending id.

    Empty slots have the score ``LOWEST``. Each entry can hold an arbitrary payload in ``extras``.
    """

    def __init__(self, num_lists: int, size: int):
        self.scores = np.full((num_lists, size), LOWEST)
        self.ids = np.full((num_lists, size), HIGHEST)
        self.extras = np.empty((num_lists, size), object)

    def offer(
        self,
        list_ids: np.ndarray,
        scores: np.ndarray,
        ids: np.ndarray,
        extras: np.ndarray | None = None,
    ) -> None:
        """Insert each entry ``i`` into list ``list_ids[i]`` if it ranks in that list's top k."""
        kth_scores = self.scores[list_ids, -1]
        qualifies = (scores > kth_scores) | (
            (scores == kth_scores) & (ids < self.ids[list_ids, -1])
        )
        extras = np.empty(len(list_ids), object) if extras is None else extras
        affected = distinct(list_ids[qualifies])
        k = self.scores.shape[1]
        merged_list_ids = np.concatenate([np.repeat(affected, k), list_ids[qualifies]])
        scores, ids, extras = (
            np.concatenate([existing[affected].ravel(), incoming[qualifies]])
            for existing, incoming in (
                (self.scores, scores),
                (self.ids, ids),
                (self.extras, extras),
            )
        )
        order = np.lexsort((ids, ~scores, merged_list_ids))
        top_k = order[
            np.searchsorted(merged_list_ids[order], affected)[:, None] + np.arange(k)
        ]
        self.scores[affected], self.ids[affected], self.extras[affected] = (
            scores[top_k],
            ids[top_k],
            extras[top_k],
        )

    def entries(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Return the list index, score, id and payload of every occupied slot."""
        is_occupied = self.scores > LOWEST
        return (
            np.nonzero(is_occupied)[0],
            self.scores[is_occupied],
            self.ids[is_occupied],
            self.extras[is_occupied],
        )
