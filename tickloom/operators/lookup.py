"""Join a large DataFrame to a much smaller lookup table that still grows with the data, such as one model per pair."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, octet_length, struct, to_json

from tickloom.operators.rows import with_optimization_barrier
from tickloom.sources.scratch import materialize

BROADCAST_BYTES_SETTING = "spark.tickloom.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024


@dataclass(frozen=True)
class Lookup:
    """A materialized lookup table that uses its estimated size to choose a join strategy that tolerates data skew.

    A small table is broadcast. A larger one uses a shuffle join, in which adaptive query execution (AQE) splits skewed
    partitions. Spark does that only if no step before or after the join relies on its partitioning, so the table is
    materialized and the output's join keys go through an optimization barrier.
    """

    table: DataFrame
    is_small: bool

    @classmethod
    def of(cls, table: DataFrame) -> Lookup:
        table = materialize(table)
        broadcast_threshold = int(
            table.sparkSession.conf.get(
                BROADCAST_BYTES_SETTING, str(DEFAULT_BROADCAST_BYTES)
            )
        )
        estimated_bytes = (
            table.agg(F.sum(octet_length(to_json(struct("*"))))).first()[0] or 0
        )
        return cls(table, is_small=estimated_bytes <= broadcast_threshold)

    def join(self, df: DataFrame, on: Sequence[str], how: str = "inner") -> DataFrame:
        """Join ``df``, as the left side, to the lookup table."""
        if self.is_small:
            return df.join(broadcast(self.table), list(on), how)
        joined_df = df.join(self.table, list(on), how)
        return with_optimization_barrier(joined_df, *on).select(*joined_df.columns)
