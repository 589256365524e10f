"""Split an ordered backlog into steps (batches) limited by both row count and size in bytes.

A trade takes a few dozen bytes and a history page about a thousand times more, so neither limit is enough on its own.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    dense_rank,
    floor,
    greatest,
    lit,
    octet_length,
)
from pyspark.sql.types import AtomicType, BinaryType, StringType, StructField

from tickloom.operators.series import BLOCK_COLUMN, Series

BATCH_ROWS_SETTING = "spark.tickloom.batchRows"
DEFAULT_BATCH_ROWS = 100_000_000
BATCH_BYTES_SETTING = "spark.tickloom.batchBytes"
DEFAULT_BATCH_BYTES = 16 * 2**30

# A step consists of whole blocks, so it can exceed a limit by a fraction of about 1 / _BLOCKS_PER_STEP.
_BLOCKS_PER_STEP = 4

# Assumed upper bound on the ratio of uncompressed data size to compressed file size.
_MAX_EXPANSION_FACTOR = 128

# Approximate on-disk size of a message with all indicators. Most other messages are much smaller.
_MESSAGE_BYTES = 256

_BYTE_UNITS = ("B", "KiB", "MiB", "GiB", "TiB", "PiB", "EiB")


@dataclass(frozen=True)
class StepLimits:
    """Approximate limits on the number of ``rows`` and uncompressed ``bytes`` per step."""

    rows: float = math.inf
    bytes: float = math.inf

    def __post_init__(self) -> None:
        if min(self.rows, self.bytes) < 1:
            raise ValueError(f"the limits of a step must be positive, got {self}")

    @classmethod
    def of(cls, spark: SparkSession) -> StepLimits:
        """Read the limits from the session config. A value of 0 disables that limit."""
        settings = (BATCH_ROWS_SETTING, DEFAULT_BATCH_ROWS), (
            BATCH_BYTES_SETTING,
            DEFAULT_BATCH_BYTES,
        )
        return cls(
            *(
                int(spark.conf.get(name, str(default))) or math.inf
                for name, default in settings
            )
        )


def likely_fits_one_step(df: DataFrame, limits: StepLimits) -> bool:
    """Return whether the source files of typed rows total at most half a step. Does not trigger a Spark job."""
    return 2 * _estimate_size_bytes(df) <= min(
        limits.rows * _MESSAGE_BYTES, limits.bytes
    )


def with_steps(
    df: DataFrame, order_column: str, limits: StepLimits, max_steps: int
) -> DataFrame | None:
    """Add consecutive 0-based ``step`` numbers ordered by ``order_column``. Return None if the rows fit in one step.

    Steps hold fewer rows where rows are large. Rows that tie on ``order_column`` stay in the same step. Steps exceed
    the limits if necessary to keep their count within ``max_steps``.
    """
    # Each row takes more than a byte on disk, so the file size lets a small backlog skip the sizing job.
    if _estimate_size_bytes(df) <= min(
        limits.rows, limits.bytes / _MAX_EXPANSION_FACTOR
    ):
        return None
    row_bytes = sum(map(_value_size_bytes, df.schema))
    steps_by_rows = count("*") / float(limits.rows)
    steps_by_bytes = F.sum(row_bytes) / float(limits.bytes)
    *step_estimates, max_row_bytes = df.agg(
        steps_by_rows, steps_by_bytes, F.max(row_bytes)
    ).first()
    if max_row_bytes is None or max(step_estimates) <= 1:
        return None

    rows_per_block = math.ceil(
        min(limits.rows, limits.bytes / max_row_bytes) / _BLOCKS_PER_STEP
    )
    series = Series.of(df, [], [order_column], rows_per_block)
    if not series.is_cut:
        return None
    step_fraction = greatest(steps_by_rows, steps_by_bytes) / math.ceil(
        sum(step_estimates) / max_steps
    )
    # There are at most ``MAX_CUTS + 1`` blocks, so a single-partition window and a broadcast join are safe.
    blocks_df = series.rows.groupBy(BLOCK_COLUMN).agg(step_fraction.alias("share"))
    filled_steps = floor(
        F.sum("share").over(Window.orderBy(BLOCK_COLUMN)) - col("share")
    ).alias("filled")
    step = dense_rank().over(Window.orderBy("filled")) - 1
    steps_df = blocks_df.select(BLOCK_COLUMN, filled_steps).select(
        BLOCK_COLUMN, step.alias("step")
    )
    return series.rows.join(broadcast(steps_df), BLOCK_COLUMN).select(
        *df.columns, "step"
    )


def _value_size_bytes(field: StructField) -> Column:
    """Estimate a value's size as eight bytes, plus its byte length for variable-length types."""
    fixed_bytes = lit(8).cast("long")
    value = col(field.name)
    if isinstance(field.dataType, StringType | BinaryType):
        return fixed_bytes + coalesce(octet_length(value), lit(0))
    if isinstance(field.dataType, AtomicType):
        return fixed_bytes
    return fixed_bytes + coalesce(octet_length(value.cast("string")), lit(0))


def _estimate_size_bytes(df: DataFrame) -> float:
    """Return the optimizer's size estimate without running a job. It is very large for sources without statistics."""
    # Spark drops the temp view it creates for the argument, which also uncaches any DataFrame with an identical plan.
    plan = df.sparkSession.sql(
        "EXPLAIN COST SELECT * FROM {rows}", rows=df.where(lit(True))
    ).collect()[0][0]
    size_match = re.search(rf"sizeInBytes=([0-9.E+]+) ({'|'.join(_BYTE_UNITS)})", plan)
    return (
        float(size_match[1]) * 1024 ** _BYTE_UNITS.index(size_match[2])
        if size_match
        else math.inf
    )
