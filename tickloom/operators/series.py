"""Skew-resistant window functions for series of any length.

``Window.partitionBy("pair")`` sends all rows of a pair to one task, and one pair can account for a third of a market.
A ``Series`` therefore splits long series into blocks of consecutive rows and evaluates windows per block. Cross-block
dependencies (running totals, boundary rows) are precomputed and sent to each block, so the results exactly match
those of a plain window. When no series is long, the query plan is that of a plain window.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    first,
    greatest,
    inline,
    isnotnull,
    isnull,
    least,
    lit,
    min_by,
    pmod,
    row_number,
    sort_array,
    struct,
    try_element_at,
    when,
    xxhash64,
)

from tickloom.functions.numbers import column
from tickloom.operators.rows import with_optimization_barrier, repartition_by_key
from tickloom.schemas import BOOLEAN, INT, record
from tickloom.sources.scratch import materialize

BLOCK_ROWS_SETTING = "spark.tickloom.blockRows"
DEFAULT_BLOCK_ROWS = 65_536

# Maximum number of split points; beyond it, blocks get larger. This bounds every table that a Series broadcasts.
MAX_CUTS = 200_000

# A block spans this many sampled rows, which keeps its size within about 25% of the target.
_SAMPLES_PER_BLOCK = 16
_LANDMARKS_PER_TASK = 262_144

BLOCK_COLUMN = "_block"
_IS_LONG_COLUMN = "_is_long"
BLOCK_ID_SCHEMA = record(**{BLOCK_COLUMN: INT, _IS_LONG_COLUMN: BOOLEAN})

_log = logging.getLogger(__name__)

WindowStep = Callable[[DataFrame, WindowSpec], DataFrame]


def get_rows_per_block(spark: SparkSession) -> int:
    """Return the configured target number of rows per block."""
    rows_per_block = int(spark.conf.get(BLOCK_ROWS_SETTING, str(DEFAULT_BLOCK_ROWS)))
    if rows_per_block < 1:
        raise ValueError(f"{BLOCK_ROWS_SETTING} must be positive, got {rows_per_block}")
    return rows_per_block


@dataclass(frozen=True)
class RunningAggregate:
    """A cumulative aggregate. Create instances with the ``running_*`` functions."""

    value: Column
    along: Callable[[Column], Column]
    join: Callable[[Column, Column], Column]
    follows_order: bool = False
    total: str | None = None


def running_sum(value: Column | str, total: str | None = None) -> RunningAggregate:
    """Build a cumulative sum. ``total`` names an optional extra column for the sum over the whole series."""
    return RunningAggregate(
        column(value), F.sum, lambda acc, x: coalesce(acc + x, acc, x), total=total
    )


def running_max(value: Column | str) -> RunningAggregate:
    return RunningAggregate(column(value), F.max, greatest)


def running_min(value: Column | str) -> RunningAggregate:
    return RunningAggregate(column(value), F.min, least)


def running_first(value: Column | str) -> RunningAggregate:
    """Build an aggregate that returns the first row's value, which must not be null."""
    return RunningAggregate(column(value), first, coalesce, follows_order=True)


@dataclass(frozen=True)
class Series:
    """Rows grouped by ``keys`` and sorted by ``order``, which must be unique within each group.

    Methods return a new Series with the same blocks, so chained transformations sample the input only once.
    Call ``to_frame`` to get the resulting DataFrame.
    """

    rows: DataFrame
    keys: tuple[str, ...]
    order: tuple[str, ...]
    is_cut: bool

    @classmethod
    def of(
        cls,
        rows: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        rows_per_block: int | None = None,
    ) -> Series:
        """Detect long series using only the key and order columns, and assign their rows to blocks."""
        return _cut(
            rows,
            tuple(keys),
            tuple(order),
            rows_per_block or get_rows_per_block(rows.sparkSession),
        )

    def to_frame(self) -> DataFrame:
        return self.rows.drop(BLOCK_COLUMN, _IS_LONG_COLUMN)

    def to_blocks(self) -> DataFrame:
        """Return the rows with the ``BLOCK_ID_SCHEMA`` columns. Block numbers increase in series order."""
        return (
            self.rows
            if self.is_cut
            else self.rows.withColumns(
                {BLOCK_COLUMN: lit(0), _IS_LONG_COLUMN: lit(False)}
            )
        )

    def where(self, condition: Column) -> Series:
        return replace(self, rows=self.rows.where(condition))

    def with_columns(self, **columns: Column) -> Series:
        return replace(self, rows=self.rows.withColumns(columns))

    def drop(self, *names: str) -> Series:
        return replace(self, rows=self.rows.drop(*names))

    def materialized(self) -> Series:
        return replace(self, rows=materialize(self.rows))

    def spread_out(self) -> Series:
        """Repartition blocks across all shuffle partitions. Use before transformations that greatly expand the data."""
        return replace(self, rows=repartition_by_key(self.rows, self.block_keys))

    def narrowed(self, *names: str) -> Series:
        """Select only the given columns plus the key and order columns, ahead of further transformations.

        Each transformation scans a split Series two or three times, which compounds when chained, so it is materialized.
        """
        projected = replace(
            self,
            rows=self.rows.select(
                *dict.fromkeys([*self.block_keys, *self.order, *names])
            ),
        )
        return projected.materialized() if self.is_cut else projected

    def repeated(self, name: str, values: Column) -> Series:
        """Replicate each series by exploding the ``values`` array into ``name``, which becomes the first key.

        Unsplit series are repartitioned before the explode, so subsequent windows need no extra shuffle.
        """
        df = self.rows if self.is_cut else repartition_by_key(self.rows, self.keys)
        return replace(
            self, rows=df.withColumn(name, explode(values)), keys=(name, *self.keys)
        )

    def derive(
        self, rows: DataFrame, keys: Sequence[str], order: Sequence[str]
    ) -> Series:
        """Create a Series from other rows whose groups are known to be no larger than this one's."""
        if self.is_cut:
            return Series.of(materialize(rows), keys, order)
        return Series(rows, tuple(keys), tuple(order), is_cut=False)

    @property
    def block_keys(self) -> tuple[str, ...]:
        """The partition columns that identify a block."""
        # The flag is redundant as a key, but Catalyst only pushes a filter below a window if it is on partition columns.
        return (*self.keys, BLOCK_COLUMN, _IS_LONG_COLUMN) if self.is_cut else self.keys

    def long_series(self) -> Series:
        """Keep only the series that were split into blocks."""
        return self.where(col(_IS_LONG_COLUMN))

    def numbered(self, name: str = "position", total: str | None = None) -> Series:
        """Add a 1-based row number per series. ``total`` names an optional column for the series' row count."""
        return self.running(**{name: running_sum(lit(1), total)})

    def running(self, **aggregates: RunningAggregate) -> Series:
        """Add cumulative aggregates per series, including the current row."""
        return self._accumulate(aggregates, up_to=Window.currentRow)

    def preceding(self, **aggregates: RunningAggregate) -> Series:
        """Add cumulative aggregates per series, excluding the current row."""
        return self._accumulate(aggregates, up_to=-1)

    def totals(self, **aggregates: Column) -> Series:
        """Add aggregates over the whole series to each of its rows."""
        full_window = self._window().rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        df = self.rows.withColumns(
            {
                name: aggregate.over(full_window)
                for name, aggregate in aggregates.items()
            }
        )
        if not self.is_cut:
            return replace(self, rows=df)

        total_exprs = [
            aggregate.alias(f"_{name}_overall")
            for name, aggregate in aggregates.items()
        ]
        long_totals_df = (
            self.rows.where(_IS_LONG_COLUMN).groupBy(*self.keys).agg(*total_exprs)
        )
        is_long = col(_IS_LONG_COLUMN)
        result_columns = {
            name: when(is_long, col(f"_{name}_overall")).otherwise(col(name))
            for name in aggregates
        }
        return replace(
            self,
            rows=_broadcast_join(df, long_totals_df, self.keys)
            .withColumns(result_columns)
            .select(*df.columns),
        )

    def lag(self, offset: int = 1, **sources: str) -> Series:
        """Add the values of the source columns from ``offset`` rows earlier."""

        def add_lag_columns(rows: DataFrame, window: WindowSpec) -> DataFrame:
            return rows.withColumns(
                {
                    name: F.lag(source, offset).over(window)
                    for name, source in sources.items()
                }
            )

        return self.looking_back(offset, list(sources.values()), add_lag_columns)

    def lead(self, offset: int = 1, **sources: str) -> Series:
        """Add the values of the source columns from ``offset`` rows later."""

        def add_lead_columns(rows: DataFrame, window: WindowSpec) -> DataFrame:
            return rows.withColumns(
                {
                    name: F.lead(source, offset).over(window)
                    for name, source in sources.items()
                }
            )

        return self.looking_ahead(offset, list(sources.values()), add_lead_columns)

    def looking_back(
        self, max_offset: int, input_columns: Sequence[str], transform: WindowStep
    ) -> Series:
        """Apply window functions that read ``input_columns`` from at most ``max_offset`` preceding rows.

        Inside ``transform``, ``row_number`` is exact up to ``max_offset + 1`` and at least that value for later rows.
        """
        return self._with_neighbours(max_offset, input_columns, transform, ahead=False)

    def looking_ahead(
        self, max_offset: int, input_columns: Sequence[str], transform: WindowStep
    ) -> Series:
        """Apply window functions that read ``input_columns`` from at most ``max_offset`` following rows."""
        return self._with_neighbours(max_offset, input_columns, transform, ahead=True)

    def _window(self) -> WindowSpec:
        return Window.partitionBy(*self.block_keys).orderBy(*self.order)

    def _accumulate(
        self, aggregates: Mapping[str, RunningAggregate], up_to: int
    ) -> Series:
        totals = {agg.total: name for name, agg in aggregates.items() if agg.total}

        def build_window_columns(
            window: WindowSpec, frame_end: int, value: Callable[[str], Column]
        ) -> dict[str, Column]:
            running_window = window.rowsBetween(Window.unboundedPreceding, frame_end)
            full_window = window.rowsBetween(
                Window.unboundedPreceding, Window.unboundedFollowing
            )
            columns = {
                name: agg.along(value(name)).over(running_window)
                for name, agg in aggregates.items()
            }
            return columns | {
                total: F.sum(value(name)).over(full_window)
                for total, name in totals.items()
            }

        df = self.rows.withColumns(
            build_window_columns(
                self._window(), up_to, lambda name: aggregates[name].value
            )
        )
        if not self.is_cut:
            return replace(self, rows=df)

        sort_key = col(self.order[0]) if len(self.order) == 1 else struct(*self.order)
        block_aggs = [
            (
                min_by(agg.value, sort_key)
                if agg.follows_order
                else agg.along(agg.value)
            ).alias(name)
            for name, agg in aggregates.items()
        ]
        block_window = Window.partitionBy(*self.keys).orderBy(BLOCK_COLUMN)
        carry_columns = {
            f"_{name}_carried": value
            for name, value in build_window_columns(block_window, -1, col).items()
        }
        block_aggs_df = (
            self.rows.where(_IS_LONG_COLUMN).groupBy(*self.block_keys).agg(*block_aggs)
        )
        carry_df = block_aggs_df.withColumns(carry_columns).select(
            *self.block_keys, *carry_columns
        )
        merged_columns = {
            name: agg.join(col(f"_{name}_carried"), col(name))
            for name, agg in aggregates.items()
        }
        merged_columns |= {
            total: coalesce(f"_{total}_carried", total) for total in totals
        }
        return replace(
            self,
            rows=_broadcast_join(df, carry_df, self.block_keys)
            .withColumns(merged_columns)
            .select(*df.columns),
        )

    def _with_neighbours(
        self,
        max_offset: int,
        input_columns: Sequence[str],
        transform: WindowStep,
        ahead: bool,
    ) -> Series:
        if not self.is_cut or max_offset == 0:
            return replace(self, rows=transform(self.rows, self._window()))
        overlap_df = self._neighbours(max_offset, input_columns, ahead).withColumn(
            "_borrowed", lit(True)
        )
        df = transform(
            self.rows.unionByName(overlap_df, allowMissingColumns=True), self._window()
        )
        return replace(self, rows=df.where(isnull("_borrowed")).drop("_borrowed"))

    def _neighbours(
        self, max_offset: int, input_columns: Sequence[str], ahead: bool
    ) -> DataFrame:
        """Return copies of the ``max_offset`` rows adjacent to each block, which may span several short blocks."""
        direction = asc if ahead else desc
        long_series_df = self.rows.where(_IS_LONG_COLUMN)
        block_window = Window.partitionBy(*self.keys).orderBy(direction(BLOCK_COLUMN))
        position_columns = {
            "_start": F.sum("count").over(block_window) - col("count"),
            "_borrower": F.lag(BLOCK_COLUMN).over(block_window),
        }
        blocks_df = (
            long_series_df.groupBy(*self.block_keys)
            .count()
            .withColumns(position_columns)
        )
        # Only block counts go to a single task. A block supplies each block ending within ``max_offset - 1`` rows of its start.
        overlap_window = (
            Window.partitionBy(*self.keys)
            .orderBy("_start")
            .rangeBetween(1 - max_offset, 0)
        )
        target_blocks = (
            collect_list(struct("_borrower", col("_start").alias("_border")))
            .over(overlap_window)
            .alias("_loans")
        )
        boundary_rank = row_number().over(
            Window.partitionBy(*self.block_keys).orderBy(*map(direction, self.order))
        )
        boundary_df = long_series_df.withColumn("_from_edge", boundary_rank).where(
            col("_from_edge") <= max_offset
        )
        candidates_df = _broadcast_join(
            boundary_df,
            blocks_df.select(*self.block_keys, "_start", target_blocks),
            self.block_keys,
        )
        is_in_range = isnotnull("_borrower") & (
            col("_start") + col("_from_edge") <= col("_border") + max_offset
        )
        overlap_df = (
            candidates_df.select("*", inline("_loans"))
            .where(is_in_range)
            .withColumn(BLOCK_COLUMN, col("_borrower"))
        )
        return overlap_df.select(
            *self.block_keys, *dict.fromkeys([*self.order, *input_columns])
        )


def _cut(
    rows: DataFrame,
    keys: tuple[str, ...],
    order: tuple[str, ...],
    target: int,
    depth: int = 0,
) -> Series:
    """Split series longer than about ``target`` rows into blocks of roughly that size.

    As in a sample sort, boundaries are chosen from sampled rows, so they adapt to the data distribution.
    Sampling is hash-based, so it is deterministic across task retries. The samples are ranked as their own Series,
    split recursively at the next ``depth`` if needed, so no task has to sort even all the samples of a long series.
    """
    samples_per_block = min(_SAMPLES_PER_BLOCK, target)
    is_sampled = (
        pmod(xxhash64(*keys, *order, lit(depth)), lit(target // samples_per_block)) == 0
    )
    samples_df = rows.select(*keys, *order).where(is_sampled)
    if (
        samples_df.groupBy(*keys)
        .agg(count("*").alias("_count"))
        .where(col("_count") >= samples_per_block)
        .isEmpty()
    ):
        return Series(rows, keys, order, is_cut=False)

    ranked_df = (
        _cut(materialize(samples_df), keys, order, _LANDMARKS_PER_TASK, depth + 1)
        .numbered("_rank")
        .to_frame()
    )
    candidates_df = ranked_df.where(col("_rank") % samples_per_block == 0)
    candidates_df = materialize(
        candidates_df.select(
            *keys, *order, (col("_rank") / samples_per_block).cast("long").alias("_cut")
        )
    )
    candidate_count, max_per_series = candidates_df.agg(
        count("*"), F.max("_cut")
    ).first()
    stride = -(-candidate_count // MAX_CUTS)
    _log.info(
        "cutting long series by %s in up to %d places", keys, candidate_count // stride
    )
    selected_df = candidates_df.where(col("_cut") % stride == 0)
    split_points_df = selected_df.groupBy(*keys).agg(
        sort_array(collect_list(struct(*order))).alias("_cuts")
    )
    assigned_df = _assign_blocks(
        _broadcast_join(rows, materialize(split_points_df), keys),
        order,
        max_per_series // stride,
    )
    return Series(assigned_df, keys, order, is_cut=True)


def _assign_blocks(
    rows: DataFrame, order: Sequence[str], max_split_points: int
) -> DataFrame:
    """Assign block numbers by counting split points at or before each row. The binary search is unrolled for codegen."""
    rows = rows.withColumns(
        {
            _IS_LONG_COLUMN: isnotnull("_cuts"),
            BLOCK_COLUMN: lit(0),
            "_place": struct(*order),
        }
    )
    block = col(BLOCK_COLUMN)
    sort_key = col("_place")
    for bit in reversed(range(max_split_points.bit_length())):
        candidate_block = block + 2**bit
        is_at_or_after_split = try_element_at("_cuts", candidate_block) <= sort_key
        rows = rows.withColumn(
            BLOCK_COLUMN, when(is_at_or_after_split, candidate_block).otherwise(block)
        )
    # Each iteration references the previous one three times, so inlining would grow exponentially and hang the optimizer.
    return with_optimization_barrier(rows.drop("_cuts", "_place"), BLOCK_COLUMN)


def _broadcast_join(
    rows: DataFrame, lookup_df: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Left join a lookup table of long series or their blocks. It has at most ``2 * MAX_CUTS`` rows, so it is broadcast."""
    if on:
        return rows.join(broadcast(lookup_df), list(on), "left").select(
            *dict.fromkeys([*rows.columns, *lookup_df.columns])
        )
    return rows.withColumns(
        {name: lookup_df.select(name).scalar() for name in lookup_df.columns}
    )
