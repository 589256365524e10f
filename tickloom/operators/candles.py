"""Aggregate trades into OHLCV candles.

These operators work on *partial candles*: aggregates over a subset of a window's trades, where ``first_seq`` and
``seq`` identify the first and last trade. A single trade is the smallest partial candle, and merging partial candles
of the same window yields another one. The same merge builds candles, rolls them up to larger sizes, and updates a
stream's open candles in the next micro-batch.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    col,
    count_if,
    explode,
    lit,
    max_by,
    min_by,
    try_add,
    when,
)

from tickloom.functions.numbers import floor_to
from tickloom.functions.times import SECOND_MS
from tickloom.operators.lookup import Lookup
from tickloom.operators.quality import REQUIRED_TRADE_FIELDS
from tickloom.operators.rows import drop_incomplete
from tickloom.operators.series import (
    Series,
    running_first,
    running_max,
    running_min,
    running_sum,
)
from tickloom.schemas import CANDLE_SCHEMA, CANDLE_COLUMNS, LONG, PRICE_COLUMNS, record
from tickloom.sources.scratch import materialize

MAX_CANDLE_SECONDS = 86_400

PARTIAL_CANDLE = record(CANDLE_SCHEMA, first_seq=LONG, seq=LONG, received_ms=LONG)

_WINDOW_KEYS = ("pair", "window_start_ms")


def check_candle_seconds(candle_seconds: int) -> int:
    if not 1 <= candle_seconds <= MAX_CANDLE_SECONDS:
        raise ValueError(
            f"candle size must be between 1 and {MAX_CANDLE_SECONDS} seconds, got {candle_seconds}"
        )
    return candle_seconds


def to_partial_candles(trades: DataFrame, candle_seconds: int = 60) -> DataFrame:
    """Convert each trade to a partial candle in its epoch-aligned window, retaining ``timestamp_ms``.

    Trades missing a pair, price, quantity or timestamp are dropped. Implausible trades are kept, as data quality checks
    only flag them.
    """
    check_candle_seconds(candle_seconds)
    partials = drop_incomplete(trades, REQUIRED_TRADE_FIELDS).select(
        col("product_id").alias("pair"),
        *(col("price").alias(name) for name in PRICE_COLUMNS),
        col("quantity").alias("volume"),
        floor_to("timestamp_ms", candle_seconds * SECOND_MS).alias("window_start_ms"),
        lit(candle_seconds).alias("candle_seconds"),
        col("seq").alias("first_seq"),
        "seq",
        "received_ms",
        "timestamp_ms",
    )
    return _with_window_end(partials)


def merge_partial_candles(partials: DataFrame, *extra_cols: str) -> DataFrame:
    """Merge partial candles per pair and window in arrival order, retaining the per-window ``extra_cols``."""
    return _merge(
        partials, *extra_cols, opens_by=col("first_seq"), closes_by=col("seq")
    )


def build_candles(trades: DataFrame, candle_seconds: int = 60) -> DataFrame:
    """Build one candle per pair and non-empty window, including late trades. Open and close follow arrival order."""
    return merge_partial_candles(to_partial_candles(trades, candle_seconds)).select(
        *CANDLE_COLUMNS
    )


def build_event_time_candles(trades: DataFrame, candle_seconds: int = 60) -> DataFrame:
    """Like ``build_candles``, but open and close follow event time, with arrival order as the tiebreaker."""
    # Pack both sort keys into one decimal to keep the aggregation hash-based; a struct would force a sort.
    offset_ms = (col("timestamp_ms") - col("window_start_ms")).cast("decimal(8, 0)")
    sort_key = offset_ms * lit(str(2**64)).cast("decimal(20, 0)") + col("seq")
    return _merge(
        to_partial_candles(trades, candle_seconds),
        opens_by=sort_key,
        closes_by=sort_key,
    ).select(*CANDLE_COLUMNS)


def build_candles_of_sizes(trades: DataFrame, sizes: Sequence[int]) -> DataFrame:
    """Build candles of several sizes. Trades are read and aggregated once, at the GCD of the sizes, then rolled up."""
    sizes = sorted({check_candle_seconds(size) for size in sizes})
    base_candles = merge_partial_candles(to_partial_candles(trades, math.gcd(*sizes)))
    resized = base_candles.withColumn("candle_seconds", explode(lit(sizes))).withColumn(
        "window_start_ms",
        floor_to("window_start_ms", col("candle_seconds") * SECOND_MS),
    )
    return merge_partial_candles(resized).select(*CANDLE_COLUMNS)


def revisions(partials: DataFrame) -> DataFrame:
    """Return each window's cumulative candle as of the arrival of each partial candle."""
    return _running_candles(Series.of(partials, _WINDOW_KEYS, ["seq"]))


def on_time_revisions(partials: DataFrame) -> DataFrame:
    """Drop late partial candles and compute ``revisions``. If no pair is large, both share one shuffle by pair."""
    by_pair = Series.of(partials, ["pair"], ["seq"])
    if by_pair.is_cut:
        return revisions(drop_late(partials))
    on_time = by_pair.running(clock=running_max("window_start_ms")).where(
        col("clock") == col("window_start_ms")
    )
    return _running_candles(by_pair.derive(on_time.to_frame(), _WINDOW_KEYS, ["seq"]))


def _running_candles(by_window: Series) -> DataFrame:
    cumulative = by_window.running(
        open=running_first("open"),
        high=running_max("high"),
        low=running_min("low"),
        volume=running_sum("volume"),
        first_seq=running_min("first_seq"),
    )
    return cumulative.to_frame().select(*PARTIAL_CANDLE.names)


def drop_late(partials: DataFrame) -> DataFrame:
    """Drop partial candles that arrived after their pair had advanced to a later window.

    Event-time progress is tracked per pair. A global watermark would not work, since a backfill replays history one
    pair at a time.
    """
    with_cutoffs = _late_trade_cutoffs(
        _with_closing_trade(merge_partial_candles(partials))
    ).join(partials, _WINDOW_KEYS, "left")
    return with_cutoffs.where(~_is_late()).select(*partials.columns)


def on_time_candles(partials: DataFrame) -> DataFrame:
    """Merge the on-time partial candles of each window and add ``closed_by_seq``, which is null for an open window.

    Only windows with late trades are aggregated a second time.
    """
    windows = materialize(_with_closing_trade(merge_partial_candles(partials)))
    on_time = (
        _late_trade_cutoffs(windows).join(partials, _WINDOW_KEYS).where(~_is_late())
    )
    return windows.where(~_is_late()).unionByName(
        merge_partial_candles(on_time, "closed_by_seq")
    )


def late_trade_impact(trades: DataFrame, candle_seconds: int = 60) -> DataFrame:
    """Return the close and volume of each window with late trades, both excluding (live) and including (full) them."""
    partials = to_partial_candles(trades, candle_seconds)
    is_on_time = ~_is_late()
    affected = _late_trade_cutoffs(
        _with_closing_trade(merge_partial_candles(partials))
    ).join(partials, _WINDOW_KEYS)
    return affected.groupBy(*_WINDOW_KEYS).agg(
        count_if(~is_on_time).alias("late_trades"),
        max_by("close", when(is_on_time, col("seq"))).alias("live_close"),
        F.sum(when(is_on_time, col("volume"))).alias("live_volume"),
        max_by("close", "seq").alias("full_close"),
        F.sum("volume").alias("full_volume"),
    )


def _with_closing_trade(windows: DataFrame) -> DataFrame:
    """Add ``closed_by_seq``, the sequence number of the pair's first trade in any later window.

    Computing the lateness cutoff from one row per window avoids sorting the individual trades.
    """
    newest_first = Series.of(
        windows.withColumn("age", bitwise_not("window_start_ms")), ["pair"], ["age"]
    )
    return (
        newest_first.preceding(closed_by_seq=running_min("first_seq"))
        .to_frame()
        .drop("age")
    )


def _late_trade_cutoffs(windows: DataFrame) -> Lookup:
    """Build a lookup of ``closed_by_seq`` for the windows that received late trades."""
    return Lookup.of(windows.where(_is_late()).select(*_WINDOW_KEYS, "closed_by_seq"))


def _is_late() -> Column:
    return (col("seq") > col("closed_by_seq")).eqNullSafe(True)


def _merge(
    partials: DataFrame, *extra_cols: str, opens_by: Column, closes_by: Column
) -> DataFrame:
    merged = partials.groupBy(*_WINDOW_KEYS, "candle_seconds", *extra_cols).agg(
        min_by("open", opens_by).alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        max_by("close", closes_by).alias("close"),
        F.sum("volume").alias("volume"),
        F.min("first_seq").alias("first_seq"),
        F.max("seq").alias("seq"),
        max_by("received_ms", "seq").alias("received_ms"),
    )
    return _with_window_end(merged).select(*PARTIAL_CANDLE.names, *extra_cols)


def _with_window_end(partials: DataFrame) -> DataFrame:
    return partials.withColumn(
        "window_end_ms", try_add("window_start_ms", col("candle_seconds") * SECOND_MS)
    )
