"""Reports and dashboard feeds over the stored indicator table and the prediction log."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    bitwise_not,
    col,
    count,
    count_distinct,
    desc,
    isnotnull,
    length,
    row_number,
    struct,
    substring_index,
    try_add,
    try_subtract,
    upper,
    when,
)

from tickloom.functions.numbers import ceil_div, finite_or_null
from tickloom.functions.signals import rsi_label, trend_label
from tickloom.functions.times import SECOND_MS, whole_second_time
from tickloom.operators.rows import nullify_non_finite
from tickloom.operators.series import Series
from tickloom.schemas import (
    INDICATOR_COLUMNS,
    PRICE_COLUMNS,
    SERIES_KEY,
    WINDOW_BOUNDS,
    WINDOW_KEY,
)
from tickloom.sources.scratch import materialize


def get_latest_indicators(indicators: DataFrame, limit: int = 10) -> DataFrame:
    """Return the latest indicator rows across all pairs."""
    window_time = whole_second_time("window_start_ms").alias("window_time")
    latest_df = indicators.orderBy(
        desc("window_start_ms"), "pair", "window_end_ms"
    ).limit(limit)
    return nullify_non_finite(
        latest_df.select(
            *WINDOW_KEY, window_time, "close", "rsi_14", "sma_21", "macd_7"
        )
    )


def get_latest_predictions(predictions: DataFrame, limit: int = 10) -> DataFrame:
    """Return the latest predictions with their prediction and target times."""
    tiebreakers = (
        "pair",
        "predicted_ts_ms",
        "model_name",
        "model_version",
        "predicted_price",
    )
    latest_df = (
        nullify_non_finite(predictions)
        .orderBy(desc("ts_ms"), *map(asc_nulls_last, tiebreakers))
        .limit(limit)
    )
    return latest_df.select(
        "predicted_price",
        "pair",
        "model_name",
        "model_version",
        whole_second_time("ts_ms").alias("prediction_time"),
        whole_second_time("predicted_ts_ms").alias("target_time"),
    )


def get_rsi_signals(indicators: DataFrame, rows_per_pair: int = 20) -> DataFrame:
    """Return each pair's latest rows with their RSI signal. Spark applies the limit before and after the shuffle."""
    latest_first = Window.partitionBy("pair").orderBy(
        desc("window_start_ms"), "window_end_ms"
    )
    latest_df = indicators.withColumn("age", row_number().over(latest_first)).where(
        col("age") <= rows_per_pair
    )
    return nullify_non_finite(
        latest_df.select(*WINDOW_KEY, "close", "rsi_14")
    ).withColumn("rsi_signal", rsi_label("rsi_14"))


def get_sma_trends(indicators: DataFrame) -> DataFrame:
    """Label each row's trend by comparing its short and long moving averages."""
    averages = nullify_non_finite(
        indicators.select(*WINDOW_KEY, "close", "sma_7", "sma_21")
    )
    return averages.withColumn("trend", trend_label("sma_7", "sma_21"))


def signal_board(indicators: DataFrame) -> DataFrame:
    """Return each pair's message count and the signals for the last revision of its latest window.

    Supports streaming DataFrames.
    """
    columns = ("window_start_ms", "seq", "close", "rsi_14", "sma_7", "sma_21")
    valid_df = nullify_non_finite(indicators.select("pair", *columns)).dropna(
        subset=["pair", "window_start_ms"]
    )
    latest_df = valid_df.groupBy("pair").agg(
        count("*").alias("messages"), F.max(struct(*columns)).alias("newest")
    )
    return latest_df.select(
        "pair",
        "messages",
        "newest.window_start_ms",
        "newest.close",
        "newest.rsi_14",
        rsi_label("newest.rsi_14").alias("rsi_signal"),
        trend_label("newest.sma_7", "newest.sma_21").alias("trend"),
    )


def get_candlesticks(candles: DataFrame) -> DataFrame:
    """Return the OHLC prices and timestamps for a candlestick chart."""
    window_time = whole_second_time("window_start_ms").alias("window_time")
    return nullify_non_finite(candles.select(*WINDOW_KEY, window_time, *PRICE_COLUMNS))


def compute_table_stats(indicators: DataFrame) -> DataFrame:
    """Return a single row with the table's row count, pair count and time range."""
    earliest = F.min("window_start_ms")
    latest = F.max("window_start_ms")
    return indicators.agg(
        count("*").alias("total_rows"),
        count_distinct("pair").alias("unique_pairs"),
        earliest.alias("earliest_ms"),
        latest.alias("latest_ms"),
        try_subtract(latest, earliest).alias("span_ms"),
    )


def compute_freshness(indicators: DataFrame) -> DataFrame:
    """Return each pair's row count and latest window, ranked from most to least recent in ``position``."""
    pair_stats = indicators.groupBy("pair").agg(
        count("*").alias("indicator_count"), F.max("window_start_ms").alias("latest_ms")
    )
    # Bitwise NOT reverses the sort order like negation, but cannot overflow.
    pair_stats = materialize(
        pair_stats.withColumn("staleness", bitwise_not("latest_ms"))
    )
    ranking = Series.of(pair_stats, [], ["staleness", "pair"])
    return ranking.numbered().to_frame().drop("staleness")


def gaps(candles: DataFrame) -> DataFrame:
    """Find the time gaps between consecutive candles of each series."""
    windows = candles.where(col("candle_seconds") > 0).select(
        *SERIES_KEY, *WINDOW_BOUNDS
    )
    lagged_df = (
        Series.of(windows, SERIES_KEY, WINDOW_BOUNDS)
        .lag(previous_start="window_start_ms")
        .to_frame()
    )
    candle_ms = col("candle_seconds").cast("long") * SECOND_MS
    gap_start = try_add("previous_start", candle_ms)
    gap_end = col("window_start_ms")
    return lagged_df.where(gap_end > gap_start).select(
        *SERIES_KEY,
        gap_start.alias("gap_start_ms"),
        gap_end.alias("gap_end_ms"),
        ceil_div(try_subtract(gap_end, gap_start), candle_ms).alias("missing_windows"),
    )


def unpivot_indicators(
    indicators: DataFrame, columns: Sequence[str] = INDICATOR_COLUMNS
) -> DataFrame:
    """Unpivot to one row per finite indicator value, dropping rows with an invalid pair or window."""
    window_start = col("window_start_ms")
    has_valid_pair = (length("pair") >= 3) & col("pair").contains("/")
    is_valid = (
        has_valid_pair & (window_start >= 0) & (window_start < col("window_end_ms"))
    )
    unpivoted_df = (
        indicators.where(is_valid)
        .withColumn("pair", upper("pair"))
        .unpivot(list(WINDOW_KEY), list(columns), "column_name", "indicator_value")
        .where(isnotnull(finite_or_null("indicator_value")))
    )
    name = col("column_name")
    return unpivoted_df.select(
        *WINDOW_KEY,
        upper(substring_index(name, "_", 1)).alias("indicator_name"),
        when(name.contains("_"), substring_index(name, "_", -1).cast("int")).alias(
            "period"
        ),
        "indicator_value",
    )
