"""Row-level data quality checks that flag rows without dropping them, and aggregate pass/fail checks per pair."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    try_add,
    try_subtract,
    upper,
    when,
)

from tickloom.functions.numbers import any_of, count_true, finite_or_null, floor_to
from tickloom.functions.symbols import is_blank, is_symbol
from tickloom.functions.times import (
    CANONICAL_ISO,
    DAY_MS,
    HOUR_MS,
    MINUTE_MS,
    iso_to_epoch_ms,
)
from tickloom.operators.rows import is_complete
from tickloom.schemas import (
    CANDLE_COLUMNS,
    FEATURE_COLUMNS,
    PRICE_COLUMNS,
    WINDOW_BOUNDS,
)

REQUIRED_TRADE_FIELDS = ("product_id", "price", "quantity", "timestamp_ms")
REQUIRED_INDICATOR_FIELDS = ("pair", "close", *WINDOW_BOUNDS)
TRADE_VIOLATIONS = (
    "missing_field",
    "blank_pair",
    "price_not_positive",
    "negative_quantity",
    "in_future",
    "too_old",
)

# How far a trade's event time may be ahead of or behind its arrival time, respectively.
MAX_CLOCK_SKEW_MS = MINUTE_MS
MAX_TRADE_AGE_MS = DAY_MS

# Maps each violation name to its failure condition. A condition that evaluates to null counts as a pass.
Checks = Mapping[str, Column]


def trade_checks(trades: DataFrame) -> Checks:
    """Return the validation checks for trades. Age is relative to ``received_ms``, so replays are deterministic."""
    event_ms = col("timestamp_ms")
    received_ms = col("received_ms")
    return {
        "missing_field": ~is_complete(trades, REQUIRED_TRADE_FIELDS),
        "blank_pair": is_blank("product_id"),
        "price_not_positive": finite_or_null("price") <= 0,
        "negative_quantity": finite_or_null("quantity") < 0,
        "in_future": event_ms > try_add(received_ms, lit(MAX_CLOCK_SKEW_MS)),
        "too_old": event_ms < try_subtract(received_ms, lit(MAX_TRADE_AGE_MS)),
    }


def candle_checks(candles: DataFrame) -> Checks:
    """Return the validation checks for candles."""
    prices = [finite_or_null(name) for name in PRICE_COLUMNS]
    open_price, high, low, close_price = prices
    return {
        "missing_field": ~is_complete(candles, CANDLE_COLUMNS),
        "price_not_positive": any_of(price <= 0 for price in prices),
        "negative_volume": finite_or_null("volume") < 0,
        "size_not_positive": col("candle_seconds") <= 0,
        "high_below_low": high < low,
        "open_outside": (open_price < low) | (open_price > high),
        "close_outside": (close_price < low) | (close_price > high),
        "bad_window": col("window_end_ms") <= col("window_start_ms"),
    }


def matching_check_names(checks: Checks) -> Column:
    """Return an array of the check names whose condition is true, in order."""
    empty = array().cast("array<string>")
    return concat(
        *(
            when(condition, array(lit(name))).otherwise(empty)
            for name, condition in checks.items()
        )
    )


def passes(checks: Checks) -> Column:
    """Return whether a row passes all checks. The result is never null."""
    return ~any_of(checks.values()).eqNullSafe(True)


def flag(df: DataFrame, checks: Checks) -> DataFrame:
    """Add the ``violations`` and ``is_valid`` columns without dropping any rows."""
    return df.withColumns(
        {"violations": matching_check_names(checks), "is_valid": passes(checks)}
    )


def flag_trades(trades: DataFrame) -> DataFrame:
    return flag(trades, trade_checks(trades))


def flag_candles(candles: DataFrame) -> DataFrame:
    return flag(candles, candle_checks(candles))


def flag_missing(
    df: DataFrame, required: Sequence[str] = REQUIRED_INDICATOR_FIELDS
) -> DataFrame:
    """Flag each required column that is null, NaN or infinite as ``missing_<column>``."""
    return flag(df, {f"missing_{name}": ~is_complete(df, [name]) for name in required})


def hourly_trade_quality(trades: DataFrame) -> DataFrame:
    """Count the trades and the failures of each check per arrival hour. Supports streaming DataFrames."""
    failure_counts = [
        count_if(condition).alias(name)
        for name, condition in trade_checks(trades).items()
    ]
    hour = floor_to("received_ms", HOUR_MS).alias("hour_start_ms")
    return trades.groupBy(hour).agg(count("*").alias("trade_count"), *failure_counts)


def normalize_pairs(requests: DataFrame) -> DataFrame:
    """Add the uppercased symbol as ``pair``, and an ``is_valid`` flag for whether it is well-formed."""
    return requests.withColumn("pair", upper("product_id")).withColumn(
        "is_valid", is_symbol("pair")
    )


def find_timestamp_mismatches(trades: DataFrame) -> DataFrame:
    """Return the trades whose ISO ``timestamp`` does not match ``timestamp_ms``, with the reason in ``problem``."""
    parsed_df = trades.withColumn(
        "parsed_ms", iso_to_epoch_ms("timestamp", CANONICAL_ISO)
    )
    timestamps_match = (col("parsed_ms") == col("timestamp_ms")).eqNullSafe(True)
    reason = (
        when(isnull("parsed_ms"), "unreadable_text")
        .when(isnull("timestamp_ms"), "missing_ms")
        .otherwise("differs")
    )
    return parsed_df.where(~timestamps_match).withColumn("problem", reason)


def replace_non_finite(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace NaN and infinite values in the columns with null, and count the replacements per row in ``replaced``."""
    replaced_count = count_true(
        isnotnull(name) & isnull(finite_or_null(name)) for name in columns
    )
    return df.withColumns(
        {**{name: finite_or_null(name) for name in columns}, "replaced": replaced_count}
    )


def check_completeness(
    df: DataFrame,
    max_missing_ratio: float = 0.01,
    keys: Sequence[str] = ("pair",),
    columns: Sequence[str] = FEATURE_COLUMNS,
) -> DataFrame:
    """Check that each group's fraction of incomplete rows is at most ``max_missing_ratio``.

    ``kept_rows`` is the number of complete rows if the group passes, and 0 otherwise.
    """
    total_rows = col("total_rows")
    incomplete_rows = col("incomplete_rows")
    return (
        df.groupBy(*keys)
        .agg(
            count("*").alias("total_rows"),
            count_if(~is_complete(df, columns)).alias("incomplete_rows"),
        )
        .withColumn("missing_share", incomplete_rows / total_rows)
        .withColumn("passed", col("missing_share") <= max_missing_ratio)
        .withColumn(
            "kept_rows", when(col("passed"), total_rows - incomplete_rows).otherwise(0)
        )
    )


def check_value_range(df: DataFrame, keys: Sequence[str] = ("pair",)) -> DataFrame:
    """Check that each group has no negative close prices. A close of 0 passes and missing closes are ignored."""
    close = finite_or_null("close")
    counts = df.groupBy(*keys).agg(
        count(close).alias("checked_rows"),
        count_if(close < 0).alias("negative_rows"),
        F.min(close).alias("min_close"),
    )
    return counts.withColumn("passed", col("negative_rows") == 0)
