"""Data quality checks for symbols, trades, candles and indicator rows."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.operators import quality
from tickloom.operators.rows import filter_series
from tickloom.plans import sql_parts as sql
from tickloom.schemas import (
    CANDLE_COLUMNS,
    INDICATOR_COLUMNS,
    MEASURE_COLUMNS,
    OHLCV_COLUMNS,
    WINDOW_KEY,
)
from tickloom.sources.catalog import read_table, stream_table
from tickloom.sources.scratch import new_run_dir
from tickloom.streaming.monitors import (
    start_trade_quality_monitor,
    create_trade_quality_table,
)
from tickloom.streaming.service import Service


def normalize_pair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each configured symbol to upper case and validate its format."""
    requests_df = read_table(spark, data_dir, "pair_requests")
    return quality.normalize_pairs(requests_df).select("request_no", "pair", "is_valid")


def trade_time_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trades whose timestamp string does not match their epoch milliseconds."""
    mismatches_df = quality.find_timestamp_mismatches(
        read_table(spark, data_dir, "trades")
    )
    return mismatches_df.select(
        "seq", "timestamp", "timestamp_ms", "parsed_ms", "problem"
    )


def flag_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each trade and list its failed checks."""
    flagged_df = quality.flag_trades(read_table(spark, data_dir, "trades"))
    return flagged_df.select("seq", "product_id", "violations", "is_valid")


def flag_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each candle revision and list its failed checks."""
    flagged_df = quality.flag_candles(read_table(spark, data_dir, "candle_updates"))
    return flagged_df.select("seq", "pair", "violations", "is_valid")


def flag_indicator_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each indicator message and list its missing required fields."""
    flagged_df = quality.flag_missing(read_table(spark, data_dir, "indicator_updates"))
    return flagged_df.select("seq", "pair", "violations", "is_valid")


def null_non_finite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace NaN and infinite indicator values with null and count the replacements per row."""
    indicators_df = read_table(spark, data_dir, "technical_indicators").select(
        *WINDOW_KEY, *INDICATOR_COLUMNS
    )
    return quality.replace_non_finite(indicators_df, INDICATOR_COLUMNS)


def missing_row_gate(
    spark: SparkSession, data_dir: str, max_share: float = 0.01
) -> DataFrame:
    """Check that each pair's fraction of incomplete one-minute rows is within ``max_share``, the limit for training."""
    return quality.check_completeness(
        filter_series(read_table(spark, data_dir, "technical_indicators"), 60),
        max_share,
    )


def value_range_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each pair's one-minute rows have no negative close prices."""
    return quality.check_value_range(
        filter_series(read_table(spark, data_dir, "technical_indicators"), 60)
    )


def stream_trade_quality(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Monitor hourly throughput and failed checks on the trade stream."""
    output = output or new_run_dir(spark, "trade-quality")
    table = create_trade_quality_table(f"{output}/hours")
    start_trade_quality_monitor(
        stream_table(spark, data_dir, "trades"), table, Service(f"{output}/service")
    )
    return table.read(spark)


def _flagged_sql(table: str, columns: str, checks: dict[str, str]) -> str:
    check_exprs = ", ".join(
        f"if({condition}, '{name}', NULL)" for name, condition in checks.items()
    )
    violations_expr = f"[v FOR v IN [{check_exprs}] IF v IS NOT NULL]"
    return f"SELECT {columns}, {violations_expr} AS violations, violations = [] AS is_valid FROM {table}"


_CLEAN_TRADES_SQL = sql.cleaned("trades", ["price", "quantity"])
_TRADE_CHECKS = {
    "missing_field": "product_id IS NULL OR price IS NULL OR quantity IS NULL OR timestamp_ms IS NULL",
    "blank_pair": r"regexp_full_match(product_id, '[\t-\r\x{85}\pZ]*')",
    "price_not_positive": "price <= 0",
    "negative_quantity": "quantity < 0",
    "in_future": "timestamp_ms > received_ms + 60000",
    "too_old": "timestamp_ms < received_ms - 86400000",
}

NORMALIZE_PAIR_SQL = """
    SELECT request_no, upper(product_id) AS pair,
           coalesce(regexp_full_match(pair, '[A-Z0-9]{2,10}[/-]?[A-Z0-9]{2,10}'), false) AS is_valid
    FROM pair_requests"""

TRADE_TIME_MISMATCHES_SQL = r"""
    SELECT seq, timestamp, timestamp_ms,
           CASE WHEN regexp_full_match(
                    timestamp, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,9})?(Z|[+-]\d\d:\d\d)')
                THEN epoch_us(try_cast(timestamp AS TIMESTAMPTZ)) // 1000 END AS parsed_ms,
           CASE WHEN parsed_ms IS NULL THEN 'unreadable_text' WHEN timestamp_ms IS NULL THEN 'missing_ms'
                WHEN parsed_ms <> timestamp_ms THEN 'differs' END AS problem
    FROM trades WHERE problem IS NOT NULL"""

FLAG_TRADES_SQL = _flagged_sql(_CLEAN_TRADES_SQL, "seq, product_id", _TRADE_CHECKS)

FLAG_CANDLES_SQL = _flagged_sql(
    sql.cleaned("candle_updates", OHLCV_COLUMNS),
    "seq, pair",
    {
        "missing_field": " OR ".join(f"{name} IS NULL" for name in CANDLE_COLUMNS),
        "price_not_positive": "least(open, high, low, close) <= 0",
        "negative_volume": "volume < 0",
        "size_not_positive": "candle_seconds <= 0",
        "high_below_low": "high < low",
        "open_outside": "open < low OR open > high",
        "close_outside": "close < low OR close > high",
        "bad_window": "window_end_ms <= window_start_ms",
    },
)

FLAG_INDICATOR_ROWS_SQL = _flagged_sql(
    sql.cleaned("indicator_updates"),
    "seq, pair",
    {
        f"missing_{name}": f"{name} IS NULL"
        for name in quality.REQUIRED_INDICATOR_FIELDS
    },
)

NULL_NON_FINITE_SQL = f"""
    SELECT pair, window_start_ms, window_end_ms, {", ".join(f"{sql.finite_or_null(c)} AS {c}" for c in INDICATOR_COLUMNS)},
           len([x FOR x IN [{", ".join(INDICATOR_COLUMNS)}] IF NOT isfinite(x)])::INTEGER AS replaced
    FROM technical_indicators"""

MISSING_ROW_GATE_SQL = f"""
    SELECT pair, count(*) AS total_rows, count(*) FILTER (NOT {sql.all_finite(MEASURE_COLUMNS)}) AS incomplete_rows,
           incomplete_rows / total_rows AS missing_share, 100 * incomplete_rows <= total_rows AS passed,
           if(passed, total_rows - incomplete_rows, 0) AS kept_rows
    FROM technical_indicators WHERE candle_seconds = 60 GROUP BY pair"""

VALUE_RANGE_GATE_SQL = f"""
    SELECT pair, count(close) AS checked_rows, count(*) FILTER (close < 0) AS negative_rows, min(close) AS min_close,
           negative_rows = 0 AS passed
    FROM {sql.cleaned("technical_indicators")} WHERE candle_seconds = 60 GROUP BY pair"""

HOURLY_TRADE_QUALITY_SQL = f"""
    SELECT {sql.floor_to("received_ms", 3600000)} AS hour_start_ms, count(*) AS trade_count,
           {", ".join(f"count(*) FILTER ({condition}) AS {name}" for name, condition in _TRADE_CHECKS.items())}
    FROM {_CLEAN_TRADES_SQL} GROUP BY ALL"""
