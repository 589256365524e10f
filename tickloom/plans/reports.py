"""Report and dashboard queries. Each covers all pairs unless filtered by ``pairs``."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tickloom.operators import reports
from tickloom.plans import sql_parts as sql
from tickloom.schemas import INDICATOR_COLUMNS
from tickloom.sources.catalog import read_table, stream_table
from tickloom.sources.scratch import new_run_dir
from tickloom.streaming.monitors import start_signal_monitor, create_signal_table
from tickloom.streaming.service import Service

Pairs = Sequence[str] | None


def latest_indicators(
    spark: SparkSession, data_dir: str, pairs: Pairs = None
) -> DataFrame:
    """Return the 10 latest indicator rows across all pairs."""
    return reports.get_latest_indicators(_read_table_for_pairs(spark, data_dir, pairs))


def latest_predictions(
    spark: SparkSession, data_dir: str, pairs: Pairs = None
) -> DataFrame:
    """Return the 10 latest predictions with their prediction and target times."""
    return reports.get_latest_predictions(
        _read_table_for_pairs(spark, data_dir, pairs, "predictions")
    )


def rsi_signal(spark: SparkSession, data_dir: str, pairs: Pairs = None) -> DataFrame:
    """Return the 20 latest rows per pair, labelled overbought, oversold or neutral."""
    return reports.get_rsi_signals(_read_table_for_pairs(spark, data_dir, pairs))


def sma_trend(spark: SparkSession, data_dir: str, pairs: Pairs = None) -> DataFrame:
    """Label each indicator row as bullish or bearish."""
    return reports.get_sma_trends(_read_table_for_pairs(spark, data_dir, pairs))


def candlestick_series(
    spark: SparkSession, data_dir: str, pairs: Pairs = None
) -> DataFrame:
    """Return OHLC prices and timestamps for each pair's candlestick chart."""
    return reports.get_candlesticks(_read_table_for_pairs(spark, data_dir, pairs))


def table_stats(spark: SparkSession, data_dir: str, pairs: Pairs = None) -> DataFrame:
    """Return the row count, pair count and time range of the indicator table."""
    return reports.compute_table_stats(_read_table_for_pairs(spark, data_dir, pairs))


def pair_freshness(
    spark: SparkSession, data_dir: str, pairs: Pairs = None
) -> DataFrame:
    """Return the row count and latest window start for each pair."""
    return reports.compute_freshness(_read_table_for_pairs(spark, data_dir, pairs))


def candle_gaps(spark: SparkSession, data_dir: str, pairs: Pairs = None) -> DataFrame:
    """Find gaps in each candle series. Gaps lengthen the effective indicator periods and forecast horizons."""
    return reports.gaps(_read_table_for_pairs(spark, data_dir, pairs))


def indicators_long(
    spark: SparkSession, data_dir: str, pairs: Pairs = None
) -> DataFrame:
    """Unpivot the indicator table to one validated record per indicator value."""
    return reports.unpivot_indicators(_read_table_for_pairs(spark, data_dir, pairs))


def stream_pair_signals(
    spark: SparkSession, data_dir: str, output: str | None = None, pair_buckets: int = 8
) -> DataFrame:
    """Stream indicator messages into a table of each pair's latest close, RSI signal and trend."""
    output = output or new_run_dir(spark, "signal-board")
    signal_table = create_signal_table(f"{output}/board", pair_buckets)
    start_signal_monitor(
        stream_table(spark, data_dir, "indicator_updates"),
        signal_table,
        Service(f"{output}/service"),
    )
    return signal_table.read(spark)


def _read_table_for_pairs(
    spark: SparkSession,
    data_dir: str,
    pairs: Pairs,
    table_name: str = "technical_indicators",
) -> DataFrame:
    df = read_table(spark, data_dir, table_name)
    return df if pairs is None else df.where(col("pair").isin(list(pairs)))


_STORED_INDICATORS_SQL = sql.cleaned("technical_indicators")
_KEY_SQL = "pair, window_start_ms, window_end_ms"

LATEST_INDICATORS_SQL = f"""
    SELECT {_KEY_SQL}, {sql.whole_second_time("window_start_ms")} AS window_time, close, rsi_14, sma_21, macd_7
    FROM {_STORED_INDICATORS_SQL} ORDER BY window_start_ms DESC, pair, window_end_ms LIMIT 10"""

LATEST_PREDICTIONS_SQL = f"""
    SELECT predicted_price, pair, model_name, model_version, {sql.whole_second_time("ts_ms")} AS prediction_time,
           {sql.whole_second_time("predicted_ts_ms")} AS target_time
    FROM {sql.cleaned("predictions", ["predicted_price"])}
    ORDER BY ts_ms DESC, pair, predicted_ts_ms, model_name, model_version, predicted_price NULLS LAST LIMIT 10"""

RSI_SIGNAL_SQL = f"""
    SELECT {_KEY_SQL}, close, rsi_14, {sql.RSI_LABEL} AS rsi_signal FROM {_STORED_INDICATORS_SQL}
    QUALIFY row_number() OVER (PARTITION BY pair ORDER BY window_start_ms DESC, window_end_ms) <= 20"""

SMA_TREND_SQL = f"SELECT {_KEY_SQL}, close, sma_7, sma_21, {sql.TREND_LABEL} AS trend FROM {_STORED_INDICATORS_SQL}"

CANDLESTICK_SERIES_SQL = f"""
    SELECT {_KEY_SQL}, {sql.whole_second_time("window_start_ms")} AS window_time, open, high, low, close FROM {_STORED_INDICATORS_SQL}"""

TABLE_STATS_SQL = """
    SELECT count(*) AS total_rows, count(DISTINCT pair) AS unique_pairs, min(window_start_ms) AS earliest_ms,
           max(window_start_ms) AS latest_ms, latest_ms - earliest_ms AS span_ms
    FROM technical_indicators"""

PAIR_FRESHNESS_SQL = """
    SELECT pair, count(*) AS indicator_count, max(window_start_ms) AS latest_ms,
           row_number() OVER (ORDER BY max(window_start_ms) DESC, pair) AS position
    FROM technical_indicators GROUP BY pair"""

CANDLE_GAPS_SQL = """
    WITH starts AS (
        SELECT DISTINCT pair, candle_seconds, window_start_ms FROM technical_indicators WHERE candle_seconds > 0),
    neighbours AS (
        SELECT pair, candle_seconds, window_start_ms + 1000 * candle_seconds::BIGINT AS gap_start_ms,
               lead(window_start_ms) OVER (PARTITION BY pair, candle_seconds ORDER BY window_start_ms) AS gap_end_ms
        FROM starts)
    SELECT *, ceil((gap_end_ms - gap_start_ms) / (1000 * candle_seconds::BIGINT))::BIGINT AS missing_windows
    FROM neighbours WHERE gap_end_ms > gap_start_ms"""

INDICATORS_LONG_SQL = f"""
    SELECT upper(pair) AS pair, window_start_ms, window_end_ms, upper(split_part(name, '_', 1)) AS indicator_name,
           try_cast(split_part(name, '_', 2) AS INTEGER) AS period, indicator_value
    FROM {_STORED_INDICATORS_SQL} UNPIVOT (indicator_value FOR name IN ({", ".join(INDICATOR_COLUMNS)}))
    WHERE length(pair) >= 3 AND contains(pair, '/') AND window_start_ms >= 0 AND window_start_ms < window_end_ms"""

PAIR_SIGNALS_SQL = f"""
    SELECT pair, count(*) OVER (PARTITION BY pair) AS messages, window_start_ms, close, rsi_14,
           {sql.RSI_LABEL} AS rsi_signal, {sql.TREND_LABEL} AS trend
    FROM {sql.cleaned("indicator_updates")}
    WHERE candle_seconds = 60 AND pair IS NOT NULL AND window_start_ms IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY pair ORDER BY window_start_ms DESC, seq DESC) = 1"""
