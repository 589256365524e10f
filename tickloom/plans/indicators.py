"""Compute technical indicators from candles and maintain the indicator table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tickloom.functions.signals import trend_label
from tickloom.functions.times import HOUR_MS
from tickloom.operators import messages, revisions
from tickloom.operators.candles import build_candles
from tickloom.operators.indicators import (
    with_bands,
    with_indicators,
    with_trailing_indicators,
)
from tickloom.operators.periods import Indicators
from tickloom.operators.rows import nullify_non_finite
from tickloom.plans import sql_parts as sql
from tickloom.schemas import (
    INDICATOR_ROW_SCHEMA,
    MESSAGE_SCHEMA,
    OHLCV_COLUMNS,
    SERIES_KEY,
    STANDARD_PERIODS,
    WINDOW_KEY,
)
from tickloom.sources.catalog import read_table, stream_table
from tickloom.sources.scratch import new_run_dir
from tickloom.sources.tables import AppendLog, PartitionedTable, by_day
from tickloom.streaming import indicators as services
from tickloom.streaming import live
from tickloom.streaming.service import Service

_EXTENDED_PERIODS = (5, 7, 14, 21, 30, 60)


def sma(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute simple moving averages of the close price for each candle series."""
    return _compute_candle_log_indicators(
        spark, data_dir, Indicators(sma=STANDARD_PERIODS), "close"
    )


def ema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exponential moving averages of the close price over each series' full history."""
    return _compute_candle_log_indicators(
        spark, data_dir, Indicators(ema=STANDARD_PERIODS), "close"
    )


def rsi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the relative strength index from smoothed gains and losses for each candle series."""
    return _compute_candle_log_indicators(
        spark, data_dir, Indicators(rsi=STANDARD_PERIODS), "close"
    )


def macd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the MACD line, signal and histogram for each candle series."""
    return _compute_candle_log_indicators(spark, data_dir, Indicators(macd=True))


def obv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute on-balance volume over each series' full history."""
    return _compute_candle_log_indicators(
        spark, data_dir, Indicators(obv=True), "close", "volume"
    )


def bollinger_bands(
    spark: SparkSession,
    data_dir: str,
    periods: Sequence[int] = STANDARD_PERIODS,
    deviations: float = 2.0,
) -> DataFrame:
    """Compute Bollinger Bands on the close price, with one row per candle and period."""
    key_columns = (*SERIES_KEY, "window_start_ms")
    bands_df = with_bands(
        _load_final_candles(spark, data_dir).select(*key_columns, "close"),
        periods,
        deviations,
    )
    return bands_df.select(
        *key_columns, "period", "close", "lower_band", "middle_band", "upper_band"
    )


def configured_indicators(
    spark: SparkSession,
    data_dir: str,
    sma_periods: Sequence[int] = _EXTENDED_PERIODS,
    ema_periods: Sequence[int] = _EXTENDED_PERIODS,
    rsi_periods: Sequence[int] = _EXTENDED_PERIODS[1:],
) -> DataFrame:
    """Compute SMA, EMA and RSI for the given periods, with one column per indicator and period."""
    return _compute_candle_log_indicators(
        spark,
        data_dir,
        Indicators(tuple(sma_periods), tuple(ema_periods), tuple(rsi_periods)),
    )


def indicator_table(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Rebuild and store the full indicator table from the candle log."""
    table = services.indicator_table(
        output or new_run_dir(spark, "indicators"), layout=by_day
    )
    table.rebuild(with_indicators(_load_final_candles(spark, data_dir)))
    return table.read(spark)


def trailing_indicator_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each indicator over its minimum lookback window, so older history does not affect the result."""
    return with_trailing_indicators(_load_final_candles(spark, data_dir)).select(
        *INDICATOR_ROW_SCHEMA.names
    )


def hourly_candle_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate trades into hourly candles and label their moving-average trend."""
    hourly_df = with_indicators(
        build_candles(read_table(spark, data_dir, "trades"), 3600),
        Indicators(sma=(7, 21)),
    )
    return hourly_df.select(
        *WINDOW_KEY,
        *OHLCV_COLUMNS,
        "sma_7",
        "sma_21",
        trend_label("sma_7", "sma_21").alias("trend"),
    )


def indicator_service(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute indicators from streaming one-minute candle revisions and publish them to the indicator topic."""
    output = output or new_run_dir(spark, "indicator-service")
    topic = AppendLog(f"{output}/indicators", MESSAGE_SCHEMA)
    services.publish_indicators(
        stream_table(spark, data_dir, "candle_updates"),
        Service(f"{output}/service"),
        topic,
    )
    return messages.decode_trusted(topic.read(spark), INDICATOR_ROW_SCHEMA).select(
        "seq", *INDICATOR_ROW_SCHEMA.names
    )


def live_indicator_service(
    spark: SparkSession, data_dir: str, output: str | None = None, live_hours: int = 6
) -> DataFrame:
    """Backfill the feed in blocks, then stream its last ``live_hours`` and all later rows using Spark's state store."""
    output = output or new_run_dir(spark, "live-indicators")
    topic = AppendLog(f"{output}/indicators", MESSAGE_SCHEMA)
    updates_df = stream_table(spark, data_dir, "candle_updates")
    backfill_service = Service(f"{output}/backfill")
    live_service = Service(f"{output}/live")
    initial_states = None
    if not live_service.has_begun(spark) and live_service.inherited(spark) is None:
        is_backlog = live.build_backlog_filter(
            read_table(spark, data_dir, "candle_updates"),
            backfill_service,
            live_hours * HOUR_MS,
        )
        services.publish_indicators(
            updates_df.where(is_backlog), backfill_service, topic
        )
        initial_states = live.read_indicator_states(spark, backfill_service)
    live.follow_indicators(updates_df, live_service, topic, states=initial_states)
    return messages.decode_trusted(topic.read(spark), INDICATOR_ROW_SCHEMA).select(
        "seq", *INDICATOR_ROW_SCHEMA.names
    )


def upsert_indicators(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert the indicator stream into a copy of the stored table, with last-write-wins semantics."""
    return _upsert(
        spark, data_dir, output or new_run_dir(spark, "indicator-upsert")
    ).read(spark)


def indicator_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the stored table's change feed (inserts and updates) from the indicator stream in batch."""
    indicators_df, updates_df = (
        read_table(spark, data_dir, name)
        for name in ("technical_indicators", "indicator_updates")
    )
    return nullify_non_finite(
        revisions.build_change_feed(indicators_df, updates_df).drop("received_ms")
    )


def stream_change_feed(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Emit the same feed as ``indicator_change_feed`` from the streaming upsert, for the scoring service to consume."""
    output = output or new_run_dir(spark, "indicator-changes")
    change_log = services.change_log(f"{output}/changes")
    _upsert(spark, data_dir, output, change_log)
    return change_log.read(spark).drop("received_ms")


def filter_fresh_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the changes eligible for scoring: inserts and update post-images for recent windows."""
    return nullify_non_finite(
        revisions.fresh_changes(read_table(spark, data_dir, "indicator_changes"))
    )


def _upsert(
    spark: SparkSession, data_dir: str, output: str, change_log: AppendLog | None = None
) -> PartitionedTable:
    table = services.indicator_table(f"{output}/indicators")
    table.create_if_absent(
        nullify_non_finite(read_table(spark, data_dir, "technical_indicators"))
    )
    services.upsert(
        stream_table(spark, data_dir, "indicator_updates"),
        table,
        Service(f"{output}/service"),
        change_log,
    )
    return table


def _load_final_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    return revisions.get_final_candles(read_table(spark, data_dir, "candle_updates"))


def _compute_candle_log_indicators(
    spark: SparkSession, data_dir: str, config: Indicators, *extra_columns: str
) -> DataFrame:
    key_columns = (*SERIES_KEY, "window_start_ms")
    candles_df = _load_final_candles(spark, data_dir).select(
        *key_columns, "close", "volume"
    )
    return with_indicators(candles_df, config).select(
        *key_columns, *extra_columns, *config.columns
    )


_FINAL_CANDLES_SQL = f"""(
    SELECT * FROM {sql.COMPLETE_UPDATES}
    QUALIFY seq = max(seq) OVER (PARTITION BY pair, candle_seconds, window_start_ms))"""
_INDICATORS_SQL = sql.with_indicators(_FINAL_CANDLES_SQL)
_KEY_SQL = "pair, candle_seconds, window_start_ms"

SMA_SQL = (
    f"SELECT {_KEY_SQL}, close, sma_7, sma_14, sma_21, sma_60 FROM {_INDICATORS_SQL}"
)

EMA_SQL = (
    f"SELECT {_KEY_SQL}, close, ema_7, ema_14, ema_21, ema_60 FROM {_INDICATORS_SQL}"
)

RSI_SQL = (
    f"SELECT {_KEY_SQL}, close, rsi_7, rsi_14, rsi_21, rsi_60 FROM {_INDICATORS_SQL}"
)

MACD_SQL = f"SELECT {_KEY_SQL}, macd_7, macdsignal_7, macdhist_7 FROM {_INDICATORS_SQL}"

OBV_SQL = f"SELECT {_KEY_SQL}, close, volume, obv FROM {_INDICATORS_SQL}"

BOLLINGER_BANDS_SQL = f"""
    WITH listed AS (
        SELECT *, list(close) OVER (series ROWS {max(STANDARD_PERIODS) - 1} PRECEDING) AS closes
        FROM {_FINAL_CANDLES_SQL} WINDOW series AS (PARTITION BY pair, candle_seconds ORDER BY window_start_ms)),
    cut AS (
        SELECT *, if(len(closes) >= period, closes[-period:], NULL) AS recent
        FROM (SELECT *, unnest({list(STANDARD_PERIODS)}) AS period FROM listed))
    SELECT {_KEY_SQL}, period, close, list_avg(recent) - 2 * list_stddev_pop(recent) AS lower_band,
           list_avg(recent) AS middle_band, list_avg(recent) + 2 * list_stddev_pop(recent) AS upper_band
    FROM cut"""

CONFIGURED_INDICATORS_SQL = f"""
    SELECT {_KEY_SQL}, sma_5, sma_7, sma_14, sma_21, sma_30, sma_60, ema_5, ema_7, ema_14, ema_21, ema_30, ema_60,
           rsi_7, rsi_14, rsi_21, rsi_30, rsi_60
    FROM {sql.with_indicators(_FINAL_CANDLES_SQL, _EXTENDED_PERIODS)}"""

INDICATOR_TABLE_SQL = f"SELECT {sql.INDICATOR_ROW_SELECT_LIST} FROM {_INDICATORS_SQL}"

_TRAILING_AVERAGES_SQL = ", ".join(
    f"""if(candle >= {p}, list_avg(closes[-{p}:]), NULL) AS sma_{p}, sma_{p} AS ema_{p},
        if(candle > {p}, coalesce(100 * list_sum([greatest(d, 0) FOR d IN changes[-{p}:]])
                                  / nullif(list_sum([abs(d) FOR d IN changes[-{p}:]]), 0), 0), NULL) AS rsi_{p}"""
    for p in STANDARD_PERIODS
)

TRAILING_INDICATOR_TABLE_SQL = f"""
    WITH listed AS (
        SELECT *, row_number() OVER series AS candle, list(close) OVER (series ROWS 60 PRECEDING) AS closes
        FROM {_FINAL_CANDLES_SQL} WINDOW series AS (PARTITION BY pair, candle_seconds ORDER BY window_start_ms)),
    changed AS (
        SELECT *, [closes[i + 1] - closes[i] FOR i IN range(1, len(closes))] AS changes, closes[-22:] AS recent
        FROM listed),
    lined AS (
        SELECT *, if(candle >= 26, [
            list_reduce(list_prepend(list_avg(recent[8:14]), recent[15:n]), lambda a, x: a + 2 / 8 * (x - a))
            - list_reduce(list_prepend(list_avg(recent[1:14]), recent[15:n]), lambda a, x: a + 2 / 15 * (x - a))
            FOR n IN range(14, 23)], NULL) AS lines
        FROM changed),
    computed AS (
        SELECT *, {_TRAILING_AVERAGES_SQL}, lines[9] AS macd_7, list_avg(lines) AS macdsignal_7,
               macd_7 - macdsignal_7 AS macdhist_7, if(candle >= 2, volume, NULL) AS obv
        FROM lined)
    SELECT {sql.INDICATOR_ROW_SELECT_LIST} FROM computed"""

HOURLY_CANDLE_TREND_SQL = f"""
    SELECT pair, window_start_ms, window_end_ms, open, high, low, close, volume,
           if(row_number() OVER series >= 7, list_avg(list(close) OVER (series ROWS 6 PRECEDING)), NULL) AS sma_7,
           if(row_number() OVER series >= 21, list_avg(list(close) OVER (series ROWS 20 PRECEDING)), NULL) AS sma_21,
           {sql.TREND_LABEL} AS trend
    FROM {sql.aggregate_candles(sql.windowed_trades(3600))} WINDOW series AS (PARTITION BY pair ORDER BY window_start_ms)"""

INDICATOR_REVISIONS_SQL = f"""
    SELECT seq, {sql.INDICATOR_ROW_SELECT_LIST} FROM {sql.with_indicators(sql.MARKED_UPDATES, order="seq", is_closed="is_closed")}"""

_ROW_VERSIONS_SQL = f"""(
    SELECT * FROM {sql.cleaned("technical_indicators")} UNION ALL BY NAME
    SELECT * FROM {sql.cleaned("indicator_updates")}
    WHERE pair IS NOT NULL AND window_start_ms IS NOT NULL AND window_end_ms IS NOT NULL)"""

UPSERTED_INDICATORS_SQL = f"""
    SELECT {sql.INDICATOR_ROW_SELECT_LIST} FROM {_ROW_VERSIONS_SQL}
    QUALIFY row_number() OVER (PARTITION BY pair, window_start_ms, window_end_ms ORDER BY seq DESC NULLS LAST) = 1"""

INDICATOR_CHANGE_FEED_SQL = f"""
    WITH versions AS (
        SELECT *, row_number() OVER same_key AS version, lead(seq) OVER same_key AS replaced_by FROM {_ROW_VERSIONS_SQL}
        WINDOW same_key AS (PARTITION BY pair, window_start_ms, window_end_ms ORDER BY seq NULLS FIRST))
    SELECT seq, if(version = 1, 'Insert', 'UpdateInsert') AS op, {sql.INDICATOR_ROW_SELECT_LIST} FROM versions WHERE seq IS NOT NULL
    UNION ALL SELECT replaced_by, 'UpdateDelete', {sql.INDICATOR_ROW_SELECT_LIST} FROM versions WHERE replaced_by IS NOT NULL"""

FRESH_CHANGES_SQL = f"""
    SELECT * FROM {sql.cleaned("indicator_changes")}
    WHERE op IN ('Insert', 'UpdateInsert') AND window_start_ms > received_ms - 2000 * candle_seconds::BIGINT"""
