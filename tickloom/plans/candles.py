"""Batch and streaming jobs that aggregate trades into candles."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from tickloom.functions.times import HOUR_MS
from tickloom.operators import candles, messages, revisions
from tickloom.operators.rows import filter_series, nullify_non_finite
from tickloom.plans import sql_parts as sql
from tickloom.plans.messages import TRADE_MESSAGES_SQL
from tickloom.schemas import (
    CANDLE_SCHEMA,
    CANDLE_COLUMNS,
    MESSAGE_SCHEMA,
    OHLCV_COLUMNS,
    WINDOW_KEY,
)
from tickloom.sources.catalog import read_table, stream_table
from tickloom.sources.scratch import new_run_dir
from tickloom.sources.tables import AppendLog, PartitionedTable, by_size_and_day
from tickloom.streaming import candles as services
from tickloom.streaming import live
from tickloom.streaming.service import Service

CHART_SIZES = (60, 300, 3600, 86_400)


def ohlcv_candles(
    spark: SparkSession, data_dir: str, candle_seconds: int = 60
) -> DataFrame:
    """Build candles from all trades, with open and close determined by arrival order."""
    return candles.build_candles(read_table(spark, data_dir, "trades"), candle_seconds)


def event_time_candles(
    spark: SparkSession, data_dir: str, candle_seconds: int = 60
) -> DataFrame:
    """Build candles with open and close determined by event time, so delivery delays do not affect them."""
    return candles.build_event_time_candles(
        read_table(spark, data_dir, "trades"), candle_seconds
    )


def multi_size_candles(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    sizes: Sequence[int] = CHART_SIZES,
) -> DataFrame:
    """Build and store candles of several sizes in one table, partitioned by size and UTC day."""
    table = PartitionedTable(
        output or new_run_dir(spark, "candles"), CANDLE_SCHEMA, by_size_and_day
    )
    table.rebuild(
        candles.build_candles_of_sizes(read_table(spark, data_dir, "trades"), sizes)
    )
    return table.read(spark)


def running_candles(
    spark: SparkSession, data_dir: str, candle_seconds: int = 60
) -> DataFrame:
    """Return the candle revision after each trade, including late trades."""
    partial_candles_df = candles.to_partial_candles(
        read_table(spark, data_dir, "trades"), candle_seconds
    )
    return candles.revisions(partial_candles_df).select("seq", *CANDLE_COLUMNS)


def drop_late_trades(
    spark: SparkSession, data_dir: str, candle_seconds: int = 60
) -> DataFrame:
    """Return the trades that arrive before their pair has advanced to a later window."""
    partial_candles_df = candles.drop_late(
        candles.to_partial_candles(
            read_table(spark, data_dir, "trades"), candle_seconds
        )
    )
    trades_df = partial_candles_df.withColumnsRenamed(
        {"close": "price", "volume": "quantity"}
    )
    return trades_df.select(
        "seq", "pair", "price", "quantity", "timestamp_ms", "window_start_ms"
    )


def late_trade_impact(
    spark: SparkSession, data_dir: str, candle_seconds: int = 60
) -> DataFrame:
    """Compare live candles that missed late trades with their values when all trades are included."""
    return candles.late_trade_impact(
        read_table(spark, data_dir, "trades"), candle_seconds
    )


def latest_candles(
    spark: SparkSession, data_dir: str, candle_seconds: int = 60
) -> DataFrame:
    """Return the latest revision and the revision count for each window in the candle log."""
    updates_df = filter_series(
        read_table(spark, data_dir, "candle_updates"), candle_seconds
    )
    keyed_df = updates_df.dropna(subset=list(WINDOW_KEY)).select("seq", *CANDLE_COLUMNS)
    return nullify_non_finite(
        revisions.get_latest_per_key(
            keyed_df, WINDOW_KEY, count("*").alias("revisions")
        )
    )


def candle_service(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    candle_seconds: int = 60,
) -> DataFrame:
    """Stream trades and publish the updated candle to the candle topic after each trade."""
    output = output or new_run_dir(spark, "candle-service")
    topic = AppendLog(f"{output}/candles", MESSAGE_SCHEMA)
    trades_df = stream_table(spark, data_dir, "trades")
    services.publish_candles(
        trades_df, topic, Service(f"{output}/service"), candle_seconds
    )
    return messages.decode_trusted(topic.read(spark), CANDLE_SCHEMA).select(
        "seq", *CANDLE_COLUMNS
    )


def stream_closed_candles(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream trades and append each one-minute candle to a log once, when its pair advances to a later window."""
    output = output or new_run_dir(spark, "closed-candles")
    candle_log = AppendLog(f"{output}/candles", services.CLOSED_CANDLE_SCHEMA)
    services.publish_closed_candles(
        stream_table(spark, data_dir, "trades"),
        candle_log,
        Service(f"{output}/service"),
    )
    return candle_log.read(spark)


def stream_candles(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream JSON trade messages into a one-minute candle table, updating candles when late trades arrive."""
    output = output or new_run_dir(spark, "candle-table")
    table = services.candle_table(f"{output}/candles")
    trade_messages_df = messages.filter_by_topic(
        stream_table(spark, data_dir, "topic_messages"), "trades"
    )
    services.maintain_candle_table(
        trade_messages_df, table, Service(f"{output}/service")
    )
    return table.read(spark).select(*CANDLE_COLUMNS)


def candle_history(
    spark: SparkSession, data_dir: str, output: str | None = None, pair_buckets: int = 8
) -> DataFrame:
    """Stream candle revisions into a table of each pair's last 70 one-minute candles."""
    output = output or new_run_dir(spark, "candle-history")
    table = services.history_table(f"{output}/history", pair_buckets)
    services.maintain_history(
        stream_table(spark, data_dir, "candle_updates"),
        table,
        Service(f"{output}/service"),
    )
    return table.read(spark)


def live_candle_history(
    spark: SparkSession, data_dir: str, output: str | None = None, live_hours: int = 6
) -> DataFrame:
    """Backfill candle history in blocks, then stream the last ``live_hours`` and all later rows via Spark's state store."""
    output = output or new_run_dir(spark, "live-history")
    table = services.history_table(f"{output}/backfilled")
    updates_df = stream_table(spark, data_dir, "candle_updates")
    backfill_service = Service(f"{output}/backfill")
    live_service = Service(f"{output}/live")
    if live_service.inherited(spark) is None:
        is_backlog = live.build_backlog_filter(
            read_table(spark, data_dir, "candle_updates"),
            backfill_service,
            live_hours * HOUR_MS,
        )
        services.maintain_history(updates_df.where(is_backlog), table, backfill_service)
    live.maintain_history_state(updates_df, live_service, history=table.read(spark))
    return live.read_history(spark, live_service)


def _revisions_sql(condition: str) -> str:
    return f"""
        SELECT seq, pair, first(price) OVER so_far AS open, max(price) OVER so_far AS high,
               min(price) OVER so_far AS low, price AS close, sum(quantity) OVER so_far AS volume,
               window_start_ms, window_end_ms, candle_seconds
        FROM {sql.windowed_trades()} WHERE {condition}
        WINDOW so_far AS (PARTITION BY pair, window_start_ms ORDER BY seq)"""


OHLCV_CANDLES_SQL = f"SELECT * FROM {sql.aggregate_candles(sql.windowed_trades())}"

EVENT_TIME_CANDLES_SQL = f"SELECT * FROM {sql.aggregate_candles(sql.windowed_trades(), order='timestamp_ms, seq')}"

MULTI_SIZE_CANDLES_SQL = " UNION ALL ".join(
    sql.aggregate_candles(sql.windowed_trades(size)) for size in CHART_SIZES
)

RUNNING_CANDLES_SQL = _revisions_sql("true")

CANDLE_REVISIONS_SQL = _revisions_sql("NOT is_late")

ON_TIME_TRADES_SQL = f"""
    SELECT seq, pair, price, quantity, timestamp_ms, window_start_ms FROM {sql.windowed_trades()} WHERE NOT is_late"""

LATE_TRADE_IMPACT_SQL = f"""
    SELECT pair, window_start_ms, count(*) FILTER (is_late) AS late_trades,
           arg_max(price, seq) FILTER (NOT is_late) AS live_close, sum(quantity) FILTER (NOT is_late) AS live_volume,
           arg_max(price, seq) AS full_close, sum(quantity) AS full_volume
    FROM {sql.windowed_trades()} GROUP BY pair, window_start_ms HAVING late_trades > 0"""

LATEST_CANDLES_SQL = f"""
    SELECT seq, {sql.CANDLE_SELECT_LIST}, count(*) OVER same_window AS revisions
    FROM {sql.cleaned("candle_updates", OHLCV_COLUMNS)}
    WHERE candle_seconds = 60 AND pair IS NOT NULL AND window_start_ms IS NOT NULL AND window_end_ms IS NOT NULL
    WINDOW same_window AS (PARTITION BY pair, window_start_ms, window_end_ms)
    QUALIFY seq = max(seq) OVER same_window"""

CLOSED_CANDLES_SQL = f"""
    WITH reached AS (SELECT pair, window_start_ms, min(seq) AS seq FROM {sql.windowed_trades()} GROUP BY ALL)
    SELECT candle.*, min(reached.seq) AS closed_by_seq
    FROM {sql.aggregate_candles(sql.windowed_trades(), "NOT is_late")} AS candle
    JOIN reached ON reached.pair = candle.pair AND reached.window_start_ms >= candle.window_end_ms
    GROUP BY ALL"""

CANDLES_FROM_MESSAGES_SQL = f"SELECT * FROM {sql.aggregate_candles(sql.windowed_trades(trades=f'({TRADE_MESSAGES_SQL})'))}"

CANDLE_HISTORY_SQL = f"""
    WITH kept AS (
        SELECT * FROM {sql.MARKED_UPDATES} WHERE is_closed OR is_open
        QUALIFY row_number() OVER (PARTITION BY pair ORDER BY seq DESC) <= 70)
    SELECT row_number() OVER (PARTITION BY pair ORDER BY seq)::INTEGER AS position, seq, {sql.CANDLE_SELECT_LIST} FROM kept"""
