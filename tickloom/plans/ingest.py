"""Ingest raw exchange payloads into the trade feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tickloom.operators import ingest, messages
from tickloom.plans import DEFAULT_AS_OF_MS
from tickloom.plans import sql_parts as sql
from tickloom.schemas import TRADE_SCHEMA
from tickloom.sources.catalog import read_table, stream_table
from tickloom.sources.scratch import new_run_dir
from tickloom.streaming.ingest import (
    cursor_table,
    ingest_history,
    ingest_live,
    trade_topic,
)
from tickloom.streaming.service import Service


def decode_trade_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode trades from the landed live frames in batch."""
    return _select_with_lineage(_load_live_trades(spark, data_dir), "frame_no")


def decode_trade_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode trades from the landed history pages in batch."""
    return _select_with_lineage(_load_history_trades(spark, data_dir), "page_no")


def ingest_live_trades(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream the live frames into the keyed trade topic."""
    output = output or new_run_dir(spark, "ingest")
    topic = trade_topic(f"{output}/trades")
    ingest_live(
        stream_table(spark, data_dir, "live_frames"),
        topic,
        Service(f"{output}/service"),
    )
    return _select_with_lineage(
        messages.decode_trusted(topic.read(spark), TRADE_SCHEMA), "frame_no"
    )


def backfill_trade_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the history pages into the keyed trade topic and persist each pair's next pagination cursor."""
    output = output or new_run_dir(spark, "backfill")
    topic = trade_topic(f"{output}/trades")
    cursors = cursor_table(f"{output}/cursors")
    ingest_history(
        stream_table(spark, data_dir, "history_pages"),
        topic,
        cursors,
        Service(f"{output}/service"),
    )
    return _select_with_lineage(
        messages.decode_trusted(topic.read(spark), TRADE_SCHEMA), "page_no"
    )


def backfill_progress(
    spark: SparkSession, data_dir: str, as_of_ms: int = DEFAULT_AS_OF_MS
) -> DataFrame:
    """Return the resume cursor and completion status of each requested backfill."""
    requests_df, pages_df = (
        read_table(spark, data_dir, name) for name in ("pair_requests", "history_pages")
    )
    return ingest.backfill_progress(requests_df, pages_df, as_of_ms)


def union_trade_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union backfilled and live trades into one feed with per-pair sequence numbers."""
    feed_df = ingest.union_feeds(
        _load_history_trades(spark, data_dir), _load_live_trades(spark, data_dir)
    )
    return feed_df.select(
        "product_id", "seq", "source", "price", "quantity", "timestamp_ms"
    )


def rejected_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the frames and pages rejected during ingestion, with the reason for each."""
    frames_df, pages_df = (
        read_table(spark, data_dir, name) for name in ("live_frames", "history_pages")
    )
    return ingest.rejected_payloads(frames_df, pages_df)


def feed_handover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the gap or overlap between the backfill and the live feed for each pair."""
    return ingest.feed_handover_gaps(
        _load_history_trades(spark, data_dir), _load_live_trades(spark, data_dir)
    )


def _load_live_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.select_trades(
        ingest.decode_frames(read_table(spark, data_dir, "live_frames"))
    )


def _load_history_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.select_trades(
        ingest.decode_pages(read_table(spark, data_dir, "history_pages"))
    )


def _select_with_lineage(trades_df: DataFrame, number_alias: str) -> DataFrame:
    return trades_df.select(
        col("number").alias(number_alias), "position", *TRADE_SCHEMA.names
    )


_FRAMES_SQL = f"""(
    SELECT *, CASE WHEN body IS NULL THEN 'bad_json'
                   WHEN json_type(body -> '$.data') IS DISTINCT FROM 'ARRAY' THEN 'no_data' END AS reason
    FROM (SELECT *, {sql.JSON_BODY} AS body FROM live_frames)
    WHERE payload IS NULL OR NOT contains(payload, 'heartbeat'))"""

_PAGES_SQL = f"""(
    SELECT *, body -> ('/result/' || replace(replace(pair, '~', '~0'), '/', '~1')) AS entries,
           CASE WHEN body IS NULL THEN 'bad_json'
                WHEN (body ->> '$.error') NOT IN ('[]', '{{}}', '') THEN 'api_error'
                WHEN json_type(entries) IS DISTINCT FROM 'ARRAY' THEN 'missing_pair' END AS reason
    FROM (SELECT *, {sql.JSON_BODY} AS body FROM history_pages))"""

LIVE_TRADES_SQL = rf"""
    WITH lists AS (SELECT frame_no, body -> '$.data[*]' AS entries FROM {_FRAMES_SQL} WHERE reason IS NULL),
    entries AS (SELECT frame_no, generate_subscripts(entries, 1) AS place, unnest(entries) AS entry FROM lists),
    fields AS (
        SELECT frame_no, (place - 1)::INTEGER AS position, {sql.json_text("entry -> '$.symbol'")} AS product_id,
               {sql.json_double("entry -> '$.price'")} AS price, {sql.json_double("entry -> '$.qty'")} AS quantity,
               {sql.json_text("entry -> '$.timestamp'")} AS timestamp
        FROM entries)
    SELECT *, epoch_us(try_cast(timestamp AS TIMESTAMPTZ)) // 1000 AS timestamp_ms FROM fields
    WHERE product_id IS NOT NULL AND price IS NOT NULL AND quantity IS NOT NULL AND timestamp_ms IS NOT NULL
      AND regexp_matches(timestamp, 'T.*(Z|[+-]\d\d(:?\d\d)?)$')"""

HISTORY_TRADES_SQL = f"""
    WITH lists AS (SELECT page_no, pair, entries -> '$[*]' AS entries FROM {_PAGES_SQL} WHERE reason IS NULL),
    entries AS (SELECT page_no, pair, generate_subscripts(entries, 1) AS place, unnest(entries) AS entry FROM lists),
    fields AS (
        SELECT page_no, (place - 1)::INTEGER AS position, pair AS product_id,
               {sql.json_double("entry -> '$[0]'")} AS price, {sql.json_double("entry -> '$[1]'")} AS quantity,
               (try_cast(entry ->> '$[2]' AS DECIMAL(18, 6))::DECIMAL(30, 6) * 1000000)::BIGINT AS micros
        FROM entries)
    SELECT * EXCLUDE (micros),
           replace(strftime(make_timestamp(micros), '%Y-%m-%dT%H:%M:%S.%fZ'), '.000000', '') AS timestamp,
           micros // 1000 AS timestamp_ms
    FROM fields WHERE price IS NOT NULL AND quantity IS NOT NULL AND micros BETWEEN 0 AND 253402300799999999"""

BACKFILL_PROGRESS_SQL = f"""
    WITH wanted AS (
        SELECT upper(product_id) AS pair,
               greatest({DEFAULT_AS_OF_MS} - max(last_n_days)::BIGINT * 86400000, 0) * 1000000 AS start_ns
        FROM pair_requests
        WHERE lower(live_or_historical) = 'historical' AND last_n_days > 0
          AND regexp_full_match(upper(product_id), '[A-Z0-9]{{2,10}}[/-]?[A-Z0-9]{{2,10}}')
        GROUP BY ALL),
    accepted AS (
        SELECT pair, page_no, {sql.json_integer("body -> '$.result.last'")} AS last_ns
        FROM {_PAGES_SQL} WHERE reason IS NULL AND last_ns IS NOT NULL)
    SELECT pair, start_ns, count(page_no) AS accepted_pages, coalesce(arg_max(last_ns, page_no), start_ns) AS cursor_ns,
           cursor_ns > ({DEFAULT_AS_OF_MS} - 1000) * 1000000 AS done
    FROM wanted LEFT JOIN accepted USING (pair) GROUP BY pair, start_ns"""

UNION_TRADE_FEEDS_SQL = f"""
    SELECT product_id, row_number() OVER (PARTITION BY product_id ORDER BY source, page_no, frame_no, position) AS seq,
           source, price, quantity, timestamp_ms
    FROM (SELECT 'history' AS source, * FROM ({HISTORY_TRADES_SQL})
          UNION ALL BY NAME SELECT 'live' AS source, * FROM ({LIVE_TRADES_SQL}))"""

REJECTED_PAYLOADS_SQL = f"""
    SELECT 'live' AS source, frame_no AS number, reason, payload FROM {_FRAMES_SQL} WHERE reason IS NOT NULL
    UNION ALL SELECT 'history', page_no, reason, payload FROM {_PAGES_SQL} WHERE reason IS NOT NULL"""

FEED_HANDOVER_SQL = f"""
    WITH trades_of_both AS (
        SELECT *, max(timestamp_ms) FILTER (source = 'history') OVER (PARTITION BY product_id) AS last_history_ms
        FROM ({UNION_TRADE_FEEDS_SQL}))
    SELECT product_id AS pair, count(*) FILTER (source = 'history') AS history_trades,
           count(*) FILTER (source = 'live') AS live_trades, last_history_ms,
           min(timestamp_ms) FILTER (source = 'live') AS first_live_ms, first_live_ms - last_history_ms AS gap_ms,
           count(*) FILTER (source = 'live' AND timestamp_ms <= last_history_ms) AS overlap_trades
    FROM trades_of_both GROUP BY product_id, last_history_ms"""
