"""Parse raw exchange payloads into trades.

Decoding produces one row per array entry or rejected payload. ``reason`` is null for a trade and otherwise holds the
rejection reason, so a single pass produces both the trade feed and the report of skipped records.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    get,
    greatest,
    isnotnull,
    isnull,
    lit,
    lower,
    max_by,
    posexplode_outer,
    size,
    when,
)

from tickloom.functions import payloads
from tickloom.functions.numbers import all_of, floor_div
from tickloom.functions.times import (
    DAY_MS,
    SECOND_MS,
    epoch_to_iso,
    iso_to_epoch_ms,
    seconds_to_micros,
)
from tickloom.operators.lookup import Lookup
from tickloom.operators.quality import REQUIRED_TRADE_FIELDS, normalize_pairs
from tickloom.operators.rows import with_optimization_barrier, with_json_body
from tickloom.operators.series import Series
from tickloom.schemas import TRADE_SCHEMA
from tickloom.sources.scratch import materialize

HISTORY, LIVE = "history", "live"
BAD_ENTRY = "bad_entry"

_FRAME_KEYS = ("symbol", "price", "qty", "timestamp")

_NS_PER_MS = 1_000_000
# A backfill has caught up once its cursor lags the as-of time by less than this.
_CAUGHT_UP_THRESHOLD_MS = SECOND_MS


def decode_frames(frames: DataFrame) -> DataFrame:
    """Decode live frames such as ``{"data": [{"symbol": ..., "price": ..., "qty": ..., "timestamp": ...}]}``."""
    entries_df = _with_column_evaluated_once(
        _explode_entries(_parse_frames(frames)),
        "fields",
        payloads.members(col("entry"), _FRAME_KEYS),
    )
    symbol, price, quantity, timestamp = (
        payloads.get_field("fields", key) for key in _FRAME_KEYS
    )
    parsed_df = entries_df.withColumns(
        {
            "product_id": payloads.as_text(symbol),
            "timestamp": payloads.as_text(timestamp),
        }
    )
    return _with_rejection_reasons(
        parsed_df.withColumns(
            {
                **_parse_numeric_fields(price, quantity),
                "timestamp_ms": iso_to_epoch_ms("timestamp"),
            }
        )
    )


def decode_pages(pages: DataFrame) -> DataFrame:
    """Decode history pages such as ``{"error": [], "result": {PAIR: [[price, quantity, seconds]], "last": ...}}``."""
    entries_df = _with_column_evaluated_once(
        _explode_entries(_parse_pages(pages)),
        "fields",
        payloads.parse_array(col("entry")),
    )
    price, quantity, seconds = (get("fields", index) for index in range(3))
    parsed_df = entries_df.withColumns(
        {
            **_parse_numeric_fields(price, quantity),
            "micros": seconds_to_micros(payloads.as_decimal_text(seconds)),
        }
    )
    timestamp_cols = {
        "timestamp": epoch_to_iso("micros"),
        "timestamp_ms": floor_div("micros", 1_000),
    }
    return _with_rejection_reasons(
        parsed_df.withColumns({"product_id": col("pair"), **timestamp_cols})
    )


def select_trades(decoded_df: DataFrame) -> DataFrame:
    """Return the decoded trades with their ``source``, frame or page ``number``, and ``position`` in the payload."""
    return decoded_df.where(isnull("reason")).drop("reason", "payload")


def select_skipped(decoded_df: DataFrame) -> DataFrame:
    """Return rejected payloads and malformed entries. Only the entries have a ``position``."""
    return decoded_df.where(isnotnull("reason")).select(
        "source", "number", "position", "reason", "payload"
    )


def rejected_payloads(frames: DataFrame, pages: DataFrame) -> DataFrame:
    """Return the frames and pages that are rejected entirely, with the rejection reason."""
    columns = ("source", "number", "reason", "payload")
    parsed_df = (
        _parse_frames(frames)
        .select(*columns)
        .union(_parse_pages(pages).select(*columns))
    )
    return parsed_df.where(isnotnull("reason"))


def page_cursors(pages: DataFrame) -> DataFrame:
    """Return each accepted page's pagination cursor, ``cursor_ns``, from which its pair's history continues."""
    accepted_df = _parse_pages(pages).where(isnull("reason") & isnotnull("cursor_ns"))
    return accepted_df.select("pair", col("number").alias("page_no"), "cursor_ns")


def backfill_progress(
    requests: DataFrame, pages: DataFrame, as_of_ms: int
) -> DataFrame:
    """Return the backfill start time, resume cursor and completion status of each pair whose history was requested."""
    is_backfill_request = (lower("live_or_historical") == "historical") & (
        col("last_n_days") > 0
    )
    start_ms = greatest(as_of_ms - F.max("last_n_days").cast("long") * DAY_MS, lit(0))
    requested_df = (
        normalize_pairs(requests)
        .where(is_backfill_request & col("is_valid"))
        .groupBy("pair")
        .agg((start_ms * _NS_PER_MS).alias("start_ns"))
    )
    fetched_df = (
        page_cursors(pages)
        .groupBy("pair")
        .agg(count("*").alias("pages"), max_by("cursor_ns", "page_no").alias("last"))
    )
    cursor = coalesce("last", "start_ns")
    return requested_df.join(fetched_df, "pair", "left").select(
        "pair",
        "start_ns",
        coalesce("pages", lit(0)).alias("accepted_pages"),
        cursor.alias("cursor_ns"),
        (cursor > (as_of_ms - _CAUGHT_UP_THRESHOLD_MS) * _NS_PER_MS).alias("done"),
    )


def union_feeds(history_df: DataFrame, live_df: DataFrame) -> DataFrame:
    """Union the feeds and number each pair's trades in ``seq``, history first. Trades have no ID, so duplicates are kept."""
    trades_df = (
        history_df.unionByName(live_df)
        .drop("timestamp", "received_ms")
        .withColumn("is_live", col("source") == LIVE)
    )
    feed = Series.of(
        materialize(trades_df), ["product_id"], ["is_live", "number", "position"]
    )
    return feed.numbered("seq").to_frame().drop("is_live")


def feed_handover_gaps(history_df: DataFrame, live_df: DataFrame) -> DataFrame:
    """Compute the gap between each pair's last historical and first live trade; a negative gap is an overlap."""
    pair = col("product_id").alias("pair")
    history_lookup = Lookup.of(
        history_df.groupBy(pair).agg(
            count("*").alias("history_trades"),
            F.max("timestamp_ms").alias("last_history_ms"),
        )
    )
    live_stats_df = (
        history_lookup.join(live_df.select(pair, "timestamp_ms"), ["pair"], "left")
        .groupBy("pair")
        .agg(
            count("*").alias("live_trades"),
            F.min("timestamp_ms").alias("first_live_ms"),
            count_if(col("timestamp_ms") <= col("last_history_ms")).alias(
                "overlap_trades"
            ),
        )
    )
    joined_df = history_lookup.table.join(live_stats_df, "pair", "full").fillna(
        0, ["history_trades", "live_trades", "overlap_trades"]
    )
    gap = (col("first_live_ms") - col("last_history_ms")).alias("gap_ms")
    time_cols = ["last_history_ms", "first_live_ms", gap]
    return joined_df.select(
        "pair", "history_trades", "live_trades", *time_cols, "overlap_trades"
    )


def _parse_frames(frames: DataFrame) -> DataFrame:
    """Drop heartbeats and parse each remaining frame into ``entries`` or a rejection ``reason``."""
    is_heartbeat = col("payload").contains("heartbeat").eqNullSafe(True)
    parsed_df = with_json_body(frames.where(~is_heartbeat), ["data"])
    with_entries_df = _with_column_evaluated_once(
        parsed_df, "entries", payloads.parse_array(payloads.get_field("body", "data"))
    )
    return with_entries_df.withColumns(
        {
            "source": lit(LIVE),
            "number": col("frame_no"),
            "reason": when(isnull("body"), "bad_json").when(
                isnull("entries"), "no_data"
            ),
        }
    )


def _parse_pages(pages: DataFrame) -> DataFrame:
    """Parse each page into ``entries`` and ``cursor_ns``, or a rejection ``reason``."""
    parsed_df = with_json_body(pages, ["error", "result"])
    parsed_df = _with_column_evaluated_once(
        parsed_df, "result", payloads.parse_object(payloads.get_field("body", "result"))
    )
    result = col("result")
    with_entries_df = _with_column_evaluated_once(
        parsed_df,
        "entries",
        payloads.parse_array(payloads.get_dynamic_field(result, col("pair"))),
    )
    has_error = payloads.is_non_empty(payloads.get_field("body", "error"))
    reason = (
        when(isnull("body"), "bad_json")
        .when(has_error, "api_error")
        .when(isnull("entries"), "missing_pair")
    )
    return with_entries_df.withColumns(
        {
            "source": lit(HISTORY),
            "number": col("page_no"),
            "received_ms": lit(None).cast("long"),
            "reason": reason,
            "cursor_ns": payloads.as_integer(
                payloads.get_dynamic_field(result, lit("last"))
            ),
        }
    )


def _explode_entries(parsed_df: DataFrame) -> DataFrame:
    """Explode accepted payloads into one row per entry. Rejected payloads stay as one row, and only they keep ``payload``."""
    is_rejected = isnotnull("reason")
    pruned_df = parsed_df.where(is_rejected | (size("entries") > 0)).withColumns(
        {
            "payload": when(is_rejected, col("payload")),
            "entries": when(~is_rejected, col("entries")),
        }
    )
    return pruned_df.select("*", posexplode_outer("entries").alias("position", "entry"))


def _with_column_evaluated_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    return with_optimization_barrier(df.withColumn(name, value), name)


def _parse_numeric_fields(price: Column, quantity: Column) -> dict[str, Column]:
    return {
        "price": payloads.as_double(price),
        "quantity": payloads.as_double(quantity),
    }


def _with_rejection_reasons(entries_df: DataFrame) -> DataFrame:
    is_malformed = ~all_of(isnotnull(name) for name in REQUIRED_TRADE_FIELDS)
    return with_optimization_barrier(entries_df, *REQUIRED_TRADE_FIELDS).select(
        "source",
        "number",
        "position",
        "received_ms",
        *TRADE_SCHEMA.names,
        coalesce("reason", when(is_malformed, BAD_ENTRY)).alias("reason"),
        coalesce(
            "payload", when(is_malformed, payloads.strip_markers(col("entry")))
        ).alias("payload"),
    )
