"""Deduplication, upserts and change capture for feeds with multiple revisions per window, ordered by ``seq``."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    greatest,
    inline,
    isnotnull,
    isnull,
    lit,
    max_by,
    struct,
    try_subtract,
    when,
)

from tickloom.functions.times import SECOND_MS
from tickloom.operators.rows import drop_incomplete, filter_series
from tickloom.operators.series import Series
from tickloom.schemas import ARRIVAL_SCHEMA, CANDLE_COLUMNS, SERIES_KEY, WINDOW_KEY

INSERT = "Insert"
UPDATE_DELETE = "UpdateDelete"
UPDATE_INSERT = "UpdateInsert"

# A row is eligible for scoring if its window started less than this many candles ago.
FRESHNESS_THRESHOLD_CANDLES = 2

DEFAULT_HISTORY_LENGTH = 70
MAX_HISTORY_LENGTH = 10_000


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return the row with the highest ``seq`` for each key, plus any additional aggregates.

    Uses an aggregation instead of a window function, so a hot key's revisions are reduced before the shuffle.
    """
    latest_values = [
        max_by(name, "seq").alias(name) for name in df.columns if name not in keys
    ]
    latest_df = df.groupBy(*keys).agg(*latest_values, *aggregates)
    return latest_df.select(
        *df.columns, *(name for name in latest_df.columns if name not in df.columns)
    )


def upsert_rows(
    target_df: DataFrame, updates: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Upsert ``updates`` into ``target_df`` by key. ``updates`` must have one row per key."""
    unchanged_df = target_df.join(updates.select(*keys), list(keys), "left_anti")
    return unchanged_df.unionByName(updates.select(*target_df.columns))


def get_final_candles(updates: DataFrame) -> DataFrame:
    """Return the latest complete revision for each series and window."""
    complete_df = drop_incomplete(updates, CANDLE_COLUMNS).select(
        "seq", *CANDLE_COLUMNS
    )
    return get_latest_per_key(complete_df, [*SERIES_KEY, "window_start_ms"]).drop("seq")


def filter_valid_revisions(updates: DataFrame, candle_seconds: int) -> DataFrame:
    """Return the complete revisions for one candle size, including their arrival metadata."""
    filtered_df = filter_series(updates, candle_seconds).select(
        *ARRIVAL_SCHEMA.names, *CANDLE_COLUMNS
    )
    return drop_incomplete(filtered_df, CANDLE_COLUMNS)


def mark_closed(updates: DataFrame) -> Series:
    """Order each pair's revisions by arrival and flag them as closed or open based on the next revision.

    ``is_closed`` marks a revision followed by a different window, even an older one, which commits it to the pair's
    history. ``is_open`` marks the pair's last revision. All others are superseded by the next revision.
    """
    revisions = Series.of(updates, ["pair"], ["seq"]).lead(
        next_start="window_start_ms", next_end="window_end_ms"
    )
    window_changes = (col("next_start") != col("window_start_ms")) | (
        col("next_end") != col("window_end_ms")
    )
    flagged = revisions.with_columns(
        is_closed=window_changes.eqNullSafe(True), is_open=isnull("next_start")
    )
    return flagged.drop("next_start", "next_end")


def validate_history_length(length: int) -> None:
    if not 1 <= length <= MAX_HISTORY_LENGTH:
        raise ValueError(
            f"history length must be between 1 and {MAX_HISTORY_LENGTH}, got {length}"
        )


def get_recent_history(
    updates: DataFrame, length: int = DEFAULT_HISTORY_LENGTH
) -> DataFrame:
    """Return the last ``length`` candles in each pair's history, numbered from 1 in ``position``."""
    validate_history_length(length)
    history = (
        mark_closed(updates)
        .where(col("is_closed") | col("is_open"))
        .drop("is_closed", "is_open")
    )
    numbered_df = history.numbered(total="entries").to_frame()
    evicted_count = greatest(col("entries") - length, lit(0))
    recent_df = numbered_df.where(col("position") > evicted_count)
    return recent_df.withColumn(
        "position", (col("position") - evicted_count).cast("int")
    ).drop("entries")


def build_change_feed(
    target_df: DataFrame, updates: DataFrame, keys: Sequence[str] = WINDOW_KEY
) -> DataFrame:
    """Build CDC records for each update to ``target_df``: an ``Insert``, or an ``UpdateDelete`` and an ``UpdateInsert``."""
    keys = list(keys)
    values = struct(*(name for name in target_df.columns if name not in keys))
    keyed_updates = updates.dropna(subset=keys).select(
        *keys, *ARRIVAL_SCHEMA.names, values.alias("new")
    )
    matched_df = target_df.join(
        keyed_updates.select(*keys).distinct(), keys, "left_semi"
    ).select(*keys, values.alias("new"))
    # An existing row has a null seq, so it sorts before the updates for its key.
    versions = keyed_updates.unionByName(matched_df, allowMissingColumns=True)
    lagged_df = (
        Series.of(versions, keys, ["seq"])
        .lag(old="new")
        .to_frame()
        .where(isnotnull("seq"))
    )

    def build_change(op: str, row: Column) -> Column:
        return struct(lit(op).alias("op"), row.alias("row"))

    old, new = col("old"), col("new")
    changes = when(old.isNull(), array(build_change(INSERT, new))).otherwise(
        array(build_change(UPDATE_DELETE, old), build_change(UPDATE_INSERT, new))
    )
    exploded_df = lagged_df.select(
        *ARRIVAL_SCHEMA.names, *keys, inline(changes)
    ).select("*", "row.*")
    return exploded_df.select(*ARRIVAL_SCHEMA.names, "op", *target_df.columns)


def is_fresh() -> Column:
    """Return whether a row's window was within the freshness threshold at arrival time."""
    max_age_ms = col("candle_seconds").cast("long") * (
        FRESHNESS_THRESHOLD_CANDLES * SECOND_MS
    )
    return col("window_start_ms") > try_subtract("received_ms", max_age_ms)


def is_insert_or_postimage() -> Column:
    """Return whether a change record holds a row's new values rather than its old ones."""
    return col("op").isin(INSERT, UPDATE_INSERT)


def filter_fresh_rows(df: DataFrame) -> DataFrame:
    return df.where(is_fresh())


def fresh_changes(changes: DataFrame) -> DataFrame:
    """Return the inserts and update postimages that are within the freshness threshold."""
    return filter_fresh_rows(changes.where(is_insert_or_postimage()))
