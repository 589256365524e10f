"""Streaming services that enrich the candle stream with indicators and maintain the indicator table."""

import zlib
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tickloom.operators import messages, revisions, smoothing
from tickloom.operators.periods import STANDARD_INDICATORS, Indicators
from tickloom.operators.rows import is_complete, nullify_non_finite
from tickloom.schemas import (
    ARRIVAL_SCHEMA,
    CANDLE_SCHEMA,
    CANDLE_COLUMNS,
    DOUBLE,
    TEXT,
    WINDOW_KEY,
    record,
)
from tickloom.sources.scratch import SnapshotStore, cached, meanwhile
from tickloom.sources.tables import (
    AppendLog,
    PartitionLayout,
    LiveTable,
    PartitionedTable,
)
from tickloom.streaming.metrics import MetricSpec, arrival_lag_ms
from tickloom.streaming.service import CARRYOVER_SEQ, MicroBatch, Service
from tickloom.streaming.sinks import TableMerger, upsert_by_keys

# Indicators grow each revision more than 10x, so above this row count, sizing partitions by input bytes gives too few
# tasks and files.
_LARGE_BATCH_ROWS = 500_000


def indicator_schema(chosen: Indicators = STANDARD_INDICATORS) -> StructType:
    return record(CANDLE_SCHEMA, **dict.fromkeys(chosen.columns, DOUBLE))


def indicator_table(
    path: str,
    chosen: Indicators = STANDARD_INDICATORS,
    layout: PartitionLayout | None = None,
) -> PartitionedTable:
    """Return the table keyed by pair and window. Without a ``layout``, it selects and persists one for live merges."""
    schema = indicator_schema(chosen)
    return PartitionedTable(path, schema, layout) if layout else LiveTable(path, schema)


def change_log(path: str, chosen: Indicators = STANDARD_INDICATORS) -> AppendLog:
    return AppendLog(
        path, record(ARRIVAL_SCHEMA, record(op=TEXT), indicator_schema(chosen))
    )


def publish_indicators(
    updates: DataFrame,
    service: Service,
    topic: AppendLog | None = None,
    table: PartitionedTable | None = None,
    candle_seconds: int = 60,
    chosen: Indicators = STANDARD_INDICATORS,
    states: DataFrame | None = None,
) -> StreamingQuery:
    """Add indicators to every candle revision, publish it to ``topic`` and upsert the latest per window into ``table``.

    Indicators cover a pair's full history with bounded state: the open candle, the current value of each average, and
    enough closes for the longest period. High-volume pairs are processed in blocks, so micro-batches can be any size.
    To resume from another service, pass the result of ``live.read_indicator_states`` as ``states``.
    """
    valid_updates, inherited_states = service.take_over(
        revisions.filter_valid_revisions(updates, candle_seconds), states
    )
    initial_states = None, None
    if inherited_states is not None:
        arrival_columns = lit(CARRYOVER_SEQ).alias("seq"), lit(None).cast("long").alias(
            "received_ms"
        )
        initial_states = smoothing.to_final_states(
            inherited_states, ["pair"]
        ), inherited_states.select(*arrival_columns, *CANDLE_COLUMNS)
    indicator_store, open_candle_store = map(
        _PairState, _snapshots(service, candle_seconds, chosen), initial_states
    )
    merger = last_write_wins_merger(table, service) if table else None

    def publish(enriched_df: DataFrame, batch: MicroBatch) -> None:
        if topic:
            topic.append(
                messages.encode(enriched_df, indicator_schema(chosen).names),
                batch.label,
            )
        if merger:
            merger.merge(
                revisions.get_latest_per_key(
                    enriched_df.select("seq", *table.schema.names), WINDOW_KEY
                ),
                batch,
            )

    def process_batch(batch: MicroBatch) -> None:
        with cached(batch.rows.select("pair").distinct()) as active_pairs:
            active_candles, idle_candles = open_candle_store.divided(
                batch, active_pairs
            )
            active_states, idle_states = indicator_store.divided(batch, active_pairs)
            series = revisions.mark_closed(
                batch.rows
                if active_candles is None
                else batch.rows.unionByName(active_candles)
            )
            open_candles = (
                series.rows.where("is_open")
                .select(*batch.rows.columns)
                .withColumn("seq", lit(CARRYOVER_SEQ))
            )
            save_open_candles = partial(
                open_candle_store.renew, batch, open_candles, idle_candles
            )
            with cached(series.rows), meanwhile(batch.spark, [save_open_candles]):
                block_start_states = indicator_store.renew(
                    batch,
                    smoothing.memories(series, chosen, active_states),
                    idle_states,
                )
                blocks = (
                    series.spread_out()
                    if batch.figures["rows_in"] > _LARGE_BATCH_ROWS
                    else series
                )
                publish(
                    smoothing.compute_indicators_from_states(
                        blocks, block_start_states, chosen
                    ).where(col("seq") > CARRYOVER_SEQ),
                    batch,
                )

    return service.start(
        valid_updates, process_batch, MetricSpec(lag=arrival_lag_ms("window_start_ms"))
    )


def read_snapshot_states(
    spark: SparkSession, service: Service, candle_seconds: int, chosen: Indicators
) -> DataFrame | None:
    """Read each pair's open candle and indicator state as of the last micro-batch ``publish_indicators`` completed."""
    batch_number, last_seq = (
        service.metrics.read(spark).agg(F.max("batch"), F.max("last_seq")).first()
    )
    if last_seq is None:
        return service.inherited(spark)
    indicator_states, open_candles = (
        store.read(spark, batch_number)
        for store in _snapshots(service, candle_seconds, chosen)
    )
    final_states = smoothing.get_final_states(indicator_states).select(
        "pair", *smoothing.INDICATOR_STATE_SCHEMA.names
    )
    return open_candles.select(
        lit(last_seq).cast("long").alias("seq"), *CANDLE_COLUMNS
    ).join(final_states, "pair")


def settings_tag(candle_seconds: int, chosen: Indicators) -> str:
    """Return a short fingerprint of the settings that stored state is valid for."""
    return f"{candle_seconds}s-{zlib.crc32(','.join(chosen.columns).encode()):08x}"


def upsert(
    updates: DataFrame,
    table: PartitionedTable,
    service: Service,
    change_feed: AppendLog | None = None,
) -> StreamingQuery:
    """Upsert a stream of indicator rows into the table, recording each change in ``change_feed`` if provided.

    Rows with a null key column are written to the ``rejected`` report.
    """
    merger = last_write_wins_merger(table, service)
    has_key = is_complete(updates, WINDOW_KEY)

    def process_batch(batch: MicroBatch) -> None:
        service.report("rejected", batch.rows.where(~has_key), batch)
        valid_df = batch.rows.where(has_key)
        if change_feed:
            # Write the change feed before merging, while the table still holds the rows about to be replaced.
            change_feed.append(
                revisions.build_change_feed(table.read_touched(valid_df), valid_df),
                batch.label,
            )
        merger.merge(revisions.get_latest_per_key(valid_df, WINDOW_KEY), batch)

    metric_spec = MetricSpec({"rejected": ~has_key}, arrival_lag_ms("window_start_ms"))
    return service.start(
        nullify_non_finite(updates.select(*ARRIVAL_SCHEMA.names, *table.schema.names)),
        process_batch,
        metric_spec,
    )


def last_write_wins_merger(table: PartitionedTable, service: Service) -> TableMerger:
    """Return a merger that upserts by window key. Updates must already be deduplicated on that key."""
    return TableMerger(table, service.state("staged"), upsert_by_keys(WINDOW_KEY))


def _snapshots(
    service: Service, candle_seconds: int, chosen: Indicators
) -> list[SnapshotStore]:
    return [
        service.state(f"{name}-{settings_tag(candle_seconds, chosen)}")
        for name in ("memories", "open-candles")
    ]


class _PairState:
    """State keyed by pair. State for pairs absent from a micro-batch is carried forward unchanged."""

    def __init__(self, snapshots: SnapshotStore, initial_state: DataFrame | None):
        self._snapshots = snapshots
        self._first = initial_state

    def divided(
        self, batch: MicroBatch, active_pairs: DataFrame
    ) -> tuple[DataFrame, DataFrame] | tuple[None, None]:
        """Load the state preceding a micro-batch and split it into rows for active and idle pairs."""
        state_df = (
            self._snapshots.before(batch.spark, batch.number)
            if batch.number
            else self._first
        )
        if state_df is None:
            return None, None
        state_df = state_df.drop("is_active")
        return state_df.join(active_pairs, "pair", "left_semi"), state_df.join(
            active_pairs, "pair", "left_anti"
        )

    def renew(
        self, batch: MicroBatch, active_df: DataFrame, idle_df: DataFrame | None
    ) -> DataFrame:
        """Snapshot the updated state of active pairs with the state of idle pairs, then read back the active rows."""
        state_df = active_df.withColumn("is_active", lit(True))
        if idle_df is not None:
            state_df = state_df.unionByName(idle_df.withColumn("is_active", lit(False)))
        return (
            self._snapshots.save(batch.number, state_df)
            .where("is_active")
            .drop("is_active")
        )
