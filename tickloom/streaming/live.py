"""Indicators and candle histories for live feeds, with per-pair state in Spark's built-in state store.

Each micro-batch touches only the state of the pairs it contains, regardless of the total number of pairs. The trade-off
is that a single task processes all of a pair's rows in a micro-batch, so that row count is capped. Use the block-based
services for backfills. State can be migrated in either direction: see ``Service.take_over``.
"""

import json
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    lit,
    posexplode,
    sort_array,
    struct,
    to_json,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import ArrayType, StructType

from tickloom.operators import messages, revisions
from tickloom.operators.periods import STANDARD_INDICATORS, Indicators
from tickloom.operators.recurrences import Recurrences
from tickloom.operators.series import get_rows_per_block
from tickloom.operators.smoothing import INDICATOR_STATE_SCHEMA, row_to_state
from tickloom.schemas import (
    ARRIVAL_SCHEMA,
    CANDLE_SCHEMA,
    LONG,
    WINDOW_BOUNDS,
    WINDOW_KEY,
    record,
)
from tickloom.sources.files import Folder
from tickloom.sources.tables import AppendLog, PartitionedTable
from tickloom.streaming import indicators
from tickloom.streaming.candles import HISTORY_ENTRY_SCHEMA
from tickloom.streaming.metrics import MetricSpec, arrival_lag_ms
from tickloom.streaming.service import CARRYOVER_SEQ, MicroBatch, Service

# Limit on a single pair's rows per micro-batch, expressed in blocks.
_MAX_BLOCKS_PER_PAIR = 4

_REVISION_SCHEMA = record(
    seq=LONG,
    **{field.name: field.dataType for field in CANDLE_SCHEMA if field.name != "pair"},
)
_LIVE_INDICATOR_STATE_SCHEMA = record(_REVISION_SCHEMA, INDICATOR_STATE_SCHEMA)
_HISTORY_STATE_SCHEMA = record(seq=LONG, entries=ArrayType(_REVISION_SCHEMA))

# Maps a pair's (current state or None, new rows in arrival order) to (next state, output or None).
StateUpdateFn = Callable[[dict | None, pd.DataFrame], tuple[dict, pd.DataFrame | None]]


def follow_indicators(
    updates: DataFrame,
    service: Service,
    topic: AppendLog | None = None,
    table: PartitionedTable | None = None,
    candle_seconds: int = 60,
    chosen: Indicators = STANDARD_INDICATORS,
    states: DataFrame | None = None,
) -> StreamingQuery:
    """Publish the same output as ``indicators.publish_indicators``, using Spark's state store.

    To resume from another service, pass the result of ``read_indicator_states`` as ``states``.
    """
    recurrences = Recurrences(chosen)
    schema = indicators.indicator_schema(chosen)
    merger = indicators.last_write_wins_merger(table, service) if table else None

    def update_indicators(
        state: dict | None, pdf: pd.DataFrame
    ) -> tuple[dict, pd.DataFrame]:
        revision_arrays, is_closed = _append_revisions([state] if state else [], pdf)
        indicator_state = row_to_state(state) if state else recurrences.blank()
        indicator_values, indicator_state = recurrences.run(
            indicator_state,
            revision_arrays["close"],
            revision_arrays["volume"],
            is_closed,
        )
        new_row_values = {
            name: indicator_values[name][-len(pdf) :] for name in chosen.columns
        }
        indicator_columns = {
            name: np.where(np.isfinite(values), values, np.nan)
            for name, values in new_row_values.items()
        }
        state_fields = {
            "candles": indicator_state.candles,
            "closes": indicator_state.closes.tolist(),
            "levels": indicator_state.levels.tolist(),
        }
        return _get_revision_at(revision_arrays, -1) | state_fields, pdf.assign(
            **indicator_columns
        )

    def process_batch(batch: MicroBatch) -> None:
        if topic:
            topic.append(messages.encode(batch.rows, schema.names), batch.label)
        if merger:
            merger.merge(
                revisions.get_latest_per_key(
                    batch.rows.select("seq", *table.schema.names), WINDOW_KEY
                ),
                batch,
            )

    service.keep_settings(
        updates.sparkSession, indicators.settings_tag(candle_seconds, chosen)
    )
    valid_updates = revisions.filter_valid_revisions(updates, candle_seconds)
    return _start_stateful_by_pair(
        valid_updates,
        service,
        states,
        update_indicators,
        _LIVE_INDICATOR_STATE_SCHEMA,
        record(ARRIVAL_SCHEMA, schema),
        process_batch,
    )


def read_indicator_states(
    spark: SparkSession,
    service: Service,
    candle_seconds: int = 60,
    chosen: Indicators = STANDARD_INDICATORS,
) -> DataFrame | None:
    """Read the per-pair state of a stopped live or block-based indicator service, or None if it has no state yet."""
    if not Folder(spark, f"{service.checkpoint}/state").exists():
        return indicators.read_snapshot_states(spark, service, candle_seconds, chosen)
    service.keep_settings(spark, indicators.settings_tag(candle_seconds, chosen))
    return _read_committed_states(spark, service)


def maintain_history_state(
    updates: DataFrame,
    service: Service,
    candle_seconds: int = 60,
    history_length: int = revisions.DEFAULT_HISTORY_LENGTH,
    history: DataFrame | None = None,
) -> StreamingQuery:
    """Maintain the latest ``history_length`` candles for each pair in the state store.

    Pass the rows of a history table as ``history`` to seed the state. Use ``read_history`` to query it.
    """
    revisions.validate_history_length(history_length)

    def update_history(state: dict | None, pdf: pd.DataFrame) -> tuple[dict, None]:
        revision_arrays, is_closed = _append_revisions(
            state["entries"] if state else [], pdf
        )
        entries = [
            _get_revision_at(revision_arrays, index)
            for index in [*np.flatnonzero(is_closed), -1][-history_length:]
        ]
        return {"seq": entries[-1]["seq"], "entries": entries}, None

    entries_expr = sort_array(collect_list(struct(*_REVISION_SCHEMA.names))).alias(
        "entries"
    )
    initial_states = (
        None
        if history is None
        else history.groupBy("pair").agg(F.max("seq").alias("seq"), entries_expr)
    )
    valid_updates = revisions.filter_valid_revisions(updates, candle_seconds)
    return _start_stateful_by_pair(
        valid_updates,
        service,
        initial_states,
        update_history,
        _HISTORY_STATE_SCHEMA,
        record(seq=LONG),
        lambda batch: None,
    )


def read_history(spark: SparkSession, service: Service) -> DataFrame:
    """Read the state committed by ``maintain_history_state`` as history table rows."""
    states = _read_committed_states(spark, service)
    if states is None:
        return spark.createDataFrame([], HISTORY_ENTRY_SCHEMA)
    entries = states.select("pair", posexplode("entries").alias("place", "entry"))
    return entries.select(
        "pair", (col("place") + 1).alias("position"), "entry.*"
    ).select(*HISTORY_ENTRY_SCHEMA.names)


def build_backlog_filter(
    feed_df: DataFrame, backfill_service: Service, live_window_ms: int
) -> Column:
    """Build a predicate for the rows that precede the feed's last ``live_window_ms`` of arrivals.

    The cutoff is persisted in the backfill service's directory. If it moved on restart, skipped rows would be lost.
    """
    cutoff_dir = f"{backfill_service.home}/first-live-seq"
    if not Folder(feed_df.sparkSession, cutoff_dir).find("*"):
        max_received_ms = feed_df.agg(F.max("received_ms")).first()[0] or 0
        first_live_seq = (
            feed_df.where(col("received_ms") >= max_received_ms - live_window_ms)
            .agg(F.min("seq"))
            .first()[0]
        )
        Folder(
            feed_df.sparkSession,
            f"{cutoff_dir}/{CARRYOVER_SEQ if first_live_seq is None else first_live_seq}",
        ).create()
    return col("seq") < int(Folder(feed_df.sparkSession, cutoff_dir).find("*")[0])


def _start_stateful_by_pair(
    updates: DataFrame,
    service: Service,
    states: DataFrame | None,
    update_state: StateUpdateFn,
    state_schema: StructType,
    output_schema: StructType,
    process_batch: Callable[[MicroBatch], None],
) -> StreamingQuery:
    max_rows = _MAX_BLOCKS_PER_PAIR * get_rows_per_block(updates.sparkSession)
    updates, inherited_states = service.take_over(updates, states)

    def process_group(
        key: tuple, pdf_iter: Iterator[pd.DataFrame], group_state: GroupState
    ) -> Iterator[pd.DataFrame]:
        pdf = _concat_sorted_frames(key[0], pdf_iter, max_rows)
        seed_json = pdf.pop("seed").iloc[0]
        state = (
            dict(zip(state_schema.names, group_state.get))
            if group_state.exists
            else json.loads(seed_json)
        )
        state, output = update_state(state, pdf)
        group_state.update(tuple(state[name] for name in state_schema.names))
        if output is not None:
            yield output

    def apply_stateful_transform(df: DataFrame) -> DataFrame:
        # A pair's inherited state is only written to the state store when its first new row arrives.
        seeded_df = df.withColumn("seed", lit("null"))
        if inherited_states is not None:
            seed_states = inherited_states.select(
                "pair", to_json(struct(*state_schema.names)).alias("seed")
            )
            seeded_df = df.join(seed_states, "pair", "left").fillna("null", ["seed"])
        return seeded_df.groupBy("pair").applyInPandasWithState(
            process_group,
            output_schema,
            state_schema,
            "append",
            GroupStateTimeout.NoTimeout,
        )

    return service.start_stateful(
        updates,
        apply_stateful_transform,
        process_batch,
        MetricSpec(lag=arrival_lag_ms("window_start_ms")),
    )


def _concat_sorted_frames(
    pair: str, pdf_iter: Iterator[pd.DataFrame], max_rows: int
) -> pd.DataFrame:
    chunks = []
    for pdf in pdf_iter:
        chunks.append(pdf)
        if sum(map(len, chunks)) > max_rows:
            raise ValueError(
                f"{pair} has over {max_rows} rows in one micro-batch; let a service in blocks take over"
            )
    return pd.concat(chunks).sort_values("seq", ignore_index=True)


def _append_revisions(
    previous_revisions: list, pdf: pd.DataFrame
) -> tuple[dict[str, np.ndarray], np.ndarray]:
    """Return previous and new revisions as column arrays, plus a mask of the rows followed by a different window."""
    revision_arrays = {
        name: np.append(
            np.array(
                [revision[name] for revision in previous_revisions], pdf[name].dtype
            ),
            pdf[name],
        )
        for name in _REVISION_SCHEMA.names
    }
    starts, ends = (revision_arrays[name] for name in WINDOW_BOUNDS)
    return revision_arrays, np.append(
        (starts[1:] != starts[:-1]) | (ends[1:] != ends[:-1]), False
    )


def _get_revision_at(revision_arrays: dict[str, np.ndarray], index: int) -> dict:
    return {name: values[index].item() for name, values in revision_arrays.items()}


def _read_committed_states(spark: SparkSession, service: Service) -> DataFrame | None:
    """Read the state store as of the last commit, falling back to inherited state for pairs with no new rows yet."""
    inherited_states = service.inherited(spark)
    if not Folder(spark, service.checkpoint).find("commits/[0-9]*"):
        return inherited_states
    committed_states = (
        spark.read.format("statestore")
        .load(service.checkpoint)
        .select("key.pair", "value.groupState.*")
    )
    if inherited_states is None:
        return committed_states
    return committed_states.unionByName(
        inherited_states.join(
            committed_states.select("pair"), "pair", "left_anti"
        ).select(*committed_states.columns)
    )
