"""Streaming services that ingest exchange payloads into the trade topic and consume trades from it."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, format_string, max_by, raise_error, when
from pyspark.sql.streaming import StreamingQuery

from tickloom.functions.numbers import floor_div
from tickloom.functions.times import HOUR_MS
from tickloom.operators import ingest, messages
from tickloom.schemas import (
    ARRIVAL_SCHEMA,
    INT,
    LONG,
    MESSAGE_SCHEMA,
    TEXT,
    TRADE_SCHEMA,
    record,
)
from tickloom.sources.scratch import cached
from tickloom.sources.tables import AppendLog, PartitionedTable, by_pair_bucket
from tickloom.streaming.metrics import MetricSpec, arrival_lag_ms
from tickloom.streaming.service import CARRYOVER_SEQ, MicroBatch, Service
from tickloom.streaming.sinks import TableMerger, upsert_by_keys

# In addition to ``seq``, each ingested message records its source frame or page and its position within that payload.
INGESTED_MESSAGE_SCHEMA = record(MESSAGE_SCHEMA, source=TEXT, number=LONG, position=INT)
TYPED_TRADE_SCHEMA = record(ARRIVAL_SCHEMA, record(msg_key=TEXT), TRADE_SCHEMA)
CURSOR_SCHEMA = record(pair=TEXT, page_no=LONG, cursor_ns=LONG)

# A trade's ``seq`` packs, from high to low bits: its source, its frame or page number, and its position in the payload.
# Historical trades therefore sort before all live trades, and producers need no counter.
_MAX_TRADES_PER_PAYLOAD = 2**12
_PAYLOAD_NUMBER_RANGE = range(-(2**40), 2**51 - 2**40)

# Below this payload count, shuffling takes longer than decoding.
_REPARTITION_PAYLOAD_THRESHOLD = 20_000


def trade_topic(path: str) -> AppendLog:
    return AppendLog(path, INGESTED_MESSAGE_SCHEMA)


def cursor_table(path: str) -> PartitionedTable:
    return PartitionedTable(path, CURSOR_SCHEMA, by_pair_bucket)


def ingest_live(
    frames: DataFrame, topic: AppendLog, service: Service
) -> StreamingQuery:
    """Publish trades from a stream of live frames. Skipped records are written to the ``skipped`` report."""

    def process_batch(batch: MicroBatch) -> None:
        _publish(
            ingest.decode_frames(_repartition_large_batch(batch, "frame_no")),
            topic,
            service,
            batch,
        )

    return service.start(frames, process_batch, order="frame_no", is_raw=True)


def ingest_history(
    pages: DataFrame, topic: AppendLog, cursors: PartitionedTable, service: Service
) -> StreamingQuery:
    """Publish trades from a stream of history pages and upsert each pair's next-page cursor."""
    merger = TableMerger(cursors, service.state("cursors"), upsert_by_keys(["pair"]))

    def process_batch(batch: MicroBatch) -> None:
        batch_pages = _repartition_large_batch(batch, "page_no")
        _publish(ingest.decode_pages(batch_pages), topic, service, batch)
        latest_page_exprs = (
            max_by(name, "page_no").alias(name) for name in ("page_no", "cursor_ns")
        )
        merger.merge(
            ingest.page_cursors(batch_pages).groupBy("pair").agg(*latest_page_exprs),
            batch,
        )

    return service.start(pages, process_batch, order="page_no", is_raw=True)


def read_trades(
    trade_messages: DataFrame,
    trade_log: AppendLog,
    service: Service,
    then: Callable[[DataFrame, MicroBatch], None] | None = None,
) -> StreamingQuery:
    """Decode and deduplicate trade messages, append new trades to a typed log, and pass them to the ``then`` callback.

    A redelivered message keeps its original arrival time, so seen ``seq`` values are partitioned by arrival hour and
    each micro-batch reads only the partitions it touches. The deduplication state need not fit in memory, and there is
    no watermark to drop a late first delivery. Unparseable messages are written to the ``malformed`` report.
    """
    dedup_table = PartitionedTable(
        f"{service.home}/seen",
        ARRIVAL_SCHEMA,
        lambda: {"hour": floor_div("received_ms", HOUR_MS)},
    )
    merger = TableMerger(
        dedup_table,
        service.state("staged-seen"),
        lambda existing, new: existing.union(new),
    )

    def process_batch(batch: MicroBatch) -> None:
        service.report("malformed", messages.malformed(batch.rows), batch)
        new_trades = messages.drop_redeliveries(messages.select_well_formed(batch.rows))
        if dedup_table.exists(batch.spark):
            new_trades = new_trades.join(
                dedup_table.read_touched(batch.rows), "seq", "left_anti"
            )
        trade_log.append(new_trades, batch.label)
        appended_trades = trade_log.read_append(batch.spark, batch.label)
        merger.merge(appended_trades.select(*ARRIVAL_SCHEMA.names), batch)
        if then:
            then(appended_trades, batch)

    metric_spec = MetricSpec(
        {"malformed": col("is_malformed")}, arrival_lag_ms("timestamp_ms")
    )
    return service.start(
        messages.decode(trade_messages, TRADE_SCHEMA), process_batch, metric_spec
    )


def _repartition_large_batch(batch: MicroBatch, order_column: str) -> DataFrame:
    """Return the micro-batch's payloads, repartitioned if a large backlog has too few partitions to use every core."""
    parallelism = batch.spark.sparkContext.defaultParallelism
    if (
        batch.figures["rows_in"] < _REPARTITION_PAYLOAD_THRESHOLD
        or batch.rows.rdd.getNumPartitions() >= parallelism
    ):
        return batch.rows
    # Use several range partitions per core to reduce skew from uneven payload sizes.
    return batch.rows.repartitionByRange(3 * parallelism, order_column)


def _publish(
    decoded_df: DataFrame, topic: AppendLog, service: Service, batch: MicroBatch
) -> None:
    with cached(decoded_df):
        service.report("skipped", ingest.select_skipped(decoded_df), batch)
        sequenced_trades = ingest.select_trades(decoded_df).withColumn(
            "seq", _arrival_seq()
        )
        topic.append(
            messages.encode(sequenced_trades, TRADE_SCHEMA.names, key="product_id"),
            batch.label,
        )


def _arrival_seq() -> Column:
    payload_no = col("number")
    position = col("position")
    in_range = (
        (payload_no > _PAYLOAD_NUMBER_RANGE.start)
        & (payload_no < _PAYLOAD_NUMBER_RANGE.stop)
        & (position < _MAX_TRADES_PER_PAYLOAD)
    )
    source_offset = when(col("source") == ingest.LIVE, 0).otherwise(CARRYOVER_SEQ)
    overflow_error = raise_error(
        format_string(
            "entry %d of payload %d does not fit in a seq", position, payload_no
        )
    )
    return when(
        in_range,
        source_offset
        + (payload_no - _PAYLOAD_NUMBER_RANGE.start) * _MAX_TRADES_PER_PAYLOAD
        + position,
    ).otherwise(overflow_error)
