"""Streaming services that aggregate trades into candles and maintain each pair's recent candle history."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, lit
from pyspark.sql.streaming import StreamingQuery

from tickloom.operators import candles, messages, quality, revisions
from tickloom.operators.rows import drop_incomplete, filter_series, is_complete
from tickloom.schemas import CANDLE_SCHEMA, CANDLE_COLUMNS, INT, LONG, record
from tickloom.sources.scratch import cached
from tickloom.sources.tables import (
    AppendLog,
    PartitionLayout,
    LiveTable,
    PartitionedTable,
    by_pair_bucket,
)
from tickloom.streaming.ingest import TYPED_TRADE_SCHEMA, read_trades
from tickloom.streaming.metrics import MetricSpec, arrival_lag_ms
from tickloom.streaming.service import CARRYOVER_SEQ, MicroBatch, Service
from tickloom.streaming.sinks import TableMerger

CLOSED_CANDLE_SCHEMA = record(CANDLE_SCHEMA, closed_by_seq=LONG)
HISTORY_ENTRY_SCHEMA = record(record(position=INT, seq=LONG), CANDLE_SCHEMA)


def candle_table(path: str, layout: PartitionLayout | None = None) -> PartitionedTable:
    """Return a candle table that also stores the aggregation state needed to merge late trades."""
    return (
        PartitionedTable(path, candles.PARTIAL_CANDLE, layout)
        if layout
        else LiveTable(path, candles.PARTIAL_CANDLE)
    )


def history_table(path: str, num_buckets: int = 8) -> PartitionedTable:
    return PartitionedTable(
        path, HISTORY_ENTRY_SCHEMA, lambda: by_pair_bucket(num_buckets)
    )


def publish_candles(
    trades: DataFrame,
    topic: AppendLog,
    service: Service,
    candle_seconds: int = 60,
    emit_per_trade: bool = True,
) -> StreamingQuery:
    """Publish an updated candle after every on-time trade. Lateness is evaluated per pair.

    If ``emit_per_trade`` is false, emit one message per window per micro-batch, which gives the same final candles and
    indicators with far fewer messages. Rows that fail quality checks are kept, and also written to the ``trades`` and
    ``candles`` reports.
    """
    open_candle_state = _OpenCandleState(service, candle_seconds)

    def process_batch(batch: MicroBatch) -> None:
        service.report(
            "trades", quality.flag_trades(batch.rows).where(~col("is_valid")), batch
        )
        partial_candles = open_candle_state.continued_by(batch)
        on_time_df = (
            candles.on_time_revisions(partial_candles)
            if emit_per_trade
            else candles.on_time_candles(partial_candles)
        )
        with cached(on_time_df.select(*candles.PARTIAL_CANDLE.names)) as candles_df:
            updated_df = candles_df.where(col("seq") > CARRYOVER_SEQ)
            service.report(
                "candles",
                quality.flag_candles(updated_df).where(~col("is_valid")),
                batch,
            )
            topic.append(messages.encode(updated_df, CANDLE_COLUMNS), batch.label)
            open_candle_state.keep_newest(candles_df, batch)

    return service.start(
        trades.drop("timestamp"), process_batch, _trade_metric_spec(trades)
    )


def publish_closed_candles(
    trades: DataFrame, log: AppendLog, service: Service, candle_seconds: int = 60
) -> StreamingQuery:
    """Append each candle once, when a trade for the same pair in a later window closes it."""
    open_candle_state = _OpenCandleState(service, candle_seconds)

    def process_batch(batch: MicroBatch) -> None:
        with cached(
            candles.on_time_candles(open_candle_state.continued_by(batch))
        ) as candles_df:
            log.append(candles_df.where(isnotnull("closed_by_seq")), batch.label)
            open_candle_state.keep_newest(candles_df, batch)

    return service.start(
        trades.drop("timestamp"), process_batch, _trade_metric_spec(trades)
    )


def maintain_candle_table(
    trade_messages: DataFrame,
    table: PartitionedTable,
    service: Service,
    candle_seconds: int = 60,
) -> StreamingQuery:
    """Merge a stream of trade messages into one row per pair and window, accepting arbitrarily late trades.

    The table itself is the state, so old windows cost nothing until a late trade touches their partition. Messages
    without a usable trade are written to the ``malformed`` and ``unusable`` reports.
    """
    merger = TableMerger(
        table,
        service.state("staged"),
        lambda existing, new: candles.merge_partial_candles(existing.union(new)),
    )

    def merge_trades(trades: DataFrame, batch: MicroBatch) -> None:
        service.report(
            "unusable",
            trades.where(~is_complete(trades, quality.REQUIRED_TRADE_FIELDS)),
            batch,
        )
        merger.merge(
            candles.merge_partial_candles(
                candles.to_partial_candles(trades, candle_seconds)
            ),
            batch,
        )

    return read_trades(
        trade_messages,
        AppendLog(f"{service.home}/state/trades", TYPED_TRADE_SCHEMA),
        service,
        then=merge_trades,
    )


def maintain_history(
    updates: DataFrame,
    table: PartitionedTable,
    service: Service,
    candle_seconds: int = 60,
    history_length: int = revisions.DEFAULT_HISTORY_LENGTH,
) -> StreamingQuery:
    """Maintain the latest ``history_length`` candles for each pair from a stream of candle revisions."""

    def merge_history(existing: DataFrame, new: DataFrame) -> DataFrame:
        return revisions.get_recent_history(
            existing.drop("position").unionByName(new), history_length
        )

    merger = TableMerger(table, service.state("staged"), merge_history)
    valid_updates = drop_incomplete(
        filter_series(updates, candle_seconds), CANDLE_COLUMNS
    ).select("seq", *CANDLE_COLUMNS)
    return service.start(valid_updates, lambda batch: merger.merge(batch.rows, batch))


def _trade_metric_spec(trades: DataFrame) -> MetricSpec:
    """Build metrics for failures per quality check, trades that fail any check (``trades``), and arrival lag."""
    checks = quality.trade_checks(trades)
    return MetricSpec(
        {**checks, "trades": ~quality.passes(checks)}, arrival_lag_ms("timestamp_ms")
    )


class _OpenCandleState:
    """Stores each pair's latest candle, which is both its watermark and the partial aggregate for its next trades."""

    def __init__(self, service: Service, candle_seconds: int):
        self._candle_seconds = candles.check_candle_seconds(candle_seconds)
        self._snapshots = service.state(f"open-candles-{candle_seconds}s")

    def continued_by(self, batch: MicroBatch) -> DataFrame:
        """Convert the micro-batch's trades to partial candles and union them with the stored open candles."""
        partial_candles = candles.to_partial_candles(
            batch.rows, self._candle_seconds
        ).select(*candles.PARTIAL_CANDLE.names)
        open_candles = self._snapshots.before(
            batch.spark, batch.number, candles.PARTIAL_CANDLE
        )
        return (
            partial_candles
            if open_candles is None
            else partial_candles.unionByName(open_candles)
        )

    def keep_newest(self, candles_df: DataFrame, batch: MicroBatch) -> None:
        latest_df = revisions.get_latest_per_key(
            candles_df.select(*candles.PARTIAL_CANDLE.names), ["pair"]
        )
        self._snapshots.save(
            batch.number,
            latest_df.withColumns(
                dict.fromkeys(["first_seq", "seq"], lit(CARRYOVER_SEQ))
            ),
        )
