"""Live monitoring tables, built as streaming aggregations with map-side combining and one state row per key."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import trunc
from pyspark.sql.streaming import StreamingQuery

from tickloom.functions.times import utc_date
from tickloom.operators import quality, reports
from tickloom.operators.rows import filter_series
from tickloom.schemas import DOUBLE, LONG, TEXT, record
from tickloom.sources.tables import PartitionedTable, by_pair_bucket
from tickloom.streaming.metrics import MetricSpec, arrival_lag_ms
from tickloom.streaming.service import Service
from tickloom.streaming.sinks import TableMerger, upsert_by_keys

SIGNALS_SCHEMA = record(
    pair=TEXT,
    messages=LONG,
    window_start_ms=LONG,
    close=DOUBLE,
    rsi_14=DOUBLE,
    rsi_signal=TEXT,
    trend=TEXT,
)
TRADE_QUALITY_SCHEMA = record(
    hour_start_ms=LONG,
    trade_count=LONG,
    **dict.fromkeys(quality.TRADE_VIOLATIONS, LONG)
)


def create_signal_table(path: str, num_buckets: int = 8) -> PartitionedTable:
    return PartitionedTable(path, SIGNALS_SCHEMA, lambda: by_pair_bucket(num_buckets))


def create_trade_quality_table(path: str) -> PartitionedTable:
    return PartitionedTable(
        path,
        TRADE_QUALITY_SCHEMA,
        lambda: {"month": trunc(utc_date("hour_start_ms"), "month")},
    )


def start_signal_monitor(
    indicators: DataFrame,
    table: PartitionedTable,
    service: Service,
    candle_seconds: int = 60,
) -> StreamingQuery:
    """Maintain one row per pair with its latest close, RSI signal and trend."""
    series_df = filter_series(indicators, candle_seconds)
    metric_spec = MetricSpec(lag=arrival_lag_ms("window_start_ms"))
    return _start_stateful_upsert(
        series_df, metric_spec, reports.signal_board, "pair", table, service
    )


def start_trade_quality_monitor(
    trades: DataFrame, table: PartitionedTable, service: Service
) -> StreamingQuery:
    """Maintain one row per arrival hour with counts of trades and failed quality checks.

    There is no watermark, so a replayed backlog is counted in full. The state grows by only one row per hour.
    """
    metric_spec = MetricSpec(
        quality.trade_checks(trades), arrival_lag_ms("timestamp_ms")
    )
    return _start_stateful_upsert(
        trades,
        metric_spec,
        quality.hourly_trade_quality,
        "hour_start_ms",
        table,
        service,
    )


def _start_stateful_upsert(
    stream_df: DataFrame,
    metric_spec: MetricSpec,
    aggregate: Callable[[DataFrame], DataFrame],
    key_column: str,
    table: PartitionedTable,
    service: Service,
) -> StreamingQuery:
    merger = TableMerger(table, service.state("staged"), upsert_by_keys([key_column]))
    return service.start_stateful(
        stream_df,
        aggregate,
        lambda batch: merger.merge(batch.rows, batch),
        metric_spec,
        "update",
    )
