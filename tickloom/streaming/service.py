"""Shared service infrastructure: working directory, run mode, and idempotent micro-batch processing."""

import logging
import time
import uuid
from collections.abc import Callable, Mapping
from contextlib import nullcontext
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, format_string
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tickloom.operators.steps import StepLimits, likely_fits_one_step, with_steps
from tickloom.sources.files import Folder, write_if_absent
from tickloom.sources.scratch import (
    STEPS_PER_BATCH,
    SnapshotStore,
    cached,
    temporary_checkpoints,
)
from tickloom.sources.tables import AppendLog, SinkLog
from tickloom.streaming.metrics import MetricSpec, MetricsLog, ProgressRecorder

HISTORICAL, LIVE = "historical", "live"
MODES = (HISTORICAL, LIVE)

# Sentinel ``seq`` for state rows carried over into the next micro-batch, so they sort before every message.
CARRYOVER_SEQ = -(2**63)

# Maximum time to wait for Spark's final progress report after a query terminates.
_REPORT_INTERVAL_SECONDS = 60

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class MicroBatch:
    """A micro-batch or one of its steps. A replay after a restart has the same rows, ``number`` and ``label``.

    The label is unique across services, so multiple services can append to the same log. ``figures`` holds the metrics
    observed while loading the rows.
    """

    rows: DataFrame
    number: int
    label: str
    figures: Mapping = field(default_factory=dict)

    @property
    def spark(self) -> SparkSession:
        return self.rows.sparkSession


@dataclass(frozen=True)
class Service:
    """Runs a streaming query and stores its checkpoint, state and reports under ``home``.

    Historical mode processes all available data and stops; live mode runs continuously. Restarting with the same
    ``home``, in either mode, resumes from the checkpoint. ``metrics`` are also stored under ``home`` unless
    ``metrics_path`` is set. That path must not be shared with another service.
    """

    home: str
    mode: str = HISTORICAL
    interval_seconds: float = 5.0
    metrics_path: str | None = None

    def __post_init__(self) -> None:
        if self.mode not in MODES:
            raise ValueError(
                f"mode must be one of {', '.join(MODES)}, got {self.mode!r}"
            )

    @property
    def checkpoint(self) -> str:
        return f"{self.home}/checkpoint"

    @property
    def metrics(self) -> MetricsLog:
        return MetricsLog(self.metrics_path or f"{self.home}/metrics")

    def start(
        self,
        stream: DataFrame,
        handler: Callable[[MicroBatch], None],
        metric_spec: MetricSpec = MetricSpec(),
        order: str = "seq",
        is_raw: bool = False,
    ) -> StreamingQuery:
        """Call ``handler`` on each micro-batch and record its metrics. In historical mode, block until done.

        A micro-batch exceeding ``spark.tickloom.batchRows`` or ``spark.tickloom.batchBytes`` is split on the ``order``
        column into steps of about that size, regardless of file order. Set a limit to 0 to disable it.
        Metrics are written before a micro-batch is committed, so each row is counted exactly once across restarts.
        Set ``is_raw`` for undecoded payloads: such a stream is cheap to re-read and may be far larger than its files.
        """
        limits = StepLimits.of(stream.sparkSession)

        def process_step(step: MicroBatch) -> None:
            started_ms = _current_time_ms()
            step_metrics = _process_batch(step, metric_spec, handler)
            self.metrics.add(
                step.spark,
                step.number,
                step_metrics,
                started_ms,
                _current_time_ms() - started_ms,
            )

        def process_in_steps(batch: MicroBatch) -> None:
            chunked_batch = _ChunkedBatch(
                f"{self.home}/backlog/{batch.number // STEPS_PER_BATCH}", batch, is_raw
            )
            chunked_batch.work_off(process_step, order, limits)

        return self._launch(self._each_batch(stream, process_in_steps))

    def start_stateful(
        self,
        stream: DataFrame,
        transform: Callable[[DataFrame], DataFrame],
        handler: Callable[[MicroBatch], None],
        metric_spec: MetricSpec = MetricSpec(),
        output_mode: str = "append",
    ) -> StreamingQuery:
        """Record input metrics, apply a ``transform`` using Spark's state store, and pass its output to ``handler``."""
        # Spark only commits state when a micro-batch is consumed, so materialize each even if ``handler`` ignores it.
        output_df = transform(metric_spec.observing(stream))
        writer = self._each_batch(
            output_df, lambda batch: _process_batch(batch, MetricSpec(), handler)
        )
        return self._launch_recorded(
            stream.sparkSession, writer.outputMode(output_mode)
        )

    def append_to(
        self,
        log: SinkLog,
        stream: DataFrame,
        condition: Column,
        metric_spec: MetricSpec,
    ) -> StreamingQuery:
        """Record input metrics and append rows matching ``condition`` exactly once using Spark's file sink."""
        spark = stream.sparkSession
        # The file sink skips batch IDs it has already committed, so its directory must be unique to this checkpoint.
        sink_id = next(
            iter(Folder(spark, f"{self.checkpoint}/sink").find("*")), uuid.uuid4().hex
        )
        Folder(spark, f"{self.checkpoint}/sink/{sink_id}").create()
        df = metric_spec.observing(stream).where(condition).select(*log.schema.names)
        return self._launch_recorded(
            spark,
            df.writeStream.format("parquet").option("path", log.sink_folder(sink_id)),
        )

    def take_over(
        self, stream: DataFrame, state_df: DataFrame | None
    ) -> tuple[DataFrame, DataFrame | None]:
        """Resume from a stopped service's state, returning the remaining stream and the inherited state.

        ``state_df`` must have a ``seq`` column. It is copied under ``home`` on the first start, and restarts use that
        copy. Rows up to its maximum ``seq`` are skipped, mostly without being read. Anything the previous service had
        not committed is reprocessed.
        """
        spark = stream.sparkSession
        if state_df is not None and not self.has_begun(spark):
            write_if_absent(state_df, f"{self.home}/state/inherited")
        inherited_df = self.inherited(spark)
        last_seq = (
            None if inherited_df is None else inherited_df.agg(F.max("seq")).first()[0]
        )
        return (
            stream if last_seq is None else stream.where(col("seq") > last_seq)
        ), inherited_df

    def inherited(self, spark: SparkSession) -> DataFrame | None:
        path = f"{self.home}/state/inherited"
        return spark.read.parquet(path) if Folder(spark, path).exists() else None

    def has_begun(self, spark: SparkSession) -> bool:
        return Folder(spark, self.checkpoint).exists()

    def keep_settings(self, spark: SparkSession, settings_tag: str) -> None:
        """Record the settings this service's state depends on, raising if they differ from those already recorded."""
        if Folder(spark, f"{self.home}/settings").find("*") not in ([], [settings_tag]):
            raise ValueError(f"the state in {self.home} was built with other settings")
        Folder(spark, f"{self.home}/settings/{settings_tag}").create()

    def state(self, name: str) -> SnapshotStore:
        return SnapshotStore(f"{self.home}/state/{name}")

    def report(self, name: str, findings_df: DataFrame, batch: MicroBatch) -> None:
        """Append a micro-batch's findings, such as skipped rows, to ``reports/<name>`` and log a warning.

        If the batch metrics already include a count under ``name``, no extra Spark job is needed to check for findings.
        """
        if batch.figures[name] if name in batch.figures else not findings_df.isEmpty():
            log = AppendLog(f"{self.home}/reports/{name}", findings_df.schema)
            log.append(findings_df, batch.label)
            _log.warning("new findings in %s/%s", log.path, batch.label)

    def read_report(self, spark: SparkSession, name: str) -> DataFrame:
        """Read all findings in the named report. The report does not exist until its first finding is written."""
        return spark.read.option("recursiveFileLookup", "true").parquet(
            f"{self.home}/reports/{name}"
        )

    def _each_batch(
        self, stream: DataFrame, handler: Callable[[MicroBatch], object]
    ) -> DataStreamWriter:
        def handle_batch(batch_df: DataFrame, batch_id: int) -> None:
            # This session is the query's own clone. The setting prevents a small batch from producing many tiny files.
            spark = batch_df.sparkSession
            spark.conf.set(
                "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning", "true"
            )
            # Micro-batch caches are read only a few times, so compression is not worth the overhead.
            spark.conf.set("spark.sql.inMemoryColumnarStorage.compressed", "false")
            query_id = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
            handler(
                MicroBatch(
                    batch_df, batch_id * STEPS_PER_BATCH, f"{query_id}-{batch_id:010d}"
                )
            )
            _log.info("%s finished micro-batch %d", self.home, batch_id)

        return stream.writeStream.foreachBatch(handle_batch)

    def _launch(self, writer: DataStreamWriter) -> StreamingQuery:
        writer = writer.queryName(self.home).option(
            "checkpointLocation", self.checkpoint
        )
        if self.mode == LIVE:
            return writer.trigger(
                processingTime=f"{int(self.interval_seconds * 1000)} milliseconds"
            ).start()
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        return query

    def _launch_recorded(
        self, spark: SparkSession, writer: DataStreamWriter
    ) -> StreamingQuery:
        recorder = ProgressRecorder(spark, self.home, self.metrics)
        spark.streams.addListener(recorder)
        try:
            query = self._launch(writer)
        except Exception:
            if not recorder.is_following:
                recorder.detach()
            raise
        if self.mode == HISTORICAL:
            recorder.finished.wait(_REPORT_INTERVAL_SECONDS)
        return query


def _make_cacheable(df: DataFrame) -> DataFrame:
    # Spark 4.1 leaves a stale sort order on aggregated batches and then fails to cache them. A no-op coalesce clears
    # the sort order without merging any partitions.
    return df.coalesce(2**31 - 1)


def _process_batch(
    batch: MicroBatch, metric_spec: MetricSpec, handler: Callable[[MicroBatch], None]
) -> Mapping:
    cache_context = (
        nullcontext(batch.rows)
        if batch.rows.is_cached
        else cached(_make_cacheable(batch.rows))
    )
    with temporary_checkpoints(), cache_context as cached_df:
        batch_metrics = metric_spec.load(cached_df)
        handler(replace(batch, rows=cached_df, figures=batch_metrics))
    return batch_metrics


def _current_time_ms() -> int:
    return time.time_ns() // 1_000_000


@dataclass(frozen=True)
class _ChunkedBatch:
    """Splits an oversized micro-batch into steps staged on disk, so a retry resumes from the failed step."""

    path: str
    batch: MicroBatch
    is_raw: bool

    def work_off(
        self, process_step: Callable[[MicroBatch], None], order: str, limits: StepLimits
    ) -> None:
        spark = self.batch.spark
        steps_path = f"{self.path}/steps"
        wrote_steps = False
        if not Folder(spark, steps_path).exists():
            # Sizing the batch decodes every message, so cache the rows if they are likely to be processed in one step.
            should_cache = not self.is_raw and likely_fits_one_step(
                self.batch.rows, limits
            )
            with (
                cached(_make_cacheable(self.batch.rows))
                if should_cache
                else nullcontext(self.batch.rows)
            ) as df:
                wrote_steps = self._cut(df, steps_path, order, limits)
                if not Folder(spark, steps_path).exists():
                    process_step(replace(self.batch, rows=df))
                    return
        for step_dir in Folder(spark, steps_path).find("step=*"):
            step = int(step_dir.removeprefix("step="))
            done_marker = Folder(spark, f"{self.path}/done/{step_dir}")
            if not done_marker.exists():
                df = spark.read.schema(self.batch.rows.schema).parquet(
                    f"{steps_path}/{step_dir}"
                )
                process_step(
                    MicroBatch(
                        df, self.batch.number + step, f"{self.batch.label}-{step:05d}"
                    )
                )
                done_marker.create()
            if wrote_steps:
                Folder(spark, f"{steps_path}/{step_dir}").remove()

    def _cut(
        self, df: DataFrame, steps_path: str, order: str, limits: StepLimits
    ) -> bool:
        """Write the rows partitioned by step, unless they fit in one step. Return whether this call wrote them."""
        with temporary_checkpoints():
            df = with_steps(df, order, limits, STEPS_PER_BATCH)
            if df is None:
                return False
            return write_if_absent(
                df.withColumn("step", format_string("%05d", "step")),
                steps_path,
                ["step"],
            )
