"""Input and processing time metrics for each micro-batch of a streaming service.

Metrics are observed as a micro-batch is read and written to one small JSON file per batch, which needs no Spark job.
"""

import json
import threading
from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, count_if, lit, try_subtract
from pyspark.sql.streaming import StreamingQueryListener
from pyspark.sql.types import MapType

from tickloom.schemas import DOUBLE, LONG, TEXT, record
from tickloom.sources.files import Folder
from tickloom.sources.scratch import STEPS_PER_BATCH

BATCH_METRICS_SCHEMA = record(
    record(
        batch=LONG,
        started_ms=LONG,
        processing_ms=LONG,
        rows_in=LONG,
        rows_per_second=DOUBLE,
    ),
    record(
        last_seq=LONG, mean_lag_ms=DOUBLE, max_lag_ms=LONG, counts=MapType(TEXT, LONG)
    ),
)

_OBSERVATION_NAME = "measures"


@dataclass(frozen=True)
class MetricSpec:
    """Metrics to observe in addition to the row count: named conditional counts and an optional ``lag`` expression."""

    counts: Mapping[str, Column] = field(default_factory=dict)
    lag: Column | None = None

    def observing(
        self, df: DataFrame, observation: Observation | str = _OBSERVATION_NAME
    ) -> DataFrame:
        """Attach observed metrics to ``df``. For a streaming DataFrame, they are reported in the query progress."""
        null_long = lit(None).cast("long")
        lag = null_long if self.lag is None else self.lag
        return df.observe(
            observation,
            count("*").alias("rows_in"),
            F.max("seq" if "seq" in df.columns else null_long).alias("last_seq"),
            avg(lag).alias("mean_lag_ms"),
            F.max(lag).alias("max_lag_ms"),
            *(
                count_if(condition).alias(name)
                for name, condition in self.counts.items()
            ),
        )

    def load(self, cached_df: DataFrame) -> dict:
        """Materialize a cached micro-batch and return its metrics. Rows are counted once, even if a task is retried."""
        observation = Observation()
        self.observing(cached_df, observation).write.format("noop").mode(
            "append"
        ).save()
        return observation.get


def arrival_lag_ms(event_time_column: str) -> Column:
    """Return the lag in ms from event time to arrival. It uses only row data, so a replay gives the same result."""
    return try_subtract("received_ms", event_time_column)


@dataclass(frozen=True)
class MetricsLog:
    """Stores one ``BATCH_METRICS_SCHEMA`` record per micro-batch or micro-batch step. Retries keep the first record."""

    path: str

    def add(
        self,
        spark: SparkSession,
        batch_number: int,
        observed_metrics: Mapping,
        started_ms: int,
        processing_ms: int,
    ) -> None:
        timing = {
            "batch": batch_number,
            "started_ms": started_ms,
            "processing_ms": processing_ms,
        }
        standard_metrics = {
            name: value
            for name, value in observed_metrics.items()
            if name in BATCH_METRICS_SCHEMA.names
        }
        counts = {
            name: value
            for name, value in observed_metrics.items()
            if name not in standard_metrics
        }
        derived_metrics = {
            "rows_per_second": 1000
            * observed_metrics["rows_in"]
            / max(processing_ms, 1),
            "counts": counts,
        }
        Folder(spark, self.path).add_file(
            f"{batch_number:015d}.json",
            json.dumps(timing | standard_metrics | derived_metrics),
        )

    def read(self, spark: SparkSession) -> DataFrame:
        Folder(spark, self.path).create()
        return spark.read.schema(BATCH_METRICS_SCHEMA).json(self.path)


class ProgressRecorder(StreamingQueryListener):
    """Logs observed metrics for the next query started with the given name, and detaches when that query terminates.

    Spark reports progress after committing a micro-batch, so a crash between the two loses that batch's record.
    """

    def __init__(self, spark: SparkSession, query_name: str, log: MetricsLog):
        self._session = spark
        self._name = query_name
        self._log = log
        self._run = None
        self.finished = threading.Event()

    @property
    def is_following(self) -> bool:
        return self._run is not None

    def onQueryStarted(self, event) -> None:
        if self._run is None and event.name == self._name:
            self._run = event.runId

    def onQueryProgress(self, event) -> None:
        progress = event.progress
        if (
            progress.runId == self._run
            and progress.numInputRows
            and _OBSERVATION_NAME in progress.observedMetrics
        ):
            batch_number = progress.batchId * STEPS_PER_BATCH
            observed_metrics = progress.observedMetrics[_OBSERVATION_NAME].asDict()
            started_ms = round(
                1000 * datetime.fromisoformat(progress.timestamp).timestamp()
            )
            self._log.add(
                self._session,
                batch_number,
                observed_metrics,
                started_ms,
                progress.batchDuration,
            )

    def onQueryTerminated(self, event) -> None:
        if event.runId == self._run:
            self.detach()

    def detach(self) -> None:
        self._session.streams.removeListener(self)
        self.finished.set()
