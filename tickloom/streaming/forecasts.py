"""Streaming services that produce rule-based and model-based price forecasts from the indicator stream."""

from collections.abc import Sequence
from contextvars import Context
from dataclasses import replace
from functools import lru_cache
from itertools import batched

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, try_divide, when
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DecimalType

from tickloom.functions.numbers import floor_div, floor_to
from tickloom.functions.times import HOUR_MS
from tickloom.models import registry, scoring
from tickloom.models.own import Regressor
from tickloom.models.training import ModelStore, Training, day_partition_filter, train
from tickloom.operators import quality, revisions, rule
from tickloom.operators.examples import check_horizon
from tickloom.operators.rows import filter_series, is_complete
from tickloom.schemas import (
    ARRIVAL_SCHEMA,
    LONG,
    PREDICTION_SCHEMA,
    TEXT,
    WINDOW_KEY,
    record,
)
from tickloom.sources.tables import AppendLog, PartitionedTable, SinkLog
from tickloom.streaming.indicators import last_write_wins_merger
from tickloom.streaming.metrics import MetricSpec, arrival_lag_ms
from tickloom.streaming.service import MicroBatch, Service
from tickloom.streaming.sinks import TableMerger

# Store sums rather than means so that any number of micro-batches can be aggregated into the same row.
SCORING_TOTALS_SCHEMA = record(
    record(
        pair=TEXT,
        hour_start_ms=LONG,
        changes=LONG,
        **dict.fromkeys(scoring.OUTCOMES, LONG)
    ),
    record(total_lag_ms=DecimalType(38, 0), max_lag_ms=LONG),
)

# Maximum number of training runs fitted together when a micro-batch spans many retraining times.
_TRAINING_RUN_BATCH_SIZE = 32


def prediction_log(path: str) -> SinkLog:
    """Return the prediction log. Each record includes the ``seq`` of its source row."""
    return SinkLog(path, record(record(seq=LONG), PREDICTION_SCHEMA))


def scoring_metrics_table(path: str) -> PartitionedTable:
    """Return the table of scoring outcomes per pair and arrival hour. A live micro-batch rewrites only its own hour."""
    return PartitionedTable(
        path,
        SCORING_TOTALS_SCHEMA,
        lambda: {"hour": floor_div("hour_start_ms", HOUR_MS)},
    )


def hourly_scoring_metrics(totals_df: DataFrame) -> DataFrame:
    """Replace the total lag in the scoring totals with the mean lag of non-ignored changes."""
    mean_lag = try_divide(
        col("total_lag_ms").cast("double"), col("changes") - col("ignored")
    )
    return totals_df.withColumn("total_lag_ms", mean_lag).withColumnRenamed(
        "total_lag_ms", "mean_lag_ms"
    )


def publish_rule_forecasts(
    indicators: DataFrame, topic: AppendLog, service: Service, candle_seconds: int = 60
) -> StreamingQuery:
    """Publish the RSI rule's forecast for every indicator row.

    Rows missing a required field are written to the ``incomplete`` report, and invalid forecasts to ``dropped``.
    """
    input_columns = [
        name for name in indicators.columns if name not in ARRIVAL_SCHEMA.names
    ]

    def process_batch(batch: MicroBatch) -> None:
        service.report(
            "incomplete",
            quality.flag_missing(batch.rows).where(~col("is_valid")),
            batch,
        )
        forecasts = rule.build_forecast_records(
            filter_series(batch.rows, candle_seconds)
        )
        service.report(
            "dropped",
            forecasts.where(~col("is_valid")).select("seq", "pair", "violations"),
            batch,
        )
        topic.append(
            rule.encode_forecasts(forecasts.where("is_valid"), input_columns),
            batch.label,
        )

    is_incomplete = ~is_complete(indicators, quality.REQUIRED_INDICATOR_FIELDS)
    return service.start(
        indicators,
        process_batch,
        MetricSpec({"incomplete": is_incomplete}, arrival_lag_ms("window_start_ms")),
    )


def score_changes(
    changes: DataFrame,
    models: DataFrame,
    log: SinkLog,
    service: Service,
    candle_seconds: int = 60,
    horizon_seconds: int = 300,
    version: int | None = None,
    custom_regressors: Sequence[Regressor] = (),
    hourly: PartitionedTable | None = None,
) -> StreamingQuery:
    """Append a prediction for every fresh change. Models are loaded once, at ``version`` (the latest by default).

    The service's metrics count each micro-batch's changes by outcome. Scoring is stateless, so it runs as a single plan
    from the source to Spark's file sink. If a ``scoring_metrics_table`` is passed as ``hourly``, each micro-batch is
    scored once and written to both sinks, still with exactly-once semantics.
    """
    matching_models = scoring.filter_by_horizon(
        models, candle_seconds, check_horizon(horizon_seconds)
    )
    scorer = scoring.Scorer.of(
        registry.choose_version(matching_models, version), own=custom_regressors
    )
    outcome = col("outcome")
    lag = when(outcome != "ignored", arrival_lag_ms("window_start_ms")).alias("lag_ms")
    outcomes_df = scoring.change_outcomes(
        changes, scorer, candle_seconds, horizon_seconds
    )
    outcomes_df = outcomes_df.select(*log.schema.names, outcome, lag)
    metric_spec = MetricSpec(
        {name: outcome == name for name in scoring.OUTCOMES}, col("lag_ms")
    )
    if hourly is None:
        return service.append_to(log, outcomes_df, outcome == "scored", metric_spec)

    merger = TableMerger(
        hourly,
        service.state("staged"),
        lambda existing, new: _aggregate_scoring_totals(existing.unionByName(new)),
    )

    def process_batch(batch: MicroBatch) -> None:
        log.append(batch.rows.where(outcome == "scored"), batch.label)
        merger.merge(
            _aggregate_scoring_totals(
                batch.rows.withColumns(_to_scoring_totals(metric_spec))
            ),
            batch,
        )

    return service.start(outcomes_df, process_batch, metric_spec)


def _to_scoring_totals(metric_spec: MetricSpec) -> dict[str, Column]:
    """Build the ``SCORING_TOTALS_SCHEMA`` column expressions for a single change."""
    count_columns = {
        name: condition.cast("long")
        for name, condition in {"changes": lit(True), **metric_spec.counts}.items()
    }
    lag_columns = {
        "total_lag_ms": metric_spec.lag.cast(
            SCORING_TOTALS_SCHEMA["total_lag_ms"].dataType
        ),
        "max_lag_ms": metric_spec.lag,
    }
    return {"hour_start_ms": floor_to("ts_ms", HOUR_MS), **count_columns, **lag_columns}


def _aggregate_scoring_totals(totals_df: DataFrame) -> DataFrame:
    sum_exprs = (
        F.sum(name).alias(name)
        for name in ("changes", *scoring.OUTCOMES, "total_lag_ms")
    )
    return totals_df.groupBy("pair", "hour_start_ms").agg(
        *sum_exprs, F.max("max_lag_ms").alias("max_lag_ms")
    )


def store_retrain_and_score(
    indicators: DataFrame,
    table: PartitionedTable,
    model_store: ModelStore,
    log: AppendLog,
    service: Service,
    config: Training,
    retrain_interval_ms: int = HOUR_MS,
) -> StreamingQuery:
    """Upsert indicator rows into the table and score each fresh row with the model in effect at its arrival time.

    Retraining is scheduled by arrival time, not the wall clock: the first fresh row of each interval (hourly by
    default) triggers training on the windows that had finished when the interval began. A replay therefore retrains at
    the same times as a live run, without look-ahead bias. One service runs all three steps, so training never reads a
    partially overwritten table.
    """
    candle_seconds = config.candle_seconds
    horizon_seconds = config.horizon_seconds
    config = replace(config, finished_only=True)
    merger = last_write_wins_merger(table, service)

    @lru_cache(maxsize=1)
    def train_and_load_scorer(
        spark: SparkSession, as_of_times: tuple[int, ...]
    ) -> scoring.Scorer:
        """Train for as-of times that have no run yet, then load the models. Cached until the as-of times change."""
        runs = model_store.runs.read(spark).where(
            (col("settings_id") == config.id) & col("as_of_ms").isin(*as_of_times)
        )
        trained_times = {
            as_of_ms for (as_of_ms,) in runs.select("as_of_ms").distinct().collect()
        }
        for pending_times in batched(
            (as_of_ms for as_of_ms in as_of_times if as_of_ms not in trained_times),
            _TRAINING_RUN_BATCH_SIZE,
        ):
            train(
                table.read(spark, day_partition_filter(pending_times, config)),
                model_store,
                pending_times,
                config,
                table.path,
            )
        matching_models = scoring.filter_by_horizon(
            model_store.registry.read(spark), candle_seconds, horizon_seconds
        )
        # Use a separate context so the scorer's checkpoint is not released when the micro-batch ends.
        return Context().run(
            scoring.Scorer.of,
            registry.latest_versions_as_of(matching_models, as_of_times),
            config.features,
            config.own,
        )

    def process_batch(batch: MicroBatch) -> None:
        merger.merge(revisions.get_latest_per_key(batch.rows, WINDOW_KEY), batch)
        fresh_df = revisions.filter_fresh_rows(
            filter_series(batch.rows, candle_seconds)
        )
        fresh_df = fresh_df.withColumn(
            "as_of_ms", floor_to("received_ms", retrain_interval_ms)
        )
        # Collects only one timestamp per retraining interval in the micro-batch.
        as_of_times = sorted(
            as_of_ms for (as_of_ms,) in fresh_df.select("as_of_ms").distinct().collect()
        )
        if not as_of_times:
            return

        scorer = train_and_load_scorer(batch.spark, tuple(as_of_times))
        predictions = scoring.predictions(
            fresh_df,
            scorer,
            col("received_ms"),
            candle_seconds,
            horizon_seconds,
            ["model_name", "as_of_ms"],
        )
        log.append(predictions, batch.label)

    return service.start(
        indicators, process_batch, MetricSpec(lag=arrival_lag_ms("window_start_ms"))
    )
