"""Run a service, the training job, the full pipeline or a built-in job."""

import argparse
import importlib
import inspect
import json
import logging
import pkgutil
import time
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tickloom import plans, schemas
from tickloom.models.drift import DriftCheck, measure_drift
from tickloom.models.own import Regressor, SparkRegressor
from tickloom.models.training import (
    CANDIDATE_CHOICES,
    ModelStore,
    Training,
    day_partition_filter,
    train,
)
from tickloom.operators import messages
from tickloom.operators.periods import Indicators
from tickloom.operators.rows import filter_series, nullify_non_finite
from tickloom.operators.steps import (
    BATCH_BYTES_SETTING,
    BATCH_ROWS_SETTING,
    DEFAULT_BATCH_BYTES,
    DEFAULT_BATCH_ROWS,
)
from tickloom.sources import kafka
from tickloom.sources.files import stream_parquet
from tickloom.sources.tables import (
    AppendLog,
    PartitionLayout,
    by_day,
    by_hour,
    with_pair_buckets,
)
from tickloom.streaming import candles, forecasts, indicators, ingest, live
from tickloom.streaming.service import HISTORICAL, MODES, Service
from tickloom.streaming.system import StreamingPipeline

_LAYOUTS = {"day": by_day, "hour": by_hour}


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("tickloom").setLevel(logging.INFO)
    # Services run for weeks, so have Spark clean up checkpoints that are no longer referenced.
    builder = SparkSession.builder.config(
        "spark.cleaner.referenceTracking.cleanCheckpoints", "true"
    )
    builder = builder.config(BATCH_ROWS_SETTING, args.batch_rows).config(
        BATCH_BYTES_SETTING, args.batch_bytes
    )
    query = args.run(
        SparkSession.getActiveSession()
        or builder.appName(f"tickloom-{args.command}").getOrCreate(),
        args,
    )
    if query is not None:
        query.awaitTermination()


def run_ingest(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Ingest live frames from the landing directory into the trade topic."""
    frames = _read_file_stream(spark, args, schemas.LIVE_FRAME_SCHEMA)
    return ingest.ingest_live(
        frames, _build_sink(args, ingest.INGESTED_MESSAGE_SCHEMA), _build_service(args)
    )


def run_backfill(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Backfill the trade topic from landed history pages, tracking a cursor for each pair."""
    pages = _read_file_stream(spark, args, schemas.HISTORY_PAGE_SCHEMA)
    cursors = ingest.cursor_table(args.cursors or f"{args.home}/cursors")
    return ingest.ingest_history(
        pages,
        _build_sink(args, ingest.INGESTED_MESSAGE_SCHEMA),
        cursors,
        _build_service(args),
    )


def run_candles(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Aggregate trades into candles and publish them to the candle topic."""
    trades = _read_feed(spark, args, schemas.TRADE_SCHEMA)
    topic = _build_sink(args)
    return candles.publish_candles(
        trades, topic, _build_service(args), args.candle_seconds, args.every_trade
    )


def run_indicators(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Compute indicators from candle updates and write them to the indicator topic and, optionally, a table."""
    config = _build_indicator_config(args)
    topic = _build_sink(args)
    table = (
        indicators.indicator_table(args.table, config, _build_layout(args))
        if args.table
        else None
    )
    updates = _read_feed(spark, args, schemas.CANDLE_SCHEMA)
    candle_seconds = args.candle_seconds
    initial_states = (
        live.read_indicator_states(spark, Service(args.after), candle_seconds, config)
        if args.after
        else None
    )
    publish = (
        live.follow_indicators if args.state_store else indicators.publish_indicators
    )
    return publish(
        updates,
        _build_service(args),
        topic,
        table,
        candle_seconds,
        config,
        initial_states,
    )


def run_upsert(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Upsert indicator rows into the indicator table."""
    table = indicators.indicator_table(
        args.output, _build_indicator_config(args), _build_layout(args)
    )
    if args.start_from:
        table.create_if_absent(
            nullify_non_finite(spark.read.schema(table.schema).parquet(args.start_from))
        )
    change_log = (
        indicators.change_log(args.changes, _build_indicator_config(args))
        if args.changes
        else None
    )
    return indicators.upsert(
        _read_feed(spark, args, table.schema), table, _build_service(args), change_log
    )


def run_rule_forecasts(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Compute rule-based RSI forecasts from indicator rows and publish them to a topic."""
    indicators_df = _read_feed(spark, args, schemas.INDICATOR_ROW_SCHEMA)
    topic = _build_sink(args)
    return forecasts.publish_rule_forecasts(
        indicators_df, topic, _build_service(args), args.candle_seconds
    )


def run_score(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Score each fresh change to the indicator table and append the result to the prediction log."""
    changes = filter_series(
        _read_file_stream(spark, args, schemas.INDICATOR_CHANGE_SCHEMA),
        args.candle_seconds,
        args.pairs,
    )
    prediction_log = forecasts.prediction_log(args.output)
    service = _build_service(args)
    hourly_metrics = None
    if args.metrics:
        service = replace(service, metrics_path=f"{args.metrics}/batches")
        hourly_metrics = forecasts.scoring_metrics_table(f"{args.metrics}/hourly")
    models = _read_model_registry(spark, args)
    candle_seconds = args.candle_seconds
    horizon_seconds = args.horizon_seconds
    return forecasts.score_changes(
        changes,
        models,
        prediction_log,
        service,
        candle_seconds,
        horizon_seconds,
        args.version,
        args.own,
        hourly_metrics,
    )


def run_metrics(spark: SparkSession, args: Namespace) -> None:
    """Show row counts, data quality issues, lag and throughput for a service's latest micro-batches."""
    Service(args.home).metrics.read(spark).orderBy("batch", ascending=False).show(
        args.rows, truncate=False
    )


def run_train(spark: SparkSession, args: Namespace) -> None:
    """Train a model for each pair and publish those that meet the promotion criteria."""
    indicators_df = spark.read.schema(schemas.INDICATOR_ROW_SCHEMA).parquet(args.input)
    as_of_times_ms = args.as_of_ms or [time.time_ns() // 1_000_000]
    if "day" in indicators_df.columns:
        indicators_df = indicators_df.where(
            day_partition_filter(as_of_times_ms, _build_training_config(args))
        )
    series_df = filter_series(indicators_df, args.candle_seconds, args.pairs)
    runs = train(
        series_df,
        ModelStore(args.output),
        as_of_times_ms,
        _build_training_config(args),
        args.input,
    )
    runs.groupBy("as_of_ms", "status").count().orderBy("as_of_ms", "status").show(100)


def run_drift(spark: SparkSession, args: Namespace) -> None:
    """Report which columns of each pair's training data have drifted since its latest model was trained."""
    indicators_df = spark.read.schema(schemas.INDICATOR_ROW_SCHEMA).parquet(args.input)
    as_of_ms = time.time_ns() // 1_000_000 if args.as_of_ms is None else args.as_of_ms
    config = DriftCheck(
        args.lookback_days, args.threshold, args.candle_seconds, args.horizon_seconds
    )
    report = measure_drift(
        indicators_df, _read_model_registry(spark, args), as_of_ms, config, args.pairs
    ).store(args.output)
    report.groupBy("column_name", "drifted").count().orderBy(
        "column_name", "drifted"
    ).show(100)


def run_system(spark: SparkSession, args: Namespace) -> None:
    """Run the full pipeline (candles, indicators, hourly retraining, forecasts) on history, then on the live feed."""
    pages = stream_parquet(spark, args.pages, schemas.HISTORY_PAGE_SCHEMA)
    frames = stream_parquet(spark, args.frames, schemas.LIVE_FRAME_SCHEMA)
    training_config = _build_training_config(args) if args.forecasts else None
    pipeline = StreamingPipeline(
        spark,
        args.root,
        args.candle_seconds,
        training_config,
        _build_indicator_config(args),
        _build_layout(args),
        args.every_trade,
    )
    queries = pipeline.run(pages, frames, args.mode)
    # Poll each query in turn so that a failure in any stage propagates.
    while not any(query.awaitTermination(1) for query in queries):
        continue


def run_job(spark: SparkSession, args: Namespace) -> None:
    """Run a built-in job on a data directory, and show or save its result."""
    job = discover_jobs()[args.name]
    if args.output and "output" not in inspect.signature(job).parameters:
        raise SystemExit(
            f"{args.name} writes nothing by itself; use --save to keep its result"
        )
    job_kwargs = dict(args.set) | ({"output": args.output} if args.output else {})
    if unknown_params := job_kwargs.keys() - inspect.signature(job).parameters.keys():
        raise SystemExit(
            f"{args.name} has no parameter {', '.join(sorted(unknown_params))}"
        )
    if "settings" in job_kwargs:
        job_kwargs["settings"] = Training(**job_kwargs["settings"])
    if "model" in job_kwargs:
        job_kwargs["model"] = _regressor(job_kwargs["model"])
    result = job(spark, args.data, **job_kwargs)
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show(args.rows, truncate=False)


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Find the public functions in ``tickloom.plans`` that return a DataFrame, keyed by name."""
    module_infos = pkgutil.iter_modules(plans.__path__, prefix=f"{plans.__name__}.")
    modules = (
        importlib.import_module(module_info.name) for module_info in module_infos
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and inspect.signature(function).return_annotation is DataFrame
    }


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="tickloom", description=__doc__)
    parser.add_argument(
        "--batch-rows",
        type=int,
        default=DEFAULT_BATCH_ROWS,
        help="most rows a service takes at once",
    )
    parser.add_argument(
        "--batch-bytes",
        type=int,
        default=DEFAULT_BATCH_BYTES,
        help="most bytes it takes at once",
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, handler: Callable, *option_groups: Callable[[ArgumentParser], None]
    ) -> ArgumentParser:
        formatter = argparse.ArgumentDefaultsHelpFormatter
        options = subparsers.add_parser(
            name,
            help=handler.__doc__,
            description=handler.__doc__,
            formatter_class=formatter,
        )
        options.set_defaults(run=handler)
        for add_group in option_groups:
            add_group(options)
        return options

    add_command("ingest", run_ingest, _add_service)

    options = add_command("backfill", run_backfill, _add_service)
    options.add_argument(
        "--cursors", help="the cursor table, if not in the service's home"
    )

    add_command(
        "candles", run_candles, _add_service, _add_feed, _add_size, _add_every_trade
    )

    options = add_command(
        "indicators",
        run_indicators,
        _add_service,
        _add_feed,
        _add_size,
        _add_indicators,
    )
    options.add_argument("--table", help="an indicator table to keep current as well")
    options.add_argument(
        "--state-store",
        action="store_true",
        help="use Spark's state store; for live feeds",
    )
    options.add_argument(
        "--after", help="the home of a stopped indicator service to take over from"
    )

    options = add_command(
        "upsert", run_upsert, _add_service, _add_feed, _add_indicators
    )
    options.add_argument(
        "--changes", help="a log for the table's changes, which is the input of 'score'"
    )
    options.add_argument(
        "--start-from", help="rows with which to create the table if it is absent"
    )

    add_command(
        "rule-forecasts", run_rule_forecasts, _add_service, _add_feed, _add_size
    )

    options = add_command(
        "score", run_score, _add_service, _add_size, _add_horizon, _add_pairs
    )
    options.add_argument("--registry", required=True, help="the model registry")
    options.add_argument(
        "--version",
        type=_version,
        default="latest",
        help="a model version, or 'latest'",
    )
    options.add_argument(
        "--own",
        type=pkgutil.resolve_name,
        nargs="+",
        default=[],
        help="regressors, as module:name",
    )
    options.add_argument(
        "--metrics", help="a folder for metrics per micro-batch, and per pair and hour"
    )

    options = add_command("metrics", run_metrics)
    options.add_argument("--home", required=True, help="the service's home")
    options.add_argument(
        "--rows", type=int, default=20, help="how many micro-batches to show"
    )

    options = add_command(
        "train", run_train, _add_size, _add_horizon, _add_pairs, _add_training
    )
    options.add_argument("--input", required=True, help="the indicator table")
    options.add_argument(
        "--output",
        required=True,
        help="the folder for the registry, run records and profiles",
    )
    options.add_argument(
        "--as-of-ms",
        type=int,
        nargs="+",
        help="the times to train as of, if not the present",
    )

    options = add_command("drift", run_drift, _add_size, _add_horizon, _add_pairs)
    options.add_argument("--input", required=True, help="the indicator table")
    options.add_argument("--registry", required=True, help="the model registry")
    options.add_argument("--output", required=True, help="the folder for the reports")
    options.add_argument(
        "--as-of-ms", type=int, help="the time to report as of, if not the present"
    )
    options.add_argument(
        "--lookback-days",
        type=int,
        default=DriftCheck.lookback_days,
        help="the days on either side",
    )
    options.add_argument(
        "--threshold",
        type=float,
        default=DriftCheck.threshold,
        help="the index that means drift",
    )

    options = add_command(
        "system",
        run_system,
        _add_size,
        _add_every_trade,
        _add_indicators,
        _add_horizon,
        _add_training,
    )
    options.add_argument("--pages", required=True, help="where history pages land")
    options.add_argument("--frames", required=True, help="where live frames land")
    options.add_argument(
        "--root",
        required=True,
        help="the folder for all topics, tables, models and checkpoints",
    )
    _add_mode_args(options)
    _add_boolean_flag(
        options,
        "--forecasts",
        "go on from the indicator table to training and forecasts",
    )

    options = add_command("job", run_job)
    options.add_argument(
        "name",
        choices=sorted(discover_jobs()),
        metavar="NAME",
        help="one of: %(choices)s",
    )
    options.add_argument(
        "--data", required=True, help="the folder with the input tables"
    )
    options.add_argument(
        "--output",
        help="where a job that writes keeps its tables, and from where it resumes",
    )
    options.add_argument(
        "--set",
        type=_setting,
        nargs="+",
        default=[],
        metavar="NAME=JSON",
        help="job parameters",
    )
    options.add_argument(
        "--save", help="a new folder for the result, instead of showing it"
    )
    options.add_argument("--rows", type=int, default=20, help="how many rows to show")
    return parser


def _add_service(options: ArgumentParser) -> None:
    options.add_argument(
        "--input",
        required=True,
        help="a Parquet file or folder, or kafka://host/topic of messages",
    )
    options.add_argument(
        "--output",
        required=True,
        help="the topic or table to write; a topic may be in Kafka",
    )
    options.add_argument(
        "--home",
        required=True,
        help="the folder for the service's checkpoint, state and reports",
    )
    _add_mode_args(options)
    options.add_argument(
        "--interval-seconds",
        type=float,
        default=5.0,
        help="the time between live micro-batches",
    )
    options.add_argument(
        "--max-files-per-batch",
        type=int,
        help="only for files that land in order of arrival",
    )


def _add_mode_args(options: ArgumentParser) -> None:
    options.add_argument(
        "--mode",
        choices=MODES,
        default=HISTORICAL,
        help="stop when caught up, or keep running",
    )


def _add_feed(options: ArgumentParser) -> None:
    options.add_argument(
        "--format",
        choices=("messages", "rows"),
        default="messages",
        help="JSON or typed columns",
    )


def _add_size(options: ArgumentParser) -> None:
    options.add_argument(
        "--candle-seconds", type=int, default=60, help="the candle size"
    )


def _add_every_trade(options: ArgumentParser) -> None:
    _add_boolean_flag(
        options,
        "--every-trade",
        "publish after every trade rather than once per window and micro-batch",
    )


def _add_horizon(options: ArgumentParser) -> None:
    options.add_argument(
        "--horizon-seconds", type=int, default=300, help="how far ahead to forecast"
    )


def _add_pairs(options: ArgumentParser) -> None:
    options.add_argument("--pairs", nargs="+", help="the pairs to handle, if not all")


def _add_indicators(options: ArgumentParser) -> None:
    for indicator in ("sma", "ema", "rsi"):
        options.add_argument(
            f"--{indicator}",
            type=int,
            nargs="*",
            default=schemas.STANDARD_PERIODS,
            help="the periods",
        )
    options.add_argument(
        "--partition-by",
        choices=_LAYOUTS,
        help="a fixed layout, instead of one chosen by size",
    )
    options.add_argument(
        "--pair-buckets",
        type=int,
        default=1,
        help="into how many parts pairs split a partition",
    )


def _add_training(options: ArgumentParser) -> None:
    for name, (arg_type, help_text) in _TRAINING_OPTIONS.items():
        options.add_argument(
            f"--{name.replace('_', '-')}",
            type=arg_type,
            default=getattr(Training, name),
            help=help_text,
        )
    candidate_help = (
        f"one of {', '.join(CANDIDATE_CHOICES)}, or an own regressor as module:name"
    )
    options.add_argument(
        "--candidate", type=_regressor, default="huber", help=candidate_help
    )
    options.add_argument(
        "--features",
        nargs="+",
        choices=schemas.FEATURE_COLUMNS,
        default=schemas.FEATURE_COLUMNS,
        metavar="FEATURE",
    )
    _add_boolean_flag(
        options, "--finished-only", "hide windows that end after the run's time"
    )
    _add_boolean_flag(
        options, "--profile", "store a profile of each pair's training data"
    )
    options.add_argument(
        "--exact-profile",
        action="store_true",
        help="add exact statistics to that profile",
    )


def _add_boolean_flag(options: ArgumentParser, flag: str, help_text: str) -> None:
    options.add_argument(
        flag, action=argparse.BooleanOptionalAction, default=True, help=help_text
    )


_TRAINING_OPTIONS = {
    "lookback_days": (int, "how much history to train on"),
    "train_ratio": (float, "the share of examples to train on; the rest test"),
    "min_rows": (int, "the fewest examples with which a pair is trained"),
    "max_missing_share": (
        float,
        "the share of incomplete rows beyond which a pair fails",
    ),
    "trials": (int, "how many settings to try; 0 takes the defaults"),
    "folds": (int, "the number of validation folds"),
    "forest_trees": (int, "the number of trees in a random forest"),
    "boosted_trees": (int, "the number of boosted trees"),
    "patience": (
        int,
        "end boosting after this many trees in a row that do not help; 0 grows them all",
    ),
    "max_mae_excess": (
        float,
        "how much worse than the baseline a promoted model may be",
    ),
}


def _version(text: str) -> int | None:
    return None if text == "latest" else int(text)


def _regressor(text: str) -> str | Regressor | SparkRegressor:
    return pkgutil.resolve_name(text) if ":" in text else text


def _setting(text: str) -> tuple[str, object]:
    name, _, value = text.partition("=")
    return name, json.loads(value)


def _build_layout(args: Namespace) -> PartitionLayout | None:
    has_fixed_layout = args.partition_by or args.pair_buckets > 1
    return (
        with_pair_buckets(_LAYOUTS[args.partition_by or "day"], args.pair_buckets)
        if has_fixed_layout
        else None
    )


def _build_sink(
    args: Namespace, schema: StructType = schemas.MESSAGE_SCHEMA
) -> AppendLog | kafka.KafkaTopic:
    return (
        kafka.KafkaTopic(args.output)
        if args.output.startswith(kafka.SCHEME)
        else AppendLog(args.output, schema)
    )


def _build_service(args: Namespace) -> Service:
    return Service(args.home, args.mode, args.interval_seconds)


def _build_indicator_config(args: Namespace) -> Indicators:
    return Indicators(args.sma, args.ema, args.rsi, macd=True, obv=True)


def _build_training_config(args: Namespace) -> Training:
    flag_names = ("finished_only", "profile", "exact_profile")
    field_names = (
        "candle_seconds",
        "horizon_seconds",
        "candidate",
        *flag_names,
        *_TRAINING_OPTIONS,
    )
    return Training(
        features=tuple(args.features),
        **{name: getattr(args, name) for name in field_names},
    )


def _read_model_registry(spark: SparkSession, args: Namespace) -> DataFrame:
    return (
        spark.read.schema(schemas.EXTENDED_MODEL_SCHEMA)
        .option("recursiveFileLookup", "true")
        .parquet(args.registry)
    )


def _read_file_stream(
    spark: SparkSession, args: Namespace, schema: StructType
) -> DataFrame:
    return stream_parquet(spark, args.input, schema, args.max_files_per_batch)


def _read_feed(spark: SparkSession, args: Namespace, schema: StructType) -> DataFrame:
    """Read the input as typed rows. A malformed message becomes a row of nulls, which the service reports or skips."""
    if args.format == "rows":
        return _read_file_stream(
            spark, args, schemas.record(schemas.ARRIVAL_SCHEMA, schema)
        )
    if args.input.startswith(kafka.SCHEME):
        messages_df = kafka.stream_topic(
            spark, args.input, from_earliest=args.mode == HISTORICAL
        )
    else:
        messages_df = _read_file_stream(spark, args, schemas.MESSAGE_SCHEMA)
    return messages.decode(messages_df, schema).select(
        *schemas.ARRIVAL_SCHEMA.names, *schema.names
    )
