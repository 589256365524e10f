"""The training job: prepare, validate, profile, tune, fit, evaluate and publish a model for every pair."""

import zlib
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    bit_xor,
    coalesce,
    col,
    collect_list,
    explode,
    isnotnull,
    isnull,
    lit,
    map_from_entries,
    row_number,
    shiftrightunsigned,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, MapType

from tickloom.functions.times import DAY_MS, utc_date
from tickloom.models import registry, selection
from tickloom.models.fitting import MIN_EXAMPLES, TrainingSet
from tickloom.models.own import Regressor, SparkRegressor
from tickloom.models.pipelines import fit_pipelines
from tickloom.models.scoring import (
    MAX_MAE_EXCESS,
    is_promotable,
    with_model_name,
    with_terms,
)
from tickloom.models.search import PARAMETERS, TRIAL_RESULTS, Search
from tickloom.operators import alerts, examples, profiling, quality
from tickloom.operators.candles import check_candle_seconds
from tickloom.operators.rows import filter_series, is_complete
from tickloom.operators.series import Series
from tickloom.schemas import (
    BOOLEAN,
    DOUBLE,
    FEATURE_COLUMNS,
    INT,
    LONG,
    PRICE_COLUMNS,
    TEXT,
    WINDOW_BOUNDS,
    record,
)
from tickloom.sources.scratch import materialize, meanwhile
from tickloom.sources.tables import AppendLog

BEST_CANDIDATE = "best"
TUNED_CANDIDATE = "tuned"
RANKED_CANDIDATE = "ranked"
BETTER_ENSEMBLE = "ensembles"
CANDIDATE_CHOICES = (
    *selection.CANDIDATES,
    BEST_CANDIDATE,
    TUNED_CANDIDATE,
    RANKED_CANDIDATE,
    BETTER_ENSEMBLE,
)
_RUN_KEY = ["as_of_ms", "pair"]

_RUN = record(run_id=LONG, as_of_ms=LONG, pair=TEXT)
# The selected model's hyperparameters, where they apply to its type, and the test MAE of the competing candidates.
_FIT_SETTINGS = record(
    record(
        epsilon=DOUBLE, alpha=DOUBLE, max_iter=INT, tol=DOUBLE, fit_intercept=BOOLEAN
    ),
    record(trees=INT, depth=INT, rate=DOUBLE, contender_maes=MapType(TEXT, DOUBLE)),
    record(patience=INT, kept_trees=INT, passes=INT),
)
RUN_RECORD = record(
    _RUN,
    record(model_name=TEXT, status=TEXT, promoted=BOOLEAN, model_version=LONG),
    record(
        candle_seconds=INT,
        horizon_seconds=INT,
        lookback_days=INT,
        features=ArrayType(TEXT),
        train_ratio=DOUBLE,
    ),
    record(
        candidate=TEXT,
        trials=INT,
        folds=INT,
        forest_trees=INT,
        boosted_trees=INT,
        max_mae_excess=DOUBLE,
    ),
    record(
        settings_id=LONG, input_location=TEXT, first_window_ms=LONG, last_window_ms=LONG
    ),
    record(first_example_ms=LONG, last_example_ms=LONG),
    record(
        total_rows=LONG,
        missing_share=DOUBLE,
        negative_rows=LONG,
        train_rows=LONG,
        test_rows=LONG,
    ),
    record(learner=TEXT, parameters=PARAMETERS, trial_results=TRIAL_RESULTS),
    _FIT_SETTINGS,
    record(baseline_mae=DOUBLE, test_mae=DOUBLE),
)
PROFILE = record(
    _RUN,
    record(column_name=TEXT, value_count=LONG, distinct_values=LONG),
    **dict.fromkeys(profiling.SKETCHED_QUANTILES, DOUBLE),
)


@dataclass(frozen=True)
class Training:
    """Configuration for a training run.

    ``lookback_days=None`` uses all history. ``finished_only`` excludes windows that end after the run's as-of time,
    which historical runs require. Incomplete rows are always dropped, and a pair fails only if they exceed
    ``max_missing_share`` of its lookback window. Warm-up rows are incomplete too, so the default allows any share.

    ``candidate`` is the name of a built-in regressor, or a custom regressor whose features override ``features``. It is
    tuned by an adaptive search of ``trials`` trials, or fitted with its defaults if ``trials`` is 0. Four more names
    select a model automatically. Two minimize validation error: ``"tuned"`` tunes and compares all regressors, and
    ``"best"`` compares the default linear regressors and a tuned Huber. ``"ranked"`` selects the regressor with the
    lowest test error. ``"ensembles"`` selects the better of a random forest of ``forest_trees`` trees and a boosted
    model of ``boosted_trees`` trees, and stores both with the run. The last two select on the test set, so their
    reported error is somewhat optimistic.

    A positive ``patience`` enables early stopping and makes ``boosted_trees`` an upper limit: boosting stops for a pair
    once that many consecutive trees fail to reduce the error on its most recent training rows.

    ``profile`` stores approximate statistics and reports on each run's data; ``exact_profile`` adds exact statistics.
    """

    candle_seconds: int = 60
    horizon_seconds: int = 300
    lookback_days: int | None = 10
    finished_only: bool = False
    features: tuple[str, ...] = FEATURE_COLUMNS
    train_ratio: float = 0.8
    min_rows: int = MIN_EXAMPLES
    max_missing_share: float = 1.0
    allow_negative_close: bool = False
    candidate: str | Regressor | SparkRegressor = "huber"
    trials: int = 5
    folds: int = 3
    forest_trees: int = selection.CANDIDATES["random_forest"].trees
    boosted_trees: int = selection.CANDIDATES["boosted_trees"].trees
    patience: int = 0
    max_mae_excess: float = MAX_MAE_EXCESS
    profile: bool = True
    exact_profile: bool = False

    def __post_init__(self) -> None:
        check_candle_seconds(self.candle_seconds)
        examples.check_horizon(self.horizon_seconds)
        examples.check_train_ratio(self.train_ratio)
        if not isinstance(self.candidate, str):
            object.__setattr__(self, "features", tuple(self.candidate.features))
        elif self.candidate not in CANDIDATE_CHOICES:
            raise ValueError(
                f"unknown candidate {self.candidate!r}; choose one of {', '.join(CANDIDATE_CHOICES)}"
            )
        if (
            self.trials < 0
            or self.folds < 1
            or (self.lookback_days is not None and self.lookback_days < 1)
        ):
            raise ValueError(
                "trials must not be negative, and folds and lookback days must be positive"
            )
        if min(self.forest_trees, self.boosted_trees) < 1:
            raise ValueError("an ensemble needs at least one tree")
        if self.patience < 0:
            raise ValueError("patience must not be negative")

    @property
    def own(self) -> list[Regressor]:
        """The custom regressors required to score this run's models."""
        return [self.candidate] if isinstance(self.candidate, Regressor) else []

    @property
    def id(self) -> int:
        """A checksum of all settings, used to identify runs with the same configuration."""
        return zlib.crc32(repr(self).encode())


@dataclass(frozen=True)
class ModelStore:
    """Storage for trained models, run records, and per-run data profiles and reports."""

    path: str

    @property
    def registry(self) -> AppendLog:
        return registry.open_registry(f"{self.path}/registry")

    @property
    def runs(self) -> AppendLog:
        return AppendLog(
            f"{self.path}/runs", RUN_RECORD, optional=tuple(_FIT_SETTINGS.names)
        )

    @property
    def profiles(self) -> AppendLog:
        return AppendLog(f"{self.path}/profiles", PROFILE)

    def add_report(self, name: str, df: DataFrame) -> None:
        AppendLog(f"{self.path}/reports/{name}", df.schema).append_new(df, "run_id")

    def read_report(self, spark: SparkSession, name: str) -> DataFrame:
        """Read the named report for all runs that wrote it.

        Data reports: ``histograms``, ``correlations``, ``quality``, ``alerts`` and ``statistics`` (exact). Model
        selection reports: ``ranking`` (test scores per regressor), ``candidates`` (cross-validated hyperparameters),
        ``standings`` (best result per tuned regressor) and ``contenders`` (both ensembles, in ``Scorer`` input format).
        """
        return spark.read.option("recursiveFileLookup", "true").parquet(
            f"{self.path}/reports/{name}"
        )


def day_partition_filter(times_ms: Sequence[int], settings: Training) -> Column:
    """Return a predicate that prunes ``day`` partitions older than the earliest run's lookback window."""
    if settings.lookback_days is None:
        return lit(True)
    first_day = utc_date(lit(min(times_ms) - settings.lookback_days * DAY_MS))
    return isnull("day") | (col("day") >= first_day)


def train(
    indicators: DataFrame,
    store: ModelStore,
    times_ms: Sequence[int],
    settings: Training,
    location: str | None = None,
) -> DataFrame:
    """Train models for each as-of time, publish those that qualify for promotion, and return the run records.

    All pairs and times are fitted together. Each pair's outcome is recorded in ``status``, so a failing pair does not
    block the others. A run is identified by its pair, time, settings and input rows. Runs that already have a record
    are skipped, and the record is written last, so an interrupted run can be retried.
    ``location`` is recorded as the source of the indicators.
    """
    spark = indicators.sparkSession
    with_missing_counts = indicators.withColumn(
        "missing_features", profiling.missing_cells(settings.features)
    )
    labelled = label_runs(with_missing_counts, times_ms, settings)
    if len(set(times_ms)) > 1:
        training = shared_examples(indicators, times_ms, settings)
    else:
        training = TrainingSet.of(
            split_runs(labelled, settings), settings.features, settings.min_rows
        )

    checked_rows = _check_rows_by_run(indicators, times_ms, settings)
    recorded_runs = store.runs.read(spark).select(
        "run_id", lit(True).alias("is_recorded")
    )
    requested_runs = materialize(
        _validate(checked_rows, training, settings).join(
            recorded_runs, "run_id", "left"
        )
    )
    new_runs = requested_runs.where(isnull("is_recorded"))
    valid_runs = new_runs.where(isnull("failure")).select("run_id", *_RUN_KEY)
    promoted = is_promotable(
        col("test_mae"), col("baseline_mae"), settings.max_mae_excess
    )
    with meanwhile(
        spark,
        (
            _build_report_writers(labelled, training, valid_runs, store, settings)
            if settings.profile
            else []
        ),
    ):
        fitted, reports = _fit(training.only(valid_runs), settings, store)
        for name, scores in reports.items():
            store.add_report(name, scores.join(valid_runs, _RUN_KEY))
        results = materialize(
            new_runs.join(fitted, _RUN_KEY, "left").withColumn("promoted", promoted)
        )

    models = with_terms(results.where("promoted"), settings.features).withColumn(
        "created_ms", col("as_of_ms")
    )
    registry.publish(store.registry, models)
    versions = store.registry.read(spark).select("run_id", "model_version")
    status = coalesce(
        "failure", when(col("promoted"), "promoted").otherwise("rejected")
    )
    overrides = {
        "features": list(settings.features),
        "candidate": getattr(settings.candidate, "name", settings.candidate),
    }
    config_cols = {
        name: lit(value) for name, value in (vars(settings) | overrides).items()
    }
    lineage_cols = {"settings_id": lit(settings.id), "input_location": lit(location)}
    store.runs.append(
        results.join(versions, "run_id", "left").withColumns(
            {"status": status, **config_cols, **lineage_cols}
        )
    )
    return store.runs.read(spark).join(requested_runs, "run_id", "left_semi")


def label_runs(
    indicators: DataFrame, times_ms: Sequence[int], settings: Training
) -> Series:
    """Return each run's visible rows per ``as_of_ms`` and pair, with targets derived only from those rows."""
    by_pair = examples.to_time_series(
        _filter_to_run_bounds(indicators, times_ms, settings), settings.candle_seconds
    )
    by_run = _explode_by_run(by_pair, times_ms, settings)
    return examples.with_target(
        by_run, settings.candle_seconds, settings.horizon_seconds
    )


def split_runs(labelled: Series, settings: Training) -> Series:
    """Split each run's complete rows into training and test sets."""
    return examples.split(
        examples.complete(labelled, settings.features), settings.train_ratio
    )


def shared_examples(
    indicators: DataFrame, times_ms: Sequence[int], settings: Training
) -> TrainingSet:
    """Build a multi-run training set, copying only each row's window and close per run for labelling and splitting."""
    by_pair = examples.to_time_series(
        _filter_to_run_bounds(indicators, times_ms, settings), settings.candle_seconds
    )
    by_pair = by_pair if by_pair.is_cut else by_pair.spread_out()
    indexed = by_pair.with_columns(
        is_usable=is_complete(by_pair.rows, settings.features)
    ).numbered("place", "pair_rows")
    by_run = _explode_by_run(
        indexed.narrowed("place", "close", "is_usable"), times_ms, settings
    )
    labelled = examples.with_target(
        by_run, settings.candle_seconds, settings.horizon_seconds
    )
    split = examples.split(
        labelled.where(col("is_usable") & isnotnull("target")), settings.train_ratio
    )
    return TrainingSet.shared(indexed, split, settings.features, settings.min_rows)


def _build_report_writers(
    labelled: Series,
    training: TrainingSet,
    runs: DataFrame,
    store: ModelStore,
    settings: Training,
) -> list[Callable[[], None]]:
    """Return callables that write the data profile and data reports for the given runs."""
    complete = training.examples
    shared = training.shared_rows
    features = settings.features
    price_cols = [*(name for name in PRICE_COLUMNS if name in features), "target"]
    candle_seconds = settings.candle_seconds

    def write_profile() -> None:
        profile = profiling.compute_approx_profile(
            complete.rows, [*features, "target"], _RUN_KEY, shared
        )
        store.profiles.append_new(profile.join(runs, _RUN_KEY), "run_id")

    def write_report(name: str, report: DataFrame) -> None:
        store.add_report(name, report.join(runs, _RUN_KEY))

    def write_quality_report() -> None:
        write_report(
            "quality",
            profiling.compute_quality_metrics(
                labelled, features, settings.train_ratio, "missing_features"
            ),
        )

    writers = [
        write_profile,
        lambda: write_report(
            "histograms", profiling.histograms(complete, price_cols[-2:], shared=shared)
        ),
        lambda: write_report(
            "correlations", profiling.correlations(complete, price_cols, shared)
        ),
        write_quality_report,
        lambda: write_report(
            "alerts",
            alerts.feature_alerts(complete, features, candle_seconds, shared=shared),
        ),
    ]
    if settings.exact_profile:
        writers.append(
            lambda: write_report(
                "statistics", profiling.exact_profile(complete, [*features, "target"])
            )
        )
    return writers


def _filter_to_run_bounds(
    indicators: DataFrame, times_ms: Sequence[int], settings: Training
) -> DataFrame:
    """Filter to the time range covering all runs. Literal bounds allow predicate pushdown to the Parquet scan."""
    return filter_series(indicators, settings.candle_seconds).where(
        _is_visible(min(times_ms), max(times_ms), settings)
    )


def _explode_by_run(
    by_pair: Series, times_ms: Sequence[int], settings: Training
) -> Series:
    """Replicate each row for every ``as_of_ms`` at which it is visible."""
    as_of_ms = col("as_of_ms")
    return by_pair.repeated("as_of_ms", _distinct_times(times_ms)).where(
        _is_visible(as_of_ms, as_of_ms, settings)
    )


def _distinct_times(times_ms: Sequence[int]) -> Column:
    return lit(sorted(set(times_ms))).cast("array<long>")


def _is_visible(
    earliest_ms: Column | int, latest_ms: Column | int, settings: Training
) -> Column:
    """Match rows within the lookback of ``earliest_ms`` and, if ``finished_only``, finished by ``latest_ms``."""
    days = settings.lookback_days
    is_recent = (
        lit(True) if days is None else examples.started_within(earliest_ms, days)
    )
    return (
        is_recent & (col("window_end_ms") <= latest_ms)
        if settings.finished_only
        else is_recent
    )


def _check_rows_by_run(
    indicators: DataFrame, times_ms: Sequence[int], settings: Training
) -> DataFrame:
    """Hash each row and check its completeness once, then explode by ``as_of_ms``. ``whole`` is true or null."""
    df = _filter_to_run_bounds(indicators, times_ms, settings)
    as_of_ms = col("as_of_ms")
    row_hash = xxhash64(*WINDOW_BOUNDS, "close", *settings.features)
    checked = df.withColumns(
        {"row_hash": row_hash, "whole": when(is_complete(df, settings.features), True)}
    )
    return checked.withColumn("as_of_ms", explode(_distinct_times(times_ms))).where(
        _is_visible(as_of_ms, as_of_ms, settings)
    )


def _validate(
    checked_rows: DataFrame, training: TrainingSet, settings: Training
) -> DataFrame:
    """Return one row per run and pair, with its ``run_id`` and any validation ``failure`` that prevents fitting."""
    completeness = quality.check_completeness(
        checked_rows, settings.max_missing_share, _RUN_KEY, ["whole"]
    )
    range_checks = quality.check_value_range(
        training.examples.rows, _RUN_KEY
    ).withColumnRenamed("passed", "in_range")
    failure = (
        when(~col("passed"), "too_many_missing")
        .when(isnull("row_count"), "too_few_rows")
        .when(
            ~col("in_range") & lit(not settings.allow_negative_close), "negative_close"
        )
    )
    input_stats = checked_rows.groupBy(*_RUN_KEY).agg(
        F.min("window_start_ms").alias("first_window_ms"),
        F.max("window_start_ms").alias("last_window_ms"),
        bit_xor("row_hash").alias("fingerprint"),
    )
    example_bounds = training.examples.rows.groupBy(*_RUN_KEY).agg(
        F.min("window_start_ms").alias("first_example_ms"),
        F.max("window_start_ms").alias("last_example_ms"),
    )
    checks = completeness.join(input_stats, _RUN_KEY)
    for example_stats in (range_checks, example_bounds, training.sizes):
        checks = checks.join(example_stats, _RUN_KEY, "left")
    return with_model_name(
        checks, settings.candle_seconds, settings.horizon_seconds
    ).select(
        shiftrightunsigned(
            xxhash64(*_RUN_KEY, lit(repr(settings)), "fingerprint"), 1
        ).alias("run_id"),
        *_RUN_KEY,
        "model_name",
        "first_window_ms",
        "last_window_ms",
        "first_example_ms",
        "last_example_ms",
        "total_rows",
        "missing_share",
        "negative_rows",
        failure.alias("failure"),
    )


def _fit(
    training: TrainingSet, settings: Training, store: ModelStore
) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Fit the configured candidate and return the models and the model selection reports, keyed by report name."""
    if not isinstance(settings.candidate, str):
        return _fit_custom(training, settings, store), {}
    strategies = {
        BEST_CANDIDATE: _fit_best_linear,
        TUNED_CANDIDATE: partial(_fit_best_validated, options=_regressors(settings)),
        RANKED_CANDIDATE: _fit_first_ranked,
        BETTER_ENSEMBLE: _fit_ensembles,
    }
    return strategies.get(settings.candidate, _fit_named)(training, settings)


def _fit_custom(
    training: TrainingSet, settings: Training, store: ModelStore
) -> DataFrame:
    regressor = settings.candidate
    search = Search(
        regressor.space, settings.trials if regressor.space else 0, settings.folds
    )
    if isinstance(regressor, Regressor):
        return training.fit(
            training.sizes.withColumn("learner", lit(regressor.name)),
            search,
            {regressor.name: regressor.learner},
        )

    def should_promote(mae: float, baseline_mae: float | None) -> bool:
        return (
            baseline_mae is not None
            and mae <= (1 + settings.max_mae_excess) * baseline_mae
        )

    return fit_pipelines(
        training, regressor, search, f"{store.path}/pipelines", should_promote
    )


def _fit_named(
    training: TrainingSet, settings: Training
) -> tuple[DataFrame, dict[str, DataFrame]]:
    search = selection.build_search(settings.candidate, settings.trials, settings.folds)
    fitted = training.fit(
        selection.with_settings(
            training.sizes, _regressors(settings)[settings.candidate]
        ),
        search,
    )
    if not search.space:
        return fitted, {}
    tuned = materialize(fitted)
    return tuned, {
        "candidates": selection.trial_scores(training, tuned, settings.folds)
    }


def _fit_best_linear(
    training: TrainingSet, settings: Training
) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Select the best of the default linear regressors and, if ``trials`` is positive, a tuned Huber regressor."""
    defaults = {
        f"default_{name}": params
        for name, params in selection.LINEAR_CANDIDATES.items()
    }
    tunable = {"huber": selection.candidate("huber")} if settings.trials else {}
    return _fit_best_validated(training, settings, defaults | tunable)


def _fit_best_validated(
    training: TrainingSet,
    settings: Training,
    options: dict[str, selection.ModelSettings],
) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Tune several regressors together and select the one with the lowest validation error for each pair."""
    tuned = materialize(
        selection.tune_candidates(training, options, settings.trials, settings.folds)
    )
    ranking_cols = ["candidate", "position", "validation_mae"]
    trial_count = size("trial_results").alias("trials")
    reports = {
        "candidates": selection.trial_scores(training, tuned, settings.folds),
        "standings": tuned.select(
            *_RUN_KEY, *ranking_cols, trial_count, "parameters", "test_mae"
        ),
    }
    return tuned.where(col("position") == 1).drop(*ranking_cols), reports


def _fit_first_ranked(
    training: TrainingSet, settings: Training
) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Fit each regressor once and select the best per pair. Only Huber is refitted with tuning when selected."""
    fitted = materialize(
        training.fit(
            selection.with_options(training.sizes, "candidate", _regressors(settings))
        )
    )
    ranking = materialize(selection.rank_fitted(training, fitted))
    top_ranked = ranking.where(col("position") == 1).select(*_RUN_KEY, "candidate")
    is_huber = col("candidate") == "huber"
    tuned, reports = _fit_named(
        training.only(top_ranked.where(is_huber)), replace(settings, candidate="huber")
    )
    non_huber = fitted.join(
        top_ranked.where(~is_huber), top_ranked.columns, "left_semi"
    ).drop("candidate")
    return tuned.unionByName(non_huber), reports | {"ranking": ranking}


def _fit_ensembles(
    training: TrainingSet, settings: Training
) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Fit both ensembles and select the one with the lower test MAE. Ties go to the random forest."""
    options = {
        name: params for name, params in _regressors(settings).items() if params.trees
    }
    fitted = materialize(
        training.fit(selection.with_options(training.sizes, "candidate", options)).drop(
            "candidate"
        )
    )
    run_window = Window.partitionBy(*_RUN_KEY)
    mae_by_learner = map_from_entries(
        sort_array(collect_list(struct("learner", "test_mae")).over(run_window))
    )
    rank = row_number().over(
        run_window.orderBy(asc_nulls_last("test_mae"), col("learner") != "forest")
    )
    best = fitted.withColumns({"contender_maes": mae_by_learner, "turn": rank}).where(
        col("turn") == 1
    )
    report_cols = [
        *_RUN_KEY,
        "learner",
        "trees",
        "depth",
        "rate",
        "test_mae",
        "intercept",
        "terms",
        "tree",
    ]
    return best, {
        "contenders": with_terms(fitted, settings.features).select(*report_cols)
    }


def _regressors(settings: Training) -> dict[str, selection.ModelSettings]:
    """Return the built-in regressors with the configured tree counts and patience applied to the ensembles."""
    overrides = {
        "random_forest": {"trees": settings.forest_trees},
        "boosted_trees": {
            "trees": settings.boosted_trees,
            "patience": settings.patience,
        },
    }
    return {
        name: params._replace(**overrides.get(name, {}))
        for name, params in selection.CANDIDATES.items()
    }
