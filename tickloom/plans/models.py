"""Jobs for fitting, comparing, training and publishing price models."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    collect_list,
    map_values,
    sort_array,
    struct,
    to_json,
    transform,
    when,
)

from tickloom.functions.times import HOUR_MS
from tickloom.models import registry, scoring, selection
from tickloom.models.fitting import TrainingSet, baseline_errors
from tickloom.models.importance import permutation_importance
from tickloom.models.intervals import COVERAGE_PERCENT, backtest_intervals
from tickloom.models.momentum import MOMENTUM
from tickloom.models.own import Regressor, SparkRegressor
from tickloom.models.training import (
    BETTER_ENSEMBLE,
    RANKED_CANDIDATE,
    TUNED_CANDIDATE,
    ModelStore,
    Training,
    label_runs,
    split_runs,
    train,
)
from tickloom.operators import examples, revisions
from tickloom.operators.candles import build_candles
from tickloom.operators.indicators import with_indicators
from tickloom.operators.lookup import Lookup
from tickloom.operators.rows import drop_incomplete, filter_series
from tickloom.plans import DEFAULT_AS_OF_MS
from tickloom.plans import sql_parts as sql
from tickloom.plans.examples import load_split_examples
from tickloom.schemas import FEATURE_COLUMNS, WINDOW_KEY
from tickloom.sources.catalog import read_table
from tickloom.sources.scratch import materialize, new_run_dir
from tickloom.sources.tables import PartitionedTable, by_day, by_pair_bucket
from tickloom.streaming.forecasts import prediction_log
from tickloom.streaming.indicators import indicator_table

_EVALUATION_COLUMNS = ("train_rows", "test_rows", "baseline_mae", "test_mae")
_LAST_THREE_HOURS = tuple(DEFAULT_AS_OF_MS - hours * HOUR_MS for hours in (2, 1, 0))


def baseline_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the test MAE of the naive (no price change) baseline for each pair."""
    return baseline_errors(load_split_examples(spark, data_dir)).select(
        "pair", "test_rows", "baseline_mae"
    )


def fit_huber(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a Huber regression with default hyperparameters for each pair with a non-constant target."""
    fitted_df = _fit_default_huber(TrainingSet.of(load_split_examples(spark, data_dir)))
    non_constant_df = fitted_df.where(col("target_deviation") > 0)
    return non_constant_df.select(
        "pair", "train_rows", "intercept", "weights", "sigma", "objective"
    )


def huber_test_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each pair's test set with a Huber regression fitted on its earlier rows."""
    training_set = TrainingSet.of(load_split_examples(spark, data_dir))
    scorer = scoring.Scorer.of(
        scoring.with_terms(_fit_default_huber(training_set)).select(
            "pair", "intercept", "terms"
        )
    )
    scored_df = scorer.score(examples.held_out(training_set.examples), ["pair"])
    return scored_df.select(*WINDOW_KEY, "close", "target", "predicted_price")


def tune_huber(
    spark: SparkSession, data_dir: str, output: str | None = None, trials: int = 5
) -> DataFrame:
    """Run an adaptive Huber hyperparameter search per pair, then refit and save the best model."""
    training_set = TrainingSet.of(load_split_examples(spark, data_dir))
    search = selection.build_search("huber", trials)
    tuned_df = materialize(
        training_set.fit(
            selection.with_settings(training_set.sizes, selection.candidate("huber")),
            search,
        )
    )
    param_names = [param.name for param in selection.SPACES["huber"]]
    models_df = scoring.with_terms(tuned_df).select(
        "pair", "learner", *param_names, "intercept", "terms", *_EVALUATION_COLUMNS
    )
    _save_results(models_df, output, "tuned-models")
    scores_df = selection.trial_scores(training_set, tuned_df)
    return scores_df.select(
        "pair", "trial", *param_names, "fold_rows", "fold_maes", "mean_mae", "is_best"
    )


def rank_model_candidates(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Rank the candidate regressors for each pair and save the ranking."""
    return _save_results(
        selection.rank_candidates(TrainingSet.of(load_split_examples(spark, data_dir))),
        output,
        "candidates",
    )


def promotion_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each registered model version against the baseline and flag those eligible for promotion."""
    test_df = examples.held_out(load_split_examples(spark, data_dir))
    return scoring.evaluate_versions(
        test_df, read_table(spark, data_dir, "model_registry")
    )


def feature_importance(
    spark: SparkSession,
    data_dir: str,
    registry_path: str | None = None,
    version: int | None = None,
    own: Sequence[Regressor] = (),
) -> DataFrame:
    """Compute permutation feature importance for each pair's latest model.

    Models are loaded from ``data_dir``, or from the registry at ``registry_path``, which may hold any model type. They
    are evaluated on the last 20% of each pair's examples.
    """
    models_df = _load_models(spark, data_dir, registry_path)
    return permutation_importance(
        examples.held_out(load_split_examples(spark, data_dir)),
        models_df,
        version=version,
        own=own,
    )


def forecast_intervals(
    spark: SparkSession,
    data_dir: str,
    coverage_percent: int = COVERAGE_PERCENT,
    registry_path: str | None = None,
    version: int | None = None,
    own: Sequence[Regressor] = (),
) -> DataFrame:
    """Return forecasts from each pair's latest model with prediction intervals at the given nominal coverage.

    Models are loaded from ``data_dir``, or from the registry at ``registry_path``, which may hold any model type. In the
    last 20% of each pair's examples, the first half calibrates the interval width and the second is returned with targets.
    """
    test_df = examples.held_out(load_split_examples(spark, data_dir))
    models_df = _load_models(spark, data_dir, registry_path)
    return backtest_intervals(
        test_df, models_df, coverage_percent, version=version, own=own
    )


def model_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the model name, latest version and feature list for each stored series."""
    indicators_df, models_df = (
        read_table(spark, data_dir, name)
        for name in ("technical_indicators", "model_registry")
    )
    return registry.versions_by_series(indicators_df, models_df)


def train_forecaster(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    as_of_ms: int = DEFAULT_AS_OF_MS,
    settings: Training = Training(),
) -> DataFrame:
    """Train, tune and evaluate a price model per pair, and register it if it passes the promotion gate."""
    store = _create_seeded_model_store(spark, data_dir, output)
    runs_df = _train_on_stored_table(spark, data_dir, store, [as_of_ms], settings)
    return _filter_fitted_runs(runs_df).select(
        "pair", "model_name", *_EVALUATION_COLUMNS, "promoted", "model_version"
    )


def tracked_model_selection(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    pairs: Sequence[str] | None = None,
    as_of_ms: int = DEFAULT_AS_OF_MS,
    lookback_days: int | None = Training.lookback_days,
    train_ratio: float = Training.train_ratio,
    trials: int = Training.trials,
    max_mae_excess: float = Training.max_mae_excess,
) -> DataFrame:
    """Train each pair's top-ranked model type and log the run's inputs, full data profile and candidate ranking.

    The result is read back from the stored runs and their reports. Row counts and window bounds refer to the examples.
    """
    store = ModelStore(output or new_run_dir(spark, "model-selection"))
    settings = Training(
        lookback_days=lookback_days,
        train_ratio=train_ratio,
        candidate=RANKED_CANDIDATE,
        trials=trials,
        max_mae_excess=max_mae_excess,
        exact_profile=True,
    )
    runs_df = _filter_fitted_runs(
        _train_on_stored_table(spark, data_dir, store, [as_of_ms], settings, pairs)
    )

    ranked_candidates = sort_array(
        collect_list(struct("position", "candidate", "test_rmse"))
    ).alias("ranked")
    is_close_vs_target = (col("column_a") == "close") & (col("column_b") == "target")
    for report_df in (
        store.read_report(spark, "ranking").groupBy("run_id").agg(ranked_candidates),
        store.read_report(spark, "quality").select("run_id", "unique_ohlc"),
        store.read_report(spark, "correlations")
        .where(is_close_vs_target)
        .select("run_id", "correlation"),
    ):
        runs_df = runs_df.join(report_df, "run_id")
    return runs_df.select(
        "pair",
        (col("train_rows") + col("test_rows")).alias("row_count"),
        col("first_example_ms").alias("first_window_ms"),
        col("last_example_ms").alias("last_window_ms"),
        "unique_ohlc",
        "correlation",
        col("ranked.candidate").alias("candidates"),
        col("ranked.test_rmse").alias("candidate_rmses"),
        "test_mae",
        "baseline_mae",
        "promoted",
    )


def tuned_model_selection(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    pairs: Sequence[str] | None = None,
    as_of_ms: int = DEFAULT_AS_OF_MS,
    lookback_days: int | None = Training.lookback_days,
    trials: int = Training.trials,
    folds: int = Training.folds,
    max_mae_excess: float = Training.max_mae_excess,
) -> DataFrame:
    """Tune all regressors per pair, select the best by cross-validation, and publish it if it passes the promotion gate.

    Selection never uses the test set, so the best model's test error and the gate are free of selection bias. Returns
    the stored leaderboard: one row per pair and regressor, with its best hyperparameters as JSON.
    """
    store = ModelStore(output or new_run_dir(spark, "tuned-selection"))
    settings = Training(
        lookback_days=lookback_days,
        candidate=TUNED_CANDIDATE,
        trials=trials,
        folds=folds,
        max_mae_excess=max_mae_excess,
        profile=False,
    )
    runs_df = _filter_fitted_runs(
        _train_on_stored_table(spark, data_dir, store, [as_of_ms], settings, pairs)
    )
    leaderboard_df = store.read_report(spark, "standings").join(
        runs_df.select("run_id", "baseline_mae", "promoted"), "run_id"
    )
    return leaderboard_df.select(
        *("pair", "position", "candidate", "trials"),
        to_json("parameters").alias("parameters"),
        *("validation_mae", "test_mae", "baseline_mae"),
        ((col("position") == 1) & col("promoted")).alias("published"),
    )


def train_tree_ensembles(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    pairs: Sequence[str] | None = None,
    as_of_ms: int = DEFAULT_AS_OF_MS,
    lookback_days: int | None = Training.lookback_days,
    train_ratio: float = Training.train_ratio,
    forest_trees: int = Training.forest_trees,
    boosted_trees: int = Training.boosted_trees,
    max_mae_excess: float = Training.max_mae_excess,
) -> DataFrame:
    """Train a random forest and boosted trees per pair, and publish the better model if it passes the promotion gate.

    Both models are saved with the run, then reloaded to produce the returned forecasts for every example.
    """
    store = ModelStore(output or new_run_dir(spark, "tree-ensembles"))
    settings = Training(
        lookback_days=lookback_days,
        train_ratio=train_ratio,
        candidate=BETTER_ENSEMBLE,
        trials=0,
        forest_trees=forest_trees,
        boosted_trees=boosted_trees,
        max_mae_excess=max_mae_excess,
        profile=False,
    )
    runs_df = _filter_fitted_runs(
        _train_on_stored_table(spark, data_dir, store, [as_of_ms], settings, pairs)
    )
    promotion_status_df = runs_df.select(
        "run_id", when(col("promoted"), col("learner")).alias("published")
    )
    candidates_df = store.read_report(spark, "contenders").join(
        promotion_status_df, "run_id"
    )

    indicators_df = filter_series(
        read_table(spark, data_dir, "technical_indicators"),
        settings.candle_seconds,
        pairs,
    )
    examples_df = split_runs(
        label_runs(indicators_df, [as_of_ms], settings), settings
    ).to_frame()
    for learner in ("forest", "boosted"):
        models_df = candidates_df.where(col("learner") == learner).select(
            "pair", "published", "intercept", "terms", "tree"
        )
        scored_df = scoring.Scorer.of(models_df).score(
            examples_df.drop("published"), ["pair"]
        )
        examples_df = scored_df.withColumnRenamed("predicted_price", f"{learner}_price")
    return examples_df.select(
        *WINDOW_KEY, "split", "target", "forest_price", "boosted_price", "published"
    )


def early_stopped_boosting(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    pairs: Sequence[str] | None = None,
    as_of_ms: int = DEFAULT_AS_OF_MS,
    max_trees: int = 200,
    patience: int = 5,
    max_mae_excess: float = Training.max_mae_excess,
) -> DataFrame:
    """Train boosted trees per pair with early stopping, and publish the models that pass the promotion gate.

    The latest training rows are the validation set. Pairs with a strong signal get many trees; pure noise yields few or
    none, which is equivalent to the baseline. ``passes`` is the number of scans of a pair's rows during training.
    """
    settings = Training(
        candidate="boosted_trees",
        trials=0,
        boosted_trees=max_trees,
        patience=patience,
        max_mae_excess=max_mae_excess,
        profile=False,
    )
    store = ModelStore(output or new_run_dir(spark, "early-stopped-boosting"))
    runs_df = _filter_fitted_runs(
        _train_on_stored_table(spark, data_dir, store, [as_of_ms], settings, pairs)
    )
    return runs_df.select(
        "pair",
        "kept_trees",
        "passes",
        *_EVALUATION_COLUMNS,
        "promoted",
        "model_version",
    )


def train_own_model(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    model: Regressor | SparkRegressor | str = MOMENTUM,
    pairs: Sequence[str] | None = None,
    as_of_ms: int = DEFAULT_AS_OF_MS,
    lookback_days: int | None = Training.lookback_days,
    train_ratio: float = Training.train_ratio,
    trials: int = 10,
    max_mae_excess: float = Training.max_mae_excess,
) -> DataFrame:
    """Run tuning, the promotion gate and versioning per pair for a custom model or a named built-in model.

    ``penalties`` lists the value of the model's first tuned hyperparameter in each trial, and ``cv_maes`` each trial's
    cross-validation MAE. The run records contain all hyperparameters.
    """
    settings = Training(
        lookback_days=lookback_days,
        train_ratio=train_ratio,
        candidate=model,
        trials=trials,
        max_mae_excess=max_mae_excess,
        profile=False,
    )
    store = ModelStore(output or new_run_dir(spark, "own-model"))
    return _filter_fitted_runs(
        _train_on_stored_table(spark, data_dir, store, [as_of_ms], settings, pairs)
    ).select(
        "pair",
        "train_rows",
        "test_rows",
        transform(
            "trial_results", lambda trial: map_values(trial["parameters"])[0]
        ).alias("penalties"),
        col("trial_results.mean_mae").alias("cv_maes"),
        "test_mae",
        "baseline_mae",
        "promoted",
    )


def scheduled_retraining(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    times_ms: Sequence[int] = _LAST_THREE_HOURS,
) -> DataFrame:
    """Retrain on a rolling 10-day window at each timestamp, registering a version whenever the promotion gate passes."""
    store = _create_seeded_model_store(spark, data_dir, output)
    settings = Training(finished_only=True, trials=0, profile=False)
    runs_df = _train_on_stored_table(spark, data_dir, store, times_ms, settings)
    return _filter_fitted_runs(runs_df).select(
        "as_of_ms", "pair", *_EVALUATION_COLUMNS, "model_version"
    )


def train_publish_score(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    as_of_ms: int = DEFAULT_AS_OF_MS,
) -> DataFrame:
    """Train on the stored table, publish the promoted models, then reload them to score new indicator messages."""
    output = output or new_run_dir(spark, "train-and-score")
    store = ModelStore(f"{output}/models")
    log_table = prediction_log(f"{output}/predictions")
    settings = Training(lookback_days=None, trials=0, profile=False)
    runs_df = _train_on_stored_table(spark, data_dir, store, [as_of_ms], settings)

    updates_df = drop_incomplete(
        filter_series(read_table(spark, data_dir, "indicator_updates"), 60),
        FEATURE_COLUMNS,
    )
    promotion_lookup = Lookup.of(
        _filter_fitted_runs(runs_df).select("pair", "run_id", "promoted")
    )
    fresh_df = materialize(
        promotion_lookup.join(revisions.filter_fresh_rows(updates_df), ["pair"])
    )
    scorer = scoring.Scorer.of(
        store.registry.read(spark).where(col("created_ms") == as_of_ms)
    )
    predictions_df = scoring.predictions(
        fresh_df, scorer, col("received_ms"), on=["run_id", "model_name"]
    )
    log_table.append_new(predictions_df, "seq", "model_version")

    logged_df = log_table.read(spark).join(
        predictions_df, ["seq", "model_version"], "left_semi"
    )
    scored_df = fresh_df.join(logged_df.select("seq", "predicted_price"), "seq", "left")
    forecasts_df = scored_df.withColumn("predicted_ts_ms", scoring.predicted_time())
    return forecasts_df.select(
        "seq", "pair", "promoted", "predicted_price", "predicted_ts_ms"
    )


def trades_to_trained_model(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    as_of_ms: int = DEFAULT_AS_OF_MS,
) -> DataFrame:
    """Aggregate raw trades into candles, write the indicator table, then train and evaluate a model per pair."""
    output = output or new_run_dir(spark, "trades-to-models")
    table = indicator_table(f"{output}/indicators", layout=by_day)
    table.rebuild(with_indicators(build_candles(read_table(spark, data_dir, "trades"))))
    settings = Training(
        lookback_days=None, allow_negative_close=True, trials=0, profile=False
    )
    runs_df = train(
        table.read(spark),
        ModelStore(f"{output}/models"),
        [as_of_ms],
        settings,
        table.path,
    )
    return _filter_fitted_runs(runs_df).select("pair", *_EVALUATION_COLUMNS)


def _train_on_stored_table(
    spark: SparkSession,
    data_dir: str,
    store: ModelStore,
    times_ms: Sequence[int],
    settings: Training,
    pairs: Sequence[str] | None = None,
) -> DataFrame:
    table_name = "technical_indicators"
    indicators_df = filter_series(
        read_table(spark, data_dir, table_name), settings.candle_seconds, pairs
    )
    return train(
        indicators_df, store, times_ms, settings, f"{data_dir}/{table_name}.parquet"
    )


def _load_models(
    spark: SparkSession, data_dir: str, registry_path: str | None
) -> DataFrame:
    if registry_path:
        return registry.open_registry(registry_path).read(spark)
    return read_table(spark, data_dir, "model_registry")


def _fit_default_huber(training_set: TrainingSet) -> DataFrame:
    return training_set.fit(
        selection.with_settings(training_set.sizes, selection.candidate("huber"))
    )


def _filter_fitted_runs(runs_df: DataFrame) -> DataFrame:
    return runs_df.where(col("status").isin("promoted", "rejected"))


def _save_results(
    results_df: DataFrame, output: str | None, job_name: str
) -> DataFrame:
    spark = results_df.sparkSession
    table = PartitionedTable(
        output or new_run_dir(spark, job_name), results_df.schema, by_pair_bucket
    )
    table.rebuild(results_df)
    return table.read(spark)


def _create_seeded_model_store(
    spark: SparkSession, data_dir: str, output: str | None
) -> ModelStore:
    store = ModelStore(output or new_run_dir(spark, "models"))
    store.registry.append_new(
        read_table(spark, data_dir, "model_registry"), "model_name", "model_version"
    )
    return store


BASELINE_FORECAST_SQL = f"""
    SELECT pair, count(*) AS test_rows, avg(abs(target - close)) AS baseline_mae
    FROM {sql.EXAMPLES} WHERE split = 'test' GROUP BY pair"""

PROMOTION_GATE_SQL = f"""
    WITH scored AS (
        SELECT pair, model_version, close, target, {sql.PREDICTED_PRICE} AS predicted_price
        FROM {sql.EXAMPLES} JOIN model_registry ON model_name = replace(pair, '/', '-') || '_60_300'
        WHERE split = 'test')
    SELECT pair, model_version,
           if(count(predicted_price) = count(*), avg(abs(target - predicted_price)), NULL) AS model_mae,
           avg(abs(target - close)) AS baseline_mae, coalesce(model_mae <= 1.5 * baseline_mae, false) AS promoted
    FROM scored GROUP BY pair, model_version"""

_PERMUTED_FEATURES_SQL = ", ".join(
    f"if(feature = '{name}', partner.{name}, own.{name}) AS {name}"
    for name in FEATURE_COLUMNS
)

FEATURE_IMPORTANCE_SQL = f"""
    WITH tested AS (SELECT *, position - train_rows - 1 AS place, count(*) OVER (PARTITION BY pair) AS test_rows
                    FROM {sql.EXAMPLES} WHERE split = 'test'),
         latest AS (SELECT * FROM model_registry
                    QUALIFY row_number() OVER (PARTITION BY model_name ORDER BY model_version DESC, run_id DESC) = 1),
         trials AS (SELECT *, unnest(list_append(list_distinct([term.feature FOR term IN terms]), NULL)) AS feature
                    FROM latest),
         variants AS (SELECT own.pair, own.test_rows, own.target, model_version, intercept, terms, feature, {_PERMUTED_FEATURES_SQL}
                      FROM tested AS own
                      JOIN tested AS partner
                        ON partner.pair = own.pair AND partner.place = (own.place + own.test_rows // 2) % own.test_rows
                      JOIN trials ON model_name = replace(own.pair, '/', '-') || '_60_300'),
         errors AS (SELECT pair, model_version, test_rows, feature, if(count(miss) = count(*), avg(miss), NULL) AS mae
                    FROM (SELECT *, abs(target - {sql.PREDICTED_PRICE}) AS miss FROM variants) GROUP BY ALL)
    SELECT pair, model_version, test_rows, intact.mae AS model_mae, traded.feature, traded.mae AS permuted_mae,
           traded.mae - intact.mae AS mae_increase
    FROM errors AS intact JOIN errors AS traded USING (pair, model_version, test_rows)
    WHERE intact.feature IS NULL AND traded.feature IS NOT NULL"""

FORECAST_INTERVALS_SQL = f"""
    WITH tested AS (SELECT *, position - train_rows - count(*) OVER (PARTITION BY pair) // 2 AS past_middle
                    FROM {sql.EXAMPLES} WHERE split = 'test'),
         latest AS (SELECT * FROM model_registry
                    QUALIFY row_number() OVER (PARTITION BY model_name ORDER BY model_version DESC, run_id DESC) = 1),
         scored AS (SELECT * FROM (SELECT *, {sql.PREDICTED_PRICE} AS predicted_price
                                   FROM tested JOIN latest ON model_name = replace(pair, '/', '-') || '_60_300')
                    WHERE predicted_price IS NOT NULL),
         margins AS (SELECT pair, list_sort(list(abs(target - predicted_price)))[(9 * count(*) + 18) // 10] AS margin
                     FROM scored WHERE past_middle <= 0 GROUP BY pair)
    SELECT pair, window_start_ms, window_end_ms, model_version, target, predicted_price,
           predicted_price - margin AS lower_price, predicted_price + margin AS upper_price
    FROM scored LEFT JOIN margins USING (pair) WHERE past_middle >= 5"""

MODEL_VERSIONS_SQL = """
    WITH series AS (
        SELECT DISTINCT pair, candle_seconds, replace(pair, '/', '-') || '_' || candle_seconds || '_300' AS model_name
        FROM technical_indicators WHERE candle_seconds IS NOT NULL)
    SELECT pair, candle_seconds, model_name, count(run_id) AS versions, max(model_version) AS latest_version,
           arg_max(run_id, model_version) AS run_id,
           arg_max([term.feature FOR term IN terms], model_version) AS features
    FROM series LEFT JOIN model_registry USING (model_name) GROUP BY ALL"""
