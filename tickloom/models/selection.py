"""Model selection and hyperparameter tuning."""

from collections.abc import Mapping
from dataclasses import replace
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    asc_nulls_last,
    coalesce,
    col,
    inline,
    lit,
    row_number,
    size,
    struct,
    transform,
    try_divide,
    try_element_at,
    var_pop,
    when,
)

from tickloom.functions.numbers import floor_div
from tickloom.models.fitting import TrainingSet
from tickloom.models.search import NumericParam, Search, SearchSpace, BooleanParam
from tickloom.operators.examples import held_out, with_folds


class ModelSettings(NamedTuple):
    """A model's learner and hyperparameters. Defaults to Huber regression; the last four fields are for ensembles."""

    learner: str = "huber"
    epsilon: float = 1.35
    alpha: float = 0.0001
    max_iter: int = 100
    tol: float = 1e-5
    fit_intercept: bool = True
    trees: int = 0
    depth: int = 0
    rate: float = 0.0
    patience: int = 0


CANDIDATES = {
    "least_squares": ModelSettings("ridge", alpha=0.0),
    "ridge": ModelSettings("ridge", alpha=1.0),
    "lasso": ModelSettings("lasso", alpha=0.001, max_iter=1000, tol=1e-4),
    "huber": ModelSettings(),
    "decision_tree": ModelSettings("tree"),
    "random_forest": ModelSettings("forest", trees=30, depth=5),
    "boosted_trees": ModelSettings("boosted", trees=30, depth=3, rate=0.1),
}
LINEAR_CANDIDATES = {
    name: CANDIDATES[name] for name in ("least_squares", "ridge", "lasso", "huber")
}

# Search ranges for the Huber hyperparameters.
EPSILON_RANGE = (1.0, 99_999_999.0)
ALPHA_RANGE = (0.01, 1.0)
MAX_ITER_RANGE = (100, 1000)
TOL_RANGE = (0.0001, 0.01)

# Search space for each regressor with tunable hyperparameters.
SPACES: dict[str, SearchSpace] = {
    "huber": (
        NumericParam("epsilon", *EPSILON_RANGE, default=1.35, skew=4),
        NumericParam("alpha", *ALPHA_RANGE, default=ALPHA_RANGE[0]),
        NumericParam("max_iter", *MAX_ITER_RANGE, default=MAX_ITER_RANGE[0]),
        NumericParam("tol", *TOL_RANGE, default=TOL_RANGE[0]),
        BooleanParam("fit_intercept", default=True),
    ),
    "ridge": (NumericParam("alpha", 0.001, 10_000.0, default=1.0),),
    "lasso": (NumericParam("alpha", 0.00001, 0.1, default=0.001),),
    "random_forest": (NumericParam("depth", 1, 8, default=5, log=False),),
    "boosted_trees": (
        NumericParam("rate", 0.005, 0.5, default=0.1),
        NumericParam("depth", 1, 5, default=3, log=False),
    ),
}


def candidate(name: str) -> ModelSettings:
    """Look up a candidate regressor's settings by name."""
    if name not in CANDIDATES:
        raise ValueError(
            f"unknown regressor {name!r}; choose one of {', '.join(CANDIDATES)}"
        )
    return CANDIDATES[name]


def with_settings(sizes_df: DataFrame, settings: ModelSettings) -> DataFrame:
    """Add the settings as literal columns, producing one training job per pair."""
    return sizes_df.withColumns(
        {field: lit(value) for field, value in settings._asdict().items()}
    )


def with_options(
    sizes_df: DataFrame, name_col: str, options: Mapping[int | str, ModelSettings]
) -> DataFrame:
    """Explode each pair into one training job per option, with the option's name in ``name_col``."""
    records = [
        {name_col: name, **settings._asdict()} for name, settings in options.items()
    ]
    structs = [
        struct(*(lit(value).alias(field) for field, value in option.items()))
        for option in records
    ]
    return sizes_df.select("*", inline(array(*structs)))


def build_search(name: str, trials: int, folds: int = 3) -> Search:
    """Build a regressor's hyperparameter search. With no trials or no search space, its settings are left unchanged."""
    return (
        Search(SPACES[name], trials, folds)
        if trials and name in SPACES
        else Search(folds=folds)
    )


def tune_candidates(
    training: TrainingSet,
    candidates: Mapping[str, ModelSettings],
    trials: int,
    folds: int = 3,
) -> DataFrame:
    """Tune and fit every ``candidate`` for every pair, adding its rank by ``validation_mae`` as ``position``.

    ``validation_mae`` is the best trial's error on expanding-window folds of the training set. Each fold is scaled and
    fitted on earlier rows only, and the test set is excluded. A candidate not in ``SPACES`` is evaluated once, untuned.
    All searches share one shuffle of the examples. Trials are numbered consecutively across a pair's candidates in the
    order given, which also breaks ties.
    """
    searches = {
        name: replace(build_search(name, trials, folds), trials=max(trials, 1))
        for name in candidates
    }
    tuned_df = training.fit(
        with_options(training.sizes, "candidate", candidates), searches
    )
    pair_window = Window.partitionBy(*training.keys)
    input_order = array_position(lit(list(candidates)), col("candidate"))
    num_trials = size("trial_results")
    best_mae = array_min("trial_results.mean_mae")
    ranked_df = tuned_df.select(
        "*",
        best_mae.alias("validation_mae"),
        row_number()
        .over(pair_window.orderBy(best_mae.asc_nulls_last(), input_order))
        .alias("position"),
        (F.sum(num_trials).over(pair_window.orderBy(input_order)) - num_trials)
        .cast("int")
        .alias("earlier"),
    )
    renumbered_trials = transform(
        "trial_results", lambda x: x.withField("trial", x["trial"] + col("earlier"))
    )
    return ranked_df.withColumn("trial_results", renumbered_trials).drop("earlier")


def trial_scores(
    training: TrainingSet, tuned_df: DataFrame, folds: int = 3
) -> DataFrame:
    """Return the settings, fold errors and ``is_best`` flag for each pair and ``trial`` of a built-in model."""
    dtypes = dict(tuned_df.dtypes)
    trials_df = tuned_df.select(
        *training.keys, *ModelSettings._fields, "train_rows", inline("trial_results")
    )
    param_cols = (
        coalesce(
            try_element_at("parameters", lit(name)).cast(dtypes[name]), name
        ).alias(name)
        for name in ModelSettings._fields
    )
    fold_rows = floor_div("train_rows", folds + 1).alias("fold_rows")
    scores_df = trials_df.select(
        *training.keys, "trial", *param_cols, fold_rows, "fold_maes", "mean_mae"
    )
    rank_window = Window.partitionBy(*training.keys).orderBy(
        asc_nulls_last("mean_mae"), "trial"
    )
    return scores_df.withColumn("is_best", row_number().over(rank_window) == 1)


def rank_candidates(
    training: TrainingSet, candidates: Mapping[str, ModelSettings] = CANDIDATES
) -> DataFrame:
    """Fit each candidate per pair and return its test metrics, with its rank by RMSE as ``position``."""
    return rank_fitted(
        training, training.fit(with_options(training.sizes, "candidate", candidates))
    )


def rank_fitted(training: TrainingSet, fitted_df: DataFrame) -> DataFrame:
    """Rank already fitted models by test RMSE within each pair, breaking ties by ``candidate`` name."""
    variance_df = (
        held_out(training.examples)
        .groupBy(*training.keys)
        .agg(
            when(F.min("target") < F.max("target"), var_pop("target")).alias(
                "target_variance"
            )
        )
    )
    num_rows = col("test_rows")
    degrees_of_freedom = num_rows - len(training.features) - 1
    unexplained_ratio = try_divide(col("test_rmse") ** 2, "target_variance")
    rank_window = Window.partitionBy(*training.keys).orderBy(
        asc_nulls_last("test_rmse"), "candidate"
    )
    return fitted_df.join(variance_df, training.keys).select(
        *training.keys,
        "candidate",
        "test_rows",
        "test_mae",
        "test_rmse",
        when(
            degrees_of_freedom > 0,
            1 - unexplained_ratio * (num_rows - 1) / degrees_of_freedom,
        ).alias("adjusted_r2"),
        row_number().over(rank_window).alias("position"),
    )
