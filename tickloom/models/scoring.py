"""Scores rows with stored models. Built-in models are rows of parameters, so scoring is a join and an expression."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import reduce

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_position,
    array_repeat,
    array_size,
    arrays_zip,
    avg,
    bit_count,
    coalesce,
    col,
    collect_set,
    count,
    every,
    forall,
    get,
    isnotnull,
    isnull,
    lit,
    sequence,
    transform,
    try_add,
    try_divide,
    when,
)

from tickloom.functions.numbers import finite_or_null, named_struct
from tickloom.functions.symbols import model_name
from tickloom.functions.times import SECOND_MS
from tickloom.models.learners import Learner
from tickloom.models.own import MAX_PIPELINES, Regressor
from tickloom.models.own_scoring import apply_learners, apply_pipeline
from tickloom.operators import revisions
from tickloom.operators.lookup import Lookup
from tickloom.operators.rows import with_optimization_barrier, filter_series
from tickloom.schemas import FEATURE_COLUMNS, MODEL_EXTRAS_SCHEMA

# Maximum fraction by which a model's MAE may exceed the naive (unchanged price) baseline and still be promoted.
MAX_MAE_EXCESS = 0.5

OUTCOMES = ("ignored", "stale", "no_model", "failed", "scored")


@dataclass(frozen=True)
class Scorer:
    """Loads models once and applies them to any number of DataFrames or micro-batches."""

    models: Lookup
    features: tuple[str, ...]
    has_trees: bool = False
    learners: Mapping[str, Learner] = field(default_factory=dict)
    pipelines: Mapping[str, PipelineModel] = field(default_factory=dict)

    @classmethod
    def of(
        cls,
        models: DataFrame,
        features: Sequence[str] = FEATURE_COLUMNS,
        own: Sequence[Regressor] = (),
    ) -> Scorer:
        """Build a scorer from models with ``intercept``, ``terms``, key columns and any ``MODEL_EXTRAS_SCHEMA`` fields.

        The registry does not store code, so custom regressors must be passed in ``own`` to score with their models.

        Terms may list any features in any order. They are flattened once per model into a slope and a center column per
        known feature, so scoring a row is a simple sum in generated code. Unused features have a null center.
        """

        def weighted_sum_sql(expr: str) -> str:
            return f"aggregate(terms, 0D, (total, term) -> total + try_divide(term.weight, term.scale) * ({expr}))"

        def center_sql(feature: str) -> str:
            return f"get(terms, int(array_position(terms.feature, {feature})) - 1).mean"

        # A duplicated feature is centered on its first mean, and the intercept is adjusted to compensate.
        all_features_known = forall(
            "terms", lambda term: term.feature.isin(list(features))
        )
        intercept = F.expr(
            f"intercept + {weighted_sum_sql(center_sql('term.feature') + ' - term.mean')}"
        )
        linear_cols = {"intercept": when(all_features_known, intercept)}
        for name in features:
            linear_cols[f"_slope_{name}"] = F.expr(
                weighted_sum_sql(f"int(term.feature = '{name}')")
            )
            linear_cols[f"_centre_{name}"] = F.expr(center_sql(f"'{name}'"))
        if not set(MODEL_EXTRAS_SCHEMA.names) & set(models.columns):
            return cls(
                Lookup.of(models.withColumns(linear_cols).drop("terms")),
                tuple(features),
            )

        missing_fields = (
            extra for extra in MODEL_EXTRAS_SCHEMA if extra.name not in models.columns
        )
        null_cols = {
            extra.name: lit(None).cast(extra.dataType) for extra in missing_fields
        }
        lookup = Lookup.of(
            models.withColumns(null_cols)
            .withColumns(linear_cols | _tree_parts(features))
            .drop("terms", "tree")
        )
        has_trees, kinds, has_pipelines = lookup.table.agg(
            count("_leaves") > 0,
            collect_set(when(isnotnull("state"), col("kind"))),
            count("location") > 0,
        ).first()
        learners = {
            regressor.name: regressor.learner
            for regressor in own
            if regressor.name in kinds
        }
        if unknown := set(kinds) - set(learners):
            raise ValueError(
                f"models of the kind {', '.join(sorted(unknown))} need their regressor to be scored"
            )
        return cls(
            lookup,
            tuple(features),
            has_trees,
            learners,
            _load_pipelines(lookup.table) if has_pipelines else {},
        )

    def score(self, df: DataFrame, on: Sequence[str], how: str = "inner") -> DataFrame:
        """Join rows to their models and add ``predicted_price``, which is null where it is undefined or not finite.

        With ``how="left"``, rows without a matching model are kept. Streaming DataFrames are supported.
        """
        linear_terms = (
            f"if(_centre_{x} IS NULL, 0, _slope_{x} * ({x} - _centre_{x}))"
            for x in self.features
        )
        price = F.expr(f"intercept + ({' + '.join(linear_terms)})")
        # Tree traversal does not support codegen, so only add it to the plan when there are tree models.
        if self.has_trees:
            price += when(isnull("_leaves"), 0.0).otherwise(_leaf_sum(self.features))
        models_df = self.models.table
        internal_cols = [
            name
            for name in models_df.columns
            if name[0] == "_" or name in ("intercept", *MODEL_EXTRAS_SCHEMA.names)
        ]
        joined_df = self.models.join(df, on, how)
        custom_dfs = []
        if self.learners:
            id_cols = [
                name for name in models_df.columns if name not in (*internal_cols, *on)
            ]
            stateful_models = replace(
                self.models, table=models_df.where(isnotnull("state"))
            )
            custom_dfs.append(
                apply_learners(df, on, stateful_models, self.learners, id_cols)
            )
        for location, pipeline in self.pipelines.items():
            custom_dfs.append(
                apply_pipeline(
                    joined_df.where(col("location") == location).drop(*internal_cols),
                    pipeline,
                )
            )
        scored_df = (
            joined_df.where(isnull("kind")) if custom_dfs else joined_df
        ).withColumn("predicted_price", finite_or_null(price))
        return reduce(
            DataFrame.unionByName,
            custom_dfs,
            with_optimization_barrier(
                scored_df.drop(*internal_cols), "predicted_price"
            ),
        )


def _load_pipelines(models: DataFrame) -> dict[str, PipelineModel]:
    locations = (
        models.select("location").dropna().distinct().limit(MAX_PIPELINES + 1).collect()
    )
    if len(locations) > MAX_PIPELINES:
        raise ValueError(
            f"one scorer can apply {MAX_PIPELINES} MLlib pipelines; choose fewer pairs or versions"
        )
    return {location: PipelineModel.load(location) for (location,) in sorted(locations)}


def _tree_parts(features: Sequence[str]) -> dict[str, Column]:
    """Return the columns needed for tree traversal. Each term's ``slot`` is its index in ``features``."""

    def build_scaling(term: Column) -> Column:
        feature_index = (array_position(lit(list(features)), term["feature"]) - 1).cast(
            "int"
        )
        return named_struct(slot=feature_index, mean=term["mean"], scale=term["scale"])

    num_trees = array_size("tree.leaves") - array_size("tree.cuts")
    num_nodes = try_divide(array_size("tree.cuts"), num_trees).cast("int")
    return {
        **{f"_{name}": col("tree")[name] for name in ("split_terms", "cuts", "leaves")},
        "_scaling": when(isnotnull("tree"), transform("terms", build_scaling)),
        "_trees": sequence(lit(0), num_trees - 1),
        "_nodes": num_nodes,
        # A perfect binary tree of depth d has 2^d - 1 internal nodes, so the bit count gives the depth.
        "_levels": array_repeat(lit(0), bit_count(num_nodes)),
    }


def _leaf_sum(features: Sequence[str]) -> Column:
    """Traverse each tree in a row's model and sum the resulting leaf values."""
    num_nodes = col("_nodes")

    def standardize(values: Column) -> Column:
        return transform(
            "_scaling",
            lambda term: try_divide(get(values, term.slot) - term.mean, term.scale),
        )

    def traverse_trees(scaled: Column) -> Column:
        def add_leaf(acc: Column, tree: Column) -> Column:
            def descend(node: Column, _level: Column) -> Column:
                term_index, threshold = (
                    get(name, tree * num_nodes + node)
                    for name in ("_split_terms", "_cuts")
                )
                return 2 * node + 1 + (get(scaled, term_index) >= threshold).cast("int")

            return acc + get(
                "_leaves",
                tree * (num_nodes + 1)
                + aggregate("_levels", lit(0), descend)
                - num_nodes,
            )

        return aggregate("_trees", lit(0.0), add_leaf)

    # Wrap the features in a single-element array so they are assembled and scaled once per row, not at every node.
    return transform(
        transform(array(array(*features).cast("array<double>")), standardize),
        traverse_trees,
    )[0]


def scoring_columns(models: DataFrame) -> list[str]:
    """Return the model columns needed for scoring. Tables with only linear models may omit the extra columns."""
    return [
        "model_version",
        "intercept",
        "terms",
        *(name for name in MODEL_EXTRAS_SCHEMA.names if name in models.columns),
    ]


def with_terms(
    fitted_df: DataFrame, features: Sequence[str] = FEATURE_COLUMNS
) -> DataFrame:
    """Add ``terms``, the storage format for a fitted model's features, scaling and weights."""
    arrays = {
        "feature": lit(list(features)),
        **{name: col(f"{name}s") for name in ("mean", "scale", "weight")},
    }
    return fitted_df.withColumn(
        "terms", arrays_zip(*(values.alias(name) for name, values in arrays.items()))
    )


def filter_by_horizon(
    models: DataFrame, candle_seconds: int, horizon_seconds: int
) -> DataFrame:
    """Filter stored models to the given candle size and horizon."""
    return models.where(
        col("model_name").endswith(f"_{candle_seconds}_{horizon_seconds}")
    )


def with_model_name(
    df: DataFrame, candle_seconds: int, horizon_seconds: int
) -> DataFrame:
    return df.withColumn(
        "model_name", model_name("pair", candle_seconds, horizon_seconds)
    )


def predicted_time(candle_seconds: int = 60, horizon_seconds: int = 300) -> Column:
    """Return the forecast's target timestamp: the row's window end plus the horizon."""
    return try_add(
        "window_start_ms", lit((candle_seconds + horizon_seconds) * SECOND_MS)
    )


def predictions(
    df: DataFrame,
    scorer: Scorer,
    issued_ms: Column,
    candle_seconds: int = 60,
    horizon_seconds: int = 300,
    on: Sequence[str] = ("model_name",),
) -> DataFrame:
    """Add the prediction record columns, dropping rows with no model or no finite prediction."""
    keyed_df = with_model_name(
        filter_series(df, candle_seconds), candle_seconds, horizon_seconds
    )
    scored_df = scorer.score(keyed_df, on).where(isnotnull("predicted_price"))
    return scored_df.withColumns(
        _record_fields(issued_ms, candle_seconds, horizon_seconds)
    )


def change_outcomes(
    changes: DataFrame,
    scorer: Scorer,
    candle_seconds: int = 60,
    horizon_seconds: int = 300,
) -> DataFrame:
    """Add the prediction record columns and an ``outcome`` to every change record from the indicator table.

    The outcome is the first match among ``ignored`` (no new values for this candle size), ``stale``,
    ``no_model`` (no model for the pair), ``failed`` (no finite prediction) and ``scored``.
    """
    is_relevant = (
        revisions.is_insert_or_postimage() & (col("candle_seconds") == candle_seconds)
    ).eqNullSafe(True)
    is_fresh = revisions.is_fresh().eqNullSafe(True)
    join_key = when(
        is_relevant & is_fresh, model_name("pair", candle_seconds, horizon_seconds)
    )
    conditions = (
        ~is_relevant,
        ~is_fresh,
        isnull("model_version"),
        isnull("predicted_price"),
        lit(True),
    )
    outcome = coalesce(
        *(when(condition, label) for condition, label in zip(conditions, OUTCOMES))
    )
    scored_df = scorer.score(
        changes.withColumn("model_name", join_key), ["model_name"], "left"
    ).withColumn("outcome", outcome)
    return scored_df.withColumns(
        _record_fields(col("received_ms"), candle_seconds, horizon_seconds)
    )


def _record_fields(
    issued_ms: Column, candle_seconds: int, horizon_seconds: int
) -> dict[str, Column]:
    return {
        "ts_ms": issued_ms.cast("long"),
        "model_version": col("model_version").cast("string"),
        "predicted_ts_ms": predicted_time(candle_seconds, horizon_seconds),
    }


def is_promotable(
    model_mae: Column, baseline_mae: Column, max_excess: float = MAX_MAE_EXCESS
) -> Column:
    """Check that the MAE is at most ``1 + max_excess`` times the baseline's. A zero baseline requires a zero MAE."""
    return (model_mae <= (1 + max_excess) * baseline_mae).eqNullSafe(True)


def evaluate_versions(
    test_df: DataFrame,
    models: DataFrame,
    candle_seconds: int = 60,
    horizon_seconds: int = 300,
    max_excess: float = MAX_MAE_EXCESS,
    own: Sequence[Regressor] = (),
) -> DataFrame:
    """Return the test MAE, baseline MAE and promotion decision for each pair and model version.

    Errors are partially aggregated in the scoring stage, so the scored rows are never shuffled or materialized.
    """
    versions_df = filter_by_horizon(models, candle_seconds, horizon_seconds)
    scorer = Scorer.of(
        versions_df.select("model_name", *scoring_columns(versions_df)), own=own
    )
    abs_error = F.abs(col("target") - col("predicted_price"))
    metrics_df = (
        scorer.score(
            with_model_name(test_df, candle_seconds, horizon_seconds), ["model_name"]
        )
        .groupBy("pair", "model_version")
        .agg(
            when(every(abs_error.isNotNull()), avg(abs_error)).alias("model_mae"),
            avg(F.abs(col("target") - col("close"))).alias("baseline_mae"),
        )
    )
    return metrics_df.withColumn(
        "promoted", is_promotable(col("model_mae"), col("baseline_mae"), max_excess)
    )
