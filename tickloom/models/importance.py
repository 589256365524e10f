"""Permutation feature importance for stored models: the increase in error when a feature's values are permuted.

The method only needs predictions, so it applies equally to forests, boosted trees, linear models and custom models.
Instead of permuting randomly, it swaps values between the two halves of the test set (Fisher, Rudin and Dominici, 2019).
This is deterministic and avoids giving a time series row the nearly identical value of an adjacent row.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    avg,
    col,
    collect_list,
    every,
    explode,
    expr,
    inline,
    isnull,
    lit,
    struct,
    when,
)

from tickloom.functions.numbers import floor_div
from tickloom.models.own import Regressor
from tickloom.models.registry import choose_version
from tickloom.models.scoring import Scorer, filter_by_horizon, with_model_name
from tickloom.operators.lookup import Lookup
from tickloom.schemas import FEATURE_COLUMNS
from tickloom.sources.scratch import materialize


def permutation_importance(
    test_rows: DataFrame,
    models: DataFrame,
    candle_seconds: int = 60,
    horizon_seconds: int = 300,
    version: int | None = None,
    own: Sequence[Regressor] = (),
) -> DataFrame:
    """Return ``model_mae``, ``permuted_mae`` and their difference, ``mae_increase``, per pair and model feature.

    ``test_rows`` is the held-out side of the train/test split. Uses the given model ``version``, or the latest by default;
    pairs without a model are dropped. An MAE is null if any of its predictions is undefined. An increase of 0 or less
    means that the feature did not help on these rows. Correlated features, such as prices and their averages, are still
    permuted one at a time, so each can appear more important than the group as a whole.

    The self-join is keyed on pair and position, which avoids skew from high-volume pairs. Rows are exploded per feature
    only after that join, and errors are aggregated map-side. The exploded rows are never shuffled unless there are too
    many models to broadcast.
    """
    selected_models = materialize(
        choose_version(
            filter_by_horizon(models, candle_seconds, horizon_seconds), version
        )
    )
    lookup = Lookup.of(
        selected_models.select(
            "model_name", array_distinct("terms.feature").alias("used")
        )
    )
    inputs = with_model_name(
        _with_permuted_features(test_rows), candle_seconds, horizon_seconds
    )
    scored = Scorer.of(selected_models, own=own).score(
        _explode_permutations(lookup.join(inputs, ["model_name"])), ["model_name"]
    )

    error = F.abs(col("target") - col("predicted_price"))
    is_unpermuted = isnull("feature")
    errors = scored.groupBy("pair", "model_version", "feature").agg(
        F.count("*").alias("test_rows"),
        when(every(error.isNotNull()), avg(error)).alias("permuted_mae"),
    )
    by_model = errors.groupBy("pair", "model_version", "test_rows").agg(
        F.max(when(is_unpermuted, col("permuted_mae"))).alias("model_mae"),
        collect_list(when(~is_unpermuted, struct("feature", "permuted_mae"))).alias(
            "features"
        ),
    )
    by_feature = by_model.select(
        "pair", "model_version", "test_rows", "model_mae", inline("features")
    )
    return by_feature.withColumn("mae_increase", col("permuted_mae") - col("model_mae"))


def _with_permuted_features(test_rows: DataFrame) -> DataFrame:
    """Add a ``partner`` struct holding the features circularly shifted by half of the pair's test set."""
    row_index = col("position") - col("train_rows") - 1
    count = col("row_count") - col("train_rows")
    df = materialize(
        test_rows.select(
            "pair",
            "target",
            *FEATURE_COLUMNS,
            row_index.alias("place"),
            count.alias("count"),
        )
    )
    partners = df.select("pair", "place", struct(*FEATURE_COLUMNS).alias("partner"))
    shifted_index = (col("place") + floor_div("count", 2)) % col("count")
    return df.withColumn("place", shifted_index).join(partners, ["pair", "place"])


def _explode_permutations(df: DataFrame) -> DataFrame:
    """Emit one row per ``feature`` in ``used``, taking its value from ``partner``, plus the original with a null ``feature``."""
    feature = explode(array_append("used", lit(None).cast("string")))
    values = (
        expr(f"if(feature = '{name}', partner.{name}, {name})").alias(name)
        for name in FEATURE_COLUMNS
    )
    return df.withColumn("feature", feature).select(
        "pair", "model_name", "feature", "target", *values
    )
