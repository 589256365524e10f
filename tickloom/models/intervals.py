"""Prediction intervals for any stored model, using split conformal prediction (Lei et al., 2018).

A model's absolute errors on held-out rows determine the interval width needed to reach a target coverage of future
prices. The method only needs predictions, so it applies equally to trees, linear models and custom models. Coverage
holds only while the error distribution is stable, so a drop in coverage is also a signal to retrain.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tickloom.functions.numbers import floor_div
from tickloom.models.own import Regressor
from tickloom.models.registry import choose_version
from tickloom.models.scoring import Scorer, filter_by_horizon, with_model_name
from tickloom.operators.lookup import Lookup
from tickloom.operators.series import Series
from tickloom.schemas import WINDOW_BOUNDS, WINDOW_KEY
from tickloom.sources.scratch import materialize

COVERAGE_PERCENT = 90


def calibrate_margins(
    scored: DataFrame, coverage_percent: int = COVERAGE_PERCENT
) -> DataFrame:
    """Compute each pair's interval half-width, ``margin``, from windows with a ``target`` and a ``predicted_price``.

    Given ``n`` errors, the margin is the one at rank ``ceil((n + 1) * coverage)``, found exactly with a blockwise running
    count. Pairs with too few errors to reach that rank (fewer than nine at 90%) are dropped.
    """
    if not 0 < coverage_percent < 100:
        raise ValueError(
            f"the coverage must lie between 0 and 100 percent, got {coverage_percent}"
        )
    errors = scored.select(
        *WINDOW_KEY, F.abs(col("target") - col("predicted_price")).alias("margin")
    ).dropna()
    ranked = (
        Series.of(errors, ["pair"], ["margin", *WINDOW_BOUNDS])
        .numbered("rank", "count")
        .to_frame()
    )
    quantile_rank = floor_div((col("count") + 1) * coverage_percent + 99, 100)
    return ranked.where(col("rank") == quantile_rank).select("pair", "margin")


def with_intervals(forecasts: DataFrame, margins: DataFrame) -> DataFrame:
    """Add ``lower_price`` and ``upper_price``, which are null for pairs without a margin. Supports streaming input."""
    price = col("predicted_price")
    margin = col("margin")
    joined = Lookup.of(margins).join(forecasts, ["pair"], "left")
    return joined.withColumns(
        {"lower_price": price - margin, "upper_price": price + margin}
    ).drop("margin")


def backtest_intervals(
    test_rows: DataFrame,
    models: DataFrame,
    coverage_percent: int = COVERAGE_PERCENT,
    candle_seconds: int = 60,
    horizon_seconds: int = 300,
    version: int | None = None,
    own: Sequence[Regressor] = (),
) -> DataFrame:
    """Calibrate on the first half of each pair's test rows and return forecasts with intervals for the later rows.

    Intervals start one horizon after the calibration set ends, once its last target is known. Uses the given model
    ``version``, or the latest by default. Pairs without a model and rows without a finite forecast are dropped.
    """
    scorer = Scorer.of(
        choose_version(
            filter_by_horizon(models, candle_seconds, horizon_seconds), version
        ),
        own=own,
    )
    scored = scorer.score(
        with_model_name(test_rows, candle_seconds, horizon_seconds), ["model_name"]
    )
    midpoint_offset = (
        col("position") - floor_div(col("row_count") + col("train_rows"), 2)
    ).alias("past_middle")
    df = materialize(
        scored.select(
            *WINDOW_KEY, "model_version", "target", "predicted_price", midpoint_offset
        ).dropna()
    )
    margins = calibrate_margins(df.where(col("past_middle") <= 0), coverage_percent)
    evaluation_rows = df.where(col("past_middle") * candle_seconds >= horizon_seconds)
    return with_intervals(evaluation_rows.drop("past_middle"), margins)
