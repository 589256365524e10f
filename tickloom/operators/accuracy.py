"""Accuracy metrics that compare logged predictions with actual close prices.

The join keys are pair and window end time, so a high-volume pair is distributed across all tasks.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit, try_subtract

from tickloom.functions.numbers import finite_or_null, floor_to
from tickloom.functions.times import HOUR_MS, SECOND_MS


def error_by_model(
    predictions: DataFrame, candles: DataFrame, candle_seconds: int = 60
) -> DataFrame:
    """Compute the logged and matched prediction counts and the mean absolute error per pair and model version."""
    abs_error = F.abs(finite_or_null("predicted_price") - col("actual"))
    return (
        _with_close(predictions, candles, "actual", candle_seconds, seconds_earlier=0)
        .groupBy("pair", "model_name", "model_version")
        .agg(
            count("*").alias("logged"),
            count(abs_error).alias("matched"),
            avg(abs_error).alias("mae"),
        )
    )


def error_by_hour(
    predictions: DataFrame,
    candles: DataFrame,
    candle_seconds: int = 60,
    horizon_seconds: int = 300,
) -> DataFrame:
    """Compute the MAE of the predictions and of a naive no-change baseline per pair and target hour."""
    with_actual = _with_close(
        predictions, candles, "actual", candle_seconds, seconds_earlier=0
    )
    with_baseline = _with_close(
        with_actual,
        candles,
        "baseline",
        candle_seconds,
        seconds_earlier=horizon_seconds,
    )
    predicted = finite_or_null("predicted_price")
    actual = col("actual")
    baseline = col("baseline")
    return (
        with_baseline.where(
            predicted.isNotNull() & actual.isNotNull() & baseline.isNotNull()
        )
        .groupBy("pair", floor_to("predicted_ts_ms", HOUR_MS).alias("hour_start_ms"))
        .agg(
            count("*").alias("matched"),
            avg(F.abs(predicted - actual)).alias("mae"),
            avg(F.abs(baseline - actual)).alias("baseline_mae"),
        )
    )


def _with_close(
    predictions: DataFrame,
    candles: DataFrame,
    output_col: str,
    candle_seconds: int,
    seconds_earlier: int,
) -> DataFrame:
    """Add the close of the window that ends ``seconds_earlier`` before the predicted time, or null if unmatched."""
    closes = candles.where(
        try_subtract("window_end_ms", "window_start_ms") == candle_seconds * SECOND_MS
    ).select("pair", "window_end_ms", finite_or_null("close").alias(output_col))
    window_end_ms = try_subtract("predicted_ts_ms", lit(seconds_earlier * SECOND_MS))
    with_join_key = predictions.withColumn("window_end_ms", window_end_ms)
    return with_join_key.join(closes, ["pair", "window_end_ms"], "left").drop(
        "window_end_ms"
    )
