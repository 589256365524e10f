"""Rule-based RSI forecast that needs no training: predicts a rise when oversold and a fall when overbought."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    isnull,
    lit,
    size,
    struct,
    when,
)
from pyspark.sql.types import ArrayType

from tickloom.functions.numbers import finite_or_null
from tickloom.functions.payloads import to_json_object
from tickloom.functions.signals import rsi_label
from tickloom.functions.symbols import is_blank
from tickloom.functions.times import DAY_MS, MINUTE_MS
from tickloom.operators.messages import SCHEMA_VERSION, decode_trusted
from tickloom.operators.quality import Checks, flag
from tickloom.operators.rows import with_optimization_barrier, nullify_non_finite
from tickloom.schemas import CANDLE_SCHEMA, INT, LONG, TEXT, record


class ForecastParams(NamedTuple):
    price_factor: float
    confidence: float
    strength: float


# Forecast parameters per RSI signal, the fallback for a missing close, and the model metadata added to each record.
FORECAST_PARAMS_BY_SIGNAL = {
    "OVERSOLD": ForecastParams(1.02, 0.7, 0.5),
    "OVERBOUGHT": ForecastParams(0.98, 0.7, -0.5),
    "NEUTRAL": ForecastParams(1.0, 0.5, 0.0),
}
DEFAULT_CLOSE = 100.0
MODEL_METADATA = {
    "model_name": "dummy_rsi_model",
    "model_version": "1.0.0",
    "prediction_horizon_minutes": 5,
    "features_used": ["rsi_14", "close"],
    "prediction_type": "price_direction",
    "schema_version": SCHEMA_VERSION,
}

FORECAST_NUMERIC_COLUMNS = ("prediction_value", "confidence_score", "signal_strength")
FORECAST_COLUMNS = (
    "pair",
    "prediction_timestamp_ms",
    *FORECAST_NUMERIC_COLUMNS,
    *MODEL_METADATA,
)

_NON_STRING_TYPES = {
    "prediction_timestamp_ms": LONG,
    "prediction_horizon_minutes": INT,
    "features_used": ArrayType(TEXT),
}
_FORECAST_MESSAGE_SCHEMA = record(
    **{name: _NON_STRING_TYPES.get(name, TEXT) for name in FORECAST_COLUMNS},
    input_indicators=CANDLE_SCHEMA
)


def with_rule_forecast(indicators_df: DataFrame) -> DataFrame:
    """Add ``rsi_signal``, the predicted price, confidence and signal strength. A missing RSI is treated as neutral."""

    def lookup_param(field: str) -> Column:
        cases = (
            when(col("rsi_signal") == signal, getattr(params, field))
            for signal, params in FORECAST_PARAMS_BY_SIGNAL.items()
        )
        return coalesce(*cases)

    close = coalesce(finite_or_null("close"), lit(DEFAULT_CLOSE))
    return indicators_df.withColumn(
        "rsi_signal", rsi_label(finite_or_null("rsi_14"))
    ).withColumns(
        {
            "prediction_value": finite_or_null(close * lookup_param("price_factor")),
            "confidence_score": lookup_param("confidence"),
            "signal_strength": lookup_param("strength"),
        }
    )


def forecast_checks(now_ms: Column) -> Checks:
    """Return the data quality checks that block a forecast record from being published."""
    return {
        "missing_pair": isnull("pair"),
        "value_not_positive": ~(col("prediction_value") > 0).eqNullSafe(True),
        "confidence_out_of_range": ~col("confidence_score").between(0, 1),
        "signal_out_of_range": ~col("signal_strength").between(-1, 1),
        "horizon_not_positive": col("prediction_horizon_minutes") <= 0,
        "no_features": size("features_used") == 0,
        "unnamed_model": is_blank("model_name") | is_blank("model_version"),
        "implausible_time": F.abs(col("prediction_timestamp_ms") - now_ms) > DAY_MS,
    }


def build_forecast_records(indicators_df: DataFrame) -> DataFrame:
    """Add all forecast columns, timestamped with ``received_ms``, plus ``violations`` and ``is_valid``."""
    metadata_columns = {name: lit(value) for name, value in MODEL_METADATA.items()}
    forecasts_df = with_optimization_barrier(
        with_rule_forecast(indicators_df), *FORECAST_NUMERIC_COLUMNS
    )
    records_df = forecasts_df.withColumns(
        {"prediction_timestamp_ms": col("received_ms"), **metadata_columns}
    )
    return flag(records_df, forecast_checks(col("received_ms")))


def encode_forecasts(records_df: DataFrame, input_columns: Sequence[str]) -> DataFrame:
    """Add ``msg_key`` and a JSON ``payload`` of the record and its inputs, with forecast values cast to strings."""
    fields = [
        (
            col(name).cast("string").alias(name)
            if name in FORECAST_NUMERIC_COLUMNS
            else name
        )
        for name in FORECAST_COLUMNS
    ]
    payload = to_json_object(*fields, struct(*input_columns).alias("input_indicators"))
    return nullify_non_finite(records_df).withColumns(
        {"msg_key": col("pair"), "payload": payload}
    )


def decode_forecasts(messages_df: DataFrame) -> DataFrame:
    """Deserialize messages from ``encode_forecasts`` into records with their ``seq`` and input candle."""
    records_df = decode_trusted(messages_df, _FORECAST_MESSAGE_SCHEMA).select(
        "seq", *_FORECAST_MESSAGE_SCHEMA.names
    )
    return records_df.withColumns(
        {name: col(name).cast("double") for name in FORECAST_NUMERIC_COLUMNS}
    )


def to_predictions(records_df: DataFrame) -> DataFrame:
    """Convert decoded forecast records to the prediction log schema for comparison with model predictions."""
    horizon_ms = col("prediction_horizon_minutes") * MINUTE_MS
    return records_df.select(
        "seq",
        col("prediction_value").alias("predicted_price"),
        "pair",
        col("prediction_timestamp_ms").alias("ts_ms"),
        "model_name",
        "model_version",
        (col("input_indicators.window_end_ms") + horizon_ms).alias("predicted_ts_ms"),
    )


def backtest(labelled_df: DataFrame) -> DataFrame:
    """Count actual price rises and falls, and compute the rule and baseline MAE, per pair and RSI signal."""
    close, target = col("close"), col("target")
    valid_df = labelled_df.where(target.isNotNull() & (finite_or_null(close) > 0))
    return (
        with_rule_forecast(valid_df)
        .groupBy("pair", "rsi_signal")
        .agg(
            count("*").alias("forecasts"),
            count_if(target > close).alias("rises"),
            count_if(target < close).alias("falls"),
            avg(F.abs(target - col("prediction_value"))).alias("rule_mae"),
            avg(F.abs(target - close)).alias("baseline_mae"),
        )
    )
