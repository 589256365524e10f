"""The model registry: an append-only table with one row per model name and version."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    isnotnull,
    lit,
    max_by,
    row_number,
    struct,
)

from tickloom.functions.symbols import model_name
from tickloom.models.scoring import scoring_columns
from tickloom.schemas import EXTENDED_MODEL_SCHEMA, MODEL_EXTRAS_SCHEMA, SERIES_KEY
from tickloom.sources.tables import AppendLog


def open_registry(path: str) -> AppendLog:
    return AppendLog(
        path, EXTENDED_MODEL_SCHEMA, optional=tuple(MODEL_EXTRAS_SCHEMA.names)
    )


def publish(registry: AppendLog, models: DataFrame) -> None:
    """Append models to the registry, assigning the next version numbers per model name in ``created_ms`` order.

    Publishing is idempotent: a ``run_id`` that is already registered is skipped. Concurrent writers to the same
    registry are not supported.
    """
    existing_df = registry.read(models.sparkSession)
    latest_df = existing_df.groupBy("model_name").agg(
        F.max("model_version").alias("highest")
    )
    version_offset = row_number().over(
        Window.partitionBy("model_name").orderBy("created_ms", "run_id")
    )
    new_df = models.join(existing_df.select("run_id"), "run_id", "left_anti").join(
        latest_df, "model_name", "left"
    )
    registry.append(
        new_df.withColumn("model_version", coalesce("highest", lit(0)) + version_offset)
    )


def choose_version(models: DataFrame, version: int | None = None) -> DataFrame:
    """Return the given version of each model, or the latest if none is given. The highest ``run_id`` breaks ties."""
    return _latest_version_per_key(
        models if version is None else models.where(col("model_version") == version),
        "model_name",
    )


def latest_versions_as_of(models: DataFrame, timestamps_ms: Sequence[int]) -> DataFrame:
    """Return the latest version of each model as of each timestamp, with the timestamp in ``as_of_ms``."""
    as_of_df = models.withColumn(
        "as_of_ms", explode(lit(list(timestamps_ms)).cast("array<long>"))
    )
    return _latest_version_per_key(
        as_of_df.where(col("created_ms") <= col("as_of_ms")), "model_name", "as_of_ms"
    )


def versions_by_series(
    indicators: DataFrame, models: DataFrame, horizon_seconds: int = 300
) -> DataFrame:
    """Return each stored series' model name, version count, and latest version with its run ID and features."""
    series_df = (
        indicators.select(*SERIES_KEY).where(isnotnull("candle_seconds")).distinct()
    )
    stats_df = models.groupBy("model_name").agg(
        count("*").alias("versions"),
        F.max("model_version").alias("latest_version"),
        max_by("run_id", "model_version").alias("run_id"),
        max_by("terms.feature", "model_version").alias("features"),
    )
    keyed_df = series_df.withColumn(
        "model_name", model_name("pair", col("candle_seconds"), horizon_seconds)
    )
    return (
        keyed_df.join(stats_df, "model_name", "left")
        .fillna(0, ["versions"])
        .select(*SERIES_KEY, *stats_df.columns)
    )


def _latest_version_per_key(models: DataFrame, *keys: str) -> DataFrame:
    agg_exprs = (
        max_by(name, struct("model_version", "run_id")).alias(name)
        for name in scoring_columns(models)
    )
    return models.groupBy(*keys).agg(*agg_exprs)
