"""Data drift detection: compare current training examples with those available when a model was created.

Drift is measured by the population stability index (PSI) over the deciles of the model's reference data. Deciles are
exact and come from a cumulative count over the distinct values, so no task holds all values of a long series.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    inline,
    isnotnull,
    isnull,
    least,
    lit,
    ln,
    max_by,
    struct,
    try_subtract,
    when,
)

from tickloom.functions.numbers import floor_div, named_struct
from tickloom.functions.symbols import model_name
from tickloom.functions.times import DAY_MS, utc_date
from tickloom.operators import examples
from tickloom.operators.lookup import Lookup
from tickloom.operators.rows import filter_series
from tickloom.operators.series import Series, running_sum
from tickloom.schemas import FEATURE_COLUMNS
from tickloom.sources.scratch import meanwhile
from tickloom.sources.tables import PartitionedTable, by_pair_bucket

BINS = 10

# Lower bound on a bin's share, which keeps the PSI finite when the bin is empty in one dataset.
MIN_SHARE = 0.0001


@dataclass(frozen=True)
class DriftCheck:
    """Drift check settings: the models to check, the lookback period, and the minimum PSI that counts as drift."""

    lookback_days: int = 10
    threshold: float = 0.1
    candle_seconds: int = 60
    horizon_seconds: int = 300
    features: tuple[str, ...] = FEATURE_COLUMNS

    def __post_init__(self) -> None:
        if self.lookback_days < 1 or not self.threshold >= 0:
            raise ValueError(
                "lookback days must be positive, and the threshold must not be negative"
            )

    @property
    def model_name(self) -> Column:
        return model_name("pair", self.candle_seconds, self.horizon_seconds)


class DriftResult(NamedTuple):
    """``columns`` has a row per compared pair and column; ``uncompared`` has each skipped pair, with its ``reason``."""

    as_of_ms: int
    columns: DataFrame
    uncompared: DataFrame

    def store(self, path: str) -> DataFrame:
        """Write ``report/<as_of_ms>`` and ``uncompared-pairs/<as_of_ms>``, and read the report back.

        Rerunning overwrites the results for this ``as_of_ms`` only.
        """
        spark = self.columns.sparkSession
        report = PartitionedTable(
            f"{path}/report/{self.as_of_ms}", self.columns.schema, by_pair_bucket
        )
        skipped = PartitionedTable(
            f"{path}/uncompared-pairs/{self.as_of_ms}",
            self.uncompared.schema,
            by_pair_bucket,
        )
        with meanwhile(spark, [lambda: skipped.rebuild(self.uncompared)]):
            report.rebuild(self.columns)
        return report.read(spark)


def measure_drift(
    indicators: DataFrame,
    models: DataFrame,
    as_of_ms: int,
    config: DriftCheck = DriftCheck(),
    pairs: Sequence[str] | None = None,
) -> DriftResult:
    """Compare each pair's examples as of ``as_of_ms`` with those as of the creation of its latest model.

    Each dataset, including its targets, uses only the windows that had closed by its own as-of time. A pair is compared
    only if both datasets have an example. A pair requested in ``pairs`` that has no rows is reported as uncompared.
    """
    latest_version = max_by(
        struct("model_version", "created_ms"), struct("model_version", "run_id")
    ).alias("newest")
    latest_models = Lookup.of(
        models.groupBy("model_name")
        .agg(latest_version)
        .select("model_name", "newest.*")
    )

    def with_model(df: DataFrame) -> DataFrame:
        return latest_models.join(
            df.withColumn("model_name", config.model_name), ["model_name"], "left"
        )

    earliest_ms = latest_models.table.agg(
        least(F.min("created_ms"), lit(as_of_ms))
    ).first()[0]
    recent_indicators = _prune_to_lookback(
        filter_series(indicators, config.candle_seconds, pairs), earliest_ms, config
    )
    combined = _reference_and_current_examples(
        with_model(recent_indicators), as_of_ms, config
    )

    is_reference = col("is_reference")
    columns = [*config.features, "target"]
    psi_scores = stability_indices(
        combined.where(is_reference),
        combined.rows.where(~is_reference),
        ["pair"],
        columns,
    )
    key_columns = [
        lit(as_of_ms).cast("long").alias("as_of_ms"),
        "pair",
        "model_name",
        "model_version",
    ]
    count_columns = ["reference_rows", "current_rows"]
    drifted = (col("psi") >= config.threshold).alias("drifted")

    counts = combined.rows.groupBy("pair").agg(
        count_if(is_reference).alias("reference_rows"),
        count_if(~is_reference).alias("current_rows"),
    )
    reason = (
        when(isnull("model_version"), "no_model")
        .when(col("reference_rows") == 0, "no_reference_data")
        .when(col("current_rows") == 0, "no_current_data")
    )
    all_pairs = (
        with_model(_select_pairs(indicators, pairs))
        .join(counts, "pair", "left")
        .fillna(0, count_columns)
    )
    return DriftResult(
        as_of_ms=as_of_ms,
        columns=with_model(psi_scores).select(
            *key_columns, "column_name", *count_columns, "psi", drifted
        ),
        uncompared=all_pairs.select(
            *key_columns, *count_columns, reason.alias("reason")
        ).where(isnotnull("reason")),
    )


def stability_indices(
    reference: Series, current: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Compute ``reference_rows``, ``current_rows`` and ``psi`` per column for each group present in both datasets.

    Values must be finite. A value equal to a decile falls in the lower bin, so repeated deciles leave empty bins, which
    do not affect the PSI. The current rows are never sorted, only counted with partial aggregation before the shuffle.
    """
    group_keys = [*keys, "column_name"]
    value = col("value")

    def unpivot_columns(df: DataFrame) -> DataFrame:
        doubles = df.selectExpr(
            *keys, *(f"double({name}) AS {name}" for name in columns)
        )
        return doubles.unpivot(list(keys), list(columns), "column_name", "value")

    value_counts = unpivot_columns(reference.rows).groupBy(*group_keys, "value").count()
    ranked = reference.derive(value_counts, group_keys, ["value"]).running(
        up_to=running_sum("count", total="total")
    )
    decile_filters = [
        col("up_to") > floor_div(edge * (col("total") - 1), BINS)
        for edge in range(1, BINS)
    ]
    deciles = Lookup.of(
        ranked.rows.groupBy(*group_keys).agg(
            array(*(F.min(when(cond, value)) for cond in decile_filters)).alias(
                "edges"
            ),
            array(*(F.min(when(cond, col("up_to"))) for cond in decile_filters)).alias(
                "reference_up_to"
            ),
            F.sum("count").alias("reference_rows"),
        )
    )
    current_counts = (
        deciles.join(unpivot_columns(current), group_keys)
        .groupBy(*group_keys)
        .agg(
            array(
                *(count_if(value <= col("edges")[edge]) for edge in range(BINS - 1))
            ).alias("current_up_to"),
            count("*").alias("current_rows"),
        )
    )
    psi = sum(
        (cur - ref) * ln(cur / ref)
        for cur, ref in zip(_bin_shares("current"), _bin_shares("reference"))
    )
    return deciles.join(current_counts, group_keys).select(
        *group_keys, "reference_rows", "current_rows", psi.alias("psi")
    )


def _bin_shares(dataset: str) -> list[Column]:
    """Return the share of a dataset's rows in each bin, from its cumulative counts at the bin edges."""
    total = col(f"{dataset}_rows")
    cumulative_counts = [
        lit(0),
        *(col(f"{dataset}_up_to")[edge] for edge in range(BINS - 1)),
        total,
    ]
    return [
        greatest((upper - lower) / total, lit(MIN_SHARE))
        for lower, upper in pairwise(cumulative_counts)
    ]


def _lookback_start(time_ms: Column, config: DriftCheck) -> Column:
    """Return the exclusive lower bound on window start times, clamped to the minimum 64-bit integer on overflow."""
    return coalesce(
        try_subtract(time_ms.cast("long"), lit(config.lookback_days * DAY_MS)),
        lit(-(2**63)),
    )


def _prune_to_lookback(
    df: DataFrame, earliest_ms: int, config: DriftCheck
) -> DataFrame:
    """Drop rows before the earliest lookback period, using filters that prune row groups and ``day`` partitions."""
    start = _lookback_start(lit(earliest_ms), config)
    if "day" in df.columns:
        df = df.where(~(col("day") < utc_date(start)).eqNullSafe(True))
    return df.where(col("window_start_ms") > start)


def _reference_and_current_examples(
    df: DataFrame, as_of_ms: int, config: DriftCheck
) -> Series:
    """Build the complete reference and current examples in a single scan, flagged by ``is_reference``."""
    as_of_times = array(
        named_struct(is_reference=lit(True), time_ms=col("created_ms")),
        named_struct(is_reference=lit(False), time_ms=lit(as_of_ms).cast("long")),
    )
    time_ms = col("time_ms")
    base_columns = [
        "pair",
        "candle_seconds",
        "window_start_ms",
        "window_end_ms",
        "close",
    ]
    exploded = df.select(
        *dict.fromkeys([*base_columns, *config.features]), inline(as_of_times)
    )
    is_recent = col("window_start_ms") > _lookback_start(time_ms, config)
    in_range = exploded.where(is_recent & (col("window_end_ms") <= time_ms)).drop(
        "time_ms"
    )
    labelled = examples.label(
        in_range,
        config.candle_seconds,
        config.horizon_seconds,
        ["pair", "is_reference"],
    )
    return examples.complete(labelled, config.features).materialized()


def _select_pairs(indicators: DataFrame, pairs: Sequence[str] | None) -> DataFrame:
    if pairs is None:
        return indicators.select("pair").distinct()
    return indicators.sparkSession.createDataFrame(
        [(pair,) for pair in set(pairs)], "pair string"
    )
