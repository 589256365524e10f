"""Build training examples from the stored indicator table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from tickloom.operators import examples
from tickloom.operators.rows import filter_series, nullify_non_finite
from tickloom.operators.series import Series
from tickloom.plans import DEFAULT_AS_OF_MS
from tickloom.plans import sql_parts as sql
from tickloom.schemas import (
    DOUBLE,
    FEATURE_COLUMNS,
    INDICATOR_ROW_SCHEMA,
    LONG,
    MEASURE_COLUMNS,
    TEXT,
    WINDOW_KEY,
    record,
)
from tickloom.sources.catalog import read_table
from tickloom.sources.scratch import new_run_dir
from tickloom.sources.tables import PartitionedTable, by_day, by_pair_bucket

_EXAMPLE_SCHEMA = record(
    pair=TEXT,
    window_start_ms=LONG,
    window_end_ms=LONG,
    **dict.fromkeys([*MEASURE_COLUMNS, "target"], DOUBLE),
)


def load_labelled_rows(spark: SparkSession, data_dir: str) -> Series:
    """Load one-minute indicator rows with the close price five minutes ahead as the target."""
    return examples.label(read_table(spark, data_dir, "technical_indicators"))


def load_complete_examples(spark: SparkSession, data_dir: str) -> Series:
    return examples.complete(load_labelled_rows(spark, data_dir))


def load_split_examples(spark: SparkSession, data_dir: str) -> Series:
    return examples.split(load_complete_examples(spark, data_dir))


def scan_training_window(
    spark: SparkSession,
    data_dir: str,
    as_of_ms: int = DEFAULT_AS_OF_MS,
    lookback_days: int = 10,
) -> DataFrame:
    """Return the one-minute rows in the lookback window, numbered chronologically per pair."""
    recent_df = read_table(spark, data_dir, "technical_indicators").where(
        examples.started_within(as_of_ms, lookback_days)
    )
    numbered_df = examples.to_time_series(recent_df).numbered().to_frame()
    return nullify_non_finite(numbered_df).select(
        *INDICATOR_ROW_SCHEMA.names, "position"
    )


def future_target(
    spark: SparkSession, data_dir: str, horizon_seconds: int = 300
) -> DataFrame:
    """Label the rows of every candle interval with the close price one forecast horizon ahead."""
    labelled_df = examples.label_all_sizes(
        read_table(spark, data_dir, "technical_indicators"), horizon_seconds
    )
    return nullify_non_finite(
        labelled_df.select(
            *WINDOW_KEY, "candle_seconds", "close", "target", "target_window_start_ms"
        )
    )


def training_frame(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Store the complete rows of features and target as ``examples``, and list ``pairs-without-examples``."""
    output = output or new_run_dir(spark, "training-frame")
    examples_table = PartitionedTable(f"{output}/examples", _EXAMPLE_SCHEMA, by_day)
    examples_table.rebuild(load_complete_examples(spark, data_dir).to_frame())

    indicators_df = filter_series(
        read_table(spark, data_dir, "technical_indicators"), 60
    )
    pair_counts_df = indicators_df.groupBy("pair").agg(count("*").alias("stored_rows"))
    unmatched_df = pair_counts_df.join(
        examples_table.read(spark).select("pair").distinct(), "pair", "left_anti"
    )
    PartitionedTable(
        f"{output}/pairs-without-examples", unmatched_df.schema, by_pair_bucket
    ).rebuild(unmatched_df)
    return examples_table.read(spark)


def chronological_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each pair's examples chronologically into training and test sets."""
    split_examples = examples.split(
        load_complete_examples(spark, data_dir).narrowed("close", "target")
    )
    return split_examples.to_frame().select(
        *WINDOW_KEY, "position", "split", "close", "target"
    )


def expanding_folds(spark: SparkSession, data_dir: str, folds: int = 3) -> DataFrame:
    """Assign each pair's training rows to expanding-window cross-validation folds to avoid look-ahead bias."""
    split_examples = examples.split(load_complete_examples(spark, data_dir).narrowed())
    return examples.fold_roles(split_examples, folds).select(
        *WINDOW_KEY, "fold", "position", "role"
    )


def standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize all features using each pair's training-set mean and standard deviation."""
    scaled_df = examples.standardize(load_split_examples(spark, data_dir))
    return scaled_df.select(
        *WINDOW_KEY, "split", *(f"z_{name}" for name in FEATURE_COLUMNS), "target"
    )


_KEY_SQL = "pair, window_start_ms, window_end_ms"

TRAINING_WINDOW_SQL = f"""
    SELECT *, row_number() OVER (PARTITION BY pair ORDER BY window_start_ms, window_end_ms) AS position
    FROM {sql.cleaned("technical_indicators")}
    WHERE candle_seconds = 60 AND window_start_ms > {DEFAULT_AS_OF_MS} - 10 * 86400000"""

FUTURE_TARGET_SQL = f"""
    SELECT {_KEY_SQL}, candle_seconds, close, lead(close, ceil(300 / candle_seconds)::BIGINT) OVER series AS target,
           lead(window_start_ms, ceil(300 / candle_seconds)::BIGINT) OVER series AS target_window_start_ms
    FROM {sql.cleaned("technical_indicators")} WHERE candle_seconds > 0
    WINDOW series AS (PARTITION BY pair, candle_seconds ORDER BY window_start_ms, window_end_ms)"""

TRAINING_FRAME_SQL = f"SELECT {', '.join(_EXAMPLE_SCHEMA.names)} FROM {sql.EXAMPLES}"

CHRONOLOGICAL_SPLIT_SQL = (
    f"SELECT {_KEY_SQL}, position, split, close, target FROM {sql.EXAMPLES}"
)

EXPANDING_FOLDS_SQL = f"""
    SELECT {_KEY_SQL}, fold, position, if(position <= train_rows - (3 - fold) * fold_rows, 'train', 'validate') AS role
    FROM (SELECT *, train_rows // 4 AS fold_rows, unnest([0, 1, 2]) AS fold FROM {sql.EXAMPLES})
    WHERE fold_rows > 0 AND position <= train_rows - (2 - fold) * fold_rows"""

_SCALER_STATS_SQL = ", ".join(
    f"avg({name}) AS mean_{name}, if(min({name}) = max({name}), 1, stddev_pop({name})) AS deviation_{name}"
    for name in FEATURE_COLUMNS
)

STANDARDIZED_FEATURES_SQL = f"""
    WITH examples AS {sql.EXAMPLES},
    scalers AS (SELECT pair, {_SCALER_STATS_SQL} FROM examples WHERE split = 'train' GROUP BY pair)
    SELECT {_KEY_SQL}, split, {", ".join(f"({c} - mean_{c}) / deviation_{c} AS z_{c}" for c in FEATURE_COLUMNS)}, target
    FROM examples JOIN scalers USING (pair)"""
