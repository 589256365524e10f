"""Build training examples from indicator rows: label, clean, split and scale them without look-ahead leakage.

The steps are chained through a ``Series``, so they share one shuffle unless a pair has too many rows for one task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    collect_list,
    explode,
    floor,
    lead,
    lit,
    posexplode,
    sort_array,
    stddev_pop,
    when,
)

from tickloom.functions.numbers import ceil_div, finite_or_null, floor_div, named_struct
from tickloom.functions.times import DAY_MS
from tickloom.operators.lookup import Lookup
from tickloom.operators.rows import filter_series, is_complete
from tickloom.operators.series import Series
from tickloom.schemas import FEATURE_COLUMNS, SERIES_KEY, WINDOW_BOUNDS
from tickloom.sources.scratch import materialize

MAX_HORIZON_SECONDS = 86_400
MIN_TRAIN_RATIO, MAX_TRAIN_RATIO = 0.1, 0.9


def check_horizon(horizon_seconds: int) -> int:
    if not 1 <= horizon_seconds <= MAX_HORIZON_SECONDS:
        raise ValueError(
            f"the horizon must be between 1 and {MAX_HORIZON_SECONDS} seconds, got {horizon_seconds}"
        )
    return horizon_seconds


def check_train_ratio(train_ratio: float) -> float:
    if not MIN_TRAIN_RATIO <= train_ratio <= MAX_TRAIN_RATIO:
        raise ValueError(
            f"the train ratio must be between {MIN_TRAIN_RATIO} and {MAX_TRAIN_RATIO}, got {train_ratio}"
        )
    return train_ratio


def started_within(as_of_ms: Column | int, lookback_days: int) -> Column:
    """Return whether a window started less than ``lookback_days`` before ``as_of_ms``."""
    return col("window_start_ms") > as_of_ms - lookback_days * DAY_MS


def to_time_series(
    indicators: DataFrame, candle_seconds: int = 60, keys: Sequence[str] = ("pair",)
) -> Series:
    """Filter to one candle size and return a time-ordered series per pair."""
    return Series.of(filter_series(indicators, candle_seconds), keys, WINDOW_BOUNDS)


def label(
    indicators: DataFrame,
    candle_seconds: int = 60,
    horizon_seconds: int = 300,
    keys: Sequence[str] = ("pair",),
) -> Series:
    """Build each pair's time series for one candle size and add the ``target`` column."""
    return with_target(
        to_time_series(indicators, candle_seconds, keys),
        candle_seconds,
        horizon_seconds,
    )


def with_target(
    series: Series, candle_seconds: int = 60, horizon_seconds: int = 300
) -> Series:
    """Add ``target``, the close one horizon ahead. The horizon is counted in rows, so gaps in the data lengthen it."""
    lead_offset = -(-check_horizon(horizon_seconds) // candle_seconds)
    return series.lead(lead_offset, target="close").with_columns(
        target=finite_or_null("target")
    )


def label_all_sizes(indicators: DataFrame, horizon_seconds: int = 300) -> DataFrame:
    """Label all candle sizes at once, as in ``label``, and add the target's window start as ``target_window_start_ms``."""
    valid_df = indicators.where(col("candle_seconds") > 0)
    lead_offset = ceil_div(lit(check_horizon(horizon_seconds)), col("candle_seconds"))
    # F.lead needs a constant offset. Any number of candle sizes gives at most 2 * sqrt(horizon) distinct offsets.
    offsets = sorted(
        offset for (offset,) in valid_df.select(lead_offset).distinct().collect()
    ) or [1]

    def add_targets(df: DataFrame, window: WindowSpec) -> DataFrame:
        def lead_by_horizon(name: str) -> Column:
            return coalesce(
                *(
                    when(lead_offset == offset, lead(name, offset).over(window))
                    for offset in offsets
                )
            )

        return df.withColumns(
            {
                "target": lead_by_horizon("close"),
                "target_window_start_ms": lead_by_horizon("window_start_ms"),
            }
        )

    labelled = Series.of(valid_df, SERIES_KEY, WINDOW_BOUNDS).looking_ahead(
        offsets[-1], ["close"], add_targets
    )
    return labelled.to_frame().withColumn("target", finite_or_null("target"))


def complete(labelled: Series, features: Sequence[str] = FEATURE_COLUMNS) -> Series:
    """Drop labelled rows that are missing the target or any feature."""
    return labelled.where(is_complete(labelled.rows, [*features, "target"]))


def train_count(row_count: Column, train_ratio: float = 0.8) -> Column:
    """Return the size of a pair's training set."""
    return floor(row_count * check_train_ratio(train_ratio))


def split(examples: Series, train_ratio: float = 0.8) -> Series:
    """Add ``position``, the pair's ``row_count`` and ``train_rows``, and a chronological train/test ``split``."""
    numbered = examples.numbered(total="row_count")
    with_train_size = numbered.with_columns(
        train_rows=train_count(col("row_count"), train_ratio)
    )
    return with_train_size.with_columns(
        split=when(is_training_row(), "train").otherwise("test")
    )


def is_training_row() -> Column:
    return col("position") <= col("train_rows")


def held_out(examples: Series) -> DataFrame:
    """Return the test set from the output of ``split``."""
    return examples.to_frame().where(~is_training_row())


def with_folds(df: DataFrame, num_folds: int = 3) -> DataFrame:
    """Explode each row by ``fold``. A fold trains on the first ``fit_rows`` and validates on the next ``fold_rows``.

    The validation blocks are the last blocks of a pair's ``train_rows``. Pairs with too few training rows are dropped.
    """
    if num_folds < 1:
        raise ValueError(f"there must be at least one fold, got {num_folds}")
    return (
        df.withColumn("fold_rows", floor_div("train_rows", num_folds + 1))
        .where(col("fold_rows") > 0)
        .withColumn("fold", explode(lit(list(range(num_folds)))))
        .withColumn(
            "fit_rows", col("train_rows") - (num_folds - col("fold")) * col("fold_rows")
        )
    )


def fold_roles(examples: Series, num_folds: int = 3) -> DataFrame:
    """Return the split examples used in each cross-validation fold, with a ``role`` of ``train`` or ``validate``."""
    position = col("position")
    fit_rows = col("fit_rows")
    folds_df = with_folds(examples.to_frame(), num_folds).where(
        position <= fit_rows + col("fold_rows")
    )
    return folds_df.withColumn(
        "role", when(position <= fit_rows, "train").otherwise("validate")
    )


def standardize(
    examples: Series, features: Sequence[str] = FEATURE_COLUMNS
) -> DataFrame:
    """Add z-scores as ``z_<feature>`` to split examples, using each pair's training mean and population standard deviation.

    A feature that is constant in training is only centred. Pairs without training rows are dropped.
    """
    keys = list(examples.keys)
    df = materialize(examples.to_frame())
    is_constant = F.min("value") == F.max("value")
    scaler = named_struct(
        slot=col("slot"),
        mean=when(is_constant, F.min("value")).otherwise(avg("value")),
        deviation=when(is_constant, 1.0).otherwise(stddev_pop("value")),
    )
    scalers_df = (
        df.where(is_training_row())
        .select(
            *keys,
            posexplode(array(*features).cast("array<double>")).alias("slot", "value"),
        )
        .groupBy(*keys, "slot")
        .agg(scaler.alias("scaler"))
        .groupBy(*keys)
        .agg(sort_array(collect_list("scaler")).alias("scalers"))
    )
    z_score_exprs = (
        f"try_divide({name} - scalers[{index}].mean, scalers[{index}].deviation) AS z_{name}"
        for index, name in enumerate(features)
    )
    return Lookup.of(scalers_df).join(df, keys).selectExpr(*df.columns, *z_score_exprs)
