"""Per-pair profiling statistics for training examples, stored indicators and raw trades.

For overlapping series, some functions also accept the examples as ``shared`` rows, so each row is shuffled at most once.
"""

from collections.abc import Iterator, Mapping, Sequence
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    ceil,
    coalesce,
    col,
    collect_list,
    count_distinct,
    count_if,
    covar_pop,
    explode,
    expr,
    first,
    floor,
    inline,
    isnull,
    least,
    lit,
    map_from_entries,
    posexplode,
    sequence,
    signum,
    sqrt,
    stddev_pop,
    struct,
    try_divide,
    try_element_at,
    when,
)

from tickloom.functions.numbers import (
    count_true,
    finite_or_null,
    finite_or_null_sql,
    named_struct,
)
from tickloom.functions.times import utc_date
from tickloom.operators.examples import train_count
from tickloom.operators.quality import REQUIRED_TRADE_FIELDS
from tickloom.operators.rows import drop_incomplete
from tickloom.operators.series import Series, running_sum
from tickloom.operators.shared_rows import SharedExamples
from tickloom.schemas import (
    DOUBLE,
    FEATURE_COLUMNS,
    INT,
    LONG,
    PRICE_COLUMNS,
    TEXT,
    record,
)

QUARTILES = {"p25": 0.25, "median": 0.5, "p75": 0.75}
SKETCHED_QUANTILES = {"p05": 0.05, **QUARTILES, "p95": 0.95}

# 2^14 HyperLogLog registers estimate a distinct count with a standard error of 0.8 percent.
_SKETCH_BITS = 14

_BIN = record(
    column_name=TEXT,
    bin=INT,
    bin_low=DOUBLE,
    bin_high=DOUBLE,
    row_count=LONG,
    mean=DOUBLE,
)
_CORRELATION = record(column_a=TEXT, column_b=TEXT, correlation=DOUBLE)
_PROFILE_SCHEMA = record(
    column_name=TEXT,
    value_count=LONG,
    distinct_values=LONG,
    **dict.fromkeys(SKETCHED_QUANTILES, DOUBLE),
)


def missing_cells(columns: Sequence[str]) -> Column:
    """Count the null, NaN or infinite values in the given columns of each row."""
    return count_true(isnull(finite_or_null(name)) for name in columns)


def compute_quality_metrics(
    labelled: Series,
    features: Sequence[str] = FEATURE_COLUMNS,
    train_ratio: float = 0.8,
    counted: str | None = None,
) -> DataFrame:
    """Count complete rows, train and test rows, missing cells before cleaning, and distinct candles per pair.

    ``counted`` optionally names a column with the features' ``missing_cells``, computed before labelling, so that the
    feature columns need not be carried through that step.
    """
    missing_count = (
        col(counted) + missing_cells(["target"])
        if counted
        else missing_cells([*features, "target"])
    )
    is_complete = col("missing") == 0
    counts = (
        labelled.to_frame()
        .withColumn("missing", missing_count)
        .groupBy(*labelled.keys)
        .agg(
            count_if(is_complete).alias("total_rows"),
            F.sum("missing").alias("missing_cells"),
            count_distinct(
                *(when(is_complete, col(name)) for name in PRICE_COLUMNS)
            ).alias("unique_ohlc"),
        )
    )
    total_rows = col("total_rows")
    train_rows = train_count(total_rows, train_ratio)
    split_sizes = [
        total_rows,
        train_rows.alias("train_rows"),
        (total_rows - train_rows).alias("test_rows"),
    ]
    return counts.select(*labelled.keys, *split_sizes, "missing_cells", "unique_ohlc")


def histograms(
    examples: Series,
    columns: Sequence[str],
    bins: int = 50,
    shared: SharedExamples | None = None,
) -> DataFrame:
    """Compute ``bins`` equal-width bins from minimum to maximum per pair and column, including empty bins."""
    if shared:
        return shared.summarized(
            columns, partial(_compute_histogram_bins, columns, bins), _BIN
        )
    with_bounds = examples.narrowed(*columns).totals(
        **{f"least_{name}": F.min(name) for name in columns},
        **{f"greatest_{name}": F.max(name) for name in columns},
    )

    def build_value_struct(name: str) -> Column:
        min_value = col(f"least_{name}")
        max_value = col(f"greatest_{name}")
        margin = when(min_value == max_value, 0.5).otherwise(0.0)
        return named_struct(
            column_name=lit(name),
            value=col(name),
            low=min_value - margin,
            high=max_value + margin,
        )

    group_keys = [*examples.keys, "column_name", "low", "high"]
    low = col("low")
    width = col("high") - col("low")
    value_bin = least(
        floor(try_divide(col("value") - low, width) * bins), lit(bins - 1)
    ).cast("int")
    bin_counts = (
        with_bounds.rows.select(
            *examples.keys, inline(array(*map(build_value_struct, columns)))
        )
        .groupBy(*group_keys, value_bin.alias("bin"))
        .agg(F.count("*").alias("rows"), F.sum("value").alias("total"))
        .groupBy(*group_keys)
        .agg(
            map_from_entries(collect_list(struct("bin", "rows"))).alias("counts"),
            (F.sum("total") / F.sum("rows")).alias("mean"),
        )
    )
    bin_index = col("bin")
    return bin_counts.withColumn(
        "bin", explode(sequence(lit(0), lit(bins - 1)))
    ).select(
        *examples.keys,
        "column_name",
        "bin",
        (low + bin_index * width / bins).alias("bin_low"),
        (low + (bin_index + 1) * width / bins).alias("bin_high"),
        coalesce(try_element_at("counts", bin_index), lit(0)).alias("row_count"),
        "mean",
    )


def correlations(
    examples: Series, columns: Sequence[str], shared: SharedExamples | None = None
) -> DataFrame:
    """Compute the Pearson correlation matrix per pair in long format. Entries for a constant column are null."""
    if shared:
        return shared.summarized(
            columns, partial(_compute_correlations, columns), _CORRELATION
        )

    def is_non_constant(name: str) -> Column:
        return F.min(name) < F.max(name)

    def correlate_with_value(name: str) -> Column:
        # Unlike ``corr``, this does not fail on a constant column.
        correlation = try_divide(
            covar_pop("value", name), stddev_pop("value") * stddev_pop(name)
        )
        return when(
            is_non_constant("value") & is_non_constant(name), correlation
        ).alias(name)

    matrix = (
        examples.rows.unpivot(
            [*examples.keys, *columns], list(columns), "column_a", "value"
        )
        .groupBy(*examples.keys, "column_a")
        .agg(*map(correlate_with_value, columns))
        .unpivot([*examples.keys, "column_a"], list(columns), "column_b", "correlation")
    )
    is_perfect = (col("column_a") == col("column_b")) | (F.abs("correlation") > 1)
    return matrix.withColumn(
        "correlation",
        when(is_perfect, signum("correlation")).otherwise(col("correlation")),
    )


def exact_profile(examples: Series, columns: Sequence[str]) -> DataFrame:
    """Compute exact counts, moments and quartiles per pair and column.

    Quartiles use a cumulative count over the sorted distinct values, so no task holds an entire column in memory.
    """
    group_keys = [*examples.keys, "column_name"]
    value = col("value")
    frequency = col("copies")
    row_count = col("row_count")
    value_counts = (
        examples.rows.select(
            *examples.keys, *(col(name).cast("double") for name in columns)
        )
        .unpivot(list(examples.keys), list(columns), "column_name", "value")
        .groupBy(*group_keys, "value")
        .agg(F.count("*").alias("copies"))
    )
    ranked = (
        examples.derive(value_counts, group_keys, ["value"])
        .running(
            up_to=running_sum(frequency, total="row_count"),
            summed=running_sum(value * frequency, total="value_sum"),
        )
        .with_columns(offset=value - col("value_sum") / row_count)
    )

    def get_value_at(index: Column) -> Column:
        return F.min(when(col("up_to") > index, value))

    def compute_quantile(probability: float) -> Column:
        index = probability * (row_count - 1)
        lower = get_value_at(floor(index))
        upper = get_value_at(ceil(index))
        return lower + (upper - lower) * F.max(index - floor(index))

    stats = ranked.rows.groupBy(*group_keys).agg(
        F.sum(frequency).alias("row_count"),
        F.sum(when(value == 0, frequency).otherwise(0)).alias("zeros"),
        F.count("*").alias("distinct_values"),
        F.min(value).alias("min"),
        F.max(value).alias("max"),
        F.max(col("value_sum") / row_count).alias("centre"),
        *(
            compute_quantile(probability).alias(name)
            for name, probability in QUARTILES.items()
        ),
        *(
            (F.sum(frequency * F.pow("offset", power)) / F.sum(frequency)).alias(
                f"moment_{power}"
            )
            for power in (1, 2, 3, 4)
        ),
    )
    # The moments are about the computed mean, so the first moment is that mean's rounding error. Correct for it here.
    error, m2, m3, m4 = (col(f"moment_{power}") for power in (1, 2, 3, 4))
    variance = when(col("distinct_values") > 1, m2 - error**2).otherwise(0.0)
    central_m3 = m3 - 3 * error * m2 + 2 * error**3
    central_m4 = m4 - 4 * error * m3 + 6 * error**2 * m2 - 3 * error**4
    return stats.select(
        *group_keys,
        "row_count",
        "zeros",
        "distinct_values",
        "min",
        "max",
        (col("centre") + error).alias("mean"),
        sqrt(try_divide(variance * row_count, row_count - 1)).alias("stddev"),
        *QUARTILES,
        try_divide(central_m3, variance**1.5).alias("skewness"),
        (try_divide(central_m4, variance**2) - 3).alias("kurtosis"),
    )


def compute_autocorrelations(
    examples: Series, columns: Sequence[str], max_lag: int = 60
) -> DataFrame:
    """Compute the autocorrelation per pair, column and lag (in rows). It is null for a constant column."""
    agg_funcs = {"mean": avg, "least": F.min, "greatest": F.max}
    aggregates = {
        f"{prefix}_{name}": agg_func(name)
        for name in columns
        for prefix, agg_func in agg_funcs.items()
    }
    deviations = {
        name: expr(f"if(least_{name} < greatest_{name}, {name} - mean_{name}, NULL)")
        for name in columns
    }
    with_stats = examples.narrowed(*columns).totals(**aggregates)
    centred = with_stats.with_columns(offsets=named_struct(**deviations)).narrowed(
        "offsets"
    )

    def collect_lookahead(df: DataFrame, window: WindowSpec) -> DataFrame:
        return df.withColumn(
            "ahead", collect_list("offsets").over(window.rowsBetween(0, max_lag))
        )

    lag_products = (
        centred.looking_ahead(max_lag, ["offsets"], collect_lookahead)
        .rows.select(
            *examples.keys, "offsets", posexplode("ahead").alias("lag", "later")
        )
        .groupBy(*examples.keys, "lag")
        .agg(
            *(
                F.sum(col("offsets")[name] * col("later")[name]).alias(name)
                for name in columns
            )
        )
        .unpivot([*examples.keys, "lag"], list(columns), "column_name", "product")
    )
    lag_zero_product = first("product").over(
        Window.partitionBy(*examples.keys, "column_name").orderBy("lag")
    )
    autocorrelation = try_divide("product", lag_zero_product).alias("autocorrelation")
    return lag_products.select(
        *examples.keys, "column_name", "lag", autocorrelation
    ).where(col("lag") > 0)


def compute_approx_profile(
    df: DataFrame,
    columns: Sequence[str],
    keys: Sequence[str] = ("pair",),
    shared: SharedExamples | None = None,
) -> DataFrame:
    """Count the finite values per pair and column, and estimate their distinct count and quantiles with sketches.

    Merging sketches avoids shuffling the values, so this takes one pass regardless of a pair's history length.
    ``shared`` series are short enough that sorting is cheaper than a sketch per series, so their results are exact.
    """
    if shared:
        return shared.summarized(
            columns, partial(_compute_column_profiles, columns), _PROFILE_SCHEMA
        )

    def build_sketch(name: str) -> Column:
        estimates = {
            "value_count": f"count({name})",
            "distinct_values": _approx_distinct_sql(name),
        }
        estimates |= _approx_quantiles_sql(name, SKETCHED_QUANTILES, rank_error=0.001)
        return expr(
            f"struct({', '.join(f'{sql} AS {field}' for field, sql in estimates.items())}) AS {name}"
        )

    finite_df = df.selectExpr(
        *keys, *(f"double({finite_or_null_sql(name)}) AS {name}" for name in columns)
    )
    sketches = finite_df.groupBy(*keys).agg(*map(build_sketch, columns))
    profile = sketches.unpivot(list(keys), list(columns), "column_name", "sketch")
    return profile.select(*keys, "column_name", "sketch.*").where(
        col("value_count") > 0
    )


def compute_daily_trade_profile(trades: DataFrame) -> DataFrame:
    """Compute the trade count and approximate price and quantity distributions per pair and UTC day."""
    estimates = {
        "trade_count": "count(*)",
        "distinct_prices": _approx_distinct_sql("price"),
        **_approx_quantiles_sql(
            "price",
            {"price_p01": 0.01, "price_p50": 0.5, "price_p99": 0.99},
            rank_error=0.0002,
        ),
        **_approx_quantiles_sql(
            "quantity", {"quantity_p50": 0.5, "quantity_p99": 0.99}, rank_error=0.0002
        ),
    }
    return (
        drop_incomplete(trades, REQUIRED_TRADE_FIELDS)
        .groupBy(
            col("product_id").alias("pair"),
            utc_date("timestamp_ms").alias("trade_date"),
        )
        .agg(*(expr(sql).alias(name) for name, sql in estimates.items()))
    )


def _compute_histogram_bins(
    columns: Sequence[str], bins: int, values: np.ndarray
) -> Iterator[tuple]:
    for name, column_values in zip(columns, values.T):
        margin = 0.5 if column_values.min() == column_values.max() else 0.0
        low, mean = column_values.min() - margin, float(column_values.mean())
        width = column_values.max() + margin - low
        normalized = (
            np.nan_to_num((column_values - low) / width)
            if width
            else np.ones(len(column_values))
        )
        counts = np.bincount(
            np.minimum(normalized * bins, bins - 1).astype(int), minlength=bins
        ).tolist()
        edges = (low + np.arange(bins + 1) * width / bins).tolist()
        yield from (
            (name, index, *edges[index : index + 2], count, mean)
            for index, count in enumerate(counts)
        )


def _compute_correlations(
    columns: Sequence[str], values: np.ndarray
) -> Iterator[tuple]:
    # Subtract the first row before centring so that a constant column is exactly 0.
    centred = values - values[0]
    centred -= centred.mean(axis=0)
    covariances = centred.T @ centred / len(values)
    stddevs = np.sqrt(np.diag(covariances))
    for (a, b), scale in np.ndenumerate(np.outer(stddevs, stddevs)):
        correlation = covariances[a, b] / scale if scale else None
        is_perfect = correlation is not None and (a == b or abs(correlation) > 1)
        yield columns[a], columns[b], (
            np.sign(correlation) if is_perfect else correlation
        )


def _compute_column_profiles(
    columns: Sequence[str], values: np.ndarray
) -> Iterator[tuple]:
    ranks = np.ceil(np.array(list(SKETCHED_QUANTILES.values())) * len(values)).astype(
        int
    )
    for name, sorted_col in zip(columns, np.sort(values.T)):
        yield name, len(sorted_col), 1 + np.count_nonzero(
            sorted_col[1:] != sorted_col[:-1]
        ), *sorted_col[ranks - 1].tolist()


def _approx_distinct_sql(name: str) -> str:
    # Hash the values because the sketch takes integers. Adding 0 gives -0.0 and 0.0 the same hash.
    return f"hll_sketch_estimate(hll_sketch_agg(if({name} IS NULL, NULL, xxhash64({name} + 0)), {_SKETCH_BITS}))"


def _approx_quantiles_sql(
    name: str, quantiles: Mapping[str, float], rank_error: float
) -> dict[str, str]:
    """Build one SQL expression per quantile. All reference the same aggregate, which Spark computes once."""
    estimates = f"percentile_approx({name}, array({', '.join(map(str, quantiles.values()))}), {int(1 / rank_error)})"
    return {field: f"{estimates}[{index}]" for index, field in enumerate(quantiles)}
