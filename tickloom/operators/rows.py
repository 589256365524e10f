"""DataFrame helpers shared across operators."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    inline,
    posexplode,
    sort_array,
    struct,
)
from pyspark.sql.pandas.group_ops import PandasCogroupedOps

from tickloom.functions.numbers import finite_or_null_sql
from tickloom.functions.payloads import envelope_body, parse_envelope


def get_double_columns(df: DataFrame) -> list[str]:
    """Return the names of the double columns, which can hold NaN or infinite values."""
    return [name for name, dtype in df.dtypes if dtype == "double"]


def nullify_non_finite(df: DataFrame) -> DataFrame:
    """Replace NaN and infinite values with null in all double columns."""
    double_cols = get_double_columns(df)
    exprs = (
        (
            f"{finite_or_null_sql(name)} AS `{name}`"
            if name in double_cols
            else f"`{name}`"
        )
        for name in df.columns
    )
    return df.selectExpr(*exprs)


def is_complete(df: DataFrame, columns: Iterable[str]) -> Column:
    """Return whether none of the columns is null, NaN or infinite. The result is never null."""
    double_cols = get_double_columns(df)
    exprs = (
        finite_or_null_sql(name) if name in double_cols else f"`{name}`"
        for name in columns
    )
    return F.expr(" AND ".join(f"{expr} IS NOT NULL" for expr in exprs))


def drop_incomplete(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Drop rows with a null, NaN or infinite value in any of the given columns."""
    return df.where(is_complete(df, columns))


def filter_series(
    df: DataFrame, candle_seconds: int, pairs: Iterable[str] | None = None
) -> DataFrame:
    """Filter to one candle size and, optionally, to the given ``pairs``."""
    df = df.where(col("candle_seconds") == candle_seconds)
    return df if pairs is None else df.where(col("pair").isin(list(pairs)))


def sum_vectors(df: DataFrame, keys: Sequence[str], array_col: str) -> DataFrame:
    """Sum equal-length arrays element-wise per key, with partial aggregation before the shuffle."""
    return (
        df.select(*keys, posexplode(array_col).alias("slot", "part"))
        .groupBy(*keys, "slot")
        .agg(F.sum("part").alias("total"))
        .groupBy(*keys)
        .agg(
            sort_array(collect_list(struct("slot", "total")))["total"].alias(array_col)
        )
    )


def repartition_by_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition by key with an explicit count, so AQE does not coalesce small but compute-heavy data into one task."""
    return df.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    )


def cogroup(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> PandasCogroupedOps:
    """Cogroup two DataFrames by key. Columns are re-aliased to avoid ambiguous references when both share lineage."""
    return (
        left.toDF(*left.columns)
        .groupBy(*keys)
        .cogroup(right.toDF(*right.columns).groupBy(*keys))
    )


def with_optimization_barrier(df: DataFrame, *columns: str) -> DataFrame:
    """Prevent expensive columns from being re-evaluated downstream. They move to the end of the schema.

    Catalyst inlines a projected expression into every filter that references it, but does not inline generator output.
    """
    other_cols = (name for name in df.columns if name not in columns)
    return df.select(*other_cols, inline(array(struct(*columns))))


def with_json_body(df: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Parse the given fields of ``payload`` into ``body``, which is null unless the payload is exactly one JSON object."""
    parsed_df = with_optimization_barrier(
        df.withColumn("_parsed", parse_envelope("payload", fields)), "_parsed"
    )
    return parsed_df.withColumn("body", envelope_body(col("_parsed"))).drop("_parsed")
