from itertools import pairwise

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, length, lit, raise_error

from tests.builders import configured, append_input_file, make_trade
from tickloom.operators.steps import (
    BATCH_BYTES_SETTING,
    BATCH_ROWS_SETTING,
    StepLimits,
    with_steps,
)
from tickloom.sources.catalog import read_table


def make_backlog(spark):
    """Build a backlog of short and null payloads with a range of long ones in the middle. Each seq appears twice."""
    length_expr = (
        "CASE WHEN id BETWEEN 3000 AND 3399 THEN 2000 WHEN id % 9 > 0 THEN 10 END"
    )
    return spark.range(8000, numPartitions=5).selectExpr(
        "id div 2 AS seq", f"repeat('x', {length_expr}) AS payload"
    )


def collect_steps(df, limits: StepLimits, most_steps: int = 1000) -> list:
    total_bytes = F.sum(16 + coalesce(length("payload"), lit(0))).alias("bytes")
    aggregates = (
        F.min("seq").alias("first"),
        F.max("seq").alias("last"),
        count("*").alias("rows"),
        total_bytes,
    )
    steps = sorted(
        with_steps(df, "seq", limits, most_steps)
        .groupBy("step")
        .agg(*aggregates)
        .collect()
    )
    assert [row.step for row in steps] == list(range(len(steps))) and sum(
        row.rows for row in steps
    ) == df.count()
    assert all(previous.last < current.first for previous, current in pairwise(steps))
    return steps


def test_steps_have_fewer_rows_only_where_payloads_are_large(spark):
    steps = collect_steps(make_backlog(spark), StepLimits(rows=2000, bytes=200_000))
    assert (
        max(row.rows for row in steps) < 2500
        and max(row.bytes for row in steps) < 250_000
    )
    assert len(steps) <= 9 and steps[0].rows >= 2000


def test_step_size_grows_to_respect_max_step_count(spark):
    assert (
        1
        < len(collect_steps(make_backlog(spark), StepLimits(rows=100), most_steps=7))
        <= 7
    )


def test_size_estimate_includes_length_of_nested_values(spark):
    df = spark.range(200).selectExpr(
        "id AS seq", "'' AS payload", "array_repeat('abcdefgh', 100) AS parts"
    )
    assert len(collect_steps(df, StepLimits(bytes=50_000))) >= 4


def test_input_within_limits_is_not_split(spark):
    assert (
        with_steps(
            make_backlog(spark), "seq", StepLimits(rows=8000, bytes=2_000_000), 10
        )
        is None
    )
    assert (
        with_steps(make_backlog(spark).where("seq < 0"), "seq", StepLimits(1, 1), 10)
        is None
    )
    with configured(spark, {BATCH_ROWS_SETTING: 0, BATCH_BYTES_SETTING: 0}):
        assert with_steps(make_backlog(spark), "seq", StepLimits.of(spark), 10) is None
    with pytest.raises(ValueError):
        StepLimits(rows=-1)


def test_small_files_are_not_scanned(spark, tmp_path):
    trades_df = read_table(
        spark, append_input_file(tmp_path, "trades", [make_trade(1, 0, 1.0)]), "trades"
    )
    unreadable_df = trades_df.withColumn(
        "timestamp", raise_error("the rows were read").cast("string")
    )
    assert with_steps(unreadable_df, "seq", StepLimits.of(spark), 10) is None
