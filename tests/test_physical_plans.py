"""Tests for physical plan properties that determine how a job scales but are not visible in its results."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from tests.builders import configured
from tests.compare import data_dir
from tickloom.operators.lookup import BROADCAST_BYTES_SETTING, Lookup
from tickloom.plans import (
    candles,
    examples,
    forecasts,
    indicators,
    ingest,
    profiles,
    quality,
    reports,
)


@pytest.fixture
def plan_of(spark, capsys):
    def explain(job_or_df) -> str:
        df = job_or_df(spark, data_dir("sf0.01")) if callable(job_or_df) else job_or_df
        with configured(spark, {"spark.sql.maxMetadataStringLength": 2000}):
            df.explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "job", [candles.ohlcv_candles, candles.event_time_candles, candles.latest_candles]
)
def test_candles_are_partially_aggregated_before_single_shuffle(plan_of, job):
    plan = plan_of(job)
    assert (
        plan.count("Exchange") == 1
        and plan.count(" HashAggregate") == 2
        and "Sort" not in plan
    )


@pytest.mark.parametrize(
    ("job", "levels"), [(ingest.decode_trade_frames, 3), (ingest.decode_trade_pages, 4)]
)
def test_payloads_are_parsed_once_per_level_and_not_shuffled(plan_of, job, levels):
    plan = plan_of(job)
    assert plan.count("from_json") == levels and "Exchange" not in plan


def test_filters_and_projections_are_pushed_down(plan_of):
    pushed_filters = re.search(
        r"PushedFilters: \[(.*?)\]", plan_of(examples.scan_training_window)
    )[1]
    assert (
        "GreaterThan(window_start_ms" in pushed_filters
        and "EqualTo(candle_seconds,60)" in pushed_filters
    )
    assert "ReadSchema: struct<pair:string,close:double,candle_seconds:int>" in plan_of(
        quality.value_range_gate
    )


def test_latest_rows_per_pair_are_selected_before_shuffle(plan_of):
    assert re.search(
        r"Exchange.*WindowGroupLimit.*Partial", plan_of(reports.rsi_signal), re.DOTALL
    )


def test_labelling_splitting_and_folds_share_one_shuffle_and_scaling_adds_none(plan_of):
    assert plan_of(examples.expanding_folds).count("Exchange") == 1
    assert "Exchange hashpartitioning" not in plan_of(examples.standardize_features)


def test_late_trades_are_dropped_without_shuffling_or_sorting_trades(plan_of):
    assert not re.search(
        "Exchange hashpartitioning|Sort|Window", plan_of(candles.drop_late_trades)
    )


def test_scoring_uses_no_shuffle_or_python_udf(plan_of):
    assert not re.search(
        "Exchange hashpartitioning|Python|Arrow", plan_of(forecasts.score_rows)
    )


@pytest.mark.parametrize(
    "job", [indicators.obv, indicators.sma, examples.chronological_split]
)
def test_long_series_windows_partition_by_block_or_read_block_aggregates(
    plan_of, small_blocks, job
):
    plan = plan_of(job)
    windows = list(
        re.finditer(r"\bWindow \[.*\], \[(?P<partition>.*)\], \[.*\]\n", plan)
    )
    assert windows and not re.search("NestedLoop|Cartesian|SinglePartition", plan)
    for window in windows:
        if "_block" not in window["partition"]:
            source_node = re.search(
                r"Aggregate\(keys?=\[.*?\]|Scan|Union|Join", plan[window.end() :]
            )[0]
            assert source_node.startswith("Aggregate") and "_block" in source_node


@pytest.mark.parametrize(
    ("job", "scans"),
    [
        (examples.chronological_split, 2),
        (profiles.value_histogram, 2),
        (profiles.series_autocorrelation, 3),
    ],
)
def test_chained_transformations_on_long_series_do_not_multiply_scans(
    plan_of, small_blocks, job, scans
):
    plan = plan_of(job)
    assert "FileScan" not in plan and plan.count("Scan ExistingRDD") == scans


def test_large_lookup_uses_skew_join_instead_of_broadcast(spark, plan_of):
    settings = {
        BROADCAST_BYTES_SETTING: 100,
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    skewed_df = spark.range(100_000, numPartitions=8).withColumn(
        "pair", expr("if(id % 10 > 0, 0, id % 997)")
    )
    with configured(spark, settings):
        joined_df = Lookup.of(skewed_df.groupBy("pair").count()).join(
            skewed_df, ["pair"]
        )
        totals_df = joined_df.groupBy("pair").agg(F.sum("id").alias("total"))
        assert sum(row.total for row in totals_df.collect()) == sum(range(100_000))
        assert "skew=true" in plan_of(totals_df)
