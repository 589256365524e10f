import random
from itertools import accumulate

import pytest
from pyspark.sql.functions import avg, col, when

from tests.builders import configured
from tests.compare import assert_same_rows
from tickloom.operators import series as series_module
from tickloom.operators.series import (
    BLOCK_ROWS_SETTING,
    Series,
    running_first,
    running_max,
    running_min,
    running_sum,
)


@pytest.fixture(scope="module")
def rows():
    """One key holds most rows, bunched at a few very different places in the order."""
    draws = random.Random(1)
    places = [*range(300), *range(10**15, 10**15 + 3000, 10), -(2**63), 2**63 - 1]
    keyed = [("hot", place) for place in places] + [("b", 5)]
    keyed += [(key, place) for key in ("a", None) for place in range(70)]
    draws.shuffle(keyed)
    return [
        {"key": key, "place": place, "value": draws.randrange(-99, 99)}
        for key, place in keyed
    ]


@pytest.fixture
def frame(spark, rows):
    return spark.createDataFrame(rows, "key string, place long, value long").coalesce(2)


def sorted_groups(rows):
    keys = {row["key"] for row in rows}
    return [
        sorted((row for row in rows if row["key"] == key), key=lambda row: row["place"])
        for key in keys
    ]


def test_running_aggregates_and_totals(any_blocks, frame, rows):
    series = Series.of(frame, ["key"], ["place"]).running(
        summed=running_sum("value", total="total"),
        most=running_max("value"),
        least=running_min("value"),
        opening=running_first("value"),
    )
    expected = []
    for group in sorted_groups(rows):
        values = [row["value"] for row in group]
        running = zip(
            accumulate(values), accumulate(values, max), accumulate(values, min)
        )
        for row, (summed, most, least) in zip(group, running):
            so_far = {
                "summed": summed,
                "most": most,
                "least": least,
                "opening": values[0],
            }
            expected.append(
                row | so_far | {"total": sum(values), "mean": sum(values) / len(values)}
            )
    assert_same_rows(series.totals(mean=avg("value")).to_frame(), expected)


def test_neighbours_reach_across_blocks_that_a_filter_has_thinned(
    any_blocks, frame, rows
):
    thinned = Series.of(frame, ["key"], ["place"]).where(col("value") > 80)
    expected = []
    for group in sorted_groups([row for row in rows if row["value"] > 80]):
        padded = [None] * 9 + [row["value"] for row in group] + [None] * 9
        expected += [
            row | {"before": padded[index], "after": padded[index + 16]}
            for index, row in enumerate(group)
        ]
    assert_same_rows(
        thinned.lag(9, before="value").lead(7, after="value").to_frame(), expected
    )


def test_all_rows_can_be_one_series(any_blocks, frame, rows):
    ordered = sorted(rows, key=lambda row: (row["place"], row["key"] or ""))
    expected = [row | {"position": position} for position, row in enumerate(ordered, 1)]
    assert_same_rows(
        Series.of(frame, [], ["place", "key"]).numbered().to_frame(), expected
    )


def test_only_a_long_series_is_cut_and_its_blocks_are_even(spark):
    number = col("id")
    skewed = spark.range(300_000).select(
        when(number % 3 == 0, 0).otherwise(number % 999).alias("key"), number**3
    )
    with configured(spark, {BLOCK_ROWS_SETTING: 4000}):
        series = Series.of(skewed.toDF("key", "place"), ["key"], ["place"])
    sizes = series.rows.groupBy(*series.block_keys).count().collect()
    assert max(size["count"] for size in sizes) < 8000
    assert len([size for size in sizes if size.key != 0]) == 666


def test_blocks_grow_once_the_cuts_reach_their_bound(
    small_blocks, frame, rows, monkeypatch
):
    monkeypatch.setattr(series_module, "MAX_CUTS", 4)
    series = Series.of(frame, ["key"], ["place"])
    assert (
        1 < series.long_series().rows.select(*series.block_keys).distinct().count() <= 8
    )
    expected = [
        row | {"position": position}
        for group in sorted_groups(rows)
        for position, row in enumerate(group, 1)
    ]
    assert_same_rows(series.numbered().to_frame(), expected)


def test_the_landmarks_of_a_very_long_series_are_cut_as_well(
    small_blocks, frame, monkeypatch, caplog
):
    def blocks() -> list:
        return Series.of(frame, ["key"], ["place"]).to_blocks().collect()

    expected = blocks()
    monkeypatch.setattr(series_module, "_LANDMARKS_PER_TASK", 128)
    caplog.clear()
    with caplog.at_level("INFO", series_module.__name__):
        assert set(blocks()) == set(expected)
    assert caplog.text.count("cutting long series") == 2


def test_tens_of_thousands_of_cuts_can_still_be_planned(spark):
    rows = spark.range(100_000).withColumn("key", col("id") < 0)
    with configured(spark, {BLOCK_ROWS_SETTING: 2}):
        numbered = Series.of(rows, ["key"], ["id"]).numbered().to_frame()
    assert numbered.where("position = id + 1").count() == 100_000


def test_no_rows(frame):
    assert (
        Series.of(frame.limit(0), ["key"], ["place"])
        .numbered()
        .lag(before="value")
        .to_frame()
        .isEmpty()
    )
