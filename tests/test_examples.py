import pytest

from tests.builders import (
    INF,
    NAN,
    candle,
    append_input_file,
    make_indicator_rows,
    table,
)
from tickloom.operators import examples
from tickloom.plans.examples import training_frame


def stored(spark, rows):
    return table(spark, "technical_indicators", rows)


def test_horizon_rounds_up_to_whole_rows_and_ignores_gaps(spark):
    rows = [
        candle(minute, close)
        for minute, close in [(0, 1.0), (1, 2.0), (50, NAN), (51, 4.0)]
    ]
    labelled_df = (
        examples.label(stored(spark, rows), horizon_seconds=90)
        .to_frame()
        .orderBy("window_start_ms")
    )
    assert [row.target for row in labelled_df.collect()] == [None, 4.0, None, None]


def test_dropped_row_still_counts_toward_horizon_and_supplies_target(spark):
    rows = make_indicator_rows("AAA/USD", 12)
    rows[5]["obv"] = INF
    complete_rows = (
        examples.complete(examples.label(stored(spark, rows)))
        .to_frame()
        .orderBy("window_start_ms")
        .collect()
    )
    expected = [(rows[n]["close"], rows[n + 5]["close"]) for n in (0, 1, 2, 3, 4, 6)]
    assert [(row.close, row.target) for row in complete_rows] == expected


def test_split_and_folds_do_not_leak_future_rows(spark):
    rows = (
        make_indicator_rows("LONG", 22)
        + make_indicator_rows("SHORT", 9)
        + make_indicator_rows("SINGLE", 6)
    )
    split = examples.split(examples.complete(examples.label(stored(spark, rows))))
    assert sorted(split.to_frame().groupBy("pair", "split").count().collect()) == [
        *(("LONG", "test", 4), ("LONG", "train", 13)),
        *(("SHORT", "test", 1), ("SHORT", "train", 3), ("SINGLE", "test", 1)),
    ]
    fold_assignments = sorted(
        examples.fold_roles(split).select("pair", "fold", "position", "role").collect()
    )
    assert fold_assignments == [
        ("LONG", fold, position, "train" if position <= train_end else "validate")
        for fold, train_end in enumerate((4, 7, 10))
        for position in range(1, train_end + 4)
    ]


def test_scaling_is_fit_on_training_rows_only(spark):
    rows = make_indicator_rows("A", 15)
    for minute, row in enumerate(rows):
        row |= {"obv": 0.1 if minute < 8 else 5.1, "volume": float(minute % 2)}
    rows[9]["volume"] = 1000.5
    split = examples.split(examples.complete(examples.label(stored(spark, rows))))
    scaled_rows = (
        examples.standardize(split, ["obv", "volume"]).orderBy("position").collect()
    )
    assert [row.z_obv for row in scaled_rows] == [0] * 8 + [5] * 2
    assert [row.z_volume for row in scaled_rows] == pytest.approx(
        [-1, 1] * 4 + [-1, 2000]
    )


def test_pairs_without_examples_are_reported(spark, tmp_path):
    data_path = append_input_file(
        tmp_path,
        "technical_indicators",
        make_indicator_rows("GOOD", 7) + make_indicator_rows("BRIEF", 5),
    )
    assert training_frame(spark, data_path, f"{tmp_path}/output").count() == 2
    report_df = spark.read.parquet(f"{tmp_path}/output/pairs-without-examples")
    assert report_df.select("pair", "stored_rows").collect() == [("BRIEF", 5)]
