import numpy as np
import pytest

from tests.builders import configured, append_input_file, make_indicator_rows
from tests.test_importance import make_linear_model
from tickloom.models.intervals import calibrate_margins, with_intervals
from tickloom.models.training import ModelStore
from tickloom.operators.series import BLOCK_ROWS_SETTING
from tickloom.plans.models import early_stopped_boosting, forecast_intervals
from tickloom.sources.catalog import stream_table

SCORED_SCHEMA = "pair string, window_start_ms long, window_end_ms long, target double, predicted_price double"


def test_margins_match_order_statistics_with_ties_across_blocks(spark):
    errors_by_pair = {
        "LONG": np.random.default_rng(0).normal(size=300).round(1).tolist(),
        "NINE": [*map(float, range(9)), None],
        "EIGHT": [1.0] * 8,
    }
    rows = [
        (pair, start_ms, start_ms + 1, 0.0, error)
        for pair, errors in errors_by_pair.items()
        for start_ms, error in enumerate(errors)
    ]
    scored = spark.createDataFrame(rows, SCORED_SCHEMA)
    with configured(spark, {BLOCK_ROWS_SETTING: 40}):
        margins = dict(calibrate_margins(scored).collect())
    assert margins == {"LONG": sorted(map(abs, errors_by_pair["LONG"]))[270], "NINE": 8}
    assert calibrate_margins(scored.limit(0)).isEmpty()
    with pytest.raises(ValueError, match="coverage"):
        calibrate_margins(scored, 100)


def test_boosted_tree_intervals_approximate_nominal_coverage(spark, tmp_path):
    # Offset the prices: a random walk this long would go negative, and training rejects pairs with a negative close.
    rows = [
        row | {"close": row["close"] + 1000}
        for row in make_indicator_rows("AAA/USD", 5005)
    ]
    input_dir = append_input_file(tmp_path, "technical_indicators", rows)
    store = ModelStore(f"{tmp_path}/models")
    early_stopped_boosting(spark, input_dir, store.path)

    intervals = forecast_intervals(spark, input_dir, 80, store.registry.path).toPandas()

    assert (
        len(intervals) == 496
        and 0.73
        < intervals.target.between(intervals.lower_price, intervals.upper_price).mean()
        < 0.87
    )


def test_short_series_gets_null_interval_and_invalid_model_is_excluded(spark, tmp_path):
    append_input_file(
        tmp_path,
        "technical_indicators",
        make_indicator_rows("SHORT", 55) + make_indicator_rows("BROKEN", 205),
    )
    input_dir = append_input_file(
        tmp_path,
        "model_registry",
        [
            make_linear_model("SHORT", 1, close=1.0),
            make_linear_model("BROKEN", 1, unknown=1.0),
        ],
    )
    assert forecast_intervals(spark, input_dir).select(
        "pair", "lower_price"
    ).collect() == [("SHORT", None)]


def test_streaming_forecasts_get_per_pair_intervals(spark, tmp_path):
    record = {
        "predicted_price": 10.0,
        "ts_ms": 0,
        "model_name": "any",
        "model_version": "1",
        "predicted_ts_ms": 1,
    }
    input_dir = append_input_file(
        tmp_path, "predictions", [record | {"pair": pair} for pair in "AB"]
    )
    margins = spark.createDataFrame([("A", 2.0)], "pair string, margin double")
    writer = with_intervals(
        stream_table(spark, input_dir, "predictions"), margins
    ).writeStream.trigger(availableNow=True)
    writer.start(
        f"{tmp_path}/ranges", checkpointLocation=f"{tmp_path}/home"
    ).awaitTermination()
    intervals = spark.read.parquet(f"{tmp_path}/ranges").select(
        "pair", "lower_price", "upper_price"
    )
    assert sorted(intervals.collect()) == [("A", 8, 12), ("B", None, None)]
