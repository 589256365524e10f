"""Tests for reports and profiles, using inputs small enough to verify by hand."""

import math

import pytest

from tests.builders import INF, MINUTE, NAN, T0, candle, append_input_file
from tickloom.plans import forecasts, ingest, models, profiles, reports
from tickloom.schemas import MEASURE_COLUMNS


def stored(tmp_path, rows) -> str:
    return append_input_file(tmp_path, "technical_indicators", rows)


def prediction(minute: int, price: float | None, **overrides) -> dict:
    """Build a prediction row for the close of the window starting at the given minute."""
    model = {"model_name": "m", "model_version": "1"}
    target = {
        "pair": "AAA/USD",
        "ts_ms": T0,
        "predicted_ts_ms": T0 + (minute + 1) * MINUTE,
    }
    return {"predicted_price": price, **target, **model, **overrides}


@pytest.fixture
def four_examples(tmp_path) -> str:
    """Write four examples (closes 0, 0, 2, 6; targets 9, 9, 7, 3; other measures 1) and a pair too short to label."""
    closes = [0.0, 0.0, 2.0, 6.0, 5.0, 9.0, 9.0, 7.0, 3.0]
    rows = [
        candle(minute, None) | dict.fromkeys(MEASURE_COLUMNS, 1.0) | {"close": close}
        for minute, close in enumerate(closes)
    ]
    return stored(tmp_path, [*rows, rows[0] | {"pair": "FEW/USD", "obv": NAN}])


def test_latest_indicators_breaks_ties_by_pair_and_window_end(spark, tmp_path):
    older_rows = [candle(minute, 1.0) for minute in range(9)]
    tied_rows = [
        candle(9, 2.0, pair="aaa/usd"),
        candle(9, INF),
        candle(9, 3.0, window_end_ms=T0 + 9 * MINUTE),
    ]
    latest_rows = reports.latest_indicators(
        spark, stored(tmp_path, older_rows + tied_rows)
    ).collect()
    assert [row.close for row in latest_rows] == [3, None, 2, *[1] * 7] and latest_rows[
        -1
    ].window_start_ms == T0 + 2 * MINUTE


def test_latest_predictions_keeps_duplicates_and_sorts_null_prices_last(
    spark, tmp_path
):
    rows = [
        prediction(0, NAN),
        prediction(0, 2.0),
        *[prediction(0, 1.0)] * 7,
        prediction(1, 0.0),
    ]
    input_dir = append_input_file(
        tmp_path, "predictions", [*rows, prediction(5, 9.0, ts_ms=T0 + 1)]
    )
    assert [
        row.predicted_price
        for row in reports.latest_predictions(spark, input_dir).collect()
    ] == [9, *[1] * 7, 2, None]


def test_table_stats_and_pair_freshness(spark, tmp_path):
    assert reports.table_stats(spark, stored(tmp_path, [])).collect() == [
        (0, 0, None, None, None)
    ]
    rows = [
        candle(1, None),
        candle(4, 1.0),
        candle(4, 1.0, pair="aaa/usd"),
        candle(2, 1.0, pair="A "),
    ]
    input_dir = stored(tmp_path, rows)
    assert reports.table_stats(spark, input_dir).collect() == [
        (4, 3, T0 + MINUTE, T0 + 4 * MINUTE, 3 * MINUTE)
    ]
    freshness_df = (
        reports.pair_freshness(spark, input_dir)
        .orderBy("position")
        .select("pair", "indicator_count", "position")
    )
    assert freshness_df.collect() == [
        ("AAA/USD", 2, 1),
        ("aaa/usd", 1, 2),
        ("A ", 1, 3),
    ]


def test_gaps_are_counted_in_whole_candles(spark, tmp_path):
    rows = [
        candle(0, 1.0),
        candle(1, None),
        candle(1, 1.0, window_end_ms=0),
        candle(9, 1.0, candle_seconds=0),
    ]
    gaps_df = reports.candle_gaps(
        spark, stored(tmp_path, [*rows, candle(3, 1.0, window_start_ms=T0 + 210_000)])
    )
    assert gaps_df.collect() == [("AAA/USD", 60, T0 + 120_000, T0 + 210_000, 2)]


def test_long_format_has_one_row_per_valid_value(spark, tmp_path):
    invalid_rows = [
        candle(0, 1.0, pair="ABC", obv=1.0),
        candle(1, 1.0, obv=1.0, window_end_ms=T0 + MINUTE),
    ]
    input_dir = stored(
        tmp_path,
        [candle(0, 1.0, pair="é/b", obv=2.0, macdhist_7=3.0, sma_7=NAN), *invalid_rows],
    )
    long_df = reports.indicators_long(spark, input_dir).drop(
        "window_start_ms", "window_end_ms"
    )
    assert sorted(long_df.collect()) == [
        ("É/B", "MACDHIST", 7, 3),
        ("É/B", "OBV", None, 2),
    ]


def test_histogram_includes_empty_bins_and_puts_max_in_last_bin(spark, four_examples):
    bins = (
        profiles.value_histogram(spark, four_examples)
        .where("column_name = 'close'")
        .orderBy("bin")
        .collect()
    )
    assert [row.row_count for row in bins] == [2, *[0] * 15, 1, *[0] * 32, 1]
    assert (bins[16].bin_low, bins[16].bin_high, bins[16].mean) == pytest.approx(
        (1.92, 2.04, 2)
    )


def test_correlations_of_constant_columns_are_null(spark, four_examples):
    matrix = profiles.feature_correlations(spark, four_examples).collect()
    non_null = {
        (row.column_a[0], row.column_b[0]): row.correlation
        for row in matrix
        if row.correlation is not None
    }
    assert len(matrix) == 25 and non_null == pytest.approx(
        {("c", "c"): 1, ("c", "t"): -1, ("t", "c"): -1, ("t", "t"): 1}
    )


def test_quality_metrics_cover_pairs_without_examples(spark, four_examples):
    metrics = sorted(profiles.quality_metrics(spark, four_examples).collect())
    assert metrics == [("AAA/USD", 4, 3, 1, 5, 3), ("FEW/USD", 0, 0, 0, 2, 0)]


def test_series_profile_for_skewed_and_constant_columns(spark, four_examples):
    profile = {
        row.column_name: row[2:]
        for row in profiles.series_profile(spark, four_examples).collect()
    }
    assert profile["close"] == pytest.approx(
        (4, 2, 3, 0, 6, 2, math.sqrt(8), 0, 1, 3, 12 / 6**1.5, -1)
    )
    assert profile["obv"] == (4, 0, 1, 1, 1, 1, 0, 1, 1, 1, None, None)


def test_autocorrelation_lags_are_limited_by_row_count(spark, four_examples):
    rows = (
        profiles.series_autocorrelation(spark, four_examples)
        .orderBy("column_name", "lag")
        .collect()
    )
    assert [row.autocorrelation for row in rows] == pytest.approx(
        [1 / 6, -1 / 3, -1 / 3, *[None] * 6]
    )


def test_logged_forecasts_are_evaluated_against_actuals(spark, tmp_path):
    stored(
        tmp_path,
        [
            candle(53, 7.0),
            candle(54, 4.0),
            candle(58, 10.0),
            candle(59, 20.0),
            candle(70, NAN),
        ],
    )
    same_window_rows = [
        prediction(58, 11.0),
        prediction(58, 11.0),
        prediction(58, -3.0),
        prediction(58, NAN),
    ]
    other_window_rows = [
        prediction(59, 25.0),
        prediction(54, 4.0),
        prediction(70, 1.0, model_version="latest"),
    ]
    input_dir = append_input_file(
        tmp_path, "predictions", same_window_rows + other_window_rows
    )
    errors = sorted(
        row[2:] for row in forecasts.forecast_mae(spark, input_dir).collect()
    )
    assert errors == [("1", 6, 5, 4), ("latest", 1, 0, None)]
    hourly_errors = sorted(
        row[1:] for row in forecasts.accuracy_over_time(spark, input_dir).collect()
    )
    assert hourly_errors == [(T0, 3, 5, 3), (T0 + 60 * MINUTE, 1, 5, 16)]


def test_rsi_rule_is_neutral_at_thresholds(spark, tmp_path):
    rows = [
        candle(minute, 100.0, rsi_14=rsi)
        for minute, rsi in enumerate([29.0, 30.0, 70.0, NAN, 71.0])
    ]
    rows += [
        candle(minute, close)
        for minute, close in enumerate([103.0, 106.0, 100.0, 97.0, 101.0], 5)
    ]
    results = sorted(
        row[1:]
        for row in forecasts.rule_forecast_backtest(
            spark, stored(tmp_path, rows)
        ).collect()
    )
    assert results == [
        ("NEUTRAL", 3, 1, 1, 3, 3),
        ("OVERBOUGHT", 1, 1, 0, 3, 1),
        ("OVERSOLD", 1, 1, 0, 1, 3),
    ]


def test_feed_handover_reports_overlap_and_missing_history(spark, tmp_path):
    # The payloads are synthetic.
    append_input_file(
        tmp_path,
        "history_pages",
        [
            {
                "page_no": 1,
                "pair": "A",
                "payload": '{"result":{"A":[[1,1,1],[1,1,3.0009]]}}',
            }
        ],
    )
    live_trades = [("A", 2), ("A", 3), ("A", 4), ("B", 5)]
    trades_json = ",".join(
        f'{{"symbol":"{pair}","price":1,"qty":1,"timestamp":"1970-01-01T00:00:0{second}Z"}}'
        for pair, second in live_trades
    )
    input_dir = append_input_file(
        tmp_path,
        "live_frames",
        [{"frame_no": 1, "payload": f'{{"data":[{trades_json}]}}'}],
    )
    handover = sorted(ingest.feed_handover(spark, input_dir).collect())
    assert handover == [
        ("A", 2, 3, 3000, 2000, -1000, 2),
        ("B", 0, 1, None, 5000, None, 0),
    ]


def test_latest_model_is_selected_by_version_not_creation_time(spark, tmp_path):
    stored(tmp_path, [candle(0, 1.0, pair=pair) for pair in ("A/B", "A-B", "a/b")])
    terms = [{"feature": name} for name in ("obv", "close")]
    versions = [
        {"run_id": 1, "model_version": 10, "created_ms": 1},
        {"run_id": 2, "model_version": 9, "created_ms": 2},
    ]
    input_dir = append_input_file(
        tmp_path,
        "model_registry",
        [row | {"model_name": "A-B_60_300", "terms": terms} for row in versions],
    )
    results = [
        row[3:] for row in sorted(models.model_versions(spark, input_dir).collect())
    ]
    assert results == [(2, 10, 1, ["obv", "close"])] * 2 + [(0, None, None, None)]
