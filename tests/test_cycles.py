import numpy as np
import pytest

from tests.builders import NAN, candle, append_input_file, make_indicator_rows, table
from tickloom.operators import examples
from tickloom.operators.cycles import (
    SpectrumConfig,
    partial_autocorrelations,
    periodograms,
    strongest_cycles,
)
from tickloom.plans.profiles import series_alerts


def reference_pacf(values: np.ndarray, lag: int) -> float:
    centred = values - values.mean()
    acf = np.correlate(centred, centred, "full")[len(values) - 1 :] / (
        centred @ centred
    )
    return np.linalg.solve(
        acf[np.abs(np.subtract.outer(range(lag), range(lag)))], acf[1 : lag + 1]
    )[-1]


def test_pacf_matches_yule_walker_and_cuts_off_after_ar_order(spark, any_blocks):
    closes = [0.0, 0.0]
    for shock in np.random.default_rng(0).normal(size=1500):
        closes.append(0.5 * closes[-1] + 0.3 * closes[-2] + shock)
    series = {
        "LONG": np.array(closes),
        "SHORT": np.array(closes[5:11]),
        "TINY": np.array([1.0, 2.0]),
    }
    rows = [
        candle(minute, 1e200 * close, pair=pair)
        for pair, pair_closes in series.items()
        for minute, close in enumerate(pair_closes)
    ]

    time_series = examples.to_time_series(table(spark, "technical_indicators", rows))
    actual = {
        row[:3]: row[3]
        for row in partial_autocorrelations(
            time_series, ["close", "volume"], 12
        ).collect()
    }

    pair_lags = [*(("LONG", lag) for lag in range(1, 13)), ("SHORT", 1), ("SHORT", 2)]
    expected = {
        (pair, "close", lag): pytest.approx(reference_pacf(series[pair], lag))
        for pair, lag in pair_lags
    }
    assert actual == expected | {(pair, "volume", lag): None for pair, lag in pair_lags}
    assert actual["LONG", "close", 2] == pytest.approx(0.3, abs=0.06)
    assert max(abs(actual["LONG", "close", lag]) for lag in range(3, 13)) < 3 / np.sqrt(
        1500
    )


def test_detects_37_minute_cycle_in_random_walk_with_gaps(spark):
    rng = np.random.default_rng(1)
    minutes = np.flatnonzero((rng.random(6000) < 0.7) & (np.arange(6000) // 500 != 4))
    random_walk = 100 + rng.normal(0, 0.05, 6000).cumsum()
    sine_wave = np.sin(2 * np.pi * np.arange(6000) / 37)
    rows = [
        candle(minute, random_walk[minute] + 0.5 * sine_wave[minute], rng.exponential())
        for minute in minutes.tolist()
    ]
    rows += [
        candle(minute, random_walk[minute], float(minute), "CALM/USD")
        for minute in minutes.tolist()
    ]
    rows += [candle(6001, NAN), candle(0, 1.0, pair="ONE/USD")]
    indicators_df = table(spark, "technical_indicators", rows)

    for config in (SpectrumConfig(), SpectrumConfig(segment=512)):
        peaks = strongest_cycles(
            periodograms(indicators_df, ["close", "volume"], config), config, count=1
        ).collect()
        (cycle,) = (peak for peak in peaks if peak.is_cycle)
        assert cycle[:2] == (
            "AAA/USD",
            "close",
        ) and cycle.period_seconds / 60 == pytest.approx(37, rel=0.02)
        assert sorted(peak[:2] for peak in peaks) == [
            cycle[:2],
            ("AAA/USD", "volume"),
            ("CALM/USD", "close"),
        ]


def test_cycle_with_arbitrary_period_triggers_alert(spark, tmp_path):
    rows = make_indicator_rows("AAA/USD", 800)
    for minute, row in enumerate(rows):
        row["volume"] += 6 * np.sin(2 * np.pi * minute / 37)
    alerts_df = series_alerts(
        spark, append_input_file(tmp_path, "technical_indicators", rows)
    ).where("alert = 'cyclic'")
    assert alerts_df.selectExpr(
        "column_name", "round(double(split(detail, ' ')[0]))"
    ).collect() == [("volume", 37)]
