import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.builders import candle, append_input_file, table
from tests.compare import assert_same_rows, run_sql
from tests.textbook import reference_indicators
from tickloom.operators.indicators import with_indicators, with_trailing_indicators
from tickloom.operators.periods import STANDARD_INDICATORS, Indicators
from tickloom.operators.recurrences import Recurrences
from tickloom.plans import indicators as jobs
from tickloom.schemas import CANDLE_COLUMNS
from tickloom.sources.scratch import STEPS_PER_BATCH

SHORT = Indicators(sma=(1, 3), ema=(1, 4), rsi=(1, 5), macd=True, obv=True)
SAWTOOTH = [
    candle(3 * n, 100.0 + 7 * n % 11 + n // 4, 1.0 + n % 5) for n in range(1, 81)
]


def candles(spark, rows):
    return table(spark, "candle_updates", rows).select(*CANDLE_COLUMNS)


def test_full_history_and_trailing_modes_match_known_values(spark):
    columns = [
        "sma_7",
        "ema_7",
        "rsi_14",
        "macd_7",
        "macdsignal_7",
        "macdhist_7",
        "obv",
    ]
    expected = {
        with_indicators: [
            123.571429,
            124.537337,
            56.271519,
            1.289335,
            0.830934,
            0.458401,
            -60,
        ],
        with_trailing_indicators: [
            123.571429,
            123.571429,
            59.459459,
            1.327172,
            0.782422,
            0.544750,
            1,
        ],
    }
    for transform, values in expected.items():
        latest_row = (
            transform(candles(spark, SAWTOOTH))
            .orderBy("window_start_ms", ascending=False)
            .select(*columns)
            .first()
        )
        assert list(latest_row) == pytest.approx(values, abs=1e-6)


@pytest.mark.parametrize(
    "chosen",
    [STANDARD_INDICATORS, SHORT, Indicators(sma=(1, 50), obv=True)],
    ids=["usual", "short", "sums"],
)
def test_full_history_matches_reference_implementation(spark, any_blocks, chosen):
    rng = random.Random(3)
    closes_by_pair = {
        "WILD": [rng.uniform(-5, 50) for _ in range(220)],
        "FLAT": [0.1] * 70,
        "RISING": [float(close) for close in range(70)],
        "SINGLE": [1.0],
    }
    rows, expected = [], []
    for pair, closes in closes_by_pair.items():
        volumes = [rng.uniform(-1, 9) for _ in closes]
        for count, (close, volume) in enumerate(zip(closes, volumes), 1):
            rows.append(candle(count**2, close, volume, pair))
            expected.append(
                rows[-1] | reference_indicators(closes[:count], volumes[:count], chosen)
            )
    assert_same_rows(with_indicators(candles(spark, rows), chosen), expected)


revision_strategy = st.tuples(
    st.integers(-3, 30), st.integers(0, 9), st.sampled_from([True, True, False])
)
revisions = st.lists(revision_strategy, min_size=1, max_size=5) | st.lists(
    revision_strategy, min_size=45, max_size=60
)


@settings(max_examples=60, deadline=None, derandomize=True, database=None)
@given(st.lists(revisions, min_size=1, max_size=4))
def test_incremental_state_matches_reference_for_any_blocks_and_revisions(blocks):
    recurrences = Recurrences(SHORT)
    state = recurrences.blank()
    closes = []
    volumes = []
    for block in blocks:
        close, volume, closed = (
            np.array(column, dtype)
            for column, dtype in zip(zip(*block), (float, float, bool))
        )
        values, _ = recurrences.run(state, close, volume, closed)
        state = recurrences.absorb(
            state, *recurrences.digest(close[closed], volume[closed])
        )
        for index, (row_close, row_volume, is_closed) in enumerate(block):
            expected = reference_indicators(
                [*closes, row_close], [*volumes, row_volume], SHORT
            )
            actual = [values[name][index] for name in expected]
            np.testing.assert_allclose(
                actual, np.array([*expected.values()], float), atol=1e-9
            )
            if is_closed:
                closes.append(row_close)
                volumes.append(row_volume)


def test_streaming_skewed_pair_split_across_blocks_matches_sql(
    spark, tmp_path, small_blocks
):
    rng = random.Random(4)
    updates = [
        candle(seq // 2 - (seq % 37 == 0), rng.uniform(1, 9), rng.random(), seq=seq)
        for seq in range(400)
    ]
    for batch in (updates[:201], [candle(0, None, seq=1000)], updates[201:]):
        data_path = append_input_file(tmp_path, "candle_updates", batch)
        published_df = jobs.indicator_service(
            spark, data_path, str(tmp_path / "output")
        )
    assert_same_rows(published_df, run_sql(jobs.INDICATOR_REVISIONS_SQL, data_path))
    (state_path,) = (tmp_path / "output/service/state").glob(
        f"memories-*/{2 * STEPS_PER_BATCH}"
    )
    assert (
        max(len(row.closes) for row in spark.read.parquet(str(state_path)).collect())
        == STANDARD_INDICATORS.warm_up
    )


def test_overflow_returns_null(spark):
    rows = [
        candle(minute, (-1) ** (minute // 2) * 1.7e308, 1.7e308) for minute in range(8)
    ]
    result_rows = (
        with_indicators(candles(spark, rows), Indicators(sma=(2,), rsi=(2,)))
        .orderBy("window_start_ms")
        .collect()
    )
    assert [row.sma_2 for row in result_rows[1:4]] == [None, 0.0, None]
    assert all(row.rsi_2 is None for row in result_rows[4:])


def test_periods_are_sorted_deduplicated_and_validated():
    assert Indicators(sma=[30, 5, 30], rsi=[2]).columns == ["sma_5", "sma_30", "rsi_2"]
    for periods in ([0], [7, -1], [1.5], [10_001]):
        with pytest.raises(ValueError):
            Indicators(ema=periods)
