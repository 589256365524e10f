import pytest

from tests.builders import MINUTE, NAN, T0, candle, append_input_file
from tickloom.plans.indicators import bollinger_bands


def bands(spark, input_dir, candles, **parameters) -> dict:
    data_path = append_input_file(
        input_dir,
        "candle_updates",
        [row | {"seq": seq, "received_ms": T0} for seq, row in enumerate(candles)],
    )
    rows = bollinger_bands(spark, data_path, **parameters).collect()
    return {
        (row.pair, (row.window_start_ms - T0) // MINUTE, row.period): row[-3:]
        for row in rows
    }


def test_bands_use_latest_valid_revisions_and_ignore_gaps(spark, tmp_path):
    # These closes have a mean of 5 and a population standard deviation of 2.
    closes = dict(
        zip((0, 1, 2, 3, 10, 11, 12, 50), (2.0, 4.0, 4.0, 4.0, 5.0, 5.0, 7.0, 9.0))
    )
    updates = [
        candle(3, 99.0),
        *(candle(minute, close) for minute, close in closes.items()),
        candle(2, NAN),
    ]
    negative_price_updates = [
        candle(0, -3.0, pair="NEG/USD"),
        candle(1, 0.0, pair="NEG/USD"),
    ]

    actual = bands(spark, tmp_path, updates + negative_price_updates, periods=[8, 2])

    assert len(actual) == 20
    assert actual["AAA/USD", 50, 8] == pytest.approx((1, 5, 9))
    assert actual["AAA/USD", 50, 2] == (6, 8, 10)
    assert actual["AAA/USD", 12, 8] == actual["AAA/USD", 0, 2] == (None, None, None)
    assert actual["NEG/USD", 1, 2] == (-4.5, -1.5, 1.5)


def test_constant_closes_give_zero_width_bands_after_spike(spark, any_blocks, tmp_path):
    actual = bands(
        spark,
        tmp_path,
        [candle(0, 1e12), *(candle(minute, 0.1) for minute in range(1, 200))],
    )
    post_spike_bands = [
        values for (_, minute, period), values in actual.items() if minute >= period
    ]
    assert len(post_spike_bands) == 4 * 200 - (7 + 14 + 21 + 60)
    assert all(
        lower == middle == upper == pytest.approx(0.1)
        for lower, middle, upper in post_spike_bands
    )


def test_empty_input_returns_no_bands(spark, tmp_path):
    assert bands(spark, tmp_path, []) == {}


@pytest.mark.parametrize(
    "parameters", [{"periods": []}, {"periods": [0]}, {"deviations": -1.0}]
)
def test_rejects_invalid_parameters(spark, tmp_path, parameters):
    with pytest.raises(ValueError):
        bands(spark, tmp_path, [], **parameters)
