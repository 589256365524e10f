import math
from bisect import bisect_left, bisect_right

import numpy as np

from tests.builders import (
    INF,
    NAN,
    candle,
    append_input_file,
    make_indicator_rows,
    table,
    make_trade,
)
from tests.compare import data_dir, to_records, run_sql
from tickloom.operators.alerts import feature_alerts
from tickloom.operators.examples import to_time_series
from tickloom.plans import profiles
from tickloom.schemas import MEASURE_COLUMNS


def assert_quantile(estimate, values, quantile, slack):
    min_rank = bisect_left(values, estimate) + 1
    max_rank = bisect_right(values, estimate)
    assert min_rank <= max_rank, "the estimate is not one of the values"
    assert (
        min_rank - slack * len(values) - 1
        <= quantile * len(values)
        <= max_rank + slack * len(values) + 1
    )


def assert_distinct(estimate, values):
    assert abs(estimate - len(set(values))) <= max(2, 0.05 * len(set(values)))


def test_approx_feature_profile_is_within_error_bounds(spark):
    input_dir = data_dir("sf0.1")
    exact_values = run_sql(
        f"""SELECT pair, name, list(value ORDER BY value) AS cells
            FROM technical_indicators UNPIVOT (value FOR name IN ({", ".join(MEASURE_COLUMNS)}))
            WHERE candle_seconds = 60 AND isfinite(value) GROUP BY ALL""",
        input_dir,
    )
    values_by_key = {
        (row["pair"], row["name"]): row["cells"] for row in to_records(exact_values)
    }
    for row in profiles.approx_series_profile(spark, input_dir).collect():
        values = values_by_key.pop((row.pair, row.column_name))
        assert row.value_count == len(values)
        assert_distinct(row.distinct_values, values)
        for name, quantile in {
            "p05": 0.05,
            "p25": 0.25,
            "median": 0.5,
            "p75": 0.75,
            "p95": 0.95,
        }.items():
            assert_quantile(row[name], values, quantile, slack=0.005)
    assert not values_by_key


def test_approx_trade_profile_is_within_error_bounds(spark, tmp_path):
    prices, quantities = np.random.default_rng(5).lognormal(size=(2, 90_000)).tolist()
    trades = [
        make_trade(seq, seq, price, quantity)
        for seq, (price, quantity) in enumerate(zip(prices, quantities))
    ]
    edge_cases = [
        make_trade(-1, -1, 0.0),
        make_trade(-2, -1, -0.0),
        make_trade(-3, 0, NAN),
        make_trade(-4, 0, 1.0, INF),
        make_trade(-5, None, 1.0),
    ]
    for batch in (trades[:30_000], trades[30_000:], edge_cases):
        input_dir = append_input_file(tmp_path, "trades", batch)

    previous_day, current_day = sorted(
        profiles.approx_trade_profile(spark, input_dir).collect()
    )

    assert (
        str(previous_day.trade_date),
        previous_day.trade_count,
        previous_day.distinct_prices,
    ) == ("2025-03-13", 2, 1)
    assert (str(current_day.trade_date), current_day.trade_count) == (
        "2025-03-14",
        len(trades),
    )
    assert_distinct(current_day.distinct_prices, prices)
    for name in ("price_p01", "price_p50", "price_p99", "quantity_p50", "quantity_p99"):
        values = sorted(prices if name.startswith("price") else quantities)
        assert_quantile(current_day[name], values, int(name[-2:]) / 100, slack=0.001)


def test_alerts_match_injected_patterns_exactly(spark, any_blocks):
    rng = np.random.default_rng(6)
    minutes = sorted(rng.choice(900, 600, replace=False).tolist())
    random_walk = rng.normal(size=600).cumsum()
    rows = [
        candle(
            minute,
            close,
            volume=rng.normal(),
            sma_7=-3 * close + rng.normal(0, 0.01),
            rsi_7=math.sin(2 * math.pi * minute / 60) + rng.normal(0, 0.5),
            obv=0.1,
        )
        for minute, close in zip(minutes, random_walk)
    ]
    series = to_time_series(table(spark, "technical_indicators", rows))

    alerts_df = feature_alerts(
        series, ["close", "volume", "window_start_ms", "sma_7", "rsi_7", "obv"]
    )

    assert sorted(alerts_df.select("column_name", "alert", "detail").collect()) == [
        ("close", "non_stationary", None),
        ("close", "redundant", "sma_7"),
        ("obv", "constant", None),
        ("rsi_7", "seasonal", "1 hour"),
        ("sma_7", "non_stationary", None),
        ("sma_7", "redundant", "close"),
        ("window_start_ms", "non_stationary", None),
    ]


def test_alerts_account_for_short_series_and_leading_rows(spark, tmp_path):
    short_rows = [
        row | {"obv": 5.0, "sma_7": 2 * row["close"]}
        for row in make_indicator_rows("SHORT/USD", 15)
    ]
    constant_tail_rows = [
        row | {"obv": obv}
        for row, obv in zip(
            make_indicator_rows("LONG/USD", 100), [100.0, 200.0, *[5.0] * 98]
        )
    ]
    input_dir = append_input_file(
        tmp_path,
        "technical_indicators",
        short_rows + constant_tail_rows + make_indicator_rows("ONE/USD", 6),
    )

    alerts = {
        tuple(row)
        for row in profiles.series_alerts(spark, input_dir)
        .drop("statistic", "threshold")
        .collect()
    }

    assert {
        ("SHORT/USD", "obv", "constant", None),
        ("SHORT/USD", "sma_7", "redundant", "close"),
    } < alerts
    assert {
        ("SHORT/USD", "close", "untested", check)
        for check in ("non_stationary", "seasonal")
    } < alerts
    assert not [
        row
        for row in alerts
        if row[0] == "LONG/USD" and row[2] in ("constant", "untested")
    ]
    assert [row[2] for row in alerts if row[0] == "ONE/USD"] == ["constant"] * 22
