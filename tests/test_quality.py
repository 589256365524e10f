from tests.builders import INF, NAN, T0, candle, make_indicator_rows, table, make_trade
from tickloom.operators import quality


def violations(flagged_df):
    rows = flagged_df.orderBy("seq").collect()
    assert all(row.is_valid == (not row.violations) for row in rows)
    return [row.violations for row in rows]


def test_trade_checks_handle_boundary_values(spark):
    cases = [
        ({"price": 0.01, "quantity": 0.0, "timestamp_ms": T0 + 60_000}, []),
        ({"timestamp_ms": T0 - 86_400_000}, []),
        ({"timestamp_ms": T0 + 60_001}, ["in_future"]),
        ({"timestamp_ms": T0 - 86_400_001}, ["too_old"]),
        (
            {"product_id": "\t", "price": 0, "quantity": -1},
            ["blank_pair", "price_not_positive", "negative_quantity"],
        ),
        (
            {"product_id": None, "price": -INF, "quantity": NAN, "timestamp_ms": None},
            ["missing_field"],
        ),
    ]
    trades_df = table(
        spark,
        "trades",
        (
            make_trade(seq, 0, 1.0) | overrides
            for seq, (overrides, _) in enumerate(cases)
        ),
    )
    assert violations(quality.flag_trades(trades_df)) == [
        expected for _, expected in cases
    ]
    assert tuple(quality.trade_checks(trades_df)) == quality.TRADE_VIOLATIONS


def test_candle_checks_handle_boundary_values(spark):
    cases = [
        ({"volume": 0.0}, []),
        ({"open": 7.0, "high": 6.0, "low": 4.0}, ["open_outside"]),
        (
            {"high": 4.0, "low": 6.0},
            ["high_below_low", "open_outside", "close_outside"],
        ),
        (
            {"high": NAN, "open": 0.0},
            ["missing_field", "price_not_positive", "open_outside"],
        ),
        (
            {"candle_seconds": 0, "volume": -1.0},
            ["negative_volume", "size_not_positive"],
        ),
        ({"window_end_ms": T0}, ["bad_window"]),
    ]
    rows = (
        candle(0, 5.0, seq=seq) | overrides for seq, (overrides, _) in enumerate(cases)
    )
    candles_df = table(spark, "candle_updates", rows)
    assert violations(quality.flag_candles(candles_df)) == [
        expected for _, expected in cases
    ]


def test_quality_checks_evaluate_each_pair_independently(spark):
    at_threshold = make_indicator_rows("EDGE", 100)
    over_threshold = make_indicator_rows("OVER", 99)
    at_threshold[0] |= {"rsi_7": None, "obv": NAN, "close": 0.0}
    over_threshold[0] |= {"obv": INF, "close": -0.5}
    indicators_df = table(
        spark,
        "technical_indicators",
        [*at_threshold, *over_threshold, candle(0, -INF, pair="VOID")],
    )

    completeness_df = quality.check_completeness(indicators_df).select(
        "pair", "incomplete_rows", "passed", "kept_rows"
    )
    assert sorted(completeness_df.collect()) == [
        ("EDGE", 1, True, 99),
        ("OVER", 1, False, 0),
        ("VOID", 1, False, 0),
    ]
    value_range_df = quality.check_value_range(indicators_df)
    assert sorted(value_range_df.collect()) == [
        ("EDGE", 100, 0, 0, True),
        ("OVER", 99, 1, -0.5, False),
        ("VOID", 0, 0, None, True),
    ]
