from datetime import date

from pyspark.sql.functions import array, col, lit, unix_millis

from tests.builders import INF, NAN
from tickloom.functions import numbers, signals, symbols, times


def assert_expression_results(
    spark, input_type: str, expression, cases: list[tuple]
) -> None:
    rows = (
        spark.createDataFrame([(value,) for value, _ in cases], f"x {input_type}")
        .select(expression)
        .collect()
    )
    assert [(value, row[0]) for (value, _), row in zip(cases, rows)] == cases


def test_non_finite_values_become_null(spark):
    cases = [
        (-1.5, -1.5),
        (1.7e308, 1.7e308),
        (NAN, None),
        (INF, None),
        (-INF, None),
        (None, None),
    ]
    assert_expression_results(spark, "double", numbers.finite_or_null("x"), cases)
    assert_expression_results(spark, "double", numbers.finite_or_null(col("x")), cases)


def test_integer_division_is_exact_for_large_and_negative_values(spark):
    cases = [
        (value, [value // 1000, -(-value // 1000)])
        for value in (0, 1, -1, 1000, -1001, 2**63 - 1)
    ]
    assert_expression_results(
        spark,
        "long",
        array(numbers.floor_div("x", 1000), numbers.ceil_div("x", 1000)),
        cases,
    )


def test_parses_canonical_iso_timestamps(spark):
    valid_cases = [
        ("2022-01-01T00:00:00Z", 1640995200000),
        ("2022-01-01T00:00:00.123999999Z", 1640995200123),
        ("2022-01-01T05:30:00.5+05:30", 1640995200500),
        ("1969-12-31T23:59:59.9995Z", -1),
    ]
    invalid_inputs = [
        *(
            None,
            "",
            "pending",
            "2022-01-01T00:00:00",
            "2022-01-01 00:00:00Z",
            "2022-01-01T00:00:00Z\n",
        ),
        *(
            "2022-02-30T00:00:00Z",
            "2022-01-01T24:00:00Z",
            "2022-01-01T23:59:60Z",
            "2022-01-01T00:00:00+0100",
        ),
    ]
    assert_expression_results(
        spark,
        "string",
        times.iso_to_epoch_ms("x", times.CANONICAL_ISO),
        valid_cases + [(x, None) for x in invalid_inputs],
    )


def test_parses_exchange_timestamps_with_short_utc_offsets(spark):
    cases = [
        (f"2022-01-01T01:00:00{offset}", 1640995200000)
        for offset in ("+01", "+0100", "+01:00")
    ]
    assert_expression_results(spark, "string", times.iso_to_epoch_ms("x"), cases)


def test_parses_exchange_timestamps_in_iso_basic_format(spark):
    valid_inputs = [
        "20250314T100000Z",
        "20250314T1000Z",
        "20250314T153000+0530",
        "20250314T1100+01",
        "20250314T0900-01:00",
    ]
    cases = [
        *((text, 1741946400000) for text in valid_inputs),
        ("20250314T100001,25Z", 1741946401250),
    ]
    cases += [
        (text, None)
        for text in (
            "20250314T100000",
            "20250230T100000Z",
            "20250314T10:00:00Z",
            "20250314T10000Z",
        )
    ]
    assert_expression_results(spark, "string", times.iso_to_epoch_ms("x"), cases)
    assert_expression_results(
        spark,
        "string",
        times.iso_to_epoch_ms("x", times.CANONICAL_ISO),
        [(valid_inputs[0], None)],
    )


def test_formats_epoch_seconds_as_iso(spark):
    cases = [
        ("1640995200.1234", "2022-01-01T00:00:00.123400Z"),
        ("1640995200.9999996", "2022-01-01T00:00:01Z"),
        ("1.7414874E9", "2025-03-09T02:30:00Z"),
        ("253402300799.000001", "9999-12-31T23:59:59.000001Z"),
        *((text, None) for text in ("253402300800", "-1", "1e300", "NaN", "soon")),
    ]
    assert_expression_results(
        spark, "string", times.epoch_to_iso(times.seconds_to_micros("x")), cases
    )


def test_dates_and_timestamps_are_utc_and_null_when_out_of_range(spark):
    assert_expression_results(
        spark,
        "long",
        times.utc_date("x"),
        [(0, date(1970, 1, 1)), (-1, date(1969, 12, 31)), (2**62, None)],
    )
    assert_expression_results(
        spark,
        "long",
        unix_millis(times.whole_second_time("x")),
        [(1999, 1000), (2**62, None)],
    )


def test_symbol_validation_and_model_naming(spark):
    valid = ["BTC/USD", "BTC-USD", "1INCHEUR"]
    invalid = ["B/USD", "BTC_USD", "BTC/USD\n", " BTC/USD", "ÖTC/USD", "", None]
    assert_expression_results(
        spark,
        "string",
        symbols.is_symbol("x"),
        [(x, x in valid) for x in valid + invalid],
    )
    assert_expression_results(
        spark,
        "string",
        symbols.is_blank("x"),
        [("", True), (" \t 　", True), (" a", False), (None, None)],
    )
    assert_expression_results(
        spark,
        "string",
        symbols.model_name("x", 60, 300),
        [("btc/USD/x", "btc-USD-x_60_300")],
    )


def test_signal_label_thresholds_are_exclusive(spark):
    cases = [
        (29.9, "OVERSOLD"),
        (30.0, "NEUTRAL"),
        (70.0, "NEUTRAL"),
        (70.1, "OVERBOUGHT"),
        (None, "NEUTRAL"),
    ]
    assert_expression_results(spark, "double", signals.rsi_label("x"), cases)
    cases = [(2.0, "BULLISH"), (1.0, "BEARISH"), (None, "BEARISH")]
    assert_expression_results(
        spark, "double", signals.trend_label("x", lit(1.0)), cases
    )
