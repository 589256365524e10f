import json

import pytest
from pyspark.sql.functions import lit

from tests.builders import NAN, T0, candle, append_input_file, table
from tickloom.operators import quality, rule
from tickloom.plans.forecasts import rule_forecast_service
from tickloom.streaming.service import Service


def test_rule_forecast_service_publishes_messages_and_reports_violations(
    spark, tmp_path
):
    inputs = [
        (200.0, 29.9),
        (200.0, 30.0),
        (200.0, 70.1),
        (200.0, NAN),
        (None, 10.0),
        (0.0, 50.0),
    ]
    rows = [
        candle(0, close, rsi_14=rsi, seq=seq, received_ms=T0)
        for seq, (close, rsi) in enumerate(inputs)
    ]

    forecasts_df = rule_forecast_service(
        spark,
        append_input_file(tmp_path, "indicator_updates", rows),
        f"{tmp_path}/output",
    )

    assert forecasts_df.orderBy("seq").select(
        *rule.FORECAST_NUMERIC_COLUMNS
    ).collect() == [
        *((204, 0.7, 0.5), (200, 0.5, 0), (196, 0.7, -0.5)),
        *((200, 0.5, 0), (102, 0.7, 0.5)),
    ]
    message = (
        spark.read.parquet(f"{tmp_path}/output/forecasts/*").where("seq = 0").first()
    )
    payload = json.loads(message.payload)
    assert (
        message.msg_key,
        payload["prediction_value"],
        payload["signal_strength"],
    ) == ("AAA/USD", "204.0", "0.5")
    assert payload["input_indicators"] == candle(0, 200.0, rsi_14=29.9)
    service = Service(f"{tmp_path}/output/service")
    for report, expected_row in {
        "incomplete": (4, ["missing_close"]),
        "dropped": (5, ["value_not_positive"]),
    }.items():
        assert service.read_report(spark, report).select(
            "seq", "violations"
        ).collect() == [expected_row]


@pytest.mark.parametrize(
    ("field", "value", "violation"),
    [
        ("confidence_score", 1.1, "confidence_out_of_range"),
        ("signal_strength", -1.5, "signal_out_of_range"),
        ("prediction_horizon_minutes", 0, "horizon_not_positive"),
        ("features_used", [], "no_features"),
        ("model_version", " ", "unnamed_model"),
        ("prediction_timestamp_ms", T0 - 86_400_001, "implausible_time"),
    ],
)
def test_forecast_checks_flag_invalid_fields(spark, field, value, violation):
    valid_df = rule.build_forecast_records(
        table(spark, "indicator_updates", [candle(0, 1.0, received_ms=T0)])
    )
    invalid_df = valid_df.withColumn(field, lit(value))
    assert quality.flag(
        invalid_df, rule.forecast_checks(lit(T0))
    ).first().violations == [violation]
