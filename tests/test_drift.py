import math

import pytest

from tests.builders import MINUTE, NAN, T0, candle, append_input_file, table
from tickloom.cli import main
from tickloom.models.registry import open_registry
from tickloom.plans import DEFAULT_AS_OF_MS
from tickloom.plans.profiles import data_drift_report
from tickloom.schemas import INDICATOR_COLUMNS
from tickloom.streaming.indicators import indicator_table

TWENTY_DAYS_MINUTES = 20 * 1440


def make_rising_price_rows(pair: str, minutes: range) -> list[dict]:
    """Build rows with prices equal to the minute offset and constant volume and indicators."""
    return [
        candle(
            minute, float(minute), pair=pair, **dict.fromkeys(INDICATOR_COLUMNS, 1.0)
        )
        for minute in minutes
    ]


def model(symbol: str, version: int, created_minute: int, run_id: int = 0) -> dict:
    metadata = {
        "run_id": run_id,
        "model_name": f"{symbol}-USD_60_300",
        "model_version": version,
    }
    return metadata | {"created_ms": T0 + created_minute * MINUTE}


def index(current: list[float], reference: list[float]) -> float:
    return sum(
        (cur_share - ref_share) * math.log(cur_share / ref_share)
        for cur_share, ref_share in zip(current, reference)
    )


@pytest.fixture
def data(tmp_path) -> str:
    active_rows = make_rising_price_rows("AAA/USD", range(26))
    active_rows[12]["rsi_7"] = NAN
    for row in active_rows[16:]:
        row["obv"] = 2.0
    stale_rows = make_rising_price_rows(
        "OLD/USD", range(-TWENTY_DAYS_MINUTES, -TWENTY_DAYS_MINUTES + 8)
    )
    append_input_file(
        tmp_path,
        "technical_indicators",
        active_rows
        + stale_rows
        + make_rising_price_rows("NEW/USD", range(9))
        + make_rising_price_rows("BBB/USD", range(7)),
    )
    versions = [
        model("AAA", 1, 20, run_id=9),
        model("AAA", 3, 8, run_id=1),
        model("AAA", 3, 15, run_id=2),
    ]
    return append_input_file(
        tmp_path,
        "model_registry",
        [*versions, model("OLD", 1, -TWENTY_DAYS_MINUTES + 8), model("BBB", 2, 5)],
    )


def test_drift_report_matches_hand_computed_values(spark, data):
    drift_by_column = {
        row.column_name: row
        for row in data_drift_report(spark, data, f"{data}/output").collect()
    }

    assert len(drift_by_column) == 23
    assert {(row.pair, *row[2:5]) for row in drift_by_column.values()} == {
        ("AAA/USD", 3, 10, 20)
    }
    # The ten reference closes fall into separate bins; the ten later closes all fall into the last bin.
    assert (
        drift_by_column["close"].psi
        == drift_by_column["target"].psi
        == pytest.approx(index([0.05] * 9 + [0.55], [0.1] * 10))
    )
    assert drift_by_column["obv"].psi == pytest.approx(index([0.75, 0.25], [1, 0.0001]))
    assert drift_by_column["close"].drifted and drift_by_column["volume"][-2:] == (
        0,
        False,
    )

    report_df = spark.read.parquet(f"{data}/output/report/{DEFAULT_AS_OF_MS}").select(
        "as_of_ms", "model_name"
    )
    assert set(report_df.collect()) == {(DEFAULT_AS_OF_MS, "AAA-USD_60_300")}
    skipped_pairs_df = spark.read.parquet(
        f"{data}/output/uncompared-pairs/{DEFAULT_AS_OF_MS}"
    )
    assert sorted(
        skipped_pairs_df.select(
            "pair", "reason", "reference_rows", "current_rows"
        ).collect()
    ) == [
        ("BBB/USD", "no_reference_data", 0, 2),
        ("NEW/USD", "no_model", 0, 4),
        ("OLD/USD", "no_current_data", 3, 0),
    ]


def test_rerun_applies_new_parameters_and_overwrites_stale_output(spark, data):
    output_path = f"{data}/output"
    model_created_ms = T0 + 15 * MINUTE
    baseline_df = data_drift_report(
        spark, data, output_path, ["AAA/USD"], model_created_ms, threshold=0.0
    )
    assert set(baseline_df.select("current_rows", "psi", "drifted").collect()) == {
        (10, 0, True)
    }

    assert data_drift_report(
        spark, data, output_path, ["ZZZ/USD"], model_created_ms
    ).isEmpty()
    skipped_pairs_df = spark.read.parquet(
        f"{output_path}/uncompared-pairs/{model_created_ms}"
    )
    assert skipped_pairs_df.select("pair", "reason").collect() == [
        ("ZZZ/USD", "no_model")
    ]


def test_drift_command_reads_reference_partitions_for_old_model(spark, tmp_path):
    rows = make_rising_price_rows(
        "AAA/USD", range(-TWENTY_DAYS_MINUTES, -TWENTY_DAYS_MINUTES + 8)
    ) + make_rising_price_rows("AAA/USD", range(9))
    indicator_table(f"{tmp_path}/table").rebuild(
        table(spark, "technical_indicators", rows)
    )
    open_registry(f"{tmp_path}/registry").append(
        table(spark, "model_registry", [model("AAA", 1, -TWENTY_DAYS_MINUTES + 8)])
    )

    path_args = f"--input {tmp_path}/table --registry {tmp_path}/registry --output {tmp_path}/drift"
    main(f"drift {path_args} --as-of-ms {DEFAULT_AS_OF_MS}".split())

    report_df = spark.read.parquet(f"{tmp_path}/drift/report/{DEFAULT_AS_OF_MS}").where(
        "column_name = 'close'"
    )
    assert report_df.select("reference_rows", "current_rows", "drifted").collect() == [
        (3, 4, True)
    ]


def test_empty_tables_produce_empty_report(spark, tmp_path):
    append_input_file(tmp_path, "technical_indicators", [])
    assert data_drift_report(
        spark, append_input_file(tmp_path, "model_registry", [])
    ).isEmpty()
