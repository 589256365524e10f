import pytest

from tests.builders import MINUTE, T0, append_input_file, make_indicator_rows
from tests.compare import assert_same_rows, data_dir, run_sql
from tickloom.cli import build_parser, main
from tickloom.plans.system import BACKFILL_THEN_LIVE_SQL


def run(command: str) -> None:
    main(command.split())


def test_services_chain_through_their_topics(spark, tmp_path):
    data_path = data_dir("sf0.01")
    period_args = "--sma 3 --ema 14 2 --rsi 14"
    for command, source, target, options in [
        ("backfill", f"{data_path}/history_pages.parquet", "trades", ""),
        ("ingest", f"{data_path}/live_frames.parquet", "trades", ""),
        ("candles", tmp_path / "trades", "candles", "--no-every-trade"),
        ("indicators", tmp_path / "candles", "indicators", period_args),
        ("upsert", tmp_path / "indicators", "table", period_args),
        ("rule-forecasts", tmp_path / "indicators", "forecasts", ""),
    ]:
        run(
            f"{command} --input {source} --output {tmp_path / target} --home {tmp_path}/homes/{command} {options}"
        )

    expected = run_sql(BACKFILL_THEN_LIVE_SQL, data_path)
    stored_df = spark.read.parquet(f"{tmp_path}/table")
    assert_same_rows(stored_df.select(expected.column_names), expected)
    assert {"sma_3", "ema_2"} < set(
        stored_df.columns
    ) and "sma_7" not in stored_df.columns
    assert (
        spark.read.parquet(f"{tmp_path}/forecasts/*").count()
        == stored_df.where("close > 0").count()
    )


def test_train_then_score_with_custom_options(spark, tmp_path):
    *history, latest_row = make_indicator_rows("AAA/USD", 201)
    append_input_file(
        tmp_path, "technical_indicators", history + make_indicator_rows("BBB/USD", 200)
    )
    append_input_file(
        tmp_path,
        "indicator_changes",
        [
            latest_row
            | {"seq": 1, "op": "Insert", "received_ms": latest_row["window_end_ms"]}
        ],
    )

    run(
        f"train --input {tmp_path}/technical_indicators.parquet --output {tmp_path}/models"
        f" --as-of-ms {T0 + 200 * MINUTE}"
        " --pairs AAA/USD --horizon-seconds 240 --features close macd_7 --candidate ridge --no-profile"
    )
    run(
        f"score --input {tmp_path}/indicator_changes.parquet --output {tmp_path}/predictions --home {tmp_path}/home"
        f" --registry {tmp_path}/models/registry --horizon-seconds 240 --version 1"
    )

    (model,) = spark.read.parquet(f"{tmp_path}/models/registry/*").collect()
    assert [term.feature for term in model.terms] == ["close", "macd_7"]
    (prediction,) = spark.read.parquet(f"{tmp_path}/predictions/*").collect()
    assert (prediction.model_name, prediction.predicted_ts_ms) == (
        "AAA-USD_60_240",
        latest_row["window_end_ms"] + 240_000,
    )


def test_runs_builtin_job_by_name(spark, capsys):
    run(f"job table_stats --data {data_dir('sf0.001')}")
    assert "unique_pairs" in capsys.readouterr().out
    run(f'job pair_freshness --data {data_dir("sf0.01")} --set pairs=["ZUVQ/USD"]')
    assert capsys.readouterr().out.count("/") == 1
    with pytest.raises(SystemExit):
        build_parser().parse_args(["job", "read_table", "--data", "anywhere"])
