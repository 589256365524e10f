"""End-to-end tests on synthetic prices that follow a sine wave, so that a model can beat the baseline."""

import json
import math
import random
from datetime import UTC, datetime
from statistics import fmean

import numpy as np
import pytest

from tests.builders import (
    MINUTE,
    NAN,
    T0,
    candle,
    example_matrix,
    append_input_file,
    make_trade,
)
from tests.compare import assert_same_rows, run_sql
from tests.textbook import huber_optimum, reference_indicators, standardize
from tickloom.models.training import ModelStore, Training
from tickloom.operators.periods import STANDARD_INDICATORS, Indicators
from tickloom.plans.models import trades_to_trained_model
from tickloom.plans.system import BACKFILL_THEN_LIVE_SQL, exchange_to_predictions
from tickloom.sources.catalog import stream_table
from tickloom.sources.tables import by_hour, with_pair_buckets
from tickloom.streaming.service import LIVE
from tickloom.streaming.system import StreamingPipeline

_rng = random.Random(8)
PRICES = [100 + 5 * math.sin(minute / 6) + _rng.gauss(0, 0.05) for minute in range(380)]
HISTORY_MINUTES = range(240)
LIVE_MINUTES = range(240, 370)


def pages() -> list[dict]:
    entries = [
        [str(PRICES[minute]), "1", (T0 + minute * MINUTE) / 1000]
        for minute in HISTORY_MINUTES
    ]
    payloads = [
        "<html>busy</html>",
        json.dumps({"result": {"AAA/USD": [*entries, ["n/a"]], "last": "1"}}),
    ]
    return [
        {"page_no": page_no, "pair": "AAA/USD", "payload": payload}
        for page_no, payload in enumerate(payloads)
    ]


def frames(minutes: range) -> list[dict]:
    rows = []
    for minute in minutes:
        time_ms = T0 + minute * MINUTE
        timestamp = datetime.fromtimestamp(time_ms / 1000, UTC).isoformat()
        trades = [
            {
                "symbol": "AAA/USD",
                "price": PRICES[minute],
                "qty": 1,
                "timestamp": timestamp,
            },
            {"symbol": None},
        ]
        for offset, payload in enumerate(
            [json.dumps({"data": trades}), '{"channel":"heartbeat"}', '{"data":[']
        ):
            rows.append(
                {
                    "frame_no": 3 * minute + offset,
                    "received_ms": time_ms + 50,
                    "payload": payload,
                }
            )
    return rows


def assert_hourly_models_beat_the_baseline(predictions: list) -> None:
    by_minute = {(row.ts_ms - T0) // MINUTE: row for row in predictions}
    assert sorted(by_minute) == list(LIVE_MINUTES) and len(predictions) == len(
        by_minute
    )
    for minute, row in by_minute.items():
        assert (row.model_version, row.predicted_ts_ms) == (
            str(minute // 60 - 3),
            T0 + (minute + 6) * MINUTE,
        )
    model_mae = fmean(
        abs(row.predicted_price - PRICES[minute + 5])
        for minute, row in by_minute.items()
    )
    assert (
        model_mae
        < fmean(abs(PRICES[minute] - PRICES[minute + 5]) for minute in by_minute) / 5
    )


def test_pipeline_resumes_and_forecasts_with_hourly_models(spark, tmp_path):
    append_input_file(tmp_path, "history_pages", pages())
    for minutes in (LIVE_MINUTES[:70], LIVE_MINUTES[70:]):
        forecasts_df = exchange_to_predictions(
            spark,
            append_input_file(tmp_path, "live_frames", frames(minutes)),
            f"{tmp_path}/root",
        )

    assert_hourly_models_beat_the_baseline(
        forecasts_df.where("model_name = 'AAA-USD_60_300'").collect()
    )
    assert forecasts_df.where("model_name = 'dummy_rsi_model'").count() == len(
        LIVE_MINUTES
    )
    store = ModelStore(f"{tmp_path}/root/models")
    assert [run.trials for run in store.runs.read(spark).collect()] == [5, 5, 5]
    assert (
        store.profiles.read(spark).count() == 3 * 23
        and store.read_report(spark, "candidates").count() == 3 * 5
    )


def test_pipeline_with_custom_periods_and_layout_publishes_every_revision(
    spark, tmp_path
):
    indicator_config = Indicators(sma=(2,))
    pipeline = StreamingPipeline(
        spark,
        f"{tmp_path}/root",
        chosen=indicator_config,
        layout=with_pair_buckets(by_hour, 4),
    )
    trades = [make_trade(seq, seq * 20_000, float(seq)) for seq in range(9)]
    for batch in (trades[:4], trades[4:]):
        pipeline.process_trades(
            stream_table(spark, append_input_file(tmp_path, "trades", batch), "trades")
        )

    assert sorted(
        message.seq for message in pipeline.candle_topic.read(spark).collect()
    ) == list(range(9))
    indicators_df = pipeline.indicator_table.read(spark).select("close", "sma_2")
    assert sorted(indicators_df.collect()) == [(2, None), (5, 3.5), (8, 6.5)]
    assert list(tmp_path.glob("root/tables/indicators/day=2025-03-14/hour=0/bucket=*"))


def test_services_run_concurrently_after_backfill(spark, tmp_path):
    input_dir = append_input_file(tmp_path, "history_pages", pages())
    (tmp_path / "live_frames.parquet").mkdir()
    pipeline = StreamingPipeline(
        spark, f"{tmp_path}/root", training=Training(trials=0, profile=False)
    )

    queries = pipeline.run(
        stream_table(spark, input_dir, "history_pages"),
        stream_table(spark, input_dir, "live_frames"),
        LIVE,
    )
    try:
        append_input_file(tmp_path, "live_frames", frames(LIVE_MINUTES))
        for query in queries:
            query.processAllAvailable()
    finally:
        for query in queries:
            query.stop()

    expected = run_sql(BACKFILL_THEN_LIVE_SQL, input_dir)
    assert_same_rows(
        pipeline.indicator_table.read(spark).select(expected.column_names), expected
    )
    assert_hourly_models_beat_the_baseline(pipeline.predictions.read(spark).collect())


def test_batch_training_pipeline_matches_reference_implementation(spark, tmp_path):
    prices = PRICES[:200]
    quantities = [1.0 + minute % 7 for minute in range(200)]
    trades = [
        make_trade(minute, minute * MINUTE, *values)
        for minute, values in enumerate(zip(prices, quantities))
    ]
    invalid_trades = [
        make_trade(900, 0, NAN),
        make_trade(901, None, 1.0),
        make_trade(902, 0, 1.0, pair=None),
        make_trade(903, 0, 1.0, pair=" "),
    ]

    (run,) = trades_to_trained_model(
        spark, append_input_file(tmp_path, "trades", trades + invalid_trades)
    ).collect()

    rows = [
        candle(n, prices[n], quantities[n])
        | reference_indicators(
            prices[: n + 1], quantities[: n + 1], STANDARD_INDICATORS
        )
        for n in range(200)
    ]
    train, test = np.split(example_matrix(rows), [108])
    coefficients, _ = huber_optimum(
        standardize(train[:, :-1], train[:, :-1]), train[:, -1]
    )
    forecasts = (
        standardize(train[:, :-1], test[:, :-1]) @ coefficients[:-1] + coefficients[-1]
    )
    assert (run.train_rows, run.test_rows) == (108, 27)
    assert run.test_mae == pytest.approx(
        np.abs(forecasts - test[:, -1]).mean(), rel=1e-3
    )
