import shutil
import time
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from tests.builders import T0, candle, append_input_file, make_trade
from tests.compare import data_dir
from tests.test_models import stored_model
from tests.test_restarts import delete_last_commits
from tickloom.cli import main
from tickloom.operators import quality
from tickloom.plans.candles import candle_service
from tickloom.plans.forecasts import model_scoring_service, scoring_service_metrics
from tickloom.plans.quality import stream_trade_quality
from tickloom.sources.catalog import read_table, stream_table
from tickloom.streaming.forecasts import prediction_log, score_changes
from tickloom.streaming.metrics import MetricsLog
from tickloom.streaming.service import LIVE, Service

MODELS = [
    stored_model(1, ("close", 0, 1, weight)) | {"run_id": weight} for weight in (2, 1)
]
OUTCOMES = {"scored": 1, "stale": 1, "ignored": 2, "no_model": 1, "failed": 1}


def changes(first_seq: int) -> list[dict]:
    overrides = [
        {},
        {"received_ms": T0 + 120_000},
        {"op": "Delete"},
        {"candle_seconds": None},
    ]
    overrides += [{"pair": "B"}, {"close": None}]
    base_change = candle(0, 5.0, op="Insert", received_ms=T0 + 1000)
    return [
        base_change | override | {"seq": seq}
        for seq, override in enumerate(overrides, first_seq)
    ]


def test_records_row_count_violations_and_lag_per_micro_batch(spark, tmp_path, capsys):
    rows = pq.read_table(f"{data_dir('sf0.001')}/trades.parquet").sort_by("seq")
    for batch in (rows[:700], rows[700:]):
        delete_last_commits(tmp_path)
        candle_service(
            spark, append_input_file(tmp_path, "trades", batch), f"{tmp_path}/output"
        )

    first_metrics, second_metrics = sorted(
        Service(f"{tmp_path}/output/service").metrics.read(spark).collect()
    )
    second_batch = read_table(spark, str(tmp_path), "trades").where(
        col("seq") > first_metrics.last_seq
    )
    flagged = quality.flag_trades(second_batch).collect()
    lags = [
        row.received_ms - row.timestamp_ms
        for row in flagged
        if row.timestamp_ms is not None
    ]
    assert (
        first_metrics.rows_in,
        second_metrics.rows_in,
        second_metrics.max_lag_ms,
    ) == (700, len(flagged), max(lags))
    assert second_metrics.mean_lag_ms == pytest.approx(sum(lags) / len(lags))
    expected_counts = Counter(
        name
        for row in flagged
        if not row.is_valid
        for name in [*row.violations, "trades"]
    )
    assert (
        Counter(second_metrics.counts) == expected_counts
        and expected_counts["trades"] > 0
    )
    assert second_metrics.rows_per_second == pytest.approx(
        1000 * second_metrics.rows_in / second_metrics.processing_ms
    )
    main(["metrics", "--home", f"{tmp_path}/output/service"])
    assert "too_old" in capsys.readouterr().out


def test_aggregating_service_records_input_metrics(spark, tmp_path):
    stream_trade_quality(
        spark,
        append_input_file(
            tmp_path, "trades", [make_trade(1, 0, 1.0), make_trade(2, 0, -1.0)]
        ),
        f"{tmp_path}/output",
    )
    (batch_metrics,) = (
        Service(f"{tmp_path}/output/service").metrics.read(spark).collect()
    )
    assert (batch_metrics.rows_in, +Counter(batch_metrics.counts)) == (
        2,
        {"price_not_positive": 1},
    )


def test_scoring_metrics_recover_after_failed_metrics_write(
    spark, tmp_path, monkeypatch
):
    append_input_file(tmp_path, "model_registry", MODELS)
    input_dir = append_input_file(tmp_path, "indicator_changes", changes(0))
    output_dir = f"{tmp_path}/output"
    scoring_service_metrics(spark, input_dir, output_dir)
    append_input_file(tmp_path, "indicator_changes", changes(10))
    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="division by zero"
    ):
        patch.setattr(MetricsLog, "add", lambda *_: 1 / 0)
        scoring_service_metrics(spark, input_dir, output_dir)

    hourly_metrics = sorted(
        scoring_service_metrics(spark, input_dir, output_dir).collect()
    )

    assert hourly_metrics == [
        ("AAA/USD", T0, 10, 4, 2, 0, 2, 2, 122_000 / 3, 120_000),
        ("B", T0, 2, 0, 0, 2, 0, 0, 1000, 1000),
    ]
    batch_metrics = (
        MetricsLog(f"{output_dir}/metrics/batches")
        .read(spark)
        .select("rows_in", "counts", "max_lag_ms")
    )
    assert batch_metrics.collect() == [(6, OUTCOMES, 120_000)] * 2
    predictions = prediction_log(f"{output_dir}/predictions").read(spark)
    assert sorted(predictions.select("seq", "predicted_price").collect()) == [
        (0, 20),
        (10, 20),
    ]


def test_file_sink_preserves_existing_rows_and_delivers_predictions_exactly_once(
    spark, tmp_path
):
    append_input_file(tmp_path, "model_registry", MODELS)
    output_dir = tmp_path / "output"
    log = prediction_log(f"{tmp_path}/output/predictions")
    log.append(
        spark.createDataFrame([(-1, 1.0, "OLD/USD", 0, "old", "1", 0)], log.schema)
    )
    model_scoring_service(
        spark,
        append_input_file(tmp_path, "indicator_changes", changes(0)),
        str(output_dir),
    )
    (part_file,) = output_dir.glob("predictions/sink-*/part-*")
    shutil.copyfile(part_file, part_file.with_name("part-of-a-failed-attempt.parquet"))
    part_file.with_name("part-cut-short.parquet").write_bytes(
        part_file.read_bytes()[:20]
    )
    delete_last_commits(output_dir)

    result = model_scoring_service(
        spark,
        append_input_file(tmp_path, "indicator_changes", changes(10)),
        str(output_dir),
    )

    assert sorted(row.seq for row in result.collect()) == [-1, 0, 10]
    streamed_rows = []
    Service(f"{tmp_path}/reader").start(
        log.stream(spark), lambda batch: streamed_rows.extend(batch.rows.collect())
    )
    assert sorted(row.seq for row in streamed_rows) == [-1, 0, 10]


def test_live_scorer_writes_metrics_while_running_without_extra_spark_job(
    spark, tmp_path
):
    append_input_file(tmp_path, "model_registry", MODELS)
    input_dir = append_input_file(tmp_path, "indicator_changes", changes(0))
    service = Service(f"{tmp_path}/home", LIVE, 0.2)
    change_feed = stream_table(spark, input_dir, "indicator_changes")
    models = read_table(spark, input_dir, "model_registry")
    query = score_changes(
        change_feed, models, prediction_log(f"{tmp_path}/predictions"), service
    )
    try:
        deadline = time.monotonic() + 60
        while (
            not list(tmp_path.glob("home/metrics/*.json"))
            and time.monotonic() < deadline
        ):
            time.sleep(0.1)
        assert query.isActive and query.lastProgress.sink.description.startswith(
            "FileSink"
        )
    finally:
        query.stop()
    assert service.metrics.read(spark).select("rows_in", "counts").collect() == [
        (6, OUTCOMES)
    ]
    # Expect at most two Spark jobs: one to broadcast the models and one to score and write.
    assert (
        len(spark.sparkContext.statusTracker().getJobIdsForGroup(str(query.runId))) <= 2
    )
