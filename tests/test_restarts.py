"""Test that a service restarted at any point produces the same result as an uninterrupted run."""

import shutil
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.builders import configured, append_input_file, make_trade
from tests.compare import assert_same_rows, data_dir, run_sql
from tests.faults import losing_executor_data
from tickloom.operators.steps import BATCH_BYTES_SETTING, BATCH_ROWS_SETTING
from tickloom.plans import (
    candles,
    examples,
    forecasts,
    indicators,
    ingest,
    messages,
    quality,
    reports,
    system,
)
from tickloom.schemas import MESSAGE_SCHEMA
from tickloom.sources.catalog import stream_table
from tickloom.sources.scratch import get_shared_dir
from tickloom.sources.tables import AppendLog
from tickloom.streaming.candles import publish_candles
from tickloom.streaming.service import Service

SERVICES = [
    (ingest.ingest_live_trades, ingest.LIVE_TRADES_SQL, "live_frames"),
    (ingest.backfill_trade_history, ingest.HISTORY_TRADES_SQL, "history_pages"),
    (messages.read_trade_messages, messages.TRADE_MESSAGES_SQL, "topic_messages"),
    (quality.stream_trade_quality, quality.HOURLY_TRADE_QUALITY_SQL, "trades"),
    (candles.candle_service, candles.CANDLE_REVISIONS_SQL, "trades"),
    (candles.stream_closed_candles, candles.CLOSED_CANDLES_SQL, "trades"),
    (candles.stream_candles, candles.CANDLES_FROM_MESSAGES_SQL, "topic_messages"),
    (candles.candle_history, candles.CANDLE_HISTORY_SQL, "candle_updates"),
    (
        indicators.indicator_service,
        indicators.INDICATOR_REVISIONS_SQL,
        "candle_updates",
    ),
    (candles.live_candle_history, candles.CANDLE_HISTORY_SQL, "candle_updates"),
    (
        indicators.live_indicator_service,
        indicators.INDICATOR_REVISIONS_SQL,
        "candle_updates",
    ),
    (
        indicators.upsert_indicators,
        indicators.UPSERTED_INDICATORS_SQL,
        "indicator_updates",
    ),
    (
        indicators.stream_change_feed,
        indicators.INDICATOR_CHANGE_FEED_SQL,
        "indicator_updates",
    ),
    (reports.stream_pair_signals, reports.PAIR_SIGNALS_SQL, "indicator_updates"),
    (
        forecasts.rule_forecast_service,
        forecasts.RULE_FORECASTS_SQL,
        "indicator_updates",
    ),
    (
        forecasts.model_scoring_service,
        forecasts.SCORED_CHANGES_SQL,
        "indicator_changes",
    ),
    (
        forecasts.scoring_service_metrics,
        forecasts.HOURLY_SCORING_METRICS_SQL,
        "indicator_changes",
    ),
    (system.trades_to_indicator_table, system.TRADES_TO_INDICATOR_TABLE_SQL, "trades"),
]


def delete_last_commits(output_dir: Path) -> None:
    """Simulate each service crashing after writing its last micro-batch but before committing it."""
    for commits_dir in output_dir.rglob("checkpoint/commits"):
        for last_batch_id in sorted(
            int(commit_file.name) for commit_file in commits_dir.glob("[0-9]*")
        )[-1:]:
            (commits_dir / str(last_batch_id)).unlink()
            (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


@pytest.mark.parametrize(
    ("job", "statement", "feed"), SERVICES, ids=[job.__name__ for job, *_ in SERVICES]
)
def test_service_resumes_and_replays_batches_idempotently(
    spark, tmp_path, job, statement, feed
):
    source_dir = Path(data_dir("sf0.01"))
    input_dir = tmp_path / "data"
    output_dir = tmp_path / "output"
    input_dir.mkdir()
    for table_name in ("technical_indicators", "model_registry"):
        shutil.copyfile(
            source_dir / f"{table_name}.parquet", input_dir / f"{table_name}.parquet"
        )
    rows = pq.read_table(source_dir / f"{feed}.parquet")
    rows = rows.sort_by(rows.column_names[0])
    batch_size = -(-rows.num_rows // 3)

    for offset in range(0, rows.num_rows, batch_size):
        delete_last_commits(output_dir)
        result_df = job(
            spark,
            append_input_file(input_dir, feed, rows.slice(offset, batch_size)[::-1]),
            str(output_dir),
        )

    assert_same_rows(result_df, run_sql(statement, str(source_dir)))


@pytest.mark.parametrize(
    "job",
    [
        ingest.ingest_live_trades,
        ingest.backfill_trade_history,
        candles.stream_candles,
        indicators.indicator_service,
    ],
)
def test_splitting_backlog_into_steps_preserves_results(spark, job):
    statement, feed = next(rest for service, *rest in SERVICES if service is job)
    input_dir = data_dir("sf0.001")
    with configured(
        spark,
        {
            BATCH_ROWS_SETTING: pq.read_table(f"{input_dir}/{feed}.parquet").num_rows
            // 2
        },
    ):
        assert_same_rows(job(spark, input_dir), run_sql(statement, input_dir))


def test_backlog_of_few_large_pages_is_split_by_byte_limit(spark, tmp_path):
    input_dir = data_dir("sf0.01")
    with configured(
        spark,
        {
            BATCH_BYTES_SETTING: pq.read_table(
                f"{input_dir}/history_pages.parquet"
            ).nbytes
            // 3
        },
    ):
        result_df = ingest.backfill_trade_history(spark, input_dir, str(tmp_path))
    assert len(list(tmp_path.rglob("done/step=*"))) >= 3
    assert_same_rows(result_df, run_sql(ingest.HISTORY_TRADES_SQL, input_dir))


def test_backlog_is_processed_in_steps_and_only_failed_step_is_retried(
    spark, tmp_path, monkeypatch
):
    source_dir = data_dir("sf0.001")
    rows = pq.read_table(f"{source_dir}/trades.parquet")
    for offset in range(5):
        input_dir = append_input_file(
            tmp_path, "trades", rows.take(list(range(offset, rows.num_rows, 5)))
        )
    original_append, labels = AppendLog.append, []

    def fail_once(log, rows, label=None):
        if log.path.endswith("output/candles"):
            labels.append(label)
            if len(labels) == 2:
                raise OSError("the second step is cut short")
        original_append(log, rows, label)

    monkeypatch.setattr(AppendLog, "append", fail_once)
    with configured(spark, {BATCH_ROWS_SETTING: rows.num_rows // 3}):
        with pytest.raises(Exception, match="cut short"):
            candles.candle_service(spark, input_dir, f"{tmp_path}/output")
        result_df = candles.candle_service(spark, input_dir, f"{tmp_path}/output")

    assert len(labels) == len(set(labels)) + 1 > 3
    assert_same_rows(result_df, run_sql(candles.CANDLE_REVISIONS_SQL, source_dir))


def test_service_recovers_from_lost_shuffle_and_cache_data(spark):
    input_dir = data_dir("sf0.001")
    with losing_executor_data(spark):
        assert_same_rows(
            candles.candle_service(spark, input_dir),
            run_sql(candles.CANDLE_REVISIONS_SQL, input_dir),
        )


def test_block_partitioned_series_recovers_from_lost_shuffle_and_cache_data(
    spark, small_blocks
):
    input_dir = data_dir("sf0.001")
    with losing_executor_data(spark):
        assert_same_rows(
            examples.chronological_split(spark, input_dir),
            run_sql(examples.CHRONOLOGICAL_SPLIT_SQL, input_dir),
        )


def test_micro_batch_cleans_up_checkpoints(spark):
    get_shared_dir(spark)
    checkpoint_dir = Path(spark.sparkContext.getCheckpointDir().removeprefix("file:"))
    existing_checkpoints = set(checkpoint_dir.iterdir())
    assert candles.stream_closed_candles(spark, data_dir("sf0.001")).count() > 0
    assert set(checkpoint_dir.iterdir()) <= existing_checkpoints


def test_small_micro_batch_triggers_few_spark_jobs(spark, tmp_path):
    topic = AppendLog(f"{tmp_path}/candles", MESSAGE_SCHEMA)
    service = Service(f"{tmp_path}/home")
    for start_seq in (0, 100):
        input_dir = append_input_file(
            tmp_path,
            "trades",
            [
                make_trade(seq, 1000 * seq, 1.0)
                for seq in range(start_seq, start_seq + 100)
            ],
        )
        query = publish_candles(
            stream_table(spark, input_dir, "trades"), topic, service
        )
    assert (
        0
        < len(spark.sparkContext.statusTracker().getJobIdsForGroup(str(query.runId)))
        <= 10
    )
