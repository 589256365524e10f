import random

import pytest

from tests.builders import (
    MINUTE,
    NAN,
    T0,
    candle,
    configured,
    append_input_file,
    table,
    make_trade,
)
from tests.compare import assert_same_rows, run_sql
from tickloom.operators import candles, messages, revisions
from tickloom.operators.lookup import BROADCAST_BYTES_SETTING
from tickloom.plans import candles as jobs
from tickloom.schemas import CANDLE_SCHEMA, MESSAGE_SCHEMA
from tickloom.sources.catalog import stream_table
from tickloom.sources.tables import AppendLog
from tickloom.streaming.candles import publish_candles
from tickloom.streaming.service import LIVE, Service

TRADES = [
    make_trade(1, 1000, 100.0, 1.0),
    make_trade(2, 30_000, 105.0, 2.0),
    make_trade(3, 59_999, 95.0, 0.5),
    make_trade(4, 500, 101.0, 1.0),
    make_trade(5, 60_000, 102.0, 3.0),
    make_trade(6, 45_000, 90.0, 1.0),
    make_trade(7, 2000, 10.0, 4.0, pair="BBB/USD"),
    make_trade(8, 10**9, NAN),
    make_trade(9, 180_000, 110.0, 0.0),
]


def first_candle(candles_df):
    ohlcv_df = candles_df.where(f"pair = 'AAA/USD' AND window_start_ms = {T0}").select(
        "open", "high", "low", "close", "volume"
    )
    (row,) = ohlcv_df.collect()
    return row


def make_skewed_trades():
    """Build trades for one pair, skewed toward two one-minute windows and including some late arrivals."""
    rng = random.Random(2)
    minutes = [*range(20), *[20] * 200, *[21] * 150, *range(22, 140)]
    offsets_ms = [
        (minute - (rng.random() < 0.1)) * MINUTE + rng.randrange(50)
        for minute in minutes
    ]
    return [
        make_trade(seq - 99, offset_ms, rng.uniform(1, 9), rng.random())
        for seq, offset_ms in enumerate(offsets_ms)
    ]


def test_open_and_close_follow_arrival_or_event_time_order(spark):
    trades_df = table(spark, "trades", TRADES)
    assert first_candle(candles.build_candles(trades_df)) == (100, 105, 90, 90, 5.5)
    assert first_candle(candles.build_event_time_candles(trades_df)) == (
        101,
        105,
        90,
        95,
        5.5,
    )


def test_event_time_ordering_handles_extreme_seq_values(spark):
    trades = [
        make_trade(2**63 - 1, 0, 1.0),
        make_trade(-(2**63), 1, 2.0),
        make_trade(0, 1, 3.0),
    ]
    assert first_candle(
        candles.build_event_time_candles(table(spark, "trades", trades))
    ) == (1, 3, 1, 3, 3)


def test_only_valid_trades_of_same_pair_advance_watermark(spark):
    on_time_df = candles.drop_late(
        candles.to_partial_candles(table(spark, "trades", TRADES))
    )
    assert sorted(row.seq for row in on_time_df.collect()) == [1, 2, 3, 4, 5, 7, 9]


def test_handles_non_divisible_candle_sizes_and_pre_epoch_timestamps(spark):
    trades_df = table(spark, "trades", [*TRADES, make_trade(10, -T0 - 1, 7.0)])
    expected_df = candles.build_candles(trades_df, 45).union(
        candles.build_candles(trades_df, 100)
    )
    assert_same_rows(
        candles.build_candles_of_sizes(trades_df, [100, 45, 45]), expected_df
    )
    assert expected_df.where("window_end_ms = 0").count() == 2


@pytest.mark.parametrize("size", [0, 86_401])
def test_rejects_invalid_candle_size(spark, size):
    with pytest.raises(ValueError):
        candles.build_candles(table(spark, "trades", []), size)


def test_skewed_window_split_across_blocks_matches_sql(spark, tmp_path, small_blocks):
    trades = make_skewed_trades()
    for batch in (trades[:150], trades[150:]):
        data_path = append_input_file(tmp_path, "trades", batch)
        published_df = jobs.candle_service(spark, data_path, str(tmp_path / "output"))
    assert_same_rows(published_df, run_sql(jobs.CANDLE_REVISIONS_SQL, data_path))
    assert_same_rows(
        jobs.running_candles(spark, data_path),
        run_sql(jobs.RUNNING_CANDLES_SQL, data_path),
    )


def test_handles_late_trades_with_broadcast_disabled(spark, tmp_path, small_blocks):
    data_path = append_input_file(
        tmp_path, "trades", [*make_skewed_trades(), make_trade(10**6, -9 * MINUTE, 1.0)]
    )
    with configured(
        spark, {BROADCAST_BYTES_SETTING: 0, "spark.sql.autoBroadcastJoinThreshold": -1}
    ):
        assert_same_rows(
            jobs.stream_closed_candles(spark, data_path),
            run_sql(jobs.CLOSED_CANDLES_SQL, data_path),
        )
        assert_same_rows(
            jobs.drop_late_trades(spark, data_path),
            run_sql(jobs.ON_TIME_TRADES_SQL, data_path),
        )


def test_live_mode_processes_new_files_and_reports_violations_in_retained_rows(
    spark, tmp_path
):
    topic = AppendLog(f"{tmp_path}/topic", MESSAGE_SCHEMA)
    service = Service(f"{tmp_path}/home", LIVE, interval_seconds=0.1)
    query = publish_candles(
        stream_table(
            spark, append_input_file(tmp_path, "trades", TRADES[:2]), "trades"
        ),
        topic,
        service,
    )
    try:
        query.processAllAvailable()
        append_input_file(tmp_path, "trades", [make_trade(3, 40_000, -1.0)])
        query.processAllAvailable()
    finally:
        query.stop()

    published_df = messages.decode_trusted(topic.read(spark), CANDLE_SCHEMA)
    assert first_candle(published_df.where("seq = 3 AND msg_key = pair")) == (
        100,
        105,
        -1,
        -1,
        4,
    )
    for report in ("trades", "candles"):
        assert service.read_report(spark, report).select(
            "seq", "violations"
        ).collect() == [(3, ["price_not_positive"])]


def test_service_rejects_restart_with_different_candle_size(spark, tmp_path):
    jobs.candle_service(
        spark,
        append_input_file(tmp_path, "trades", TRADES[:2]),
        str(tmp_path / "output"),
    )
    with pytest.raises(Exception, match="settings that it began with"):
        jobs.candle_service(
            spark,
            append_input_file(tmp_path, "trades", TRADES[2:]),
            str(tmp_path / "output"),
            candle_seconds=300,
        )


def test_history_replaces_only_its_last_entry(spark):
    updates = [
        candle(minute, 1.0, seq=seq) for seq, minute in enumerate([0, 1, 1, 2, 1, 1, 3])
    ]
    history_df = revisions.get_recent_history(
        table(spark, "candle_updates", updates), length=4
    )
    assert sorted(history_df.select("position", "seq").collect()) == [
        (1, 2),
        (2, 3),
        (3, 5),
        (4, 6),
    ]


def test_change_feed_handles_window_with_many_revisions(spark, any_blocks):
    snapshot_df = table(
        spark, "technical_indicators", [candle(0, -1.0), candle(5, 5.0)]
    )
    updates = [candle(0, float(seq), seq=seq) for seq in range(120)]
    updates += [
        candle(1, None, seq=200),
        candle(1, 9.0, seq=201),
        candle(0, 1.0, pair=None, seq=300),
    ]
    change_feed_df = revisions.build_change_feed(
        snapshot_df, table(spark, "indicator_updates", updates)
    )

    expected = [
        change
        for seq in range(120)
        for change in [(seq, "UpdateDelete", seq - 1), (seq, "UpdateInsert", seq)]
    ]
    expected += [
        (200, "Insert", None),
        (201, "UpdateDelete", None),
        (201, "UpdateInsert", 9),
    ]
    assert sorted(change_feed_df.select("seq", "op", "close").collect()) == expected
