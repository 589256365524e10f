"""All messages in this module, including the malformed ones, are synthetic."""

import json
from datetime import UTC, datetime

import pytest

from tests.builders import INF, NAN, T0, candle, append_input_file, table
from tickloom.operators import messages
from tickloom.plans import messages as jobs
from tickloom.schemas import CANDLE_SCHEMA, OHLCV_COLUMNS
from tickloom.sources import kafka
from tickloom.streaming.service import Service


def message(seq, payload, topic="candles"):
    return {
        "seq": seq,
        "received_ms": T0 + seq,
        "topic": topic,
        "msg_key": "AAA/USD",
        "payload": payload,
    }


def test_unparseable_value_nulls_only_its_own_field(spark):
    payloads = [
        '{"pair": " a ", "close": "1.5", "window_start_ms": "9007199254740993", "candle_seconds": 60.0}',
        '{"pair": 5, "close": NaN, "window_start_ms": 1.5, "candle_seconds": 2147483648}',
        '{"pair": null, "Close": 1, "window_start_ms": [1], "candle_seconds": "6e1"}',
    ]
    archive = table(
        spark,
        "topic_messages",
        (message(seq, payload) for seq, payload in enumerate(payloads)),
    )
    decoded = messages.select_well_formed(
        messages.decode(archive, CANDLE_SCHEMA, ["pair", "close"])
    ).orderBy("seq")
    assert decoded.select(
        "pair", "close", "window_start_ms", "candle_seconds", "missing_keys"
    ).collect() == [
        (" a ", 1.5, 9007199254740993, 60, []),
        (None, None, None, None, []),
        (None, None, None, 60, ["close"]),
    ]


def test_archive_reader_deduplicates_malformed_messages(spark, tmp_path):
    rows = [message(1, "{}"), message(2, "[1]")] * 2 + [
        message(3, None),
        message(4, "", "other"),
    ]
    decoded = jobs.read_candle_messages(
        spark,
        append_input_file(tmp_path, "topic_messages", rows),
        str(tmp_path / "malformed"),
    )
    assert [row.seq for row in decoded.collect()] == [1]
    assert sorted(
        row.seq for row in spark.read.parquet(str(tmp_path / "malformed")).collect()
    ) == [2, 3]


def test_keeps_late_messages_and_drops_late_duplicates(spark, tmp_path):
    old, late, recent = (
        message(seq, '{"price": 1}', "trades") for seq in (1, 2, 10**10)
    )
    for rows in ([old, recent, message(3, '{"price":', "trades")], [old, late, late]):
        trades = jobs.read_trade_messages(
            spark,
            append_input_file(tmp_path, "topic_messages", rows),
            str(tmp_path / "output"),
        )
    assert sorted(row.seq for row in trades.collect()) == [1, 2, 10**10]
    assert [
        row.seq
        for row in Service(f"{tmp_path}/output/service")
        .read_report(spark, "malformed")
        .collect()
    ] == [3]


def test_keyed_json_round_trips_finite_values_exactly(spark, tmp_path):
    expected = candle(0, 0.1 + 0.2, 1e22, pair='A"\n/ü', obv=-5e-324)
    input_dir = append_input_file(
        tmp_path, "technical_indicators", [expected | {"sma_7": NAN, "ema_7": -INF}]
    )
    for _ in range(2):
        (written,) = jobs.write_keyed_json(
            spark, input_dir, str(tmp_path / "messages")
        ).collect()
    assert (written.msg_key, written.field_count, json.loads(written.payload)) == (
        expected["pair"],
        len(expected),
        expected,
    )
    assert "\n" not in written.payload and isinstance(
        json.loads(written.payload)["candle_seconds"], int
    )


def test_only_valid_candles_use_versioned_wire_format(spark, tmp_path):
    valid = candle(0, 1 / 3, 1e7)
    invalid = candle(1, 5.0, pair=None, high=INF)
    rows = [
        row | {"seq": seq, "received_ms": T0}
        for seq, row in enumerate([valid, invalid])
    ]
    valid_message, invalid_message = sorted(
        jobs.candle_wire_format(
            spark, append_input_file(tmp_path, "candle_updates", rows)
        ).collect()
    )

    body = json.loads(valid_message.payload)
    assert all(isinstance(body[name], str) for name in OHLCV_COLUMNS)
    assert body | {name: float(body[name]) for name in OHLCV_COLUMNS} == valid | {
        "schema_version": "1.0"
    }
    assert json.loads(invalid_message.payload) == invalid | {"high": None}
    assert (valid_message.schema_version, invalid_message.schema_version) == (
        "1.0",
        None,
    )


def test_converts_kafka_records_to_messages(spark):
    sent_at = datetime.fromtimestamp(T0 / 1000, UTC)
    records = spark.createDataFrame(
        [
            (b"A", b"first", 1, 7, sent_at),
            (b"B", b"\xff", 2, 7, sent_at),
            (b"A", b"second", 1, 8, sent_at),
        ],
        "key binary, value binary, partition int, offset long, timestamp timestamp",
    )
    converted = sorted(kafka.from_kafka_records(records).collect())
    assert [row[1:] for row in converted] == [
        (T0, "A", "first"),
        (T0, "B", "�"),
        (T0, "A", "second"),
    ]
    assert len({row.seq for row in converted}) == 3


def test_converts_messages_to_kafka_records_in_seq_order_per_pair(spark):
    rows = table(
        spark, "topic_messages", (message(seq, f"é{seq}") for seq in (3, 1, 2))
    ).repartition(3)
    assert kafka.to_kafka_records(rows).collect() == [
        (b"AAA/USD", f"é{seq}".encode()) for seq in (1, 2, 3)
    ]


def test_parses_kafka_urls_into_options():
    assert list(kafka.writer_options("kafka://one:9092/candles").values())[:2] == [
        "one:9092",
        "candles",
    ]
    options = kafka.reader_options(
        "kafka://one:9092,two:9092/trades", from_earliest=True
    )
    assert list(options.values()) == ["one:9092,two:9092", "trades", "earliest"]
    with pytest.raises(ValueError):
        kafka.reader_options("kafka://one:9092", from_earliest=False)


def test_deduplication_reads_only_matching_hour_partition(spark, tmp_path):
    old, recent = (message(seq, '{"price": 1}', "trades") for seq in (1, 10**9))
    output_dir = tmp_path / "output"
    jobs.read_trade_messages(
        spark,
        append_input_file(tmp_path, "topic_messages", [old, recent]),
        str(output_dir),
    )
    for part_file in output_dir.glob(f"service/seen/hour={T0 // 3_600_000}/part*"):
        part_file.write_text(
            "deliberately corrupted, so that reading this hour would fail"
        )

    input_dir = append_input_file(
        tmp_path, "topic_messages", [recent, recent | {"seq": 2}]
    )

    assert sorted(
        row.seq
        for row in jobs.read_trade_messages(spark, input_dir, str(output_dir)).collect()
    ) == [1, 2, 10**9]
