"""All payloads in this module, including the malformed ones, are synthetic."""

import json

import pytest

from tests.builders import NAN, T0, append_input_file, table
from tickloom.operators import ingest, messages
from tickloom.plans.ingest import backfill_trade_history
from tickloom.schemas import TRADE_SCHEMA
from tickloom.streaming.ingest import cursor_table, trade_topic
from tickloom.streaming.service import Service

GOOD = {
    "symbol": "AAA/USD",
    "price": 100.5,
    "qty": 0.25,
    "timestamp": "2025-03-14T00:00:00.123999Z",
}


def frames(spark, *payloads):
    rows = [
        {"frame_no": frame_no, "received_ms": T0, "payload": payload}
        for frame_no, payload in enumerate(payloads)
    ]
    return table(spark, "live_frames", rows)


def make_trade_page(page_no, entries, cursor="5", pair="AAA/USD", **extra_fields):
    return {
        "page_no": page_no,
        "pair": pair,
        "payload": json.dumps(
            {"result": {pair: entries, "last": cursor}, **extra_fields}
        ),
    }


def test_invalid_elements_are_skipped_without_dropping_valid_trades(spark):
    overrides = [
        {"price": True},
        {"price": "1d"},
        {"qty": NAN},
        {"symbol": 7},
        {"timestamp": "2025-03-14T00:00:00"},
    ]
    invalid_elements = [
        None,
        3,
        json.dumps(GOOD),
        *(GOOD | override for override in overrides),
    ]
    elements = [GOOD, *invalid_elements, GOOD | {"price": "-2e1", "extra": {}}]
    decoded = ingest.decode_frames(
        frames(spark, json.dumps({"data": elements}, indent=2))
    )

    trades = (
        ingest.select_trades(decoded)
        .select("position", "price", "timestamp_ms")
        .collect()
    )
    assert sorted(trades) == [(0, 100.5, T0 + 123), (9, -20.0, T0 + 123)]
    assert sorted(
        row.position for row in ingest.select_skipped(decoded).collect()
    ) == list(range(1, 9))


def test_duplicate_json_keys_do_not_drop_trades(spark):
    valid_json = json.dumps(GOOD)
    frame = f'{{"data":[{valid_json},{{"x":1,"x":null,"y":"it\'s"}},{valid_json[:-1]},"x":1,"x":2,"price":7}}],"x":1,"x":2}}'
    decoded = ingest.decode_frames(frames(spark, frame))
    assert sorted(
        ingest.select_trades(decoded).select("position", "price").collect()
    ) == [(0, 100.5), (2, 7)]
    assert (
        ingest.select_skipped(decoded).first().payload == '{"x":1,"x":null,"y":"it\'s"}'
    )

    payload = '{"result":{"AAA/USD":[["1","2",3.0000004999999999999],{"x":1,"x":2}],"last":"4","last":"5"}}'
    pages = table(
        spark, "history_pages", [make_trade_page(1, []) | {"payload": payload}]
    )
    assert ingest.select_trades(ingest.decode_pages(pages)).select(
        "timestamp"
    ).collect() == [("1970-01-01T00:00:03Z",)]
    assert ingest.page_cursors(pages).collect() == [("AAA/USD", 1, 5)]


def test_timestamp_and_number_parsing_edge_cases(spark):
    timestamp_cases = [
        GOOD | {"timestamp": text}
        for text in ("2025-03-14T00:01Z", "2025-03-14T01:00:00,5+01:00")
    ]
    price_cases = [
        GOOD | {"price": text}
        for text in ("0x1p3", "1'", "'1", "1_0", "", "Infinity", None)
    ]
    trades = ingest.select_trades(
        ingest.decode_frames(
            frames(spark, json.dumps({"data": timestamp_cases + price_cases}))
        )
    )
    assert sorted(trades.select("position", "timestamp_ms").collect()) == [
        (0, T0 + 60_000),
        (1, T0 + 500),
    ]


def test_rejects_trailing_text_after_json_object(spark):
    suffixes = [',"x":1', ",{}", '],"x":[1', ',{"end":true}]} more', "}", " x"]
    live_frames = frames(
        spark, *(json.dumps({"data": [GOOD]}) + suffix for suffix in suffixes)
    )
    pages = [
        make_trade_page(0, []) | {"payload": make_trade_page(0, [])["payload"] + suffix}
        for suffix in suffixes
    ]
    rejected = ingest.rejected_payloads(
        live_frames, table(spark, "history_pages", pages)
    )
    assert [row.reason for row in rejected.collect()] == ["bad_json"] * 2 * len(
        suffixes
    )
    topic_messages = table(
        spark,
        "topic_messages",
        [{"payload": '{"price":1}' + suffix} for suffix in [*suffixes, " \n"]],
    )
    assert (
        messages.select_well_formed(
            messages.decode(topic_messages, TRADE_SCHEMA)
        ).count()
        == 1
    )


def test_payload_rejection_reasons(spark):
    malformed = [None, "", "[]", '{"data":[', '{"data":[]}{"data":[]}', "{'data':[]}"]
    missing_data = ["{}", '{"data":null}', '{"data":"[]"}', '{"Data":[]}']
    ignored = [
        '{"data":[]}',
        '{"channel":"heartbeat"',
        '{"data":[{"system":"online"}]}',
    ]
    pages = [
        make_trade_page(0, [], error=["busy"]),
        make_trade_page(1, None),
        make_trade_page(2, []) | {"pair": "aaa/usd"},
        make_trade_page(3, [], error=None),
    ]

    live_frames = frames(spark, *malformed, *missing_data, *ignored)
    rejected = ingest.rejected_payloads(
        live_frames, table(spark, "history_pages", pages)
    )

    assert [row.reason for row in sorted(rejected.collect())] == [
        *("api_error", "missing_pair", "missing_pair"),
        *["bad_json"] * len(malformed),
        *["no_data"] * len(missing_data),
    ]


def test_decodes_history_entries_for_pair_with_special_characters(spark):
    invalid_entries = [["1", "1"], ["1", None, 5], ["1", "1", -5], {}]
    entries = [
        ["1.5", "0.1", 1640995200.1234, "b"],
        *invalid_entries,
        [2, 1, "1640995201"],
    ]
    trades = ingest.select_trades(
        ingest.decode_pages(
            table(
                spark, "history_pages", [make_trade_page(1, entries, pair="a.b['\"]")]
            )
        )
    )
    assert sorted(
        trades.select("position", "price", "timestamp", "timestamp_ms").collect()
    ) == [
        (0, 1.5, "2022-01-01T00:00:00.123400Z", 1640995200123),
        (5, 2.0, "2022-01-01T00:00:01Z", 1640995201000),
    ]


def test_backfill_progress_preserves_precision_of_last_accepted_cursor(spark):
    cutoff_ns = (T0 - 1000) * 10**6
    request_rows = [
        ("aaa/usd", "Historical", 1),
        ("AAA/USD", "historical", 2),
        ("BBB/USD", "historical", 2**31 - 1),
    ]
    request_rows += [
        ("CCC/USD", "historical", 1),
        ("DDD/USD", "live", 1),
        ("EEE/USD", "historical", 0),
    ]
    fields = ("product_id", "live_or_historical", "last_n_days")
    requests = table(
        spark, "pair_requests", (dict(zip(fields, row)) for row in request_rows)
    )
    pages = [
        make_trade_page(1, [], str(cutoff_ns + 9)),
        make_trade_page(2, [], cutoff_ns + 1),
        make_trade_page(3, [], 2**63),
        make_trade_page(4, [], cutoff_ns, pair="CCC/USD"),
    ]

    assert sorted(
        ingest.backfill_progress(
            requests, table(spark, "history_pages", pages), T0
        ).collect()
    ) == [
        ("AAA/USD", (T0 - 2 * 86_400_000) * 10**6, 2, cutoff_ns + 1, True),
        ("BBB/USD", 0, 0, 0, False),
        ("CCC/USD", (T0 - 86_400_000) * 10**6, 1, cutoff_ns, False),
    ]


def test_backfill_assigns_ordered_seqs_across_restarts_and_persists_cursors(
    spark, tmp_path, small_blocks
):
    output_dir = str(tmp_path / "output")
    entries = [[str(price), "1", 1640995200] for price in range(150)]
    first_batch = [
        make_trade_page(20, entries[60:140], "2"),
        make_trade_page(10, entries[:60], "1"),
    ]
    second_batch = [
        make_trade_page(10**15, entries[140:], "3"),
        make_trade_page(10**15 + 1, None),
    ]
    for pages in (first_batch, second_batch):
        backfill_trade_history(
            spark, append_input_file(tmp_path, "history_pages", pages), output_dir
        )

    published = sorted(trade_topic(f"{output_dir}/trades").read(spark).collect())
    keyed_prices = [
        (message.msg_key, json.loads(message.payload)["price"]) for message in published
    ]
    assert (
        keyed_prices == [("AAA/USD", price) for price in range(150)]
        and len({message.seq for message in published}) == 150
    )
    assert cursor_table(f"{output_dir}/cursors").read(spark).collect() == [
        ("AAA/USD", 10**15, 3)
    ]
    skipped = Service(f"{output_dir}/service").read_report(spark, "skipped")
    assert skipped.select("number", "reason").collect() == [
        (10**15 + 1, "missing_pair")
    ]


def test_backfill_raises_when_page_number_overflows_seq(spark, tmp_path):
    with pytest.raises(Exception, match="does not fit in a seq"):
        backfill_trade_history(
            spark,
            append_input_file(
                tmp_path, "history_pages", [make_trade_page(2**51, [[1, 1, 1]])]
            ),
        )
