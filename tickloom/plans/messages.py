"""Read and write the JSON messages exchanged between services."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import json_object_keys, size
from pyspark.sql.types import StructType

from tickloom.operators import messages
from tickloom.operators.quality import REQUIRED_INDICATOR_FIELDS
from tickloom.plans import sql_parts as sql
from tickloom.schemas import (
    CANDLE_SCHEMA,
    DOUBLE,
    INDICATOR_ROW_SCHEMA,
    LONG,
    TEXT,
    TRADE_SCHEMA,
    WINDOW_BOUNDS,
    record,
)
from tickloom.sources.catalog import read_table, stream_table
from tickloom.sources.scratch import materialize, new_run_dir
from tickloom.sources.tables import AppendLog, PartitionedTable, by_arrival_day, by_day
from tickloom.streaming.ingest import TYPED_TRADE_SCHEMA, read_trades
from tickloom.streaming.service import Service

_VERSIONED_CANDLE_SCHEMA = record(CANDLE_SCHEMA, schema_version=TEXT)


def read_trade_messages(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream the archived trade topic from the earliest message and parse it into typed rows."""
    output = output or new_run_dir(spark, "trade-messages")
    trade_log = AppendLog(f"{output}/trades", TYPED_TRADE_SCHEMA)
    messages_df = messages.filter_by_topic(
        stream_table(spark, data_dir, "topic_messages"), "trades"
    )
    read_trades(messages_df, trade_log, Service(f"{output}/service"))
    return trade_log.read(spark).drop("received_ms")


def read_candle_messages(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Parse archived candle messages into typed rows. Write malformed ones to ``output``."""
    return _read_archive(
        spark, data_dir, "candles", _VERSIONED_CANDLE_SCHEMA, (), output
    )


def read_indicator_messages(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Parse archived indicator messages into typed rows, listing missing keys. Write malformed ones to ``output``."""
    return _read_archive(
        spark,
        data_dir,
        "technical_indicators",
        INDICATOR_ROW_SCHEMA,
        REQUIRED_INDICATOR_FIELDS,
        output,
    )


def write_keyed_json(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the stored indicator rows as JSON messages keyed by pair, for replay to consumers."""
    schema = record(
        msg_key=TEXT, window_start_ms=LONG, window_end_ms=LONG, payload=TEXT
    )
    table = PartitionedTable(
        output or new_run_dir(spark, "indicator-messages"), schema, by_day
    )
    table.rebuild(
        messages.encode(
            read_table(spark, data_dir, "technical_indicators"),
            INDICATOR_ROW_SCHEMA.names,
        )
    )
    field_count = size(json_object_keys("payload")).alias("field_count")
    return table.read(spark).select("msg_key", *WINDOW_BOUNDS, field_count, "payload")


def candle_wire_format(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish every candle revision in the documented message format."""
    schema = record(
        seq=LONG, received_ms=LONG, msg_key=TEXT, schema_version=TEXT, payload=TEXT
    )
    table = PartitionedTable(
        output or new_run_dir(spark, "candle-messages"), schema, by_arrival_day
    )
    table.rebuild(
        messages.encode_documented_candles(
            read_table(spark, data_dir, "candle_updates")
        )
    )
    return table.read(spark).drop("received_ms")


def _read_archive(
    spark: SparkSession,
    data_dir: str,
    topic: str,
    schema: StructType,
    required_fields: tuple[str, ...],
    output: str | None,
) -> DataFrame:
    archived_df = messages.filter_by_topic(
        read_table(spark, data_dir, "topic_messages"), topic
    )
    decoded_df = materialize(
        messages.drop_redeliveries(
            messages.decode(archived_df, schema, required_fields)
        )
    )
    malformed_df = messages.malformed(decoded_df)
    PartitionedTable(
        output or new_run_dir(spark, "malformed"), malformed_df.schema, by_arrival_day
    ).rebuild(malformed_df)
    return messages.select_well_formed(decoded_df).drop("received_ms", "msg_key")


def _typed_messages_sql(
    topic: str, schema: StructType, before: str = "", after: str = ""
) -> str:
    def build_field_sql(name: str) -> str:
        json_expr = f"body -> '$.{name}'"
        data_type = schema[name].dataType
        if data_type == TEXT:
            return sql.json_text(json_expr)
        return (
            sql.json_double(json_expr)
            if data_type == DOUBLE
            else sql.json_integer(json_expr, data_type.simpleString())
        )

    return f"""
        SELECT seq, {before} {", ".join(f"{build_field_sql(name)} AS {name}" for name in schema.names)} {after}
        FROM (SELECT DISTINCT seq, msg_key, {sql.JSON_BODY} AS body FROM topic_messages WHERE topic = '{topic}')
        WHERE body IS NOT NULL"""


TRADE_MESSAGES_SQL = _typed_messages_sql("trades", TRADE_SCHEMA, before="msg_key,")

CANDLE_MESSAGES_SQL = _typed_messages_sql("candles", _VERSIONED_CANDLE_SCHEMA)

INDICATOR_MESSAGES_SQL = _typed_messages_sql(
    "technical_indicators",
    INDICATOR_ROW_SCHEMA,
    after=f", [k FOR k IN {list(REQUIRED_INDICATOR_FIELDS)} IF NOT list_contains(json_keys(body), k)] AS missing_keys",
)
