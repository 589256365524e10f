"""Serialize and deserialize typed rows as JSON messages keyed by pair."""

from collections.abc import Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.json import ParseOptions, ReadOptions, read_json
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    from_json,
    inline,
    isnotnull,
    isnull,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tickloom.functions.payloads import as_type, get_field, to_json_object
from tickloom.operators.quality import candle_checks, matching_check_names, passes
from tickloom.operators.rows import (
    get_double_columns,
    with_optimization_barrier,
    nullify_non_finite,
    with_json_body,
)
from tickloom.schemas import CANDLE_COLUMNS, DOUBLE, OHLCV_COLUMNS

SCHEMA_VERSION = "1.0"

# The JVM parses full-precision doubles slowly. With this many per message, Arrow's parser is worth the UDF overhead.
_MANY_DOUBLES_THRESHOLD = 12


def decode(
    messages: DataFrame, schema: StructType, required_keys: Sequence[str] = ()
) -> DataFrame:
    """Parse ``payload`` and add the fields of ``schema``. Numbers may be quoted; an unparseable field is null.

    ``is_malformed`` flags payloads that are not a JSON object, and only those keep their ``payload``. If
    ``required_keys`` is given, ``missing_keys`` lists those absent from the object; an explicit null counts as present.
    """
    parsed_df = with_optimization_barrier(
        with_json_body(messages, schema.names), "body"
    )
    fields = {
        field.name: as_type(get_field("body", field.name), field.dataType)
        for field in schema
    }
    if required_keys:
        fields["missing_keys"] = matching_check_names(
            {key: get_field("body", key).isNull() for key in required_keys}
        )
    error_cols = {
        "is_malformed": isnull("body"),
        "payload": when(isnull("body"), col("payload")),
    }
    decoded_df = parsed_df.withColumns({**fields, **error_cols}).drop("body")
    return with_optimization_barrier(
        decoded_df, "is_malformed", *get_double_columns(decoded_df)
    ).select(*decoded_df.columns)


def decode_trusted(messages: DataFrame, schema: StructType) -> DataFrame:
    """Parse messages written by ``encode`` into typed rows. Skipping lenient parsing makes this twice as fast as ``decode``."""
    has_many_doubles = (
        sum(field.dataType == DOUBLE for field in schema) >= _MANY_DOUBLES_THRESHOLD
    )
    fields = (
        _bulk_from_json("payload", schema)
        if has_many_doubles
        else from_json("payload", schema)
    )
    return messages.select("*", inline(array(fields))).drop("payload")


def select_well_formed(decoded_df: DataFrame) -> DataFrame:
    """Return the successfully parsed rows of a decoded feed."""
    return decoded_df.where(~col("is_malformed")).drop("is_malformed", "payload")


def malformed(decoded_df: DataFrame) -> DataFrame:
    """Return the messages of a decoded feed that failed to parse."""
    return decoded_df.where("is_malformed").select(
        "seq", "received_ms", "msg_key", "payload"
    )


def filter_by_topic(archive: DataFrame, topic: str) -> DataFrame:
    """Return one topic's messages from a multi-topic archive."""
    return archive.where(col("topic") == topic).drop("topic")


def drop_redeliveries(messages: DataFrame) -> DataFrame:
    """Deduplicate to one row per ``seq``. Redeliveries are exact duplicates, so a hash aggregation on all columns suffices."""
    return messages.distinct()


def encode(df: DataFrame, fields: Sequence[str], key: str = "pair") -> DataFrame:
    """Add ``msg_key`` and ``payload``, a JSON object of ``fields`` that omits null, NaN and infinite values."""
    return nullify_non_finite(df).withColumns(
        {"msg_key": col(key), "payload": to_json_object(*fields)}
    )


def encode_documented_candles(candles: DataFrame) -> DataFrame:
    """Add ``msg_key``, ``schema_version`` and a ``payload`` in the documented format.

    A valid candle has its prices and volume as strings, and a schema version. An invalid one is passed through with
    plain numbers and explicit nulls. The strings use Spark's number formatting and round-trip exactly.
    """
    version = when(passes(candle_checks(candles)), SCHEMA_VERSION)
    payload_cols = [
        col(name).cast("string").alias(name) if name in OHLCV_COLUMNS else name
        for name in CANDLE_COLUMNS
    ]
    payload = when(
        isnotnull("schema_version"), to_json_object(*payload_cols, "schema_version")
    ).otherwise(to_json_object(*CANDLE_COLUMNS, keep_nulls=True))
    versioned_df = nullify_non_finite(candles.withColumn("schema_version", version))
    return versioned_df.withColumns({"msg_key": col("pair"), "payload": payload})


def _bulk_from_json(payload_col: str, schema: StructType) -> Column:
    """Parse well-formed single-line objects like ``from_json``, using Arrow. Every field of a null payload is null."""
    nullable_schema = schema.toNullable()
    arrow_schema = to_arrow_schema(nullable_schema)

    def parse_batch(payloads: pa.Array) -> pa.Array:
        lines = pa.ListArray.from_arrays(
            [0, len(payloads)], payloads.cast(pa.string()).fill_null("{}")
        )
        buffer = pc.binary_join(lines, "\n")[0].as_buffer()
        read_options = ReadOptions(use_threads=False, block_size=buffer.size + 1)
        parse_options = ParseOptions(
            explicit_schema=arrow_schema, unexpected_field_behavior="ignore"
        )
        return (
            read_json(pa.BufferReader(buffer), read_options, parse_options)
            .to_struct_array()
            .combine_chunks()
        )

    return arrow_udf(parse_batch, nullable_schema)(payload_col)
