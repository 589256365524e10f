"""Permissive JSON parsing: a malformed payload yields null, and an invalid value affects only its own field.

Payloads are parsed one level at a time into *raw values*, stored as strings. Reading a value as a string never fails,
and the last value is used for duplicate keys. To preserve JSON types, markers are added before parsing: every string
is prefixed with an apostrophe. Nulls, and numbers with more decimal places than a double can reliably hold, become
strings with an apostrophe suffix. This distinguishes nulls from missing keys and avoids precision loss.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    floor,
    from_json,
    get,
    lit,
    map_entries,
    regexp_replace,
    rtrim,
    struct,
    substr,
    to_json,
    trim,
    try_element_at,
    when,
)
from pyspark.sql.types import DataType, DoubleType, StringType

from tickloom.functions.numbers import column, finite_or_null

_PARSER_OPTIONS = {"allowSingleQuotes": "false", "columnNameOfCorruptRecord": "corrupt"}

_MARKER = "'"
_STRING_BODY = r'(?:[^"\\]++|\\.)*+'
_MARKABLE_PATTERN = rf'"({_STRING_BODY})"|(?<![\w.+-])(null|-?(?:0|[1-9]\d*+)\.\d{{7,}}+)(?=\s*+[,\]}}])'
_MARKED_PATTERN = rf'("){_MARKER}({_STRING_BODY}")|"([\w.-]++){_MARKER}"'
_DECIMAL = r"\s*+[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\s*+"
_NUMBER = rf"\A(?:{_MARKER}{_DECIMAL}|{_DECIMAL}{_MARKER}?)\z"

# Raw values treated as empty: empty arrays, objects and strings, null, false and zero.
_EMPTY_VALUES = ("[]", "{}", _MARKER, f"null{_MARKER}", "false", "0")


def parse_envelope(payload: Column | str, keys: Sequence[str]) -> Column:
    """Wrap a payload in an envelope with a trailing sentinel and parse it. Unpack the result with ``envelope_body``.

    Spark's parser stops after the first value. The envelope forces it to continue, so trailing text after the object
    is detected. A payload cannot spoof the envelope's keys because all of its own keys are prefixed with the marker.
    """
    marked_payload = regexp_replace(payload, _MARKABLE_PATTERN, f'"$2{_MARKER}$1"')
    envelope = concat(lit('{"values":['), marked_payload, lit(',{"end":true}]}'))
    schema = f"`values` array<struct<{_fields(keys)}, `end`: boolean>>, corrupt string"
    return from_json(envelope, schema, _PARSER_OPTIONS)


def envelope_body(envelope: Column) -> Column:
    """Return the payload's fields, or null if the payload was not exactly one JSON object."""
    return when(
        get(envelope["values"], 1)["end"] & envelope["corrupt"].isNull(),
        get(envelope["values"], 0),
    )


def members(value: Column, keys: Sequence[str]) -> Column:
    """Parse the given keys of a raw JSON object into a struct; return null for non-objects."""
    return from_json(when(value.startswith("{"), value), f"struct<{_fields(keys)}>")


def get_field(parsed: Column | str, key: str) -> Column:
    """Return the raw value for ``key`` in a parsed object, or null if the key is missing."""
    return column(parsed)[f"{_MARKER}{key}"]


def parse_object(value: Column) -> Column:
    """Parse a raw JSON object into a map for ``get_dynamic_field``; return null for non-objects."""
    return from_json(when(value.startswith("{"), value), "map<string, string>")


def get_dynamic_field(parsed: Column, key: Column) -> Column:
    """Look up a raw value by a key that varies per row."""
    matches = F.filter(
        map_entries(parsed), lambda entry: entry["key"] == concat(lit(_MARKER), key)
    )
    return try_element_at(matches, lit(-1))["value"]


def parse_array(value: Column) -> Column:
    """Parse a raw JSON array into an array of raw values; return null for non-arrays."""
    return from_json(when(value.startswith("["), value), "array<string>")


def is_non_empty(value: Column) -> Column:
    """Check that a raw value is not an empty array, object or string, null, false or zero."""
    return ~value.isin(*_EMPTY_VALUES)


def strip_markers(value: Column) -> Column:
    """Remove the type markers from a raw value for reporting."""
    return coalesce(
        as_text(value),
        rtrim(regexp_replace(value, _MARKED_PATTERN, "$1$2$3"), lit(_MARKER)),
    )


def as_text(value: Column) -> Column:
    """Return a raw value's text if it is a JSON string, otherwise null."""
    return when(value.startswith(_MARKER), substr(value, lit(2)))


def as_decimal_text(value: Column) -> Column:
    """Return a quoted or unquoted raw number as a decimal string, or null if the value is not numeric."""
    return when(value.rlike(_NUMBER), trim(value, lit(_MARKER)))


def as_double(value: Column) -> Column:
    """Cast a quoted or unquoted raw number to double; return null if it is invalid or not finite."""
    return finite_or_null(as_decimal_text(value).try_cast("double"))


def as_integer(value: Column, data_type: DataType | str = "long") -> Column:
    """Cast a quoted or unquoted raw number to an exact integer; return null if it is fractional or overflows."""
    number = as_decimal_text(value).try_cast("decimal(38, 18)")
    return when(number == floor(number), number.try_cast(data_type))


def as_type(value: Column, data_type: DataType) -> Column:
    """Cast a raw value to a string, double or integer type."""
    if isinstance(data_type, StringType):
        return as_text(value)
    return (
        as_double(value)
        if isinstance(data_type, DoubleType)
        else as_integer(value, data_type)
    )


def to_json_object(*fields: Column | str, keep_nulls: bool = False) -> Column:
    """Serialize the given columns as a single-line JSON object."""
    return to_json(struct(*fields), {"ignoreNullFields": str(not keep_nulls).lower()})


def _fields(keys: Sequence[str]) -> str:
    return ", ".join(f"`{_MARKER}{key}`: string" for key in keys)
