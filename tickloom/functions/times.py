"""Conversions between epoch values, ISO-8601 strings and timestamps, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_from_unix_date,
    lit,
    lpad,
    overlay,
    pmod,
    regexp_replace,
    replace,
    substring,
    timestamp_add,
    timestamp_seconds,
    unix_millis,
    when,
)

from tickloom.functions.numbers import column, floor_div

SECOND_MS = 1_000
MINUTE_MS = 60 * SECOND_MS
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS

YEAR_1_MS = -62_135_596_800_000
YEAR_10000_MS = 253_402_300_800_000

_DATE_AND_TIME = r"\A(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d"
# CANONICAL_ISO is the trade feed's timestamp format; ZONED_ISO also matches other zoned formats an exchange may send.
CANONICAL_ISO = _DATE_AND_TIME + r":\d\d(\.\d{1,9})?(Z|[+-]\d\d:\d\d)\z"
_FRACTION = r"([.,]\d+)?"
_EXTENDED = rf"{_DATE_AND_TIME}(:\d\d{_FRACTION})?"
_BASIC = rf"\A(?!0000)\d{{8}}T\d{{4}}(\d\d{_FRACTION})?"
ZONED_ISO = rf"({_EXTENDED}|{_BASIC})(Z|[+-]\d\d(:?\d\d)?)\z"


def iso_to_epoch_ms(text: Column | str, pattern: str = ZONED_ISO) -> Column:
    """Parse an ISO-8601 string to epoch milliseconds (truncated); null if invalid or not matching ``pattern``."""
    text = column(text)
    # Spark's cast requires separators, seconds before the zone offset, and a period as the decimal separator.
    with_separators = regexp_replace(
        text, r"\A(\d{4})(\d\d)(\d\d)T(\d\d)(\d\d)", "$1-$2-$3T$4:$5:"
    )
    with_seconds = (
        when(
            substring(text, 5, 1) != "-",
            regexp_replace(with_separators, r":(?!\d)", ":00"),
        )
        .when(substring(text, 17, 1) == ":", text)
        .otherwise(overlay(text, lit(":00"), 17, 0))
    )
    timestamp = replace(with_seconds, lit(","), lit(".")).try_cast("timestamp_ltz")
    return when(text.rlike(pattern), unix_millis(timestamp))


def seconds_to_micros(text: Column | str) -> Column:
    """Convert a decimal string of epoch seconds to microseconds (rounded); null outside the years 1970 to 9999."""
    seconds = column(text).try_cast("decimal(18, 6)")
    return when(
        (seconds >= 0) & (seconds < YEAR_10000_MS // SECOND_MS),
        (seconds * 1_000_000).cast("long"),
    )


def epoch_to_iso(micros: Column | str) -> Column:
    """Format epoch microseconds as a UTC ISO-8601 string with six fractional digits, omitted if all zero."""
    micros = column(micros)
    epoch = lit("1970-01-01").cast("timestamp_ntz")
    datetime_str = timestamp_add("SECOND", floor_div(micros, 1_000_000), epoch).cast(
        "string"
    )
    fraction = pmod(micros, lit(1_000_000))
    fraction_str = when(
        fraction > 0, concat(lit("."), lpad(fraction.cast("string"), 6, "0"))
    ).otherwise("")
    return concat(replace(datetime_str, lit(" "), lit("T")), fraction_str, lit("Z"))


def whole_second_time(epoch_ms: Column | str) -> Column:
    """Convert epoch milliseconds to a timestamp truncated to seconds; null outside the years 1 to 9999."""
    epoch_ms = column(epoch_ms)
    return when(
        epoch_ms.between(YEAR_1_MS, YEAR_10000_MS - 1),
        timestamp_seconds(floor_div(epoch_ms, SECOND_MS)),
    )


def utc_date(epoch_ms: Column | str) -> Column:
    """Convert epoch milliseconds to a UTC date; null outside the years 1 to 9999."""
    epoch_ms = column(epoch_ms)
    day = date_from_unix_date(floor_div(epoch_ms, DAY_MS).try_cast("int"))
    return when(epoch_ms.between(YEAR_1_MS, YEAR_10000_MS - 1), day)
