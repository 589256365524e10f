"""Trading pair symbols and the names derived from them."""

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, replace

from tickloom.functions.numbers import column

# A symbol is two groups of 2 to 10 uppercase letters or digits, optionally separated by "/" or "-".
SYMBOL_PATTERN = r"\A[A-Z0-9]{2,10}[/-]?[A-Z0-9]{2,10}\z"


def is_symbol(pair: Column | str) -> Column:
    """Check whether an uppercase string is a valid symbol; return false for null input."""
    return column(pair).rlike(SYMBOL_PATTERN).eqNullSafe(True)


def is_blank(text: Column | str) -> Column:
    """Check whether a string is empty or contains only Unicode whitespace; return null for null input."""
    return column(text).rlike(r"\A\p{IsWhite_Space}*\z")


def model_name(
    pair: Column | str, candle_seconds: Column | int, horizon_seconds: int
) -> Column:
    """Build the registry name for a series' models, such as ``BTC-USD_60_300``."""
    symbol = replace(column(pair), lit("/"), lit("-"))
    return concat(
        symbol, lit("_"), lit(candle_seconds).cast("string"), lit(f"_{horizon_seconds}")
    )
