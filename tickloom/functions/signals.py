"""Trading labels derived from indicators. Inputs must be finite or null, since Spark orders NaN above any number."""

from pyspark.sql import Column
from pyspark.sql.functions import when

from tickloom.functions.numbers import column

# RSI thresholds for oversold and overbought markets.
RSI_OVERSOLD = 30
RSI_OVERBOUGHT = 70


def rsi_label(rsi: Column | str) -> Column:
    """Return ``OVERSOLD`` or ``OVERBOUGHT`` strictly outside the thresholds, else ``NEUTRAL`` (including for null)."""
    rsi = column(rsi)
    return (
        when(rsi < RSI_OVERSOLD, "OVERSOLD")
        .when(rsi > RSI_OVERBOUGHT, "OVERBOUGHT")
        .otherwise("NEUTRAL")
    )


def trend_label(short_average: Column | str, long_average: Column | str) -> Column:
    """Return ``BULLISH`` if the short moving average exceeds the long one, else ``BEARISH`` (including for null)."""
    return when(column(short_average) > column(long_average), "BULLISH").otherwise(
        "BEARISH"
    )
