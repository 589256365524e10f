"""Technical indicators for candle series, keyed by pair and candle size.

Moving averages, on-balance volume and the trailing variants use window functions. EMA, RSI and MACD are recursive,
so they cannot be expressed as window functions; see ``smoothing`` for those.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    collect_list,
    expr,
    greatest,
    inline,
    isnull,
    lag,
    lit,
    row_number,
    signum,
    stddev_pop,
    try_divide,
    when,
)

from tickloom.functions.numbers import finite_or_null, named_struct
from tickloom.operators import smoothing
from tickloom.operators.periods import (
    FIRST_CANDLE,
    MACD_FAST,
    MACD_FIRST_CANDLE,
    MACD_SIGNAL,
    MACD_SLOW,
    STANDARD_INDICATORS,
    Indicators,
    ema_smoothing_factor,
)
from tickloom.operators.series import Series, running_sum
from tickloom.schemas import MACD_COLUMNS, SERIES_KEY, STANDARD_PERIODS


def candle_series(candles: DataFrame) -> Series:
    """Build a time-ordered ``Series`` from candles. Expects one candle per window."""
    return Series.of(candles, SERIES_KEY, ["window_start_ms"])


def with_indicators(
    candles: DataFrame, chosen: Indicators = STANDARD_INDICATORS
) -> DataFrame:
    """Add the chosen indicators over each series' full history. Warm-up and non-finite values are null."""
    series = candle_series(candles)
    if chosen.ema or chosen.rsi or chosen.macd:
        return smoothing.compute_indicators(series, chosen)
    if chosen.sma:
        series = _with_trailing(series, Indicators(sma=chosen.sma))
    if chosen.obv:
        series = _with_obv(series)
    return series.to_frame()


def with_trailing_indicators(
    candles: DataFrame, chosen: Indicators = STANDARD_INDICATORS
) -> DataFrame:
    """Add the chosen indicators, each recomputed at every candle over its minimum lookback window.

    Older history has no effect. An EMA stays at its seed value and therefore equals the SMA, and on-balance volume is
    the candle's own volume.
    """
    return _with_trailing(candle_series(candles), chosen).to_frame()


def with_bands(
    candles: DataFrame,
    periods: Sequence[int] = STANDARD_PERIODS,
    num_stddevs: float = 2.0,
) -> DataFrame:
    """Return one row per candle and ``period``, with Bollinger bands over the ``period`` closes ending at that candle.

    ``middle_band`` is the rolling mean; ``lower_band`` and ``upper_band`` are ``num_stddevs`` population standard
    deviations from it, so constant closes give three equal bands. Warm-up and non-finite values are null. Rows are
    exploded only after the shuffle, which all periods share.
    """
    periods = Indicators(sma=tuple(periods)).sma
    if not periods or not num_stddevs >= 0:
        raise ValueError(
            "bands need at least one period, and a number of deviations that is not negative"
        )

    def add_moments(df: DataFrame, window: WindowSpec) -> DataFrame:
        def compute_moments(period: int) -> Column:
            trailing_window = window.rowsBetween(1 - period, 0)
            mean = when(
                row_number().over(window) >= period, avg("close").over(trailing_window)
            )
            return named_struct(
                period=lit(period),
                _mean=mean,
                _deviation=stddev_pop("close").over(trailing_window),
            )

        return df.withColumn("_moments", array(*map(compute_moments, periods)))

    moments_df = (
        candle_series(candles)
        .looking_back(max(periods) - 1, ["close"], add_moments)
        .to_frame()
    )
    mean = col("_mean")
    half_width = num_stddevs * col("_deviation")
    bands = {
        "lower_band": mean - half_width,
        "middle_band": mean,
        "upper_band": mean + half_width,
    }
    per_period_df = moments_df.select(*candles.columns, inline("_moments"))
    return per_period_df.select(
        *candles.columns,
        "period",
        *(finite_or_null(band).alias(name) for name, band in bands.items()),
    )


def _with_obv(series: Series) -> Series:
    is_first = isnull("previous")
    direction = when(is_first, 1.0).otherwise(signum(col("close") - col("previous")))
    obv_series = series.lag(previous="close").running(
        obv=running_sum(direction * col("volume"))
    )
    return obv_series.with_columns(obv=when(~is_first, finite_or_null("obv"))).drop(
        "previous"
    )


def _with_trailing(series: Series, chosen: Indicators) -> Series:
    def add_indicators(df: DataFrame, window: WindowSpec) -> DataFrame:
        def trailing_window(size: int) -> WindowSpec:
            return window.rowsBetween(1 - size, 0)

        def mask_warm_up(min_candles: int, value: Column) -> Column:
            return when(
                row_number().over(window) >= max(min_candles, FIRST_CANDLE), value
            )

        input_columns = df.columns
        exprs = {
            f"sma_{period}": mask_warm_up(
                period, avg("close").over(trailing_window(period))
            )
            for period in chosen.sma
        }
        exprs |= {
            f"ema_{period}": mask_warm_up(
                period, avg("close").over(trailing_window(period))
            )
            for period in chosen.ema
        }
        if chosen.rsi:
            df = df.withColumn("change", col("close") - lag("close").over(window))
        for period in chosen.rsi:
            total_gain = F.sum(greatest("change", lit(0.0))).over(
                trailing_window(period)
            )
            total_abs_change = F.sum(F.abs("change")).over(trailing_window(period))
            exprs[f"rsi_{period}"] = mask_warm_up(
                period + 1,
                coalesce(100 * try_divide(total_gain, total_abs_change), lit(0.0)),
            )
        if chosen.macd:
            line_weights, signal_weights = _trailing_macd_weights()
            closes = collect_list("close").over(trailing_window(len(line_weights)))
            df = df.withColumn("closes", mask_warm_up(MACD_FIRST_CANDLE, closes))
            histogram_weights = [
                line - signal for line, signal in zip(line_weights, signal_weights)
            ]
            exprs |= dict(
                zip(
                    MACD_COLUMNS,
                    map(
                        _weighted_closes,
                        (line_weights, signal_weights, histogram_weights),
                    ),
                )
            )
        if chosen.obv:
            exprs["obv"] = mask_warm_up(FIRST_CANDLE, col("volume"))
        return df.withColumns(exprs).select(
            *input_columns,
            *(finite_or_null(name).alias(name) for name in chosen.columns),
        )

    return series.looking_back(chosen.warm_up - 1, ["close"], add_indicators)


def _trailing_macd_weights() -> tuple[list[float], list[float]]:
    """Return the weights that express the MACD and signal lines as weighted sums over a fixed window of closes."""
    window_size = MACD_SLOW + MACD_SIGNAL - 1

    def ema_weight(period: int, candle: int, as_of_candle: int) -> float:
        alpha = ema_smoothing_factor(period)
        if MACD_SLOW < candle <= as_of_candle:
            return alpha * (1 - alpha) ** (as_of_candle - candle)
        return (
            (1 - alpha) ** (as_of_candle - MACD_SLOW) / period
            if MACD_SLOW - period < candle <= MACD_SLOW
            else 0.0
        )

    line_weights = [
        [
            ema_weight(MACD_FAST, candle, as_of_candle)
            - ema_weight(MACD_SLOW, candle, as_of_candle)
            for candle in range(1, window_size + 1)
        ]
        for as_of_candle in range(MACD_SLOW, window_size + 1)
    ]
    return line_weights[-1], [
        sum(weights) / MACD_SIGNAL for weights in zip(*line_weights)
    ]


def _weighted_closes(weights: Sequence[float]) -> Column:
    # The weights sum to 0, so subtracting the current close preserves the result and avoids catastrophic cancellation.
    return expr(
        " + ".join(
            f"(closes[{index}] - close) * {weight!r}D"
            for index, weight in enumerate(weights)
        )
    )
