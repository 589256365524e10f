"""Configuration of technical indicators and their periods."""

from dataclasses import dataclass

from tickloom.schemas import MACD_COLUMNS, STANDARD_PERIODS

# The periods of MACD's fast EMA, slow EMA and signal line, and the first candle for which MACD is reported.
MACD_FAST = 7
MACD_SLOW = 14
MACD_SIGNAL = 9
MACD_FIRST_CANDLE = 26

# All indicators are null for the first candle of a series, regardless of period.
FIRST_CANDLE = 2

# Periods are capped because streaming state holds as many closes per pair as the longest period.
MAX_PERIOD = 10_000


@dataclass(frozen=True)
class Indicators:
    """The indicators to compute. Periods are measured in candles, not time, and are sorted and deduplicated."""

    sma: tuple[int, ...] = ()
    ema: tuple[int, ...] = ()
    rsi: tuple[int, ...] = ()
    macd: bool = False
    obv: bool = False

    def __post_init__(self) -> None:
        for indicator in ("sma", "ema", "rsi"):
            periods = tuple(sorted(set(getattr(self, indicator))))
            if not all(
                isinstance(period, int) and 1 <= period <= MAX_PERIOD
                for period in periods
            ):
                raise ValueError(
                    f"{indicator} periods must be whole numbers from 1 to {MAX_PERIOD}, got {periods}"
                )
            object.__setattr__(self, indicator, periods)

    @property
    def columns(self) -> list[str]:
        names = [
            f"{indicator}_{period}"
            for indicator in ("sma", "ema", "rsi")
            for period in getattr(self, indicator)
        ]
        return [
            *names,
            *(MACD_COLUMNS if self.macd else ()),
            *(["obv"] if self.obv else ()),
        ]

    @property
    def warm_up(self) -> int:
        """The number of candles needed for every configured indicator to have a value."""
        macd_warm_up = MACD_FIRST_CANDLE if self.macd else 0
        return max(
            FIRST_CANDLE,
            macd_warm_up,
            *self.sma,
            *self.ema,
            *(period + 1 for period in self.rsi),
        )


STANDARD_INDICATORS = Indicators(
    sma=STANDARD_PERIODS,
    ema=STANDARD_PERIODS,
    rsi=STANDARD_PERIODS,
    macd=True,
    obv=True,
)


def ema_smoothing_factor(period: int) -> float:
    """Return the EMA smoothing factor (alpha), the weight given to each new value."""
    return 2 / (period + 1)
