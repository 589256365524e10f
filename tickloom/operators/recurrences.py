"""Indicator recurrences that ``smoothing`` evaluates on a single block of a series.

Each smoothed average is seeded with the simple mean of its first ``period`` values and then updated exponentially with
smoothing factor ``rate``. A small ``IndicatorState`` holds everything needed to resume a series.
"""

from typing import NamedTuple

import numpy as np
import pandas as pd

from tickloom.operators.periods import (
    FIRST_CANDLE,
    MACD_FAST,
    MACD_FIRST_CANDLE,
    MACD_SIGNAL,
    MACD_SLOW,
    Indicators,
    ema_smoothing_factor,
)
from tickloom.schemas import MACD_COLUMNS

# For up to this many values, a Python loop is faster than calling pandas.
_MAX_LOOP_VALUES = 128


class IndicatorState(NamedTuple):
    """The closed candle count, the most recent close prices, and the level of each average followed by OBV."""

    candles: int
    closes: np.ndarray
    levels: np.ndarray


class SmoothedAverage(NamedTuple):
    source: str
    first_candle: int
    period: int
    rate: float

    def rate_at(self, candle_number: np.ndarray) -> np.ndarray:
        """Return each candle's smoothing factor. Seeding uses 1/n for the n-th value, which gives a running mean."""
        sample_count = candle_number - self.first_candle + 1
        return np.where(
            sample_count > self.period,
            self.rate,
            (sample_count > 0) / np.maximum(sample_count, 1),
        )

    def path(
        self, initial_level: float, values: np.ndarray, prior_candles: int
    ) -> np.ndarray:
        """Return the initial level followed by the smoothed level after each value."""
        seed_length = self.first_candle + self.period - 1 - prior_candles
        head, tail = np.split(values, [max(seed_length, _MAX_LOOP_VALUES)])
        levels = [float(initial_level)]
        for value, rate in zip(
            head.tolist(),
            self.rate_at(prior_candles + 1 + np.arange(len(head))).tolist(),
        ):
            levels.append(levels[-1] + rate * (value - levels[-1]))
        if len(tail) == 0:
            return np.array(levels)
        ewm_input = np.append(levels.pop(), tail)
        smoothed = (
            pd.Series(ewm_input).ewm(alpha=self.rate, adjust=False).mean().to_numpy()
        )
        # pandas skips overflowed values, but the average must be NaN from the first one onward.
        return np.append(
            levels,
            np.where(
                np.logical_and.accumulate(np.isfinite(ewm_input)), smoothed, np.nan
            ),
        )


class Recurrences:
    """Computes the configured indicators and their underlying smoothed averages."""

    def __init__(self, chosen: Indicators):
        self.chosen = chosen
        self.averages = {
            f"ema_{period}": SmoothedAverage(
                "close", 1, period, ema_smoothing_factor(period)
            )
            for period in chosen.ema
        }
        for period in chosen.rsi:
            self.averages |= {
                f"{side}_{period}": SmoothedAverage(side, 2, period, 1 / period)
                for side in ("gain", "loss")
            }
        if chosen.macd:
            self.averages["fast"] = SmoothedAverage(
                "close",
                MACD_SLOW - MACD_FAST + 1,
                MACD_FAST,
                ema_smoothing_factor(MACD_FAST),
            )
            self.averages["slow"] = SmoothedAverage(
                "close", 1, MACD_SLOW, ema_smoothing_factor(MACD_SLOW)
            )
            self.averages["signal"] = SmoothedAverage(
                "line", MACD_SLOW, MACD_SIGNAL, ema_smoothing_factor(MACD_SIGNAL)
            )

    def blank(self) -> IndicatorState:
        return IndicatorState(0, np.empty(0), np.zeros(len(self.averages) + 1))

    def run(
        self,
        state: IndicatorState,
        close: np.ndarray,
        volume: np.ndarray,
        is_closed: np.ndarray,
    ) -> tuple[dict[str, np.ndarray], IndicatorState]:
        """Return each row's indicators (NaN where undefined) and the updated state.

        Only ``is_closed`` rows are added to the history. Each row is computed as one step from the preceding history,
        so a candle with many revisions updates each average only once.
        """
        prior_closed = np.cumsum(is_closed) - is_closed
        candle_number = state.candles + prior_closed + 1
        # Zero-pad so that lookbacks from the first candles stay in bounds. Results that use padding are masked below.
        history = np.concatenate(
            [np.zeros(self.chosen.warm_up), state.closes, close[is_closed]]
        )
        prev_index = self.chosen.warm_up + len(state.closes) + prior_closed - 1
        change = np.where(candle_number > 1, close - history[prev_index], 0.0)

        current = {
            "close": close,
            "gain": np.maximum(change, 0),
            "loss": np.maximum(-change, 0),
        }
        levels = []
        for (name, average), level in zip(self.averages.items(), state.levels):
            if average.source == "line":
                current["line"] = current["fast"] - current["slow"]
            smoothed = average.path(
                level, current[average.source][is_closed], state.candles
            )
            current[name] = smoothed[prior_closed] + average.rate_at(candle_number) * (
                current[average.source] - smoothed[prior_closed]
            )
            levels.append(smoothed[-1])
        signed_volume = np.where(candle_number > 1, np.sign(change), 1.0) * volume
        obv = np.cumsum(np.append(state.levels[-1], signed_volume[is_closed]))

        results = {"obv": (FIRST_CANDLE, obv[prior_closed] + signed_volume)}
        for period in self.chosen.sma:
            prior_sum = (
                np.convolve(history, np.ones(period - 1))[prev_index]
                if period > 1
                else 0.0
            )
            results[f"sma_{period}"] = (period, (prior_sum + close) / period)
        for period in self.chosen.ema:
            results[f"ema_{period}"] = (period, current[f"ema_{period}"])
        for period in self.chosen.rsi:
            avg_gain = current[f"gain_{period}"]
            avg_abs_change = current[f"gain_{period}"] + current[f"loss_{period}"]
            results[f"rsi_{period}"] = (
                period + 1,
                100 * (avg_gain / np.where(avg_abs_change == 0, 1.0, avg_abs_change)),
            )
        if self.chosen.macd:
            for name, value in zip(
                MACD_COLUMNS,
                (
                    current["line"],
                    current["signal"],
                    current["line"] - current["signal"],
                ),
            ):
                results[name] = (MACD_FIRST_CANDLE, value)

        indicators = {
            name: np.where(
                candle_number >= max(first_valid, FIRST_CANDLE), value, np.nan
            )
            for name, (first_valid, value) in results.items()
        }
        candle_count = state.candles + int(is_closed.sum())
        recent_closes = history[len(history) - min(candle_count, self.chosen.warm_up) :]
        return indicators, IndicatorState(
            candle_count, recent_closes, np.append(levels, obv[-1])
        )

    def advance(
        self, state: IndicatorState, close: np.ndarray, volume: np.ndarray
    ) -> IndicatorState:
        """Return the state after applying the given closed candles."""
        return (
            self.run(state, close, volume, np.ones(len(close), dtype=bool))[1]
            if len(close)
            else state
        )

    def digest(
        self, close: np.ndarray, volume: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, IndicatorState]:
        """Summarize a block's closed candles independently of earlier blocks.

        The first ``warm_up`` candles may still seed an average and are returned unchanged. After that, the smoothing
        factors are constant and the recurrence is linear, so the tail reduces to the state it produces from zero levels.
        """
        warm_up = self.chosen.warm_up
        initial_state = self.blank()._replace(candles=warm_up, closes=close[:warm_up])
        tail_state = self.advance(initial_state, close[warm_up:], volume[warm_up:])
        return (
            close[:warm_up],
            volume[:warm_up],
            tail_state._replace(candles=tail_state.candles - warm_up),
        )

    def absorb(
        self,
        state: IndicatorState,
        head_close: np.ndarray,
        head_volume: np.ndarray,
        tail_state: IndicatorState,
    ) -> IndicatorState:
        """Merge a block's ``digest`` into the preceding state and return the state after the block."""
        state = self.advance(state, head_close, head_volume)
        if tail_state.candles == 0:
            return state
        decay = np.linalg.matrix_power(self._fading(), tail_state.candles)
        decayed_levels = np.where(decay != 0, decay * state.levels, 0.0).sum(axis=1)
        return IndicatorState(
            state.candles + tail_state.candles,
            tail_state.closes,
            decayed_levels + tail_state.levels,
        )

    def _fading(self) -> np.ndarray:
        """Return the one-candle decay matrix: entry (i, j) is the weight of level j in the next value of level i."""
        decay = np.diag(
            [*(1 - average.rate for average in self.averages.values()), 1.0]
        )
        if self.chosen.macd:
            fast, slow, signal = (
                list(self.averages).index(name) for name in ("fast", "slow", "signal")
            )
            decay[signal, fast] = self.averages["signal"].rate * decay[fast, fast]
            decay[signal, slow] = -self.averages["signal"].rate * decay[slow, slow]
        return decay
