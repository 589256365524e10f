"""Naive reference implementations of the formulas, used to verify the optimized versions."""

from statistics import fmean

import numpy as np

from tickloom.operators.periods import Indicators


def exponential_average(
    values: list[float], period: int, smoothing_factor: float
) -> float | None:
    if len(values) < period:
        return None
    ema = fmean(values[:period])
    for value in values[period:]:
        ema += smoothing_factor * (value - ema)
    return ema


def reference_indicators(
    closes: list[float], volumes: list[float], config: Indicators
) -> dict:
    """Compute the indicators for the last candle from the full history."""
    if len(closes) < 2:
        return dict.fromkeys(config.columns)
    changes = [current - previous for previous, current in zip(closes, closes[1:])]
    indicators = {
        "obv": volumes[0]
        + sum(np.sign(change) * volume for change, volume in zip(changes, volumes[1:]))
    }
    for period in config.sma:
        indicators[f"sma_{period}"] = (
            fmean(closes[-period:]) if len(closes) >= period else None
        )
    for period in config.ema:
        indicators[f"ema_{period}"] = exponential_average(
            closes, period, 2 / (period + 1)
        )
    for period in config.rsi:
        gain, loss = (
            exponential_average(
                [max(sign * change, 0) for change in changes], period, 1 / period
            )
            for sign in (1, -1)
        )
        indicators[f"rsi_{period}"] = (
            None if gain is None else 100 * gain / (gain + loss or 1)
        )
    if config.macd and len(closes) >= 26:
        macd_line = [
            exponential_average(closes[7:n], 7, 2 / 8)
            - exponential_average(closes[:n], 14, 2 / 15)
            for n in range(14, len(closes) + 1)
        ]
        signal = exponential_average(macd_line, 9, 2 / 10)
        indicators |= {
            "macd_7": macd_line[-1],
            "macdsignal_7": signal,
            "macdhist_7": macd_line[-1] - signal,
        }
    return {name: indicators.get(name) for name in config.columns}


def standardize(train: np.ndarray, features: np.ndarray) -> np.ndarray:
    return (features - train.mean(axis=0)) / np.where(
        np.ptp(train, axis=0) > 0, train.std(axis=0), 1
    )


def huber_objective(
    residuals: np.ndarray,
    coefficients: np.ndarray,
    sigma: float,
    epsilon=1.35,
    alpha=1e-4,
) -> float:
    scaled_errors = np.abs(residuals / sigma)
    losses = np.where(
        scaled_errors <= epsilon,
        scaled_errors**2,
        2 * epsilon * scaled_errors - epsilon**2,
    )
    return (sigma * (1 + losses)).sum() + alpha * coefficients @ coefficients


def huber_optimum(
    features: np.ndarray, target: np.ndarray, epsilon=1.35, alpha=1e-4
) -> tuple[np.ndarray, float]:
    """Fit a Huber regression by iteratively reweighted least squares (IRLS).

    Return the coefficients (intercept last) and a dual lower bound on the objective.
    """
    n_samples, n_features = features.shape
    design = np.column_stack([features, np.ones(n_samples)])
    centred_target = target - target.mean()
    sample_weights = np.ones(n_samples)
    sigma = target.std()
    lower_bound = 0.0
    for _ in range(600):
        augmented_design = np.vstack(
            [
                design * np.sqrt(sample_weights)[:, None],
                np.sqrt(alpha * sigma) * np.eye(n_features, n_features + 1),
            ]
        )
        coefficients = np.linalg.lstsq(
            augmented_design,
            np.append(centred_target * np.sqrt(sample_weights), np.zeros(n_features)),
        )[0]
        residuals = centred_target - design @ coefficients
        dual = sample_weights * residuals / sigma
        dual -= dual.mean()
        dual /= max(1, np.abs(dual).max() / epsilon, np.sqrt(dual @ dual / n_samples))
        lower_bound = max(
            lower_bound,
            2 * dual @ centred_target - np.square(features.T @ dual).sum() / alpha,
        )
        sigma = max(
            np.sqrt(np.square(np.minimum(np.abs(residuals), epsilon * sigma)).mean()),
            0.97 * sigma,
        )
        sample_weights = (
            epsilon * sigma / np.maximum(np.abs(residuals), epsilon * sigma)
        )
    coefficients[-1] += target.mean()
    return coefficients, lower_bound
