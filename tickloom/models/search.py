"""Bayesian hyperparameter search, which chooses each pair's next trial from the errors of its previous trials.

The initial trials are the defaults and a Latin hypercube sample. Each later trial minimizes the lower confidence bound
of a Gaussian process fitted to the previous results (Srinivas et al., 2010). The process uses only the ranks of the
errors, so it is robust to the price level and to outlier trials. The same results always produce the same next trial.
"""

from collections.abc import Sequence
from dataclasses import dataclass, field

import numpy as np
from pyspark.sql.types import ArrayType, MapType

from tickloom.schemas import DOUBLE, INT, TEXT, record

Parameters = dict[str, float | int | bool]

PARAMETERS = MapType(TEXT, DOUBLE)
TRIAL_RESULTS = ArrayType(
    record(
        trial=INT, parameters=PARAMETERS, fold_maes=ArrayType(DOUBLE), mean_mae=DOUBLE
    )
)

_PROPOSALS = 256
_EXPLORATION_FACTOR = 0.7

# Maximum number of suggestions cached per search, for reuse by other pairs with the same trials and ranks.
_CACHE_SIZE = 1024


@dataclass(frozen=True)
class NumericParam:
    """A hyperparameter from ``low`` to ``high``, integer-valued if both bounds and the default are integers.

    It is searched on a log scale unless ``log`` is false. A ``skew`` above 1 biases sampling toward ``low``.
    """

    name: str
    low: float
    high: float
    default: float
    log: bool = True
    skew: float = 1.0

    def __post_init__(self) -> None:
        if (
            not self.low <= self.default <= self.high
            or self.low == self.high
            or (self.log and self.low <= 0)
        ):
            raise ValueError(
                f"{self.name} needs a range around its default, and a positive one on a log scale"
            )

    def value_at(self, quantile: float) -> float | int:
        quantile = float(quantile) ** self.skew
        low = self.low
        high = self.high
        value = min(
            max(
                (
                    low * (high / low) ** quantile
                    if self.log
                    else low + (high - low) * quantile
                ),
                low,
            ),
            high,
        )
        return (
            round(value)
            if all(isinstance(number, int) for number in (low, high, self.default))
            else float(value)
        )

    def share_of(self, value: float) -> float:
        low, high, value = (
            np.log([self.low, self.high, value])
            if self.log
            else (self.low, self.high, value)
        )
        return ((value - low) / (high - low)) ** (1 / self.skew)


@dataclass(frozen=True)
class BooleanParam:
    """A boolean hyperparameter. Initial random trials use its default 75% of the time."""

    name: str
    default: bool

    def value_at(self, quantile: float) -> bool:
        return self.default == bool(quantile < 0.75)

    def share_of(self, value: bool) -> float:
        return float(value != self.default)


SearchSpace = tuple[NumericParam | BooleanParam, ...]


@dataclass(frozen=True)
class Search:
    """A search of up to ``trials`` distinct points, scored by mean error in expanding-window cross-validation."""

    space: SearchSpace = ()
    trials: int = 0
    folds: int = 3
    seed: int = 0
    _decided: dict = field(default_factory=dict, init=False, repr=False, compare=False)

    def fold_sizes(self, train_rows: int) -> list[dict[str, int]]:
        """Return each fold's number of leading training rows and subsequent validation rows."""
        size = train_rows // (self.folds + 1)
        return [
            {"train_rows": train_rows - offset * size, "test_rows": size}
            for offset in range(self.folds, 0, -1)
        ]

    def next_trials(self, results: Sequence[dict], train_rows: int) -> list[Parameters]:
        """Return the next parallel trials, or none if the budget or search space is exhausted or the folds are empty.

        An empty space yields one trial, so a model without hyperparameters is evaluated on the same folds as any other.
        """
        if len(results) >= self.trials or train_rows <= self.folds:
            return []
        if not self.space:
            return [] if results else [{}]
        history = [result["parameters"] for result in results]
        errors = _trial_errors(results)
        # Errors that differ only by rounding share a rank.
        ranks = (errors[:, None] * (1 - 1e-9) > errors).sum(axis=1)
        cache_key = tuple(
            (rank, *parameters.items())
            for rank, parameters in zip(ranks.tolist(), history)
        )
        trials = self._decided.get(cache_key)
        if trials is None:
            rng = np.random.default_rng([self.seed, len(results)])
            trials = self._guided(history, ranks, rng) if results else self._blind(rng)
            if len(self._decided) < _CACHE_SIZE:
                self._decided[cache_key] = trials
        return [dict(parameters) for parameters in trials]

    def record(
        self,
        results: list[dict],
        parameters: Parameters,
        fold_maes: Sequence[float | None],
    ) -> None:
        """Append a completed trial to ``results``. A trial with a failed fold has no mean MAE and ranks last."""
        mean = None if None in fold_maes else sum(fold_maes) / len(fold_maes)
        results.append(
            {
                "trial": len(results) + 1,
                "parameters": parameters,
                "fold_maes": fold_maes,
                "mean_mae": mean,
            }
        )

    def best(self, results: Sequence[dict]) -> Parameters:
        """Return the parameters of the earliest trial with the lowest error, or the defaults if there are no trials."""
        defaults = {param.name: param.default for param in self.space}
        return (
            results[_trial_errors(results).argmin()]["parameters"]
            if results
            else defaults
        )

    def _blind(self, rng: np.random.Generator) -> list[Parameters]:
        num_samples = -(-(self.trials - 1) // 3)
        strata = rng.permuted(
            np.tile(np.arange(num_samples), (len(self.space), 1)), axis=1
        ).T
        defaults = {param.name: param.default for param in self.space}
        return [
            defaults,
            *self._untried(
                (strata + rng.random(strata.shape)) / max(num_samples, 1), [defaults]
            ),
        ]

    def _guided(
        self, history: Sequence[Parameters], ranks: np.ndarray, rng: np.random.Generator
    ) -> list[Parameters]:
        points = self._points(history)
        shape = (_PROPOSALS // 2, len(self.space))
        local_samples = points[ranks.argmin()] + rng.normal(size=shape) * rng.choice(
            [0.02, 0.1], (shape[0], 1)
        )
        proposals = self._untried(
            np.vstack([rng.random(shape), local_samples.clip(0, 1)]), history
        )
        if not proposals:
            return []
        scores = (ranks - ranks.mean()) / (ranks.std() or 1)
        cross_covariance = _nearness(points, self._points(proposals))
        weights = np.linalg.solve(
            _nearness(points, points) + 0.01 * np.eye(len(points)), cross_covariance
        )
        posterior_stddev = np.sqrt(
            np.maximum(1 - (weights * cross_covariance).sum(axis=0), 0)
        )
        return [
            proposals[
                (scores @ weights - _EXPLORATION_FACTOR * posterior_stddev)
                .round(9)
                .argmin()
            ]
        ]

    def _untried(
        self, samples: np.ndarray, history: Sequence[Parameters]
    ) -> list[Parameters]:
        seen = {tuple(parameters.values()) for parameters in history}
        values = (
            tuple(param.value_at(quantile) for param, quantile in zip(self.space, row))
            for row in samples
        )
        names = [param.name for param in self.space]
        return [
            dict(zip(names, point))
            for point in dict.fromkeys(values)
            if point not in seen
        ]

    def _points(self, trials: Sequence[Parameters]) -> np.ndarray:
        return np.array(
            [
                [param.share_of(trial[param.name]) for param in self.space]
                for trial in trials
            ]
        )


def serialize_search_results(parameters: Parameters, results: Sequence[dict]) -> dict:
    """Return the ``parameters`` and ``trial_results`` column values, with every hyperparameter cast to double."""

    def cast_to_doubles(values: Parameters) -> dict[str, float]:
        return {name: float(value) for name, value in values.items()}

    trials = [
        result | {"parameters": cast_to_doubles(result["parameters"])}
        for result in results
    ]
    return {"parameters": cast_to_doubles(parameters), "trial_results": trials}


def _trial_errors(results: Sequence[dict]) -> np.ndarray:
    return np.array(
        [
            np.inf if result["mean_mae"] is None else result["mean_mae"]
            for result in results
        ]
    )


def _nearness(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute a Matern kernel on the unit hypercube, with a length scale proportional to the hypercube's diagonal."""
    distances = np.linalg.norm(left[:, None] - right, axis=-1) / (
        0.2 * np.sqrt(left.shape[1])
    )
    return (1 + distances) * np.exp(-distances)
