"""Multi-pass model fitting, from raw examples to test metrics, where each pass only requires a sum over rows.

A study runs a series of these fits: one per fold of each search trial, then a final fit with the best hyperparameters.
"""

from collections.abc import Callable, Mapping, Sequence
from copy import copy
from dataclasses import dataclass
from functools import cached_property
from itertools import batched
from types import SimpleNamespace

import numpy as np
from pyspark.sql.types import ArrayType, BinaryType

from tickloom.models.ensembles import Boosted, Forest
from tickloom.models.learners import (
    FitState,
    Huber,
    Lasso,
    Learner,
    Ridge,
    Rows,
    Tree,
    serialize_fit,
)
from tickloom.models.search import (
    PARAMETERS,
    TRIAL_RESULTS,
    Search,
    serialize_search_results,
)
from tickloom.schemas import DOUBLE, INT, TEXT, TREE_SCHEMA, record

LEARNERS: dict[str, Learner] = {
    "ridge": Ridge(),
    "lasso": Lasso(),
    "huber": Huber(),
    "tree": Tree(),
    "forest": Forest(),
    "boosted": Boosted(),
}

# Result schema of a completed fit. ``tree`` is null for linear models, ``sigma`` and ``objective`` are null except for
# Huber, and every field is null if the sums overflow. Learners without ``stored_form`` set ``kind`` and ``state``
# instead of an intercept. Only ensembles set ``kept_trees``.
FIT_RESULT = record(
    means=ArrayType(DOUBLE),
    scales=ArrayType(DOUBLE),
    target_deviation=DOUBLE,
    intercept=DOUBLE,
    weights=ArrayType(DOUBLE),
    tree=TREE_SCHEMA,
    kept_trees=INT,
    kind=TEXT,
    state=BinaryType(),
    sigma=DOUBLE,
    objective=DOUBLE,
    passes=INT,
    test_mae=DOUBLE,
    test_rmse=DOUBLE,
)
STUDY_RESULT = record(FIT_RESULT, parameters=PARAMETERS, trial_results=TRIAL_RESULTS)

_MEAN, _SPREAD, _LEARN, _TEST, _DONE = range(5)

# Study state: the job, its completed trial ``results``, the ``fits`` in progress and the final ``outcome``.
Study = SimpleNamespace


def new_fit(job: dict, features: Sequence[str] = ()) -> FitState:
    return FitState(**job, features=tuple(features), stage=_MEAN, passes=0)


def is_done(fit: FitState) -> bool:
    return fit.stage == _DONE


def outcome(fit: FitState) -> dict:
    return {name: getattr(fit, "reported", {}).get(name) for name in FIT_RESULT.names}


class BlockSplit:
    """The train/test split of a block for one fit. Columns are the features followed by the target.

    Scaling does not depend on hyperparameters, so fits on identical rows can cache it in a shared ``common`` dict.
    """

    def __init__(
        self,
        fit: FitState,
        positions: np.ndarray,
        values: np.ndarray,
        learners: Mapping[str, Learner] = LEARNERS,
        common: dict | None = None,
    ):
        self.fit = fit
        self._learner = learners[fit.learner]
        self._positions = positions
        self._common = {} if common is None else common
        train_end, test_end = np.searchsorted(
            positions, [fit.train_rows, fit.train_rows + fit.test_rows], side="right"
        )
        self.train = values[:train_end]
        self.test = values[train_end:test_end]

    def summarize(self) -> np.ndarray:
        """Return this block's partial sums for the fit's current pass."""
        fit = self.fit
        if fit.stage == _MEAN:
            return self._once(_MEAN, lambda: self.train.sum(axis=0))
        if fit.stage == _SPREAD:
            return self._once(_SPREAD, self._spread)
        if fit.stage == _LEARN:
            return self._learner.summarize(fit, self._train_rows)
        errors = self.test[:, -1] - self._learner.predict(
            fit, self._rows(_TEST, self.test[:, :-1])
        )
        return np.array([np.abs(errors).sum(), errors @ errors])

    @cached_property
    def _train_rows(self) -> Rows:
        return self._rows(
            _LEARN,
            self.train[:, :-1],
            self.train[:, -1],
            self._positions[: len(self.train)],
        )

    def _spread(self) -> np.ndarray:
        centered = self.train - self.fit.centre
        return np.append(centered.sum(axis=0), np.square(centered).sum(axis=0))

    def _rows(self, stage: int, *columns: np.ndarray) -> Rows:
        """Return standardized rows with a copy of the design matrix and an empty memo, so fits share neither."""
        rows = copy(self._once(stage, lambda: Rows(self.fit, *columns)))
        rows.design, rows.memo = rows.design.copy(order="K"), {}
        return rows

    def _once(
        self, stage: int, compute: Callable[[], np.ndarray | Rows]
    ) -> np.ndarray | Rows:
        if stage not in self._common:
            self._common[stage] = compute()
        return self._common[stage]


def advance(
    fit: FitState, total: np.ndarray, learners: Mapping[str, Learner] = LEARNERS
) -> None:
    """Advance the fit by one pass, using the sums aggregated over all blocks."""
    learner = learners[fit.learner]
    if not np.isfinite(total).all():
        fit.stage = _DONE
    elif fit.stage == _MEAN:
        fit.centre, fit.stage = total / fit.train_rows, _SPREAD
    elif fit.stage == _SPREAD:
        # The mean offset corrects first-pass rounding error, so a constant column has a standard deviation of exactly 0.
        correction, mean_squares = total.reshape(2, -1) / fit.train_rows
        means = fit.centre + correction
        stddevs = np.sqrt(np.maximum(mean_squares - correction**2, 0))
        fit.means, fit.scales = means[:-1], np.where(
            stddevs[:-1] > 0, stddevs[:-1], 1.0
        )
        fit.target_mean, fit.target_deviation, fit.stage = (
            means[-1],
            stddevs[-1],
            _LEARN,
        )
        learner.start(fit)
    elif fit.stage == _LEARN:
        fit.passes += 1
        if learner.update(fit, total):
            fit.stage = _TEST
    else:
        if hasattr(learner, "stored_form"):
            model = learner.stored_form(fit)
        else:
            model = {
                "kind": fit.learner,
                "state": serialize_fit(fit),
                "weights": np.zeros(len(fit.scales)),
            }
        metrics = {
            "test_mae": total[0] / fit.test_rows,
            "test_rmse": np.sqrt(total[1] / fit.test_rows),
        }
        fit_stats = {
            name: getattr(fit, name)
            for name in ("means", "scales", "target_deviation", "passes")
        }
        fit.reported, fit.stage = fit_stats | metrics | model, _DONE


@dataclass(frozen=True)
class StudyRunner:
    """Runs studies using either one shared search or the search mapped to each job's ``candidate``.

    A study with no trials consists of a single fit.
    """

    features: tuple[str, ...]
    search: Search | Mapping[str, Search]
    learners: Mapping[str, Learner]

    def begin(self, job: dict) -> Study:
        study = Study(
            job=job, results=[], trying=[], fits=[], chosen=None, outcome=None
        )
        self._proceed(study)
        return study

    def complete(self, job: dict, positions: np.ndarray, values: np.ndarray) -> dict:
        """Run a study whose examples are all in memory and return its outcome."""
        study, fold_caches = self.begin(job), {}
        while study.outcome is None:
            for fit in study.fits:
                cache = fold_caches.setdefault((fit.train_rows, fit.test_rows), {})
                split = BlockSplit(fit, positions, values, self.learners, cache)
                while not is_done(fit):
                    advance(fit, split.summarize(), self.learners)
            self._proceed(study)
        return study.outcome

    def summarize(
        self, study: Study, positions: np.ndarray, values: np.ndarray
    ) -> list[np.ndarray]:
        """Return one block's partial sums for the current pass of each unfinished fit in the study."""
        return [
            BlockSplit(fit, positions, values, self.learners).summarize()
            for fit in study.fits
            if not is_done(fit)
        ]

    def advance(self, study: Study, totals: Sequence[np.ndarray]) -> None:
        """Advance the study by one pass, using the ``summarize`` results summed over all blocks."""
        for fit, total in zip(
            [fit for fit in study.fits if not is_done(fit)], totals, strict=True
        ):
            advance(fit, total, self.learners)
        if all(map(is_done, study.fits)):
            self._proceed(study)

    def _proceed(self, study: Study) -> None:
        job = study.job
        search = (
            self.search
            if isinstance(self.search, Search)
            else self.search[job["candidate"]]
        )
        if study.chosen is not None:
            study.outcome = (
                job
                | study.chosen
                | outcome(study.fits.pop())
                | serialize_search_results(study.chosen, study.results)
            )
            return
        for parameters, fits in zip(study.trying, batched(study.fits, search.folds)):
            search.record(
                study.results, parameters, [outcome(fit)["test_mae"] for fit in fits]
            )
        study.trying = search.next_trials(study.results, job["train_rows"])
        jobs = [
            job | parameters | fold
            for parameters in study.trying
            for fold in search.fold_sizes(job["train_rows"])
        ]
        if not jobs:
            study.chosen = search.best(study.results)
            jobs = [job | study.chosen]
        study.fits = [new_fit(fit_job, self.features) for fit_job in jobs]
