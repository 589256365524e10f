"""Custom model definitions. Both kinds are tuned, validated, versioned and scored like the built-in models."""

from collections.abc import Callable
from dataclasses import dataclass, field

from tickloom.models.learners import Learner
from tickloom.models.search import SearchSpace
from tickloom.schemas import FEATURE_COLUMNS

# Capped because each MLlib pipeline takes several Spark jobs to fit and adds a branch to the scoring query plan.
MAX_PIPELINES = 64


@dataclass(frozen=True)
class Regressor:
    """A ``learners.Learner`` with its features and search space. All pairs are fitted together, regardless of size.

    Each tuned hyperparameter is passed to the learner as an attribute of ``fit``. Runs and stored versions identify a
    regressor by ``name``, so use a new name when its code changes.
    """

    name: str
    learner: Learner = field(repr=False)
    features: tuple[str, ...] = FEATURE_COLUMNS
    space: SearchSpace = ()


@dataclass(frozen=True)
class SparkRegressor:
    """An MLlib estimator, created by calling ``build`` with the tuned hyperparameters as keyword arguments.

    It receives the standardized ``features`` and the target under MLlib's default column names. MLlib fits one model at a
    time, so use this for selected pairs only: more than ``MAX_PIPELINES`` at once raises an error.
    """

    name: str
    build: Callable[..., object] = field(repr=False)
    features: tuple[str, ...] = FEATURE_COLUMNS
    space: SearchSpace = ()
