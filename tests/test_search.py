import math

import numpy as np
import pytest

from tickloom.models import selection
from tickloom.models.search import NumericParam, Search, BooleanParam

SEARCH_SPACE = (
    NumericParam("penalty", 1e-4, 100.0, default=1.0),
    NumericParam("share", 0.0, 1.0, default=0.5, log=False),
)


def run_search(search: Search, objective) -> list[dict]:
    results = []
    while pending_trials := search.next_trials(results, train_rows=100):
        for parameters in pending_trials:
            search.record(results, parameters, [objective(**parameters)])
    return results


def make_convex_objective(best_penalty: float, best_share: float):
    return lambda penalty, share: math.hypot(
        math.log10(penalty / best_penalty) / 6, share - best_share
    )


def test_guided_search_gets_closer_to_known_optimum_than_random_search():
    rng = np.random.default_rng(0)
    guided_errors = []
    random_errors = []
    for _ in range(30):
        objective = make_convex_objective(10 ** rng.uniform(-4, 2), rng.random())
        guided_errors.append(
            min(
                result["mean_mae"]
                for result in run_search(Search(SEARCH_SPACE, trials=20), objective)
            )
        )
        random_errors.append(
            min(
                objective(*map(NumericParam.value_at, SEARCH_SPACE, sample))
                for sample in rng.random((20, 2))
            )
        )
    assert (
        np.mean(guided_errors) < np.mean(random_errors) / 3
        and np.mean(np.less(guided_errors, random_errors)) > 0.85
    )


def test_search_is_deterministic_and_only_later_trials_depend_on_results():
    low_results, rerun_results, high_results = (
        run_search(
            Search(SEARCH_SPACE, trials=10), make_convex_objective(best_penalty, 0.5)
        )
        for best_penalty in (0.001, 0.001, 50)
    )
    parameters_match = [
        low["parameters"] == high["parameters"]
        for low, high in zip(low_results, high_results)
    ]
    assert low_results == rerun_results and parameters_match == [True] * 4 + [False] * 6


@pytest.mark.parametrize("name", selection.SPACES)
def test_trials_are_distinct_and_within_bounds_when_all_scores_tie(name):
    search = selection.build_search(name, trials=8)
    results = run_search(search, lambda **_: 0.0)
    assert len({tuple(result["parameters"].values()) for result in results}) == 8
    defaults = {param.name: param.default for param in search.space}
    assert search.best(results) == results[0]["parameters"] == defaults
    for param in search.space:
        for value in (result["parameters"][param.name] for result in results):
            assert type(value) is type(param.default)
            assert isinstance(param, BooleanParam) or param.low <= value <= param.high


def test_search_stops_when_space_is_exhausted_and_ignores_failed_trials():
    search = Search(
        (NumericParam("depth", 1, 3, default=1, log=False), BooleanParam("bias", True)),
        trials=50,
    )
    results = run_search(
        search, lambda depth, bias: None if depth == 1 else depth + bias
    )
    assert len(results) == 6 and search.best(results) == {"depth": 2, "bias": False}
    assert (
        search.next_trials([], train_rows=3) == []
        and len(Search(SEARCH_SPACE, trials=1).next_trials([], 4)) == 1
    )
    with pytest.raises(ValueError):
        NumericParam("penalty", 0.0, 1.0, default=0.5)
