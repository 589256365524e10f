import numpy as np
import pytest

from tests.builders import example_matrix, make_indicator_rows
from tests.test_search import run_search
from tests.textbook import huber_objective, huber_optimum, standardize
from tickloom.models import selection
from tickloom.models.passes import BlockSplit, advance, is_done, new_fit, outcome
from tickloom.models.selection import CANDIDATES, ModelSettings


def fit(values: np.ndarray, settings: ModelSettings, blocks: int = 1) -> dict:
    train_rows = len(values) * 4 // 5
    state = new_fit(
        settings._asdict()
        | {"train_rows": train_rows, "test_rows": len(values) - train_rows}
    )
    block_indices = np.array_split(np.arange(len(values)), blocks)
    block_splits = [
        BlockSplit(state, indices + 1, values[indices]) for indices in block_indices
    ]
    while not is_done(state):
        advance(state, sum(split.summarize() for split in block_splits))
    return outcome(state)


@pytest.mark.parametrize("count", [55, 70, 600])
@pytest.mark.parametrize("price_level", [1e-5, 1.0, 300.0])
def test_huber_converges_to_reference_optimum(count, price_level):
    values = example_matrix(make_indicator_rows("A", count, seed=count))
    values[:, -1] *= price_level
    values[:, 0], values[:, 1] = values[:, 2] - values[:, 3], 0.1
    train = values[: len(values) * 4 // 5]
    features = standardize(train[:, :-1], train[:, :-1])

    model = fit(values, ModelSettings())

    residuals = train[:, -1] - model["intercept"] - features @ model["weights"]
    assert model["objective"] == pytest.approx(
        huber_objective(residuals, model["weights"], model["sigma"]), rel=1e-7
    )
    assert model["objective"] <= 1.002 * huber_optimum(features, train[:, -1])[1]


def test_huber_is_more_robust_to_outliers_than_least_squares():
    values = example_matrix(make_indicator_rows("A", 800))
    values[:600:20, -1] += 500
    assert (
        fit(values, CANDIDATES["huber"])["test_mae"]
        < 0.2
        < 5
        < fit(values, CANDIDATES["least_squares"])["test_mae"]
    )


def test_huber_without_intercept_and_with_large_epsilon():
    values = example_matrix(make_indicator_rows("A", 200))
    assert fit(values, ModelSettings(fit_intercept=False))["intercept"] == 0
    ols_model = fit(values, CANDIDATES["least_squares"])
    np.testing.assert_allclose(
        fit(values, ModelSettings(epsilon=1e8, alpha=0.0))["weights"],
        ols_model["weights"],
        atol=1e-8,
    )


def test_least_squares_ridge_and_lasso_satisfy_optimality_conditions():
    values = example_matrix(make_indicator_rows("A", 305))
    features = standardize(values[:240, :-1], values[:240, :-1])
    target = values[:240, -1]

    def compute_gradient_and_weights(name):
        model = fit(values, CANDIDATES[name]._replace(tol=1e-10))
        return (
            features.T @ (target - model["intercept"] - features @ model["weights"]),
            model["weights"],
        )

    np.testing.assert_allclose(
        compute_gradient_and_weights("least_squares")[0], 0, atol=1e-8
    )
    np.testing.assert_allclose(*compute_gradient_and_weights("ridge"), atol=1e-8)
    gradient, weights = compute_gradient_and_weights("lasso")
    l1_subgradient = gradient / (240 * CANDIDATES["lasso"].alpha * target.std())
    np.testing.assert_allclose(
        l1_subgradient[weights != 0], np.sign(weights[weights != 0]), atol=1e-5
    )
    assert (weights == 0).any() and np.abs(l1_subgradient[weights == 0]).max() <= 1


def test_decision_tree_outperforms_huber_on_nonlinear_target():
    features = np.random.default_rng(7).integers(-2, 3, (1000, 4)).astype(float)
    values = np.column_stack(
        [features, 10 * (np.abs(features[:, 0]) == 1) + (features[:, 1] > 0)]
    )
    assert fit(values, CANDIDATES["decision_tree"])["test_mae"] < 1e-9
    assert fit(values, CANDIDATES["huber"])["test_mae"] > 4


@pytest.mark.parametrize("name", CANDIDATES)
def test_fit_is_independent_of_block_count_and_exact_for_constant_target(name):
    values = example_matrix(make_indicator_rows("A", 300))
    settings = selection.candidate(name)
    assert fit(values, settings, blocks=7)["test_rmse"] == pytest.approx(
        fit(values, settings)["test_rmse"], rel=1e-6
    )
    values[:, -1] = 0.1
    assert fit(values, settings, blocks=3)["test_mae"] == 0


@pytest.mark.filterwarnings("ignore::RuntimeWarning")
def test_numeric_overflow_returns_no_model_instead_of_raising():
    values = example_matrix(make_indicator_rows("A", 60))
    values[3, 4] = 1e300
    assert set(fit(values, ModelSettings()).values()) == {None}


def test_search_trials_are_distinct_deterministic_and_within_bounds():
    def run_trials() -> list[ModelSettings]:
        results = run_search(
            selection.build_search("huber", 50), lambda alpha, **_: abs(alpha - 0.3)
        )
        return [ModelSettings(**result["parameters"]) for result in results]

    trials = run_trials()
    assert len(set(trials)) == 50 and trials == run_trials()
    for trial in trials:
        assert 1 <= trial.epsilon <= 99_999_999 and 0.01 <= trial.alpha <= 1
        assert 100 <= trial.max_iter <= 1000 and 0.0001 <= trial.tol <= 0.01
    with pytest.raises(ValueError):
        selection.candidate("crystal_ball")
