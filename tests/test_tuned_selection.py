"""Tests for hyperparameter tuning and model selection on validation folds."""

import json

import numpy as np
import pytest

from tests.builders import (
    configured,
    example_matrix,
    append_input_file,
    make_indicator_rows,
    table,
)
from tests.test_model_selection import make_nonlinear_rows
from tickloom.models import registry, scoring
from tickloom.models.fitting import TrainingSet
from tickloom.models.selection import CANDIDATES, SPACES, tune_candidates
from tickloom.models.training import ModelStore
from tickloom.operators import examples
from tickloom.operators.series import BLOCK_ROWS_SETTING
from tickloom.plans.examples import load_split_examples
from tickloom.plans.models import tuned_model_selection

RIDGE_CANDIDATES = {name: CANDIDATES[name] for name in ("least_squares", "ridge")}


def tuned(spark, rows: list[dict], candidates: dict, trials: int) -> dict:
    labelled = examples.label(table(spark, "technical_indicators", rows))
    training_set = TrainingSet.of(examples.split(examples.complete(labelled)))
    return {
        (row.pair, row.candidate): row
        for row in tune_candidates(training_set, candidates, trials).collect()
    }


def least_squares_error(matrix: np.ndarray, train_size: int, fold_size: int) -> float:
    features, target = matrix[:, :-1], matrix[:, -1]
    scaled = (features - features[:train_size].mean(axis=0)) / features[
        :train_size
    ].std(axis=0)
    design = np.column_stack([scaled, np.ones(len(matrix))])
    coefficients = np.linalg.lstsq(design[:train_size], target[:train_size])[0]
    return np.abs(target - design @ coefficients)[
        train_size : train_size + fold_size
    ].mean()


def test_selects_best_model_per_pair_and_reload_preserves_mae(spark, tmp_path):
    input_dir = append_input_file(
        tmp_path,
        "technical_indicators",
        make_nonlinear_rows("TREE/USD")
        + make_indicator_rows("LINE/USD", 305)
        + make_indicator_rows("FEW/USD", 54),
    )
    store = ModelStore(f"{tmp_path}/output")

    results = (
        tuned_model_selection(spark, input_dir, store.path, trials=3)
        .orderBy("position")
        .collect()
    )

    best_models = {row.pair: row for row in results if row.published}
    assert (
        best_models.keys() == {row.pair for row in results} == {"TREE/USD", "LINE/USD"}
    )
    assert "tree" in best_models["TREE/USD"].candidate and best_models[
        "LINE/USD"
    ].candidate in {"lasso", "huber", *RIDGE_CANDIDATES}
    latest_models_df = registry.choose_version(store.registry.read(spark))
    evaluation_df = scoring.evaluate_versions(
        examples.held_out(load_split_examples(spark, input_dir)), latest_models_df
    )
    mae_by_pair = dict(evaluation_df.select("pair", "model_mae").collect())
    trials = store.read_report(spark, "candidates").collect()
    for pair, best_model in best_models.items():
        pair_results, pair_trials = (
            [row for row in rows if row.pair == pair] for rows in (results, trials)
        )
        assert {row.candidate: row.trials for row in pair_results} == {
            name: 3 if name in SPACES else 1 for name in CANDIDATES
        }
        assert pair_results[0] == best_model and pair_results == sorted(
            pair_results, key=lambda row: row.validation_mae
        )
        assert all(
            len(json.loads(row.parameters)) == len(SPACES.get(row.candidate, ()))
            for row in pair_results
        )
        assert sorted(row.trial for row in pair_trials) == list(range(1, 18))
        assert [row.mean_mae for row in pair_trials if row.is_best] == [
            best_model.validation_mae
        ]
        assert mae_by_pair[pair] == pytest.approx(best_model.test_mae, rel=1e-9)


def test_validation_mae_matches_numpy_and_excludes_test_rows(spark):
    rows = make_indicator_rows("AAA/USD", 305)
    drifted_rows = make_indicator_rows("TWIN/USD", 305)
    drifted_rows[240:] = [
        row | {"macd_7": -9 * row["macd_7"]} for row in drifted_rows[240:]
    ]
    results = tuned(spark, rows + drifted_rows, RIDGE_CANDIDATES, trials=4)

    expected = np.mean(
        [
            least_squares_error(example_matrix(rows), train_size, 60)
            for train_size in (60, 120, 180)
        ]
    )
    assert results["AAA/USD", "least_squares"].validation_mae == pytest.approx(expected)
    for name in RIDGE_CANDIDATES:
        original = results["AAA/USD", name]
        drifted = results["TWIN/USD", name]
        assert (original.position, original.trial_results) == (
            drifted.position,
            drifted.trial_results,
        )
        assert drifted.test_mae > 10 * original.test_mae


def test_tuning_with_unequal_trial_counts_is_independent_of_block_size(spark):
    rows = make_indicator_rows("AAA/USD", 305)
    single_block = tuned(spark, rows, RIDGE_CANDIDATES, trials=3)
    with configured(spark, {BLOCK_ROWS_SETTING: 64}):
        multi_block = tuned(spark, rows, RIDGE_CANDIDATES, trials=3)
    for key, row in single_block.items():
        assert (multi_block[key].position, multi_block[key].parameters) == (
            row.position,
            row.parameters,
        )
        assert (
            multi_block[key].validation_mae,
            multi_block[key].test_mae,
        ) == pytest.approx((row.validation_mae, row.test_mae))


def test_zero_trials_uses_defaults_and_breaks_ties_by_candidate_order(spark):
    results = tuned(
        spark,
        [row | {"close": 1.0} for row in make_indicator_rows("PEG/USD", 105)],
        CANDIDATES,
        trials=0,
    ).values()
    assert [
        row.candidate for row in sorted(results, key=lambda row: row.position)
    ] == list(CANDIDATES)
    assert all(
        (row.validation_mae, row.parameters, len(row.trial_results)) == (0, {}, 1)
        for row in results
    )


def test_empty_input_returns_no_rankings(spark, tmp_path):
    assert tuned_model_selection(
        spark, append_input_file(tmp_path, "technical_indicators", [])
    ).isEmpty()
