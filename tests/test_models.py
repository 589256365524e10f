import numpy as np
import pytest
from pyspark.sql.functions import lit

from tests.builders import (
    INF,
    NAN,
    T0,
    candle,
    configured,
    example_matrix,
    append_input_file,
    make_indicator_rows,
    table,
)
from tests.compare import assert_same_rows
from tests.textbook import huber_objective, huber_optimum, standardize
from tickloom.models import registry, scoring, selection
from tickloom.models.fitting import TrainingSet
from tickloom.operators.series import BLOCK_ROWS_SETTING
from tickloom.plans import models as jobs
from tickloom.plans.examples import load_split_examples

BUSY_PAIR_ROWS = make_indicator_rows("BUSY/USD", 410)
BUSY_PAIR_ROWS[7]["rsi_7"], BUSY_PAIR_ROWS[100]["obv"], BUSY_PAIR_ROWS[200]["close"] = (
    None,
    INF,
    NAN,
)
PEGGED_PAIR_ROWS = [row | {"close": 1.0} for row in make_indicator_rows("PEG/USD", 70)]

EXAMPLES = example_matrix(BUSY_PAIR_ROWS)
TRAIN, TEST = np.split(EXAMPLES, [len(EXAMPLES) * 4 // 5])


@pytest.fixture(scope="module")
def data(tmp_path_factory):
    return append_input_file(
        tmp_path_factory.mktemp("data"),
        "technical_indicators",
        BUSY_PAIR_ROWS + PEGGED_PAIR_ROWS + make_indicator_rows("FEW/USD", 54),
    )


def reference_forecasts(train, test, **settings):
    solution, _ = huber_optimum(
        standardize(train[:, :-1], train[:, :-1]), train[:, -1], **settings
    )
    return standardize(train[:, :-1], test[:, :-1]) @ solution[:-1] + solution[-1]


def test_fitted_parameters_match_reported_objective_and_are_optimal(spark, data):
    (model,) = jobs.fit_huber(spark, data).collect()
    features = standardize(TRAIN[:, :-1], TRAIN[:, :-1])
    weights = np.array(model.weights)
    residuals = TRAIN[:, -1] - model.intercept - features @ weights
    assert (model.pair, model.train_rows) == ("BUSY/USD", len(TRAIN))
    assert model.objective == pytest.approx(
        huber_objective(residuals, weights, model.sigma), rel=1e-9
    )
    assert model.objective == pytest.approx(
        huber_optimum(features, TRAIN[:, -1])[1], rel=1e-6
    )


def test_held_out_forecasts_match_reference_solution(spark, data):
    forecasts = [
        row.predicted_price
        for row in sorted(jobs.huber_test_forecasts(spark, data).collect())
    ]
    np.testing.assert_allclose(
        forecasts, [*reference_forecasts(TRAIN, TEST), *[1.0] * 13], atol=1e-4
    )


def test_tuning_scores_expanding_folds_and_refits_best_trial(spark, data, tmp_path):
    trials = sorted(
        jobs.tune_huber(spark, data, str(tmp_path)).where("pair = 'BUSY/USD'").collect()
    )
    fold_rows = len(TRAIN) // 4
    first_trial = trials[0]
    assert [(row.trial, row.fold_rows) for row in trials] == [
        (trial, fold_rows) for trial in range(1, 6)
    ]
    for fold, fold_mae in enumerate(first_trial.fold_maes):
        train, validation, _ = np.split(
            TRAIN, len(TRAIN) - np.array([3 - fold, 2 - fold]) * fold_rows
        )
        forecasts = reference_forecasts(
            train, validation, epsilon=first_trial.epsilon, alpha=first_trial.alpha
        )
        assert fold_mae == pytest.approx(
            np.abs(forecasts - validation[:, -1]).mean(), rel=0.01
        )

    (best_trial,) = (row for row in trials if row.is_best)
    assert (
        best_trial.mean_mae
        == min(row.mean_mae for row in trials)
        == pytest.approx(np.mean(best_trial.fold_maes))
    )
    (refitted,) = spark.read.parquet(str(tmp_path)).where("pair = 'BUSY/USD'").collect()
    assert (refitted.epsilon, refitted.alpha, refitted.train_rows) == (
        best_trial.epsilon,
        best_trial.alpha,
        len(TRAIN),
    )


def test_candidates_are_ranked_by_test_error_then_name(spark, data):
    ranking = (
        jobs.rank_model_candidates(spark, data).orderBy("pair", "position").collect()
    )
    busy_ranking = ranking[: len(selection.CANDIDATES)]
    pegged_ranking = ranking[len(selection.CANDIDATES) :]
    assert [row.test_rmse for row in busy_ranking] == sorted(
        row.test_rmse for row in busy_ranking
    )
    assert [row.candidate for row in pegged_ranking] == sorted(selection.CANDIDATES)
    assert all(row.adjusted_r2 is None for row in pegged_ranking)

    weights = np.linalg.lstsq(
        standardize(TRAIN[:, :-1], TRAIN[:, :-1]), TRAIN[:, -1] - TRAIN[:, -1].mean()
    )[0]
    errors = (
        TEST[:, -1]
        - TRAIN[:, -1].mean()
        - standardize(TRAIN[:, :-1], TEST[:, :-1]) @ weights
    )
    adjusted_r2 = 1 - np.mean(errors**2) / TEST[:, -1].var() * (len(TEST) - 1) / (
        len(TEST) - 23
    )
    (ols_result,) = (row for row in busy_ranking if row.candidate == "least_squares")
    assert (ols_result.test_mae, ols_result.adjusted_r2) == pytest.approx(
        (np.abs(errors).mean(), adjusted_r2)
    )


def test_distributed_fit_matches_single_task_fit(spark, data):
    training_set = TrainingSet.of(load_split_examples(spark, data))
    boosting_override = {
        "boosted_trees": selection.candidate("boosted_trees")._replace(trees=2)
    }
    fit_specs = selection.with_options(
        training_set.sizes, "candidate", selection.CANDIDATES | boosting_override
    )
    fold_specs = fit_specs.where("candidate = 'ridge'").withColumns(
        {"train_rows": lit(40), "test_rows": lit(9)}
    )
    fit_specs = fit_specs.unionByName(fold_specs)
    single_task_models = training_set.fit(fit_specs).drop("passes").toArrow()
    with configured(spark, {BLOCK_ROWS_SETTING: 90}):
        assert_same_rows(
            training_set.fit(fit_specs).drop("passes"),
            single_task_models,
            rel=1e-6,
            absolute=1e-6,
        )


def stored_model(version, *terms, name="AAA-USD_60_300", created_ms=0):
    terms = [dict(zip(("feature", "mean", "scale", "weight"), term)) for term in terms]
    return {
        "model_name": name,
        "model_version": version,
        "created_ms": created_ms,
        "intercept": 10.0,
        "terms": terms,
    }


def test_prediction_requires_only_features_used_by_model(spark):
    models = [
        stored_model(1, ("volume", 1, 2, 4), ("close", 3, 1, 1), ("close", 0, 1, 1)),
        stored_model(2),
        *(stored_model(3, (feature, 0, 1, 0)) for feature in ("Close", "rsi_7", "obv")),
        stored_model(3, ("close", 5, 0, 1)),
    ]
    rows = scoring.with_model_name(
        table(spark, "technical_indicators", [candle(0, 5.0, 2.0, obv=INF)]), 60, 300
    )
    scorer = scoring.Scorer.of(table(spark, "model_registry", models))
    scored = scorer.score(rows, ["model_name"]).orderBy("model_version")
    assert [row.predicted_price for row in scored.collect()] == [
        19,
        10,
        None,
        None,
        None,
        None,
    ]


def test_selects_latest_pinned_and_as_of_model_versions(spark):
    versions = [
        stored_model(9, created_ms=T0 + 5),
        stored_model(10, created_ms=T0),
        stored_model(2, created_ms=T0 - 5),
    ]
    models = table(spark, "model_registry", versions)
    assert [row.model_version for row in registry.choose_version(models).collect()] == [
        10
    ]
    assert [
        row.model_version for row in registry.choose_version(models, 9).collect()
    ] == [9]
    as_of_versions = registry.latest_versions_as_of(
        models, [T0 - 9, T0 - 1, T0]
    ).select("as_of_ms", "model_version")
    assert sorted(as_of_versions.collect()) == [(T0 - 1, 2), (T0, 10)]


def test_is_promotable_edge_cases(spark):
    cases = [(3.0, 2.0), (3.01, 2.0), (0.0, 0.0), (1e-15, 0.0), (None, 2.0)]
    errors = spark.createDataFrame(cases, "own double, base double")
    results = errors.select(scoring.is_promotable(errors.own, errors.base)).collect()
    assert [promotable for (promotable,) in results] == [
        True,
        False,
        True,
        False,
        False,
    ]
