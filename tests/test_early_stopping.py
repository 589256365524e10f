import numpy as np
import pytest

from tests.builders import example_matrix, append_input_file, make_indicator_rows, table
from tests.test_learners import fit
from tickloom.models import scoring
from tickloom.models.ensembles import LEAF_PRIOR_ROWS
from tickloom.models.selection import CANDIDATES
from tickloom.models.training import ModelStore, Training
from tickloom.plans.models import early_stopped_boosting

EARLY_STOPPING_CANDIDATE = CANDIDATES["boosted_trees"]._replace(trees=200, patience=3)


@pytest.mark.parametrize("most_trees", [4, 200])
def test_early_stopped_stumps_match_exhaustive_search(most_trees):
    rng = np.random.default_rng(3)
    x = rng.integers(0, 5, (500, 3)).astype(float)
    target = x[:, 0] ** 2 - 3 * (x[:, 1] > 2) + rng.normal(0, 2, 500)
    splits = [
        (x[:, feature] <= threshold, x[:, feature] > threshold)
        for feature in range(3)
        for threshold in range(4)
    ]
    staged_preds = [np.full(500, target[:400].mean())]
    best_iteration = 0
    while len(staged_preds) <= min(
        most_trees, best_iteration + EARLY_STOPPING_CANDIDATE.patience
    ):
        residuals = np.where(np.arange(500) < 320, target - staged_preds[-1], 0)
        updates = [
            sum(
                mask * (residuals @ mask) / (mask[:320].sum() + LEAF_PRIOR_ROWS)
                for mask in split
            )
            for split in splits
        ]
        staged_preds.append(
            staged_preds[-1] + 0.5 * max(updates, key=lambda update: update @ residuals)
        )
        best_iteration = np.argmin(
            [np.abs(target - preds)[320:400].sum() for preds in staged_preds]
        )

    model = fit(
        np.column_stack([x, target]),
        EARLY_STOPPING_CANDIDATE._replace(trees=most_trees, depth=1, rate=0.5),
    )

    assert (
        model["kept_trees"] == best_iteration == len(model["tree"]["cuts"])
        and model["passes"] == len(staged_preds) + 1
    )
    assert model["test_mae"] == pytest.approx(
        np.abs(target - staged_preds[best_iteration])[400:].mean()
    )


def test_boosting_stops_early_on_noise_and_avoids_overfitting():
    dataset = np.random.default_rng(4).normal(size=(1000, 7))
    stopped_model = fit(dataset, EARLY_STOPPING_CANDIDATE)
    full_model = fit(dataset, EARLY_STOPPING_CANDIDATE._replace(patience=0))
    assert (
        stopped_model["passes"] < full_model["passes"] / 10
        and stopped_model["test_rmse"] < full_model["test_rmse"]
    )
    assert full_model["kept_trees"] == 200


def test_early_stopping_is_independent_of_partitioning_and_test_set():
    dataset = example_matrix(make_indicator_rows("A", 205))
    negated_test_dataset = np.concatenate([dataset[:160], -dataset[160:]])
    baseline, *variants = (
        fit(dataset, EARLY_STOPPING_CANDIDATE),
        fit(dataset, EARLY_STOPPING_CANDIDATE, 9),
        fit(negated_test_dataset, EARLY_STOPPING_CANDIDATE),
    )
    assert 0 < baseline["kept_trees"] < 200
    for variant in variants:
        assert (variant["kept_trees"], variant["tree"]["cuts"]) == (
            baseline["kept_trees"],
            baseline["tree"]["cuts"],
        )


def test_published_models_are_early_stopped_per_pair(spark, tmp_path):
    predictable_rows = make_indicator_rows("AAA/USD", 405)
    pegged_rows = [row | {"close": 0.1} for row in make_indicator_rows("PEG/USD", 70)]
    data_path = append_input_file(
        tmp_path, "technical_indicators", predictable_rows + pegged_rows
    )
    store = ModelStore(f"{tmp_path}/models")

    runs = {
        run.pair: run
        for run in early_stopped_boosting(spark, data_path, store.path).collect()
    }

    assert 20 < runs["AAA/USD"].kept_trees < 200 and runs["PEG/USD"].kept_trees == 0
    features_df = scoring.with_model_name(
        table(
            spark, "technical_indicators", predictable_rows[320:400] + pegged_rows[:1]
        ),
        60,
        300,
    )
    scored_df = scoring.Scorer.of(store.registry.read(spark)).score(
        features_df, ["model_name"]
    )
    *predictions, pegged_prediction = (
        row.predicted_price
        for row in scored_df.orderBy("pair", "window_start_ms").collect()
    )
    assert np.abs(
        example_matrix(predictable_rows)[320:, -1] - predictions
    ).mean() == pytest.approx(runs["AAA/USD"].test_mae)
    assert pegged_prediction == 0.1


def test_rejects_negative_patience():
    with pytest.raises(ValueError, match="patience"):
        Training(patience=-1)
