import numpy as np
import pytest

from tests.builders import example_matrix, append_input_file, make_indicator_rows, table
from tests.compare import assert_same_rows, data_dir, run_sql
from tests.test_learners import fit
from tests.test_training import (
    make_concept_drift_rows,
    splits_sql,
    ten_day_lookback_sql,
)
from tickloom.models import scoring
from tickloom.models.ensembles import LEAF_PRIOR_ROWS
from tickloom.models.selection import CANDIDATES
from tickloom.models.training import ModelStore
from tickloom.plans import DEFAULT_AS_OF_MS
from tickloom.plans import sql_parts as sql
from tickloom.plans.models import train_tree_ensembles
from tickloom.schemas import FEATURE_COLUMNS
from tickloom.sources.catalog import stream_table
from tickloom.streaming.forecasts import prediction_log, score_changes
from tickloom.streaming.service import Service

FOREST, BOOSTED, TREE = (
    CANDIDATES[name] for name in ("random_forest", "boosted_trees", "decision_tree")
)


def test_boosting_outperforms_single_tree_on_feature_interactions():
    rng = np.random.default_rng(1)
    x = rng.uniform(0, 1, (3000, 6))
    dataset = np.column_stack(
        [
            x,
            4 * x[:, 0] * x[:, 1]
            + 3 * x[:, 2] * x[:, 3]
            + x[:, 4]
            + rng.normal(0, 0.1, 3000),
        ]
    )
    rmses = [
        fit(dataset, settings)["test_rmse"]
        for settings in (BOOSTED._replace(trees=100), BOOSTED, TREE)
    ]
    assert (
        rmses == sorted(rmses)
        and rmses[0] < 0.5 * fit(dataset, CANDIDATES["least_squares"])["test_rmse"]
    )


def test_random_forest_outperforms_single_tree_on_noisy_data():
    rng = np.random.default_rng(2)
    x = rng.normal(size=(1000, 9))
    dataset = np.column_stack([x, x[:, :5].sum(axis=1) + rng.normal(0, 2, 1000)])
    forest = fit(dataset, FOREST)
    assert forest["test_rmse"] < 0.95 * fit(dataset, TREE)["test_rmse"]
    assert len(set(forest["tree"]["split_terms"][:: 2**FOREST.depth - 1])) > 3
    assert (
        forest["passes"]
        == fit(dataset, FOREST._replace(trees=1))["passes"]
        == FOREST.depth + 1
    )


def test_boosted_stumps_match_exhaustive_search():
    rng = np.random.default_rng(3)
    x = rng.integers(0, 5, (500, 3)).astype(float)
    target = x[:, 0] ** 2 - 3 * (x[:, 1] > 2) + rng.normal(0, 1, 500)
    predicted = np.full(500, target[:400].mean())
    is_train = np.arange(500) < 400
    for _ in range(10):
        residuals = np.where(is_train, target - predicted, 0)
        splits = [
            (x[:, feature] <= threshold, x[:, feature] > threshold)
            for feature in range(3)
            for threshold in range(4)
        ]
        updates = [
            sum(
                mask * (residuals @ mask) / (mask[:400].sum() + LEAF_PRIOR_ROWS)
                for mask in split
            )
            for split in splits
        ]
        predicted += 0.3 * max(updates, key=lambda update: update @ residuals)
    model = fit(
        np.column_stack([x, target]), BOOSTED._replace(trees=10, depth=1, rate=0.3)
    )
    assert model["test_mae"] == pytest.approx(np.abs(target - predicted)[400:].mean())


@pytest.mark.parametrize("settings", [FOREST, BOOSTED])
def test_trees_are_independent_of_partitioning(settings):
    single_block, multi_block = (
        fit(example_matrix(make_indicator_rows("A", 200)), settings, num_blocks)["tree"]
        for num_blocks in (1, 9)
    )
    assert (single_block["split_terms"], single_block["cuts"]) == (
        multi_block["split_terms"],
        multi_block["cuts"],
    )
    assert single_block["leaves"] == pytest.approx(multi_block["leaves"], abs=1e-9)


def test_both_ensembles_are_stored_and_best_is_published_and_served(spark, tmp_path):
    predictable_rows = make_indicator_rows("AAA/USD", 405)
    pegged_rows = [row | {"close": 0.1} for row in make_indicator_rows("PEG/USD", 70)]
    data_path = append_input_file(
        tmp_path,
        "technical_indicators",
        predictable_rows
        + pegged_rows
        + make_concept_drift_rows("BAD/USD")
        + make_indicator_rows("FEW/USD", 54),
    )
    store = ModelStore(f"{tmp_path}/models")

    result_pdf = train_tree_ensembles(
        spark, data_path, store.path, forest_trees=20, boosted_trees=25
    ).toPandas()

    runs = {run.pair: run for run in store.runs.read(spark).collect()}
    assert dict(zip(result_pdf.pair, result_pdf.published)) == {
        "AAA/USD": "boosted",
        "PEG/USD": "forest",
        "BAD/USD": None,
    }
    for pair, test_pdf in result_pdf[result_pdf.split == "test"].groupby("pair"):
        maes = {
            name: (test_pdf[f"{name}_price"] - test_pdf.target).abs().mean()
            for name in ("forest", "boosted")
        }
        assert runs[pair].contender_maes == pytest.approx(maes, rel=1e-9)
    assert sorted(
        store.read_report(spark, "contenders").groupBy("trees").count().collect()
    ) == [(20, 3), (25, 3)]
    registry_df = store.registry.read(spark)
    registered_models = sorted(
        registry_df.select("model_name", "terms.feature").collect()
    )
    assert registered_models == [
        (f"{name}-USD_60_300", list(FEATURE_COLUMNS)) for name in ("AAA", "PEG")
    ]

    change = predictable_rows[399] | {
        "op": "Insert",
        "received_ms": predictable_rows[399]["window_end_ms"],
    }
    append_input_file(
        tmp_path,
        "indicator_changes",
        [change | {"seq": 1}, change | {"seq": 2, "rsi_7": None}],
    )
    log = prediction_log(f"{tmp_path}/predictions")
    score_changes(
        stream_table(spark, data_path, "indicator_changes"),
        registry_df,
        log,
        Service(f"{tmp_path}/home"),
    )
    expected = (
        result_pdf[result_pdf.pair == "AAA/USD"]
        .sort_values("window_start_ms")
        .boosted_price.iloc[-1]
    )
    assert log.read(spark).select("seq", "predicted_price").collect() == [(1, expected)]
    features_df = scoring.with_model_name(
        table(spark, "technical_indicators", predictable_rows[399:400]), 60, 300
    )
    scored_df = scoring.Scorer.of(registry_df).score(features_df, ["model_name"])
    assert (
        scored_df.first().predicted_price == expected
        and "Python" not in scored_df._jdf.queryExecution().toString()
    )


def test_ensembles_outperform_naive_baselines_on_stored_table(spark):
    data_path = data_dir("sf0.1")
    lookback_sql = ten_day_lookback_sql(DEFAULT_AS_OF_MS)
    result = train_tree_ensembles(spark, data_path).toArrow()
    expected = f"""SELECT pair, window_start_ms, window_end_ms, split, target, close
                   FROM {sql.EXAMPLES.replace("technical_indicators", lookback_sql)}
                   SEMI JOIN ({splits_sql(lookback_sql)}) USING (pair)"""
    expected = run_sql(expected, data_path)
    assert_same_rows(
        result.select(expected.column_names[:-1]), expected.drop_columns("close")
    )

    beats_train_baseline, beats_test_baseline = [], []
    for _, pair_pdf in result.to_pandas().merge(expected.to_pandas()).groupby("pair"):
        train_pdf = pair_pdf[pair_pdf.split == "train"]
        test_pdf = pair_pdf[pair_pdf.split == "test"]
        for column in (
            ("forest_price", "boosted_price") if pair_pdf.target.nunique() > 1 else ()
        ):
            beats_train_baseline.append(
                ((train_pdf[column] - train_pdf.target) ** 2).sum()
                < ((train_pdf.close - train_pdf.target) ** 2).sum()
            )
            if len(pair_pdf) >= 500:
                baseline_error = (train_pdf.target.mean() - test_pdf.target).abs().sum()
                beats_test_baseline.append(
                    (test_pdf[column] - test_pdf.target).abs().sum() < baseline_error
                )
    assert np.mean(beats_train_baseline) > 0.9 and np.mean(beats_test_baseline) > 0.75
