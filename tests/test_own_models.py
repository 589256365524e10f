import sys
from pathlib import Path

import numpy as np
import pytest
from pyspark import cloudpickle
from pyspark.ml.regression import LinearRegression

from tests.builders import (
    MINUTE,
    T0,
    configured,
    append_input_file,
    make_indicator_rows,
    table,
)
from tests.compare import assert_same_rows, data_dir, run_sql
from tests.test_training import ten_day_lookback_sql
from tickloom.cli import main
from tickloom.models import fitting, pipelines, registry, scoring
from tickloom.models.momentum import MOMENTUM
from tickloom.models.own import Regressor, SparkRegressor
from tickloom.models.search import NumericParam, Search
from tickloom.models.training import (
    ModelStore,
    Training,
    label_runs,
    shared_examples,
    split_runs,
)
from tickloom.operators import examples
from tickloom.operators.series import BLOCK_ROWS_SETTING
from tickloom.plans import DEFAULT_AS_OF_MS
from tickloom.plans import sql_parts as sql
from tickloom.plans.examples import load_split_examples
from tickloom.plans.models import train_own_model
from tickloom.streaming.forecasts import prediction_log

cloudpickle.register_pickle_by_value(sys.modules[__name__])


class StepTable:
    """Predict the close plus the mean price change per MACD bin (``steps`` bins). Has no native storage format."""

    def start(self, fit):
        fit.edges = np.linspace(-2, 2, fit.steps - 1)

    def summarize(self, fit, rows):
        bin_indices = np.digitize(rows.design[:, 0], fit.edges)
        changes = rows.target - rows.column("close")
        return np.array(
            [
                np.bincount(bin_indices, weights, fit.steps)
                for weights in (changes, None)
            ],
            float,
        )

    def update(self, fit, total):
        fit.changes = total[0] / np.maximum(total[1], 1)
        return True

    def predict(self, fit, rows):
        return (
            rows.column("close")
            + fit.changes[np.digitize(rows.design[:, 0], fit.edges)]
        )


STEPS = Regressor(
    "steps",
    StepTable(),
    ("macd_7", "close"),
    (NumericParam("steps", 3, 20, default=4),),
)
ELASTIC = SparkRegressor(
    "elastic",
    lambda penalty: LinearRegression(regParam=penalty),
    ("close", "macd_7"),
    (NumericParam("penalty", 1e-4, 0.1, default=0.1),),
)


def momentum_error(
    rows: np.ndarray, train_size: int, test_size: int, penalty: float
) -> float:
    features = rows[:, 2:]
    changes = rows[:, 0] - rows[:, 1]
    has_variance = np.ptp(features[:train_size], axis=0) > 0
    scaled = (features - features[:train_size].mean(axis=0)) / np.where(
        has_variance, features[:train_size].std(axis=0), 1
    )
    x_train = scaled[:train_size]
    drift = changes[:train_size].mean()
    weights = np.linalg.solve(
        x_train.T @ x_train + train_size * penalty * np.eye(3),
        x_train.T @ (changes[:train_size] - drift),
    )
    return np.abs(changes - drift - scaled @ weights)[
        train_size : train_size + test_size
    ].mean()


def test_momentum_model_matches_closed_form_solution_in_every_trial(spark):
    input_dir = data_dir("sf0.01")
    columns = ["target", *MOMENTUM.features]
    labelled_sql = sql.LABELLED_ROWS.replace(
        "technical_indicators", ten_day_lookback_sql(DEFAULT_AS_OF_MS)
    )
    finite_rows = run_sql(
        f"FROM {labelled_sql} WHERE {sql.all_finite(columns)} ORDER BY window_start_ms, window_end_ms",
        input_dir,
    )
    rows_by_pair = {
        pair: group[columns].to_numpy()
        for pair, group in finite_rows.to_pandas().groupby("pair")
    }

    runs = train_own_model(spark, input_dir).collect()

    trainable_pairs = {
        pair
        for pair, group in rows_by_pair.items()
        if len(group) >= 50 and group[:, 1].min() >= 0
    }
    assert {run.pair for run in runs} == trainable_pairs
    for run in runs:
        rows, fold_size = rows_by_pair[run.pair], run.train_rows // 4
        assert (run.train_rows, run.train_rows + run.test_rows) == (
            len(rows) * 4 // 5,
            len(rows),
        )
        assert (
            len(set(run.penalties)) == 10
            and 0.0001 <= min(run.penalties) < max(run.penalties) <= 100
        )
        for penalty, cv_mae in zip(run.penalties, run.cv_maes, strict=True):
            fold_maes = [
                momentum_error(
                    rows, run.train_rows - offset * fold_size, fold_size, penalty
                )
                for offset in (3, 2, 1)
            ]
            assert cv_mae == pytest.approx(np.mean(fold_maes), rel=1e-9, abs=1e-12)
        refit_mae = momentum_error(
            rows, run.train_rows, run.test_rows, run.penalties[np.argmin(run.cv_maes)]
        )
        assert run.test_mae == pytest.approx(refit_mae, rel=1e-9, abs=1e-12)
        assert run.promoted == (run.test_mae <= 1.5 * run.baseline_mae)


def test_all_model_types_are_validated_versioned_reloaded_and_served_together(
    spark, tmp_path
):
    rows_by_pair = {
        pair: make_indicator_rows(pair, 305, seed)
        for seed, pair in enumerate(("OWN/USD", "LIB/USD", "TREE/USD"))
    }
    drifted_rows = make_indicator_rows("BAD/USD", 305)
    drifted_rows[240:] = [
        row | {"macd_7": -9 * row["macd_7"]} for row in drifted_rows[240:]
    ]
    input_dir = append_input_file(
        tmp_path, "technical_indicators", sum(rows_by_pair.values(), drifted_rows)
    )
    store = ModelStore(f"{tmp_path}/models")
    for model, pairs in [
        ("boosted_trees", ["TREE/USD", "OWN/USD"]),
        (STEPS, ["OWN/USD", "BAD/USD"]),
    ]:
        train_own_model(spark, input_dir, store.path, model, pairs, trials=3)
    train_own_model(
        spark, input_dir, store.path, ELASTIC, ["LIB/USD", "BAD/USD"], trials=2
    )

    runs = store.runs.read(spark).collect()
    versions_df = store.registry.read(spark)
    assert sorted(
        (run.pair, run.candidate, run.model_version, len(run.trial_results))
        for run in runs
    ) == [
        ("BAD/USD", "elastic", None, 2),
        ("BAD/USD", "steps", None, 3),
        ("LIB/USD", "elastic", 1, 2),
        ("OWN/USD", "boosted_trees", 1, 3),
        ("OWN/USD", "steps", 2, 3),
        ("TREE/USD", "boosted_trees", 1, 3),
    ]
    assert all(
        run.parameters
        == min(run.trial_results, key=lambda trial: trial.mean_mae).parameters
        for run in runs
    )
    assert len(list(Path(store.path, "pipelines").iterdir())) == 1
    evaluation_df = scoring.evaluate_versions(
        examples.held_out(load_split_examples(spark, input_dir)),
        versions_df,
        own=[STEPS],
    )
    recorded_maes = {
        (run.pair, run.model_version): run.test_mae for run in runs if run.promoted
    }
    assert {row[:2]: row.model_mae for row in evaluation_df.collect()} == pytest.approx(
        recorded_maes, rel=1e-9
    )
    with pytest.raises(ValueError, match="steps"):
        scoring.Scorer.of(registry.choose_version(versions_df))

    changes = [
        rows[-1] | {"op": "Insert", "received_ms": rows[-1]["window_end_ms"]}
        for rows in rows_by_pair.values()
    ]
    changes += [change | {"macd_7": None} for change in changes]
    append_input_file(
        tmp_path,
        "indicator_changes",
        [change | {"seq": seq} for seq, change in enumerate(changes)],
    )
    path_args = f"--input {input_dir}/indicator_changes.parquet --output {tmp_path}/predictions --home {tmp_path}/home"
    main(
        f"score {path_args} --registry {store.registry.path} --own {__name__}:STEPS".split()
    )
    predictions = sorted(
        prediction_log(f"{tmp_path}/predictions").read(spark).collect()
    )
    assert [(row.seq, row.model_version) for row in predictions] == [
        (0, "2"),
        (1, "1"),
        (2, "1"),
    ]
    expected_prices = [change["close"] + change["macd_7"] for change in changes[:3]]
    assert [row.predicted_price for row in predictions] == pytest.approx(
        expected_prices, abs=2
    )


def test_spark_estimator_rejects_too_many_pairs(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(pipelines, "MAX_PIPELINES", 1)
    with pytest.raises(ValueError, match="choose fewer"):
        train_own_model(
            spark,
            append_input_file(
                tmp_path,
                "technical_indicators",
                make_indicator_rows("A", 60) + make_indicator_rows("B", 60),
            ),
            model=ELASTIC,
        )


def test_runs_store_shared_rows_once_and_fit_same_models_regardless_of_partitioning(
    spark, monkeypatch
):
    rows = make_indicator_rows("AAA/USD", 200)
    rows[7]["window_end_ms"], rows[90]["macd_7"] = T0 + 160 * MINUTE, None
    indicators_df = table(spark, "technical_indicators", rows)
    as_of_times = [T0 + (138 + 2 * step) * MINUTE for step in range(32)]
    config = Training(finished_only=True, candidate=MOMENTUM)

    def fit_models(training_set: fitting.TrainingSet):
        jobs_df = training_set.sizes.selectExpr("*", "'own' AS learner")
        search = Search(MOMENTUM.space, trials=3)
        models_df = training_set.fit(jobs_df, search, {"own": MOMENTUM.learner})
        return models_df.select("as_of_ms", "trial_results.mean_mae", "test_mae")

    shared_set = shared_examples(indicators_df, as_of_times, config)
    copied_set = fitting.TrainingSet.of(
        split_runs(label_runs(indicators_df, as_of_times, config), config),
        config.features,
    )
    assert (
        shared_set.stored.count() == 194
        and shared_set.examples.rows.count() == copied_set.stored.count() > 5000
    )
    expected = fit_models(copied_set).toArrow()
    assert_same_rows(fit_models(shared_set), expected)
    monkeypatch.setattr(fitting, "_FAN_IN", 3)
    with configured(spark, {BLOCK_ROWS_SETTING: 40, "spark.sql.shuffle.partitions": 2}):
        assert_same_rows(fit_models(shared_set), expected)
