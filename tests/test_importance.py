import numpy as np
import pytest

from tests.builders import (
    configured,
    example_matrix,
    append_input_file,
    make_indicator_rows,
)
from tests.compare import assert_same_rows
from tests.test_own_models import STEPS
from tickloom.models.training import ModelStore
from tickloom.operators.lookup import BROADCAST_BYTES_SETTING
from tickloom.operators.series import BLOCK_ROWS_SETTING
from tickloom.plans.models import (
    feature_importance,
    train_own_model,
    train_tree_ensembles,
)
from tickloom.schemas import FEATURE_COLUMNS


def make_linear_model(pair: str, version: int, **weights: float) -> dict:
    terms = [
        {"feature": name, "mean": 0.0, "scale": 1.0, "weight": weight}
        for name, weight in weights.items()
    ]
    metadata = {
        "run_id": version,
        "model_name": f"{pair}_60_300",
        "model_version": version,
        "created_ms": 0,
    }
    return metadata | {"intercept": 0.0, "terms": terms}


def test_permuted_mae_matches_numpy_across_blocks_with_broadcast_disabled(
    spark, tmp_path
):
    rows = make_indicator_rows("AAA", 160)
    weights = {"close": 1.0, "macd_7": 1.0, "obv": 0.0}
    append_input_file(
        tmp_path, "technical_indicators", rows + make_indicator_rows("UNMODELLED", 30)
    )
    data_path = append_input_file(
        tmp_path,
        "model_registry",
        [make_linear_model("AAA", 1, open=2.0), make_linear_model("AAA", 3, **weights)],
    )
    test_columns = dict(zip([*FEATURE_COLUMNS, "target"], example_matrix(rows)[124:].T))

    def compute_mae(permuted_feature: str | None) -> float:
        columns = {
            name: np.roll(test_columns[name], -15 if name == permuted_feature else 0)
            for name in weights
        }
        return np.abs(
            test_columns["target"]
            - sum(weights[name] * columns[name] for name in weights)
        ).mean()

    model = {
        "pair": "AAA",
        "model_version": 3,
        "test_rows": 31,
        "model_mae": compute_mae(None),
    }
    expected = [
        model
        | {
            "feature": name,
            "permuted_mae": compute_mae(name),
            "mae_increase": compute_mae(name) - compute_mae(None),
        }
        for name in weights
    ]
    with configured(spark, {BLOCK_ROWS_SETTING: 40, BROADCAST_BYTES_SETTING: 0}):
        assert_same_rows(feature_importance(spark, data_path), expected)


def test_importance_is_zero_for_single_test_row_and_null_for_invalid_model(
    spark, tmp_path
):
    append_input_file(
        tmp_path,
        "technical_indicators",
        make_indicator_rows("SHORT", 8) + make_indicator_rows("BROKEN", 30),
    )
    models = [
        make_linear_model("SHORT", 1, close=1.0),
        make_linear_model("SHORT", 2, open=1.0),
        make_linear_model("BROKEN", 1, unknown=1.0),
    ]
    importance_df = feature_importance(
        spark, append_input_file(tmp_path, "model_registry", models), version=1
    )
    mae_increases = sorted(
        importance_df.select("pair", "feature", "mae_increase").collect()
    )
    assert mae_increases == [("BROKEN", "unknown", None), ("SHORT", "close", 0)]


@pytest.mark.parametrize(
    "train, options", [(train_tree_ensembles, {}), (train_own_model, {"model": STEPS})]
)
def test_identifies_informative_features_for_tree_and_custom_models(
    spark, tmp_path, train, options
):
    data_path = append_input_file(
        tmp_path, "technical_indicators", make_indicator_rows("AAA/USD", 405)
    )
    store = ModelStore(f"{tmp_path}/models")
    train(spark, data_path, store.path, **options)

    importance_rows = feature_importance(
        spark, data_path, store.registry.path, own=[STEPS]
    ).collect()

    mae_increases = {row.feature: row.mae_increase for row in importance_rows}
    assert importance_rows[0].model_mae == pytest.approx(
        store.runs.read(spark).first().test_mae
    )
    assert {
        name
        for name, increase in mae_increases.items()
        if increase > 0.1 * mae_increases["macd_7"]
    } == {"close", "macd_7"}
