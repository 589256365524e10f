import numpy as np
import pytest

from tests.builders import (
    MINUTE,
    T0,
    example_matrix,
    append_input_file,
    make_indicator_rows,
)
from tickloom.models import registry, scoring
from tickloom.models.selection import CANDIDATES
from tickloom.models.training import ModelStore
from tickloom.operators import examples
from tickloom.plans.examples import load_split_examples
from tickloom.plans.models import tracked_model_selection
from tickloom.schemas import FEATURE_COLUMNS


def make_nonlinear_rows(pair: str) -> list[dict]:
    """Build rows no linear model can fit: ``close`` is high five rows after a mid-range ``rsi_7`` and low otherwise."""
    rows = make_indicator_rows(pair, 305)
    rng = np.random.default_rng(1)
    for row, target_row in zip(rows, rows[5:]):
        row["rsi_7"] = float(rng.choice([10, 50, 90]))
        target_row["close"] = (120 if row["rsi_7"] == 50 else 100) + rng.normal(0, 0.01)
    return rows


def make_outlier_rows(pair: str) -> list[dict]:
    """Build rows with a few outlier targets in the training split, so that only a robust model fits well."""
    rows = make_indicator_rows(pair, 305)
    for row in rows[20:200:30]:
        row |= {"close": 400.0, "obv": None}
    return rows


def test_best_models_of_any_type_are_registered_with_their_runs(spark, tmp_path):
    rows_by_pair = {
        "TREE/USD": make_nonlinear_rows("TREE/USD"),
        "HUB/USD": make_outlier_rows("HUB/USD"),
    }
    rows_by_pair["HUB/USD"][0]["sma_60"] = None
    negative_close_rows = [
        row | {"close": -row["close"]} for row in make_indicator_rows("NEG/USD", 60)
    ]
    input_dir = append_input_file(
        tmp_path,
        "technical_indicators",
        sum(
            rows_by_pair.values(),
            make_indicator_rows("FEW/USD", 54) + negative_close_rows,
        ),
    )
    store = ModelStore(f"{tmp_path}/output")

    runs = {
        run.pair: run
        for run in tracked_model_selection(spark, input_dir, store.path).collect()
    }

    assert {pair: run.candidates[0] for pair, run in runs.items()} == {
        "TREE/USD": "decision_tree",
        "HUB/USD": "huber",
    }
    assert runs["HUB/USD"][1:5] == (293, T0 + MINUTE, T0 + 299 * MINUTE, 293)
    latest_models = registry.choose_version(store.registry.read(spark))
    evaluation = scoring.evaluate_versions(
        examples.held_out(load_split_examples(spark, input_dir)), latest_models
    )
    mae_by_pair = dict(evaluation.select("pair", "model_mae").collect())
    for pair, run in runs.items():
        values = example_matrix(rows_by_pair[pair])
        assert run.correlation == pytest.approx(
            np.corrcoef(values[:, FEATURE_COLUMNS.index("close")], values[:, -1])[0, 1]
        )
        assert sorted(run.candidates) == sorted(
            CANDIDATES
        ) and run.candidate_rmses == sorted(run.candidate_rmses)
        assert run.promoted and mae_by_pair[pair] == pytest.approx(
            run.test_mae, rel=1e-9
        )

    assert store.read_report(spark, "candidates").groupBy("pair").count().collect() == [
        ("HUB/USD", 5)
    ]
    for name, rows_per_run in {
        "statistics": 23,
        "histograms": 100,
        "ranking": len(CANDIDATES),
    }.items():
        assert store.read_report(spark, name).count() == 2 * rows_per_run


def test_rerun_registers_new_version_only_when_settings_change(spark, tmp_path):
    input_dir = append_input_file(
        tmp_path,
        "technical_indicators",
        make_nonlinear_rows("TREE/USD") + make_indicator_rows("AAA/USD", 100),
    )
    store = ModelStore(f"{tmp_path}/output")

    def run_selection(**parameters) -> list:
        return tracked_model_selection(
            spark, input_dir, store.path, ["TREE/USD"], **parameters
        ).collect()

    assert run_selection() == run_selection() != run_selection(train_ratio=0.5)
    assert sorted(
        store.runs.read(spark).select("model_version", "train_rows").collect()
    ) == [(1, 240), (2, 150)]
    assert store.registry.read(spark).count() == 2


def test_empty_table_produces_no_runs(spark, tmp_path):
    assert tracked_model_selection(
        spark, append_input_file(tmp_path, "technical_indicators", [])
    ).isEmpty()
