"""Test that work that scales with market size is not repeated per run, trial or pass. All data is synthetic."""

import json
import math
from unittest.mock import Mock

import numpy as np
import pytest
from pyspark.sql.functions import array, collect_list, from_json, inline, udf

from tests.builders import (
    MINUTE,
    NAN,
    T0,
    candle,
    configured,
    example_matrix,
    append_input_file,
    make_indicator_rows,
    table,
    make_trade,
)
from tests.compare import assert_same_rows, to_records
from tickloom.models import learners, passes, search, selection
from tickloom.models.training import Training, label_runs, shared_examples
from tickloom.operators import alerts, messages, profiling
from tickloom.operators.steps import BATCH_ROWS_SETTING
from tickloom.schemas import FEATURE_COLUMNS, INDICATOR_ROW_SCHEMA
from tickloom.sources.catalog import stream_table
from tickloom.streaming import ingest
from tickloom.streaming.service import Service

TIMES = [T0 + minutes * MINUTE for minutes in (6, 7, 100, 160, 300)]
PAST = Training(finished_only=True)


def indicators(spark):
    rows = make_indicator_rows("AAA/USD", 300) + [
        row | {"close": 0.1, "obv": 5.0}
        for row in make_indicator_rows("PEG/USD", 70, seed=1)
    ]
    rows[7]["window_end_ms"], rows[90]["macd_7"], rows[95]["close"] = (
        T0 + 160 * MINUTE,
        None,
        NAN,
    )
    return table(spark, "technical_indicators", rows)


def study(runner: passes.StudyRunner, **settings) -> dict:
    values = example_matrix(make_indicator_rows("AAA/USD", 305))
    job = selection.ModelSettings(**settings)._asdict() | {
        "train_rows": 240,
        "test_rows": 60,
    }
    return runner.complete(job, np.arange(1, 301), values)


def make_huber_training_plan() -> passes.StudyRunner:
    return passes.StudyRunner(
        FEATURE_COLUMNS, selection.build_search("huber", 5, 3), passes.LEARNERS
    )


@pytest.mark.parametrize(
    "report", [profiling.histograms, profiling.correlations, alerts.feature_alerts]
)
def test_overlapping_runs_produce_same_reports_without_duplicating_rows(
    spark, capsys, report
):
    training_set = shared_examples(indicators(spark), TIMES, PAST)
    columns = ["close", "target", "obv", "window_start_ms"]

    report_df = report(training_set.examples, columns, shared=training_set.shared_rows)

    report_df.explain()
    assert "Generate" not in capsys.readouterr().out
    # With only two rows, all columns are perfectly correlated, so rounding decides which one a redundancy alert names.
    deterministic_filter = (
        f"as_of_ms != {TIMES[1]} OR alert != 'redundant'"
        if "alert" in report_df.columns
        else "true"
    )
    assert_same_rows(
        report_df.where(deterministic_filter),
        report(training_set.examples, columns).where(deterministic_filter),
        absolute=1e-8,
    )


def test_overlapping_runs_produce_exact_profiles(spark):
    training_set = shared_examples(indicators(spark), TIMES, PAST)
    examples_df = training_set.examples.rows
    columns = ["close", "target"]
    expected = [
        {"as_of_ms": run["as_of_ms"], "pair": run["pair"], "column_name": name}
        | {"value_count": len(run[name]), "distinct_values": len(set(run[name]))}
        | {
            label: sorted(run[name])[math.ceil(q * len(run[name])) - 1]
            for label, q in profiling.SKETCHED_QUANTILES.items()
        }
        for run in to_records(
            examples_df.groupBy(*training_set.keys).agg(
                *(collect_list(name).alias(name) for name in columns)
            )
        )
        for name in columns
    ]
    assert_same_rows(
        profiling.compute_approx_profile(
            examples_df, columns, training_set.keys, training_set.shared_rows
        ),
        expected,
    )


def test_long_series_is_not_profiled_in_single_task(spark, small_blocks):
    assert shared_examples(indicators(spark), TIMES, PAST).shared_rows is None


def test_missing_values_can_be_counted_before_rows_are_duplicated(spark):
    labelled = label_runs(
        indicators(spark).withColumn("gaps", profiling.missing_cells(FEATURE_COLUMNS)),
        TIMES,
        PAST,
    )
    assert_same_rows(
        profiling.compute_quality_metrics(labelled, counted="gaps"),
        profiling.compute_quality_metrics(labelled),
    )


def test_trials_standardize_each_fold_once(monkeypatch):
    monkeypatch.setattr(passes, "Rows", Mock(wraps=learners.Rows))
    assert len(study(make_huber_training_plan())["trial_results"]) == 5
    assert passes.Rows.call_count == 2 * (3 + 1)


def test_search_reuses_proposals_for_pairs_with_same_trial_ranking(monkeypatch):
    runner = make_huber_training_plan()
    first_result = study(runner)
    monkeypatch.setattr(
        search,
        "_nearness",
        Mock(side_effect=AssertionError("the proposals were scored again")),
    )
    assert study(runner)["trial_results"] == first_result["trial_results"]


def test_only_singular_systems_are_solved_by_least_squares(monkeypatch):
    monkeypatch.setattr(np.linalg, "lstsq", Mock(wraps=np.linalg.lstsq))
    fit = learners.FitState(fit_intercept=True)
    singular_matrix = np.array([[1.0, 1.0, 0.0], [1.0, 1.0, 0.0], [0.0, 0.0, 1.0]])
    for penalty, expected_weight, expected_calls in [(2.0, 1.0, 0), (0.0, 2.0, 1)]:
        step = learners._penalized_step(
            fit,
            np.zeros(3),
            singular_matrix,
            np.array([4.0, 4.0, 3.0]),
            penalty,
            eliminate=True,
        )
        assert (
            step == pytest.approx([expected_weight, expected_weight, 3.0])
            and np.linalg.lstsq.call_count == expected_calls
        )


@pytest.mark.parametrize(("epsilon", "eliminates"), [(1.35, True), (1.03, False)])
def test_fit_skips_direct_solver_when_scale_can_collapse(
    monkeypatch, epsilon, eliminates
):
    monkeypatch.setattr(np.linalg, "solve", Mock(wraps=np.linalg.solve))
    study(
        passes.StudyRunner(FEATURE_COLUMNS, search.Search(), passes.LEARNERS),
        epsilon=epsilon,
    )
    assert np.linalg.solve.called == eliminates


def test_measured_backlog_within_batch_limit_is_decoded_once(spark, tmp_path):
    input_dir = append_input_file(
        tmp_path, "trades", [make_trade(seq, seq, 1.0) for seq in range(100)]
    )
    decode_count = spark.sparkContext.accumulator(0)
    batch_sizes = []
    decode_udf = udf(lambda price: decode_count.add(1) or price, "double")
    trades_df = stream_table(spark, input_dir, "trades").withColumn(
        "price", decode_udf("price")
    )

    with configured(spark, {BATCH_ROWS_SETTING: 200}):
        Service(f"{tmp_path}/home").start(
            trades_df, lambda batch: batch_sizes.append(len(batch.rows.collect()))
        )

    assert batch_sizes == [100] and decode_count.value == 100


def test_single_file_backlog_is_decoded_in_parallel(spark, tmp_path):
    trade = {
        "symbol": "AAA/USD",
        "price": 1.5,
        "qty": 1,
        "timestamp": "2025-03-14T00:00:00Z",
    }
    frame = {"received_ms": T0, "payload": json.dumps({"data": [trade]})}
    input_dir = append_input_file(
        tmp_path,
        "live_frames",
        [frame | {"frame_no": frame_no} for frame_no in range(20_000)],
    )
    topic = ingest.trade_topic(f"{tmp_path}/topic")

    ingest.ingest_live(
        stream_table(spark, input_dir, "live_frames"),
        topic,
        Service(f"{tmp_path}/home"),
    )

    assert (
        len(list(tmp_path.glob("topic/*/*.parquet")))
        >= spark.sparkContext.defaultParallelism
    )
    assert sorted(topic.read(spark).toArrow()["number"].to_pylist()) == list(
        range(20_000)
    )


def test_wide_messages_are_decoded_exactly(spark):
    extreme_values = [5e-324, 1.7976931348623157e308, -0.0, 0.1 + 0.2, 1e23, NAN, None]
    pairs = ['A"\n\\/B', "\x00é😀", "", None, "2025-03-14", "null", " "]
    rows = make_indicator_rows("AAA/USD", 50) + [
        candle(0, close, pair=pair) for close, pair in zip(extreme_values, pairs)
    ]
    rows[0]["window_end_ms"] = 2**63 - 1
    encoded_df = messages.encode(
        table(spark, "technical_indicators", rows), INDICATOR_ROW_SCHEMA.names
    ).select("payload")
    encoded_df = encoded_df.union(spark.sql("SELECT string(NULL)"))

    expected_df = encoded_df.select(
        inline(array(from_json("payload", INDICATOR_ROW_SCHEMA)))
    )
    decoded_df = messages.decode_trusted(encoded_df, INDICATOR_ROW_SCHEMA)

    assert decoded_df.schema == expected_df.schema
    assert sorted(map(repr, decoded_df.collect())) == sorted(
        map(repr, expected_df.collect())
    )
