from dataclasses import replace
from itertools import zip_longest

import pytest

from tests.builders import (
    MINUTE,
    T0,
    candle,
    append_input_file,
    make_indicator_rows,
    table,
)
from tests.compare import assert_same_rows, data_dir, to_records, run_sql
from tickloom.models import scoring
from tickloom.models.training import (
    ModelStore,
    Training,
    label_runs,
    day_partition_filter,
    train,
)
from tickloom.operators import examples
from tickloom.plans import DEFAULT_AS_OF_MS
from tickloom.plans import models as jobs
from tickloom.plans import sql_parts as sql
from tickloom.sources.tables import AppendLog
from tickloom.streaming.indicators import indicator_table

NOW = T0 + 300 * MINUTE
FAST_TRAINING = Training(finished_only=True, trials=0, profile=False)


def make_concept_drift_rows(pair):
    """Return indicator rows whose predictive feature, macd_7, is negated and scaled up around the test split."""
    rows = make_indicator_rows(pair, 300)
    return rows[:231] + [row | {"macd_7": -9 * row["macd_7"]} for row in rows[231:]]


def test_training_run_validates_profiles_tunes_and_publishes(spark, tmp_path):
    negative_close_rows = make_indicator_rows("NEG/USD", 300)
    missing_value_rows = make_indicator_rows("HOLES/USD", 300)
    negative_close_rows[9]["close"] = -1.0
    for row in missing_value_rows[:31]:
        row["sma_60"] = None
    valid_rows = make_indicator_rows("AAA/USD", 300) + make_indicator_rows(
        "AAA-USD", 300, seed=1
    )
    rows = (
        valid_rows
        + make_concept_drift_rows("BAD/USD")
        + make_indicator_rows("FEW/USD", 54)
        + negative_close_rows
        + missing_value_rows
    )
    existing_model = {
        "run_id": 1,
        "model_name": "AAA-USD_60_300",
        "model_version": 9,
        "intercept": 0.0,
        "terms": [],
    }
    indicators_df = table(spark, "technical_indicators", rows)
    store = ModelStore(str(tmp_path))
    store.registry.append(table(spark, "model_registry", [existing_model]))

    config = Training(candidate="best", max_missing_share=0.1)
    runs = {
        run.pair: run for run in train(indicators_df, store, [NOW], config).collect()
    }

    assert {pair: run.status for pair, run in runs.items()} == {
        "AAA/USD": "promoted",
        "AAA-USD": "promoted",
        "BAD/USD": "rejected",
        "FEW/USD": "too_few_rows",
        "NEG/USD": "negative_close",
        "HOLES/USD": "too_many_missing",
    }
    assert sorted(
        model.model_version for model in store.registry.read(spark).collect()
    ) == [9, 10, 11]
    assert store.profiles.read(spark).count() == 3 * 23
    for report_name, rows_per_run in {
        "histograms": 100,
        "correlations": 25,
        "quality": 1,
    }.items():
        assert store.read_report(spark, report_name).count() == 3 * rows_per_run
    assert store.read_report(spark, "alerts").select("run_id").distinct().count() == 3
    candidates = (
        store.read_report(spark, "candidates")
        .where(f"run_id = {runs['AAA/USD'].run_id}")
        .collect()
    )
    assert (
        len(candidates) > 5
        and min(candidates, key=lambda row: row.mean_mae).learner
        == runs["AAA/USD"].learner
    )

    run = runs["AAA/USD"]
    test_split = examples.held_out(
        examples.split(examples.complete(examples.label(indicators_df)))
    )
    evaluation_df = scoring.evaluate_versions(test_split, store.registry.read(spark))
    (metrics,) = evaluation_df.where(
        f"pair = 'AAA/USD' AND model_version = {run.model_version}"
    ).collect()
    assert (run.train_rows, run.test_rows) == (
        236,
        59,
    ) and run.test_mae < run.baseline_mae / 5
    assert (metrics.model_mae, metrics.baseline_mae) == pytest.approx(
        (run.test_mae, run.baseline_mae), rel=1e-9
    )


def test_repeated_or_interrupted_run_does_not_duplicate_versions(
    spark, tmp_path, monkeypatch
):
    indicators_df = table(
        spark, "technical_indicators", make_concept_drift_rows("AAA/USD")
    )
    store = ModelStore(str(tmp_path))
    as_of_times = [T0 + minutes * MINUTE for minutes in (150, 200, 300)]
    original_append = AppendLog.append

    def fail_on_run_record(log, rows, label=None):
        if log == store.runs:
            raise OSError("the job stops between publishing and recording")
        original_append(log, rows, label)

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(AppendLog, "append", fail_on_run_record)
        train(indicators_df, store, as_of_times[:1], FAST_TRAINING)
    for _ in range(2):
        runs_df = train(indicators_df, store, as_of_times, FAST_TRAINING).select(
            "as_of_ms", "total_rows", "model_version"
        )
        assert sorted(runs_df.collect()) == list(
            zip(as_of_times, (150, 200, 300), (1, 2, None))
        )
    published_df = store.registry.read(spark).select("created_ms", "model_version")
    assert sorted(published_df.collect()) == list(zip(as_of_times, (1, 2)))


def test_changed_config_or_new_data_creates_new_run(spark, tmp_path):
    rows = make_indicator_rows("AAA/USD", 305)
    input_dir = append_input_file(tmp_path, "technical_indicators", rows[:205])
    append_input_file(tmp_path, "model_registry", [])

    def run_training(config: Training) -> list:
        runs_df = jobs.train_forecaster(
            spark, input_dir, f"{tmp_path}/output", settings=config
        )
        return runs_df.select("train_rows", "model_version").collect()

    assert run_training(FAST_TRAINING) == [(160, 1)]
    assert run_training(replace(FAST_TRAINING, train_ratio=0.5)) == [(100, 2)]
    assert run_training(FAST_TRAINING) == [(160, 1)]
    append_input_file(tmp_path, "technical_indicators", rows[205:])
    append_input_file(
        tmp_path,
        "model_registry",
        [{"run_id": 1, "model_name": "AAA-USD_60_300", "model_version": 7}],
    )
    assert run_training(FAST_TRAINING) == [(240, 8)]
    record = (
        ModelStore(f"{tmp_path}/output")
        .runs.read(spark)
        .where("model_version = 8")
        .first()
    )
    assert (record.first_window_ms, record.last_window_ms) == (T0, T0 + 304 * MINUTE)
    assert record.input_location == f"{input_dir}/technical_indicators.parquet"


def test_labels_exclude_windows_ending_after_as_of_time(spark, any_blocks):
    rows = [candle(minute, float(minute)) for minute in range(200)]
    rows[7]["window_end_ms"] = T0 + 160 * MINUTE
    closes_by_as_of = {
        T0 + 150 * MINUTE: [minute for minute in range(150) if minute != 7],
        NOW: list(range(200)),
    }

    labelled_df = label_runs(
        table(spark, "technical_indicators", rows), list(closes_by_as_of), FAST_TRAINING
    ).to_frame()

    expected = [
        (as_of_ms, *example)
        for as_of_ms, closes in closes_by_as_of.items()
        for example in zip_longest(closes, closes[5:])
    ]
    assert (
        sorted(labelled_df.select("as_of_ms", "close", "target").collect()) == expected
    )


def test_label_runs_shuffles_once_before_exploding_runs(spark, capsys):
    label_runs(
        table(spark, "technical_indicators", make_indicator_rows("AAA/USD", 9)),
        [T0, NOW],
        FAST_TRAINING,
    ).to_frame().explain()
    post_shuffle_plan, pre_shuffle_plan = capsys.readouterr().out.split("Exchange")
    assert "explode" in post_shuffle_plan and "explode" not in pre_shuffle_plan


def test_training_prunes_partitions_outside_lookback(spark, tmp_path, capsys):
    source_table = indicator_table(f"{tmp_path}/table")
    source_table.rebuild(
        table(
            spark,
            "technical_indicators",
            [candle(-1440 * days, float(days)) for days in (0, 10, 11)],
        )
    )
    recent_df = source_table.read(spark, day_partition_filter([NOW], FAST_TRAINING))
    recent_df.explain("formatted")
    assert (
        "2025-03-04"
        in capsys.readouterr().out.partition("PartitionFilters")[2].splitlines()[0]
    )
    assert sorted(row.close for row in recent_df.collect()) == [0, 10]


@pytest.mark.parametrize(
    "change",
    [
        {"train_ratio": 0.95},
        {"horizon_seconds": 0},
        {"trials": -1},
        {"candidate": "crystal_ball"},
    ],
)
def test_training_config_rejects_invalid_values(change):
    with pytest.raises(ValueError):
        Training(**change)


def splits_sql(source_sql: str, condition: str = "min(close) >= 0") -> str:
    return f"""
        SELECT pair, train_rows, count(*) - train_rows AS test_rows,
               avg(abs(target - close)) FILTER (split = 'test') AS baseline_mae
        FROM {sql.EXAMPLES.replace("technical_indicators", source_sql)} GROUP BY pair, train_rows
        HAVING count(*) >= 50 AND {condition}"""


def ten_day_lookback_sql(as_of_ms: int, condition: str = "true") -> str:
    return f"(FROM technical_indicators WHERE window_start_ms > {as_of_ms - 864_000_000} AND {condition})"


SPLIT_COLUMNS = ["pair", "train_rows", "test_rows", "baseline_mae"]


def test_training_on_stored_table_increments_registry_versions(spark):
    input_dir = data_dir("sf0.1")
    runs = jobs.train_forecaster(spark, input_dir).toArrow()
    assert_same_rows(
        runs.select(SPLIT_COLUMNS),
        run_sql(splits_sql(ten_day_lookback_sql(DEFAULT_AS_OF_MS)), input_dir),
    )

    registry_versions = run_sql(
        "SELECT model_name, max(model_version) AS highest FROM model_registry GROUP BY ALL",
        input_dir,
    )
    max_versions = {
        row["model_name"]: row["highest"] for row in to_records(registry_versions)
    }
    for run in to_records(runs):
        assert run["promoted"] == (run["test_mae"] <= 1.5 * run["baseline_mae"])
        assert run["model_version"] == (
            max_versions.get(run["model_name"], 0) + 1 if run["promoted"] else None
        )
    assert sum(runs["promoted"].to_pylist()) > 0.75 * len(runs)


def test_scheduled_runs_are_point_in_time_correct(spark):
    input_dir = data_dir("sf0.01")
    runs_df = jobs.scheduled_retraining(spark, input_dir)
    for as_of_ms in range(
        DEFAULT_AS_OF_MS - 7_200_000, DEFAULT_AS_OF_MS + 1, 3_600_000
    ):
        expected = run_sql(
            splits_sql(ten_day_lookback_sql(as_of_ms, f"window_end_ms <= {as_of_ms}")),
            input_dir,
        )
        assert_same_rows(
            runs_df.where(f"as_of_ms = {as_of_ms}").select(SPLIT_COLUMNS), expected
        )

    registry_versions = run_sql(
        "SELECT model_name, max(model_version) AS highest FROM model_registry GROUP BY ALL",
        input_dir,
    )
    max_versions = {
        row["model_name"]: row["highest"] for row in to_records(registry_versions)
    }
    for run in runs_df.orderBy("as_of_ms", "model_version").collect():
        assert run.test_mae >= 0 and (run.model_version is not None) == (
            run.test_mae <= 1.5 * run.baseline_mae
        )
        if run.model_version is not None:
            model_name = f"{run.pair.replace('/', '-')}_60_300"
            max_versions[model_name] = max_versions.get(model_name, 0) + 1
            assert run.model_version == max_versions[model_name]


def test_trades_to_trained_model_splits_match_reference_sql(spark):
    input_dir = data_dir("sf0.01")
    runs_df = jobs.trades_to_trained_model(spark, input_dir)
    indicators_sql = sql.with_indicators(sql.aggregate_candles(sql.windowed_trades()))
    assert_same_rows(
        runs_df.where("test_mae >= 0").select(SPLIT_COLUMNS),
        run_sql(splits_sql(indicators_sql, "true"), input_dir),
    )


def test_only_promoted_models_score_fresh_complete_rows(spark, tmp_path):
    *history, row = make_indicator_rows("AAA/USD", 301)
    arrival = {"received_ms": row["window_start_ms"] + 119_999}
    overrides = [
        {},
        {"pair": "BAD/USD"},
        {"pair": "NEW/USD"},
        {"obv": None},
        {"received_ms": arrival["received_ms"] + 1},
    ]
    append_input_file(
        tmp_path,
        "indicator_updates",
        [
            row | arrival | override | {"seq": seq}
            for seq, override in enumerate(overrides)
        ],
    )
    input_dir = append_input_file(
        tmp_path,
        "technical_indicators",
        [*history, *make_concept_drift_rows("BAD/USD"), candle(0, 1.0, pair="NEW/USD")],
    )

    promoted_row, rejected_row = sorted(
        jobs.train_publish_score(spark, input_dir, f"{tmp_path}/output").collect()
    )

    assert promoted_row[:3] == (0, "AAA/USD", True)
    assert promoted_row.predicted_price == pytest.approx(
        row["close"] + row["macd_7"], abs=0.2
    )
    assert rejected_row == (1, "BAD/USD", False, None, row["window_start_ms"] + 360_000)
    assert spark.read.parquet(f"{tmp_path}/output/predictions/*").select(
        "seq", "model_version"
    ).collect() == [(0, "1")]
