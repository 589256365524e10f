import shutil
from types import SimpleNamespace

import pytest

from tests.builders import (
    INF,
    candle,
    configured,
    append_input_file,
    make_indicator_rows,
    table,
    make_trade,
)
from tickloom.plans.candles import multi_size_candles
from tickloom.plans.examples import training_frame
from tickloom.plans.indicators import upsert_indicators
from tickloom.schemas import CANDLE_SCHEMA
from tickloom.sources.scratch import SnapshotStore, get_shared_dir
from tickloom.sources.tables import (
    PARTITION_ROWS_SETTING,
    AppendLog,
    LiveTable,
    PartitionedTable,
    by_day,
    by_hour,
    with_pair_buckets,
)
from tickloom.streaming.indicators import last_write_wins_merger
from tickloom.streaming.service import MicroBatch, Service

MINUTES_PER_DAY = 1440


def test_append_is_atomic_and_idempotent(spark, tmp_path):
    log = AppendLog(str(tmp_path), spark.range(0).schema)
    with pytest.raises(Exception, match="lost"):
        log.append(
            spark.range(9).selectExpr("if(id = 8, raise_error('lost'), id) AS id"),
            "first",
        )
    assert log.read(spark).isEmpty()
    log.append(spark.range(3), "first")
    log.append(spark.range(5), "first")
    log.append_new(spark.range(4), "id")
    assert sorted(row.id for row in log.read(spark).collect()) == [0, 1, 2, 3]


def test_snapshot_store_deletes_only_its_own_old_versions(spark, tmp_path):
    SnapshotStore(str(tmp_path)).save(0, spark.range(1))
    restarted_store = SnapshotStore(str(tmp_path))
    for version in range(4):
        restarted_store.save(version, spark.range(version))
    assert sorted(path.name for path in tmp_path.iterdir()) == ["0", "2", "3"]
    assert restarted_store.before(spark, 1).count() == 1


def test_cluster_without_shared_dir_raises():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_rerun_is_idempotent_and_preserves_unrelated_files(spark, tmp_path):
    input_dir = append_input_file(
        tmp_path, "trades", [make_trade(1, 0, 1.0), make_trade(2, 2**62, 1.0)]
    )
    output_dir = tmp_path / "candles"
    output_dir.mkdir()
    (output_dir / "_notes.txt").write_text("keep")
    assert [
        multi_size_candles(spark, input_dir, str(output_dir)).count() for _ in range(2)
    ] == [8, 8]
    assert (output_dir / "candle_seconds=300/day=2025-03-14").is_dir() and (
        output_dir / "_notes.txt"
    ).exists()


def test_create_if_absent_writes_once_in_existing_directory(spark, tmp_path):
    hourly_table = PartitionedTable(str(tmp_path), CANDLE_SCHEMA, by_hour)
    for close in (1.0, 2.0):
        hourly_table.create_if_absent(
            table(spark, "candle_updates", [candle(0, close)])
        )
    assert [row.close for row in hourly_table.read(spark).collect()] == [1]


def test_read_touched_scans_only_affected_partitions(spark, tmp_path):
    hourly_table = PartitionedTable(f"{tmp_path}/table", CANDLE_SCHEMA, by_hour)
    existing_rows = [
        candle(minute, float(minute)) for minute in (0, 1, 60, MINUTES_PER_DAY)
    ]
    hourly_table.create_if_absent(table(spark, "candle_updates", existing_rows))
    affected_df = hourly_table.read_touched(
        table(spark, "candle_updates", [candle(30, 0.0), candle(200, 0.0)])
    )
    assert (
        sorted(row.close for row in affected_df.collect()) == [0, 1]
        and len(affected_df.inputFiles()) == 1
    )


def test_upsert_recovers_from_failed_partition_overwrite_without_data_loss(
    spark, tmp_path, monkeypatch
):
    append_input_file(
        tmp_path,
        "technical_indicators",
        [
            candle(0, 1.0, obv=1.0),
            candle(1, 2.0, obv=INF),
            candle(MINUTES_PER_DAY, 3.0),
        ],
    )
    updates = [
        candle(0, 9.0, seq=2),
        candle(0, 8.0, seq=1),
        candle(0, 7.0, pair=None, seq=3),
    ]
    input_dir = append_input_file(tmp_path, "indicator_updates", updates)
    output_dir = tmp_path / "output"

    def fail_after_partition_delete(*_):
        shutil.rmtree(output_dir / "indicators/day=2025-03-14")
        raise OSError("lost between removing a partition and moving in its successor")

    with monkeypatch.context() as patch, pytest.raises(Exception, match="lost between"):
        patch.setattr(PartitionedTable, "replace", fail_after_partition_delete)
        upsert_indicators(spark, input_dir, str(output_dir))
    unaffected_files = sorted((output_dir / "indicators/day=2025-03-15").iterdir())

    merged_df = upsert_indicators(spark, input_dir, str(output_dir)).orderBy(
        "window_start_ms"
    )

    assert merged_df.select("close", "obv").collect() == [
        (9, None),
        (2, None),
        (3, None),
    ]
    assert (
        sorted((output_dir / "indicators/day=2025-03-15").iterdir()) == unaffected_files
    )
    assert [
        row.seq
        for row in Service(f"{output_dir}/service")
        .read_report(spark, "rejected")
        .collect()
    ] == [3]


def test_rebuild_removes_stale_rows_and_reports(spark, tmp_path):
    output_dir = tmp_path / "output"
    stale_rows = [
        row | {"window_start_ms": row["window_start_ms"] - 10**9}
        for row in make_indicator_rows("OLD/USD", 9)
    ]
    training_frame(
        spark,
        append_input_file(
            tmp_path / "a",
            "technical_indicators",
            make_indicator_rows("AAA/USD", 3) + stale_rows,
        ),
        str(output_dir),
    )
    assert list(output_dir.glob("pairs-without-examples/bucket=*"))

    rebuilt_df = training_frame(
        spark,
        append_input_file(
            tmp_path / "b", "technical_indicators", make_indicator_rows("AAA/USD", 20)
        ),
        str(output_dir),
    )

    assert rebuilt_df.groupBy("pair").count().collect() == [("AAA/USD", 15)]
    assert not list(output_dir.glob("pairs-without-examples/bucket=*"))


def test_single_update_writes_one_small_partition_once(spark, tmp_path):
    target_table = PartitionedTable(
        f"{tmp_path}/table", CANDLE_SCHEMA, with_pair_buckets(by_hour, 4)
    )
    existing_rows = [
        candle(minute, 1.0, pair=f"P{i}/USD")
        for minute in range(0, 180, 20)
        for i in range(12)
    ]
    target_table.create_if_absent(table(spark, "candle_updates", existing_rows))
    merger = last_write_wins_merger(target_table, Service(f"{tmp_path}/home"))
    original_names = {path.name for path in tmp_path.rglob("part*")}

    for batch_id in (1, 2, 3):
        update_df = table(
            spark, "candle_updates", [candle(60, 1.0 + batch_id, pair="P0/USD")]
        ).select(*CANDLE_SCHEMA.names)
        merger.merge(update_df, MicroBatch(update_df, batch_id, str(batch_id)))
        # Files from earlier merges are cleaned up, and all original files are preserved.
        files = {path.name: path for path in tmp_path.rglob("part*")}
        (new_name,) = files.keys() - original_names
        assert (
            original_names < files.keys()
            and spark.read.parquet(str(files[new_name])).count()
            < len(existing_rows) / 5
        )

    assert sorted(row.close for row in target_table.read(spark).collect()) == [
        *[1] * (len(existing_rows) - 1),
        4,
    ]


def test_upsert_rewrites_single_hourly_bucket_by_default(spark, tmp_path):
    existing_rows = [
        candle(minute, 1.0, pair=f"P{i}/USD")
        for minute in range(0, 180, 20)
        for i in range(12)
    ]
    append_input_file(tmp_path, "technical_indicators", existing_rows)
    input_dir = append_input_file(tmp_path, "indicator_updates", [])
    table_dir = tmp_path / "output/indicators"
    with configured(spark, {PARTITION_ROWS_SETTING: 10}):
        upsert_indicators(spark, input_dir, f"{tmp_path}/output")
    original_files = set(table_dir.rglob("part*"))
    append_input_file(
        tmp_path, "indicator_updates", [candle(60, 2.0, pair="P0/USD", seq=1)]
    )

    merged_df = upsert_indicators(spark, input_dir, f"{tmp_path}/output")

    (old_file,), (new_file,) = (
        original_files - set(table_dir.rglob("part*")),
        set(table_dir.rglob("part*")) - original_files,
    )
    assert old_file.parent == new_file.parent and new_file.match(
        "day=2025-03-14/hour=1/bucket=*/*"
    )
    assert (table_dir / "_pair-buckets-4").exists() and len(original_files) > 6
    assert sorted(row.close for row in merged_df.collect()) == [
        *[1] * (len(existing_rows) - 1),
        2,
    ]


@pytest.mark.parametrize(
    "minutes, buckets", [(0, 1), (1, 6), (7, 6), (60, 6), (150, 6)]
)
def test_live_table_sizes_buckets_for_full_hour_regardless_of_first_batch_duration(
    spark, tmp_path, minutes, buckets
):
    rows = [
        candle(minute, 1.0, pair=f"P{i}/USD")
        for minute in range(minutes)
        for i in range(10)
    ]
    with configured(spark, {PARTITION_ROWS_SETTING: 100}):
        LiveTable(f"{tmp_path}/table", CANDLE_SCHEMA).create_if_absent(
            table(spark, "candle_updates", rows)
        )
    assert [marker.name for marker in tmp_path.glob("table/_pair-buckets-*")] == [
        f"_pair-buckets-{buckets}"
    ]


def test_live_table_keeps_existing_partition_layout_until_rebuild(spark, tmp_path):
    candles_df = table(
        spark,
        "candle_updates",
        [candle(minute, 1.0, pair=pair) for minute in (0, 1, 60) for pair in "AB"],
    )
    PartitionedTable(f"{tmp_path}/daily", CANDLE_SCHEMA, by_day).rebuild(candles_df)
    live_table = LiveTable(f"{tmp_path}/daily", CANDLE_SCHEMA)
    assert (
        list(live_table.partitions(spark)) == ["day"]
        and live_table.read_touched(candles_df.limit(1)).count() == 6
    )
    for rows_per_partition, partition_columns in (
        (2, ["day", "hour", "bucket"]),
        (4, ["day", "hour"]),
    ):
        with configured(spark, {PARTITION_ROWS_SETTING: rows_per_partition}):
            live_table.rebuild(candles_df)
        assert (
            list(live_table.partitions(spark)) == partition_columns
            and live_table.read_touched(candles_df).count() == 6
        )
    PartitionedTable(
        f"{tmp_path}/bucketed", CANDLE_SCHEMA, with_pair_buckets(by_hour, 3)
    ).rebuild(candles_df)
    with pytest.raises(ValueError, match="how many buckets"):
        LiveTable(f"{tmp_path}/bucketed", CANDLE_SCHEMA).read(spark)
