"""Output table types: append-only logs, and partitioned tables updated by partition overwrite.

Both are plain Parquet directories that any tool can read.
"""

import uuid
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, concat_ws, count, lit, pmod
from pyspark.sql.types import StructType

from tickloom.functions.numbers import floor_div
from tickloom.functions.times import HOUR_MS, MINUTE_MS, utc_date
from tickloom.sources.files import Folder, stream_parquet, write_if_absent

# A layout maps a table's partition column names to the expressions that compute them.
PartitionLayout = Callable[[], Mapping[str, Column]]

PARTITION_ROWS_SETTING = "spark.tickloom.partitionRows"
DEFAULT_PARTITION_ROWS = 250_000

_BUCKET_MARKER_PREFIX = "_pair-buckets-"
_SINK_PREFIX = "sink-"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def by_day() -> dict[str, Column]:
    """Partition by the UTC date of the window start."""
    return {"day": utc_date("window_start_ms")}


def by_hour() -> dict[str, Column]:
    """Partition by UTC date and hour, for live tables where a full day is too large to rewrite on every merge."""
    return {**by_day(), "hour": pmod(floor_div("window_start_ms", HOUR_MS), lit(24))}


def by_arrival_day() -> dict[str, Column]:
    """Partition by the UTC date the message was received."""
    return {"day": utc_date("received_ms")}


def by_size_and_day() -> dict[str, Column]:
    """Partition by candle interval and UTC date."""
    return {"candle_seconds": col("candle_seconds"), **by_day()}


def by_pair_bucket(buckets: int = 8) -> dict[str, Column]:
    """Hash-partition by pair into a fixed number of buckets, for tables with one row per pair."""
    return {"bucket": pmod(F.hash("pair"), lit(buckets))}


def with_pair_buckets(layout: PartitionLayout, buckets: int) -> PartitionLayout:
    """Subpartition a layout by pair bucket so that merges avoid rewriting most unchanged pairs."""
    return layout if buckets == 1 else lambda: {**layout(), **by_pair_bucket(buckets)}


@dataclass(frozen=True)
class AppendLog:
    """Append-only log with one subdirectory per append. Appends with the same label are idempotent.

    Each append is committed by a single rename, so readers and downstream streams never see partial writes.
    Appended rows must include every schema column except the ``optional`` ones, which default to null.
    """

    path: str
    schema: StructType
    optional: tuple[str, ...] = ()

    def append(self, df: DataFrame, label: str | None = None) -> None:
        for name in self.optional:
            if name not in df.columns:
                df = df.withColumn(name, lit(None).cast(self.schema[name].dataType))
        typed_df = df.select(*self.schema.names).to(self.schema.toNullable())
        write_if_absent(typed_df, f"{self.path}/{label or uuid.uuid4().hex}")

    def append_new(self, df: DataFrame, *key_columns: str) -> None:
        """Append only the rows whose key is not already in the log."""
        self.append(
            df.join(
                self.read(df.sparkSession).select(*key_columns),
                list(key_columns),
                "left_anti",
            )
        )

    def read(self, spark: SparkSession) -> DataFrame:
        Folder(spark, self.path).create()
        return (
            spark.read.schema(self.schema)
            .option("recursiveFileLookup", "true")
            .parquet(self.path)
        )

    def read_append(self, spark: SparkSession, label: str) -> DataFrame:
        """Read the rows appended under ``label``."""
        return spark.read.schema(self.schema).parquet(f"{self.path}/{label}")

    def stream(self, spark: SparkSession) -> DataFrame:
        Folder(spark, self.path).create()
        return stream_parquet(spark, self.path, self.schema)


@dataclass(frozen=True)
class SinkLog(AppendLog):
    """Append-only log that also supports Spark's streaming file sink, with one subdirectory per stream.

    The sink writes files in place and commits them to a manifest, which avoids directory renames and suits object
    stores. Failed attempts leave uncommitted files behind, so always read the log through this class.
    """

    def sink_folder(self, name: str) -> str:
        return f"{self.path}/{_SINK_PREFIX}{name}"

    def read(self, spark: SparkSession) -> DataFrame:
        return self._with_sinks(
            super().read(spark), spark.read.schema(self.schema).parquet
        )

    def stream(self, spark: SparkSession) -> DataFrame:
        """Stream rows from all appends and from the sinks that started before this call."""
        return self._with_sinks(
            super().stream(spark), spark.readStream.schema(self.schema).parquet
        )

    def _with_sinks(
        self, all_files_df: DataFrame, read_committed: Callable[[str], DataFrame]
    ) -> DataFrame:
        df = all_files_df.where(
            ~col("_metadata.file_path").rlike(f"/{_SINK_PREFIX}[0-9a-f]{{32}}/[^/]*$")
        )
        for manifest in Folder(all_files_df.sparkSession, self.path).find(
            f"{_SINK_PREFIX}*/_spark_metadata"
        ):
            df = df.unionByName(
                read_committed(f"{self.path}/{manifest.partition('/')[0]}")
            )
        return df


@dataclass(frozen=True)
class PartitionedTable:
    """Table partitioned by derived date or integer columns.

    Partitions are overwritten by directory renames: the old one is moved out, then the staged one is moved in.
    """

    path: str
    schema: StructType
    layout: PartitionLayout

    def partitions(self, spark: SparkSession) -> Mapping[str, Column]:
        """Return the partition column names mapped to their expressions."""
        return self.layout()

    def create_if_absent(self, df: DataFrame) -> None:
        """Create the table from ``df`` if it is missing or empty. A non-empty table is left unchanged."""
        if not self._write(df, self.path) and self.read(df.sparkSession).isEmpty():
            self.rebuild(df)

    def rebuild(self, df: DataFrame) -> None:
        """Overwrite the table with ``df``, moving old partitions to ``_superseded`` and preserving other files."""
        spark = df.sparkSession
        top_level_column = next(iter(self.layout()))
        run_id = uuid.uuid4().hex
        if self._write(df, self.path):
            return
        staging_dir = f"{self.path}/_staged-{run_id}"
        backup_dir = f"{self.path}/_superseded/{run_id}"
        self._write(df, staging_dir)
        for source, target in ((self.path, backup_dir), (staging_dir, self.path)):
            for partition in Folder(spark, source).find(
                f"{{{top_level_column}=,{_BUCKET_MARKER_PREFIX}}}*"
            ):
                Folder(spark, f"{source}/{partition}").move_to(
                    Folder(spark, f"{target}/{partition}")
                )
        Folder(spark, staging_dir).remove()

    def replace(
        self, spark: SparkSession, staging_dir: str, backup_dir: str
    ) -> set[str]:
        """Move the partitions in ``staging_dir`` into the table and return their relative paths.

        Replaced partitions are moved to ``backup_dir``. If interrupted, call again to complete the operation.
        """
        partitions = Folder(spark, staging_dir).find(
            "/".join(f"{name}=*" for name in self.partitions(spark))
        )
        for partition in partitions:
            target = Folder(spark, f"{self.path}/{partition}")
            if target.exists():
                target.move_to(Folder(spark, f"{backup_dir}/{partition}"))
            Folder(spark, f"{staging_dir}/{partition}").move_to(target)
        return set(partitions)

    def exists(self, spark: SparkSession) -> bool:
        return Folder(spark, self.path).exists()

    def empty(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame([], self.schema).limit(0)

    def read(self, spark: SparkSession, predicate: Column | None = None) -> DataFrame:
        """Read the table. A ``predicate`` on partition columns enables partition pruning."""
        if not self.exists(spark):
            return self.empty(spark)
        df = spark.read.schema(self._stored_schema(spark)).parquet(self.path)
        return (df if predicate is None else df.where(predicate)).select(
            *self.schema.names
        )

    def read_touched(self, df: DataFrame) -> DataFrame:
        """Read only the partitions affected by ``df``, without listing the rest of the table."""
        spark = df.sparkSession
        layout = self.partitions(df.sparkSession)
        values = {
            name: coalesce(value.cast("string"), lit(_NULL_PARTITION))
            for name, value in layout.items()
        }
        partition_path = concat_ws(
            "/", *(concat(lit(f"{name}="), value) for name, value in values.items())
        )
        # Safe to collect: one short path per partition is less than Spark itself holds to read or write them.
        affected_paths = [
            f"{self.path}/{name}"
            for (name,) in df.select(partition_path).distinct().collect()
        ]
        existing_paths = [
            path for path in affected_paths if Folder(spark, path).exists()
        ]
        if not existing_paths:
            return self.empty(spark)
        reader = spark.read.schema(self._stored_schema(spark)).option(
            "basePath", self.path
        )
        return reader.parquet(*existing_paths).select(*self.schema.names)

    def _stored_schema(self, spark: SparkSession) -> StructType:
        return self.with_partitions(self.empty(spark)).schema

    def with_partitions(self, df: DataFrame) -> DataFrame:
        """Select the table's columns and add its partition columns for writing."""
        return df.select(*self.schema.names).withColumns(
            self.partitions(df.sparkSession)
        )

    def _write(self, df: DataFrame, path: str) -> bool:
        return write_if_absent(self.with_partitions(df), path, list(self.layout()))


@dataclass(frozen=True)
class LiveTable(PartitionedTable):
    """Table of windowed rows, partitioned by hour and pair bucket to keep merges cheap.

    On each create or rebuild, the bucket count is chosen to keep the peak hour's partitions near
    ``spark.tickloom.partitionRows`` rows and is stored with the table. An existing table partitioned only by day or
    hour keeps its layout. Counts for less than an hour of data, such as a live feed's first batch, are extrapolated.
    """

    layout: PartitionLayout = by_hour

    def partitions(self, spark: SparkSession) -> Mapping[str, Column]:
        table_dir = Folder(spark, self.path)
        for marker in table_dir.find(f"{_BUCKET_MARKER_PREFIX}*"):
            return with_pair_buckets(
                self.layout, int(marker.removeprefix(_BUCKET_MARKER_PREFIX))
            )()
        for day in table_dir.find("day=*")[:1]:
            if table_dir.find(f"{day}/bucket=*") or table_dir.find(
                f"{day}/hour=*/bucket=*"
            ):
                raise ValueError(
                    f"{self.path} does not say how many buckets it has; name the layout that made it"
                )
            if not table_dir.find(f"{day}/hour=*"):
                return by_day()
        return self.layout()

    def _write(self, df: DataFrame, path: str) -> bool:
        spark = df.sparkSession
        if Folder(spark, path).exists():
            return False
        peak_hourly_rows = self._busiest_hour(df)
        buckets = -(
            -peak_hourly_rows
            // int(spark.conf.get(PARTITION_ROWS_SETTING, str(DEFAULT_PARTITION_ROWS)))
        )
        layout = with_pair_buckets(self.layout, buckets)()
        num_tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
        output_df = df.select(*self.schema.names).withColumns(layout)
        return write_if_absent(
            output_df,
            path,
            list(layout),
            num_tasks,
            mark=f"{_BUCKET_MARKER_PREFIX}{buckets}",
        )

    def _busiest_hour(self, df: DataFrame) -> int:
        """Return the peak hourly row count, extrapolated if the data spans less than an hour."""
        layout = self.layout()
        start = col("window_start_ms")
        agg_exprs = (
            count("*").alias("count"),
            F.min(start).alias("first"),
            F.max(start).alias("last"),
        )
        hourly_stats_df = df.withColumns(layout).groupBy(*layout).agg(*agg_exprs)
        max_count, first_ms, last_ms = hourly_stats_df.agg(
            F.max("count"), F.min("first"), F.max("last")
        ).first()
        return (
            1
            if first_ms is None
            else max_count * HOUR_MS // min(last_ms - first_ms + MINUTE_MS, HOUR_MS)
        )
