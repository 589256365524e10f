"""Parquet and directory utilities for any Hadoop-compatible file system."""

import re
import uuid
from collections.abc import Sequence
from contextlib import closing

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType


class Folder:
    """Wrapper around a Hadoop path and its file system."""

    def __init__(self, spark: SparkSession, path: str):
        self._path_type = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._path_type(path)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    @property
    def uri(self) -> str:
        """The URI including its scheme, for libraries unaware of Spark's default file system."""
        return self._system.makeQualified(self._path).toUri().toASCIIString()

    @property
    def full_path(self) -> str:
        """The fully qualified path, which Spark can read from any working directory."""
        return self._system.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def is_file(self) -> bool:
        return self._system.isFile(self._path)

    def create(self) -> None:
        self._system.mkdirs(self._path)

    def add_file(self, name: str, text: str) -> None:
        """Atomically write a small file, unless it already exists."""
        target, temp_path = (
            self._path_type(self._path, part)
            for part in (name, f"_pending-{uuid.uuid4().hex}")
        )
        if not self._system.exists(target):
            with closing(self._system.create(temp_path)) as stream:
                stream.write(bytearray(text.encode()))
            if not self._system.rename(temp_path, target):
                raise OSError(
                    f"could not create {target}; is another job writing there?"
                )

    def find(self, pattern: str) -> list[str]:
        """List the paths, relative to this directory, that match a glob pattern such as ``day=*/hour=*``."""
        escaped_path = re.sub(r"[][{}*?\\]", r"\\\g<0>", self._path.toString())
        statuses = (
            self._system.globStatus(self._path_type(f"{escaped_path}/{pattern}")) or []
        )
        depth = pattern.count("/") + 1
        return sorted(
            "/".join(status.getPath().toString().split("/")[-depth:])
            for status in statuses
        )

    def move_to(self, target: "Folder") -> None:
        self._system.mkdirs(target._path.getParent())
        if target.exists() or not self._system.rename(self._path, target._path):
            raise OSError(
                f"could not move {self._path} to {target._path}; is another job writing there?"
            )

    def remove(self) -> None:
        self._system.delete(self._path, True)


def stream_parquet(
    spark: SparkSession,
    path: str,
    schema: StructType,
    max_files_per_batch: int | None = None,
) -> DataFrame:
    """Stream a single Parquet file, or recursively stream existing and new files in a directory.

    By default each micro-batch reads all available files, so the order of files in a backlog does not matter.
    Set ``max_files_per_batch`` only if files are written in record arrival order.
    """
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", "true")
    if max_files_per_batch:
        reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
    if Folder(spark, path).is_file():
        # The file source requires a directory or a glob, so convert the file path to a glob.
        parent, separator, name = path.rpartition("/")
        path = f"{parent}{separator}{{{name}}}"
    return reader.parquet(path)


def write_if_absent(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    num_tasks: int | None = None,
    mark: str | None = None,
) -> bool:
    """Atomically write ``df`` to a new directory. Return False without evaluating ``df`` if the path exists.

    Setting ``num_tasks`` speeds up writing many partitions of known, uniform size. ``mark`` names an empty marker
    subdirectory to commit along with the data.
    """
    spark = df.sparkSession
    target = Folder(spark, path)
    if target.exists():
        return False
    parent, separator, _ = path.rstrip("/").rpartition("/")
    # Spark's readers skip names that start with an underscore. The rename makes a success marker unnecessary.
    temp_path = f"{parent}{separator}_pending-{uuid.uuid4().hex}"
    writer = _build_writer(df, partition_by, num_tasks)
    writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(
        temp_path
    )
    if mark:
        Folder(spark, f"{temp_path}/{mark}").create()
    Folder(spark, temp_path).move_to(target)
    return True


def _build_writer(
    df: DataFrame, partition_by: Sequence[str], num_tasks: int | None
) -> DataFrameWriter:
    if not partition_by:
        return df.write
    # Rebalancing coalesces a small partition into one file and splits a large one across tasks.
    repartitioned_df = (
        df.repartition(num_tasks, *partition_by)
        if num_tasks
        else df.hint("rebalance", *partition_by)
    )
    return repartitioned_df.write.partitionBy(*partition_by)
