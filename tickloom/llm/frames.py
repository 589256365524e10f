"""DataFrame helpers shared by the text operators."""

import json
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import from_json, inline, lit

from tickloom.operators.rows import with_optimization_barrier
from tickloom.sources.files import Folder
from tickloom.sources.scratch import new_run_dir

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Keep row groups small because a task buffers each in full. Skip dictionary encoding: texts and token ids rarely repeat.
_LARGE_ROW_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.block.size": 16 * 2**20,
    "parquet.enable.dictionary": False,
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet file or directory ``<data_dir>/<name>.parquet``, inferring its schema."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new Parquet table in the shared scratch directory and read it back, allowing column pruning."""
    spark = df.sparkSession
    path = new_run_dir(spark, name)
    df.write.options(**_LARGE_ROW_WRITE_OPTIONS).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def load_or_compute(
    spark: SparkSession, base_dir: str, name: str, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Read the Parquet table ``<base_dir>/<name>``, first computing and atomically publishing it if it is missing."""
    table_dir = Folder(spark, f"{base_dir}/{name}")
    temp_path = f"{base_dir}/_pending-{uuid.uuid4().hex}"
    if not table_dir.exists():
        compute().write.options(**_LARGE_ROW_WRITE_OPTIONS).parquet(temp_path)
        Folder(spark, temp_path).move_to(table_dir)
    return spark.read.parquet(f"{base_dir}/{name}")


def literal_table(
    spark: SparkSession, rows: Sequence[Mapping], schema: str
) -> DataFrame:
    """Create a small DataFrame embedded in the query plan, so reading it does not start a Python worker."""
    return spark.range(0, 1, 1, 1).select(
        inline(from_json(lit(json.dumps(rows)), f"array<struct<{schema}>>"))
    )


def skew_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join two DataFrames so that adaptive query execution (AQE) can split skewed keys across tasks.

    Spark only does this if no adjacent operator shares the join's partitioning, so the join keys of both inputs and
    the result are wrapped in an optimization barrier.
    """
    joined = with_optimization_barrier(left, *on).join(
        with_optimization_barrier(right, *on), list(on), how
    )
    return with_optimization_barrier(joined, *on)


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable shuffle file cleanup after each action. Intended for actions whose results are persisted."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, previous_value)
