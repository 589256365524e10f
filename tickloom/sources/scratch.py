"""Intermediate results, stored in the cluster's shared checkpoint directory to survive executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tickloom.sources.files import Folder, write_if_absent

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Step ``s`` of micro-batch ``n`` has snapshot version ``n * STEPS_PER_BATCH + s``.
STEPS_PER_BATCH = 100_000

_temp_checkpoints: ContextVar[list[Folder] | None] = ContextVar(
    "temporary_checkpoints", default=None
)


def get_shared_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session that names none gets a temporary one."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir is None:
        if sc.master.partition("[")[0] != "local":
            raise ValueError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="tickloom-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_run_dir(spark: SparkSession, job_name: str) -> str:
    """Return a unique output path in the shared directory for one job run."""
    return f"{get_shared_dir(spark)}/tickloom/{job_name}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` and truncate the lineage. Use for results that are read more than once."""
    get_shared_dir(rows.sparkSession)
    result_df = rows.checkpoint()
    if (checkpoints := _temp_checkpoints.get()) is not None:
        checkpoints.append(
            Folder(
                rows.sparkSession,
                result_df._jdf.logicalPlan().rdd().getCheckpointFile().get(),
            )
        )
    return result_df


@contextmanager
def temporary_checkpoints() -> Iterator[None]:
    """Track checkpoints created by ``materialize`` within a block, such as a micro-batch, and delete them on exit."""
    checkpoints: list[Folder] = []
    token = _temp_checkpoints.set(checkpoints)
    try:
        yield
    finally:
        _temp_checkpoints.reset(token)
        for checkpoint in checkpoints:
            checkpoint.remove()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of a block. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def meanwhile(
    spark: SparkSession, actions: Sequence[Callable[[], None]]
) -> Iterator[None]:
    """Run independent Spark actions concurrently with a block. On exit, wait for them and propagate any failure."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        yield
        for future in futures:
            future.result()


class SnapshotStore:
    """Versioned snapshots of a table, such as a stream's state after each micro-batch.

    Each version is written only once, so a step retried after a failure reuses the first attempt's result.
    """

    def __init__(self, path: str):
        self.path = path
        self._written: list[str] = []
        self._schema: StructType | None = None

    def write(
        self, version: int, rows: DataFrame, partition_by: Sequence[str] = ()
    ) -> str:
        """Write a snapshot and return its path. This instance retains only the latest two snapshots it wrote."""
        path = f"{self.path}/{version}"
        if write_if_absent(rows, path, partition_by):
            self._written.append(path)
        if len(self._written) > 2:
            Folder(rows.sparkSession, self._written.pop(0)).remove()
        return path

    def save(self, version: int, rows: DataFrame) -> DataFrame:
        """Write a snapshot and read it back."""
        self._schema = rows.schema
        return rows.sparkSession.read.schema(rows.schema).parquet(
            self.write(version, rows)
        )

    def read(self, spark: SparkSession, version: int) -> DataFrame:
        return spark.read.parquet(f"{self.path}/{version}")

    def before(
        self, spark: SparkSession, version: int, schema: StructType | None = None
    ) -> DataFrame | None:
        """Read the snapshot of the step preceding ``version``, or return None for version 0."""
        if version == 0:
            return None
        # For the first step of a micro-batch, search the whole previous micro-batch to find its last step.
        min_version = (
            version - 1 if version % STEPS_PER_BATCH else version - STEPS_PER_BATCH
        )
        stored_versions = map(int, Folder(spark, self.path).find("[0-9]*"))
        candidates = [v for v in stored_versions if min_version <= v < version]
        if not candidates:
            raise FileNotFoundError(
                f"no state in {self.path}; a job must resume with the settings that it began with"
            )
        schema = schema or self._schema
        reader = spark.read.schema(schema) if schema else spark.read
        return reader.parquet(f"{self.path}/{max(candidates)}")
