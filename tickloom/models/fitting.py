"""Batch model training across many pairs.

MLlib fits one model per call, so thousands of pairs, trials and folds would need thousands of calls. Here each training
job is a DataFrame row instead. A pair with a known, small enough row count is trained end to end in a single task,
including its hyperparameter search. Larger pairs are partitioned into blocks, and each pass aggregates the partial sums
of all such pairs together. Both paths perform the same computation.
"""

from __future__ import annotations

import itertools
import pickle
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    collect_list,
    count,
    count_if,
    explode,
    inline,
    lit,
    monotonically_increasing_id,
    sequence,
    struct,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import BinaryType

from tickloom.functions.numbers import floor_div
from tickloom.models.learners import Learner
from tickloom.models.passes import LEARNERS, STUDY_RESULT, StudyRunner
from tickloom.models.search import Search
from tickloom.operators.examples import is_training_row
from tickloom.operators.rows import cogroup, repartition_by_key
from tickloom.operators.series import Series, get_rows_per_block
from tickloom.operators.shared_rows import SharedExamples
from tickloom.schemas import BOOLEAN, FEATURE_COLUMNS, LONG, record
from tickloom.sources.scratch import SnapshotStore, cached, materialize, new_run_dir

MIN_EXAMPLES = 50

# Up to this many blocks (about 50 MB by default), a pair trains faster in one task than with one Spark job per pass.
_BLOCKS_PER_TASK = 4

# Large series are cached as packed matrices of this many rows to avoid cell-by-cell conversion on every pass.
_CHUNK_ROWS = 4096

# Maximum number of partial sums that a single task aggregates.
_FAN_IN = 32


@dataclass(frozen=True)
class TrainingSet:
    """Materialized train/test examples, with one ``sizes`` row per series that has enough examples to model.

    ``sizes`` holds ``row_count``, ``train_rows``, ``test_rows`` and ``baseline_mae``, the test error of a naive
    no-change forecast. Filtering it restricts which series are fitted.

    ``stored`` holds one copy of each row's features, its index ``place`` out of ``pair_rows``, and ``uses``: its
    position and target in each run. When runs share rows, ``run_key`` is the ``examples`` key that identifies the run.
    """

    examples: Series
    stored: DataFrame
    run_key: str | None
    features: tuple[str, ...]
    sizes: DataFrame
    longest: int

    @classmethod
    def of(
        cls,
        examples: Series,
        features: Sequence[str] = FEATURE_COLUMNS,
        min_rows: int = MIN_EXAMPLES,
    ) -> TrainingSet:
        examples = examples.materialized().with_columns(
            place=col("position"), pair_rows=col("row_count")
        )
        stored = examples.rows.withColumn(
            "uses", array(struct(lit(0).alias("run"), "position", "target"))
        )
        return cls._measured(examples, stored, None, features, min_rows)

    @classmethod
    def shared(
        cls,
        rows: Series,
        runs: Series,
        features: Sequence[str] = FEATURE_COLUMNS,
        min_rows: int = MIN_EXAMPLES,
    ) -> TrainingSet:
        """Build a training set for runs with mostly overlapping rows, storing and shuffling the features only once.

        ``rows`` holds the features, ``place`` and ``pair_rows``. ``runs`` holds the train/test examples without
        features, indexed by ``place``, with the run key as an additional leading key.
        """
        run_key = runs.keys[0]
        join_keys = [*rows.keys, "place"]
        usage = struct(col(run_key).alias("run"), "position", "target", "train_rows")
        usages = runs.rows.groupBy(*join_keys).agg(collect_list(usage).alias("uses"))
        # Spark estimates an array's size as one element, so it would broadcast this side even though it is larger.
        stored = materialize(rows.rows.join(usages.hint("merge"), join_keys))
        exploded = (
            stored.select("*", inline("uses"))
            .drop("uses")
            .withColumnRenamed("run", run_key)
        )
        return cls._measured(
            replace(runs, rows=exploded), stored, run_key, features, min_rows
        )

    @classmethod
    def _measured(
        cls,
        examples: Series,
        stored: DataFrame,
        run_key: str | None,
        features: Sequence[str],
        min_rows: int,
    ) -> TrainingSet:
        is_trainable = (col("row_count") >= min_rows) & (col("train_rows") > 0)
        sizes = materialize(
            baseline_errors(
                replace(examples, keys=(*examples.keys, "pair_rows"))
            ).where(is_trainable)
        )
        return cls(
            examples,
            stored,
            run_key,
            tuple(features),
            sizes,
            sizes.agg(F.max("pair_rows")).first()[0] or 0,
        )

    @property
    def keys(self) -> list[str]:
        return list(self.examples.keys)

    @property
    def shared_rows(self) -> SharedExamples | None:
        """The deduplicated examples if runs share rows and every pair fits in one block, otherwise ``None``."""
        return (
            SharedExamples(self.stored, self.examples.keys)
            if self.run_key and not self.examples.is_cut
            else None
        )

    def only(self, chosen: DataFrame) -> TrainingSet:
        """Filter the training set to the pairs whose keys appear in ``chosen``."""
        return replace(self, sizes=self.sizes.join(chosen, self.keys, "left_semi"))

    def fit(
        self,
        jobs: DataFrame,
        search: Search | Mapping[str, Search] = Search(),
        own: Mapping[str, Learner] | None = None,
    ) -> DataFrame:
        """Fit one model per row of ``jobs`` and add the ``passes.STUDY_RESULT`` columns.

        A job is a row of ``sizes`` plus either the ``selection.ModelSettings`` fields or just a ``learner`` naming a
        custom learner in ``own``. It standardizes and trains on its pair's first ``train_rows`` examples and is evaluated
        on the next ``test_rows``; a job may lower both. The best hyperparameters from ``search`` override the job's.
        If ``search`` is a mapping, the job's ``candidate`` column selects which search to run.
        """
        runner = StudyRunner(self.features, search, {**LEARNERS, **(own or {})})
        block_size = get_rows_per_block(jobs.sparkSession)
        max_task_rows = _BLOCKS_PER_TASK * block_size
        is_large = col("pair_rows") > max_task_rows
        keys = [key for key in self.keys if key != self.run_key]
        rows = self.stored.select(*keys, "pair_rows", "place", "uses", *self.features)
        jobs = jobs.withColumn("run", col(self.run_key) if self.run_key else lit(0))

        fitted = _fit_within_tasks(
            rows.where(~is_large), jobs.where(~is_large), keys, runner
        )
        if self.longest > max_task_rows:
            rows = rows.where(is_large)
            jobs = jobs.where(is_large)
            fitted = fitted.unionByName(
                _fit_across_tasks(rows, jobs, keys, runner, block_size, self.longest)
            )
        return fitted.drop("run")


def baseline_errors(examples: Series) -> DataFrame:
    """Return each pair's train/test row counts and the test MAE of using the current close as the prediction."""
    is_test = ~is_training_row()
    return examples.rows.groupBy(*examples.keys).agg(
        count("*").alias("row_count"),
        count_if(~is_test).alias("train_rows"),
        count_if(is_test).alias("test_rows"),
        avg(when(is_test, F.abs(col("target") - col("close")))).alias("baseline_mae"),
    )


def _fit_within_tasks(
    rows: DataFrame, jobs: DataFrame, keys: list[str], runner: StudyRunner
) -> DataFrame:
    schema = record(jobs.schema, STUDY_RESULT)
    arrow_schema = to_arrow_schema(schema)

    def fit_pair(pair_table: pa.Table, pair_jobs: pa.Table) -> pa.Table:
        chunks = [_pack_rows(pair_table.sort_by("place"), runner.features)]
        results = [
            runner.complete(job, *_unpack_examples(chunks, job["run"]))
            for job in pair_jobs.to_pylist()
        ]
        return pa.Table.from_pylist(results, arrow_schema)

    return cogroup(
        repartition_by_key(rows, keys), repartition_by_key(jobs, keys), keys
    ).applyInArrow(fit_pair, schema)


def _fit_across_tasks(
    rows: DataFrame,
    jobs: DataFrame,
    keys: list[str],
    runner: StudyRunner,
    size: int,
    max_rows: int,
) -> DataFrame:
    result_schema = record(jobs.schema, STUDY_RESULT)
    study_schema = record(
        jobs.select(*keys).schema,
        job=LONG,
        last_block=LONG,
        study=BinaryType(),
        done=BOOLEAN,
    )
    result_arrow_schema = to_arrow_schema(result_schema)
    study_arrow_schema = to_arrow_schema(study_schema)

    def init_studies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            study_rows = [
                job | {"study": pickle.dumps(runner.begin(job)), "done": False}
                for job in batch.to_pylist()
            ]
            yield pa.RecordBatch.from_pylist(study_rows, study_arrow_schema)

    def extract_results(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            completed = map(pickle.loads, batch["study"].to_pylist())
            yield pa.RecordBatch.from_pylist(
                [study.outcome for study in completed], result_arrow_schema
            )

    last_block = floor_div(col("pair_rows") - 1, size)
    jobs_with_ids = jobs.withColumns(
        {"job": monotonically_increasing_id(), "last_block": last_block}
    )
    snapshots = SnapshotStore(new_run_dir(jobs.sparkSession, "fits"))
    pass_counter = itertools.count()
    studies = snapshots.save(
        next(pass_counter), jobs_with_ids.mapInArrow(init_studies, study_schema)
    )
    with cached(_pack_blocks(rows, keys, runner.features, size)) as blocks:
        while not studies.where(~col("done")).isEmpty():
            studies = snapshots.save(
                next(pass_counter),
                _run_pass(blocks, studies, keys, runner, -(-max_rows // size)),
            )
    return studies.mapInArrow(extract_results, result_schema)


def _pack_blocks(
    rows: DataFrame, keys: list[str], features: Sequence[str], size: int
) -> DataFrame:
    schema = record(
        rows.select(*keys).schema, block=LONG, first_row=LONG, chunk=BinaryType()
    )
    arrow_schema = to_arrow_schema(schema)

    def pack_block(table: pa.Table) -> pa.Table:
        ordered = table.sort_by("place")
        block_key = {name: table[name][0].as_py() for name in [*keys, "block"]}
        chunks = [
            block_key
            | {
                "first_row": start,
                "chunk": pickle.dumps(
                    _pack_rows(ordered.slice(start, _CHUNK_ROWS), features)
                ),
            }
            for start in range(0, len(ordered), _CHUNK_ROWS)
        ]
        return pa.Table.from_pylist(chunks, arrow_schema)

    block_rows = rows.withColumn("block", floor_div(col("place") - 1, size))
    return repartition_by_key(
        block_rows.groupBy(*keys, "block").applyInArrow(pack_block, schema),
        [*keys, "block"],
    )


def _run_pass(
    blocks: DataFrame,
    studies: DataFrame,
    keys: list[str],
    runner: StudyRunner,
    max_blocks: int,
) -> DataFrame:
    """Compute per-block partial sums for each pending study, tree-aggregate them and update the study."""
    study_arrow_schema = to_arrow_schema(studies.schema)
    partial_schema = record(job=LONG, block=LONG, sums=BinaryType())

    def build_partials(key_table: pa.Table, sums: list[list[np.ndarray]]) -> pa.Table:
        serialized = pa.array(map(pickle.dumps, sums), pa.binary())
        return pa.table(
            {"job": key_table["job"], "block": key_table["block"], "sums": serialized}
        )

    def summarize_block(block: pa.Table, jobs: pa.Table) -> pa.Table:
        chunks = [
            pickle.loads(chunk)
            for chunk in block.sort_by("first_row")["chunk"].to_pylist()
        ]
        # Blocks with no examples in any run are not stored, so skip their jobs.
        jobs = jobs if chunks else jobs.slice(0, 0)
        loaded = map(pickle.loads, jobs["study"].to_pylist())
        return build_partials(
            jobs,
            [
                runner.summarize(study, *_unpack_examples(chunks, study.job["run"]))
                for study in loaded
            ],
        )

    def merge_partials(partials: pa.Table) -> pa.Table:
        return build_partials(partials.slice(0, 1), [_sum_partials(partials)])

    def update(study_table: pa.Table, partials: pa.Table) -> pa.Table:
        (row,) = study_table.to_pylist()
        study = pickle.loads(row["study"])
        runner.advance(study, _sum_partials(partials))
        return pa.Table.from_pylist(
            [row | {"study": pickle.dumps(study), "done": bool(study.outcome)}],
            study_arrow_schema,
        )

    pending = studies.where(~col("done"))
    block_jobs = pending.withColumn(
        "block", explode(sequence(lit(0).cast("long"), "last_block"))
    )
    partials = cogroup(blocks, block_jobs, [*keys, "block"]).applyInArrow(
        summarize_block, partial_schema
    )
    while max_blocks > _FAN_IN:
        grouped = partials.withColumn("block", floor_div("block", _FAN_IN)).groupBy(
            "job", "block"
        )
        partials, max_blocks = grouped.applyInArrow(merge_partials, partial_schema), -(
            -max_blocks // _FAN_IN
        )
    return (
        cogroup(pending, partials, ["job"])
        .applyInArrow(update, studies.schema)
        .unionByName(studies.where("done"))
    )


def _sum_partials(partials: pa.Table) -> list[np.ndarray]:
    """Add the partial sums in block order so that floating-point rounding is deterministic."""
    return [
        sum(fit_sums)
        for fit_sums in zip(
            *map(pickle.loads, partials.sort_by("block")["sums"].to_pylist())
        )
    ]


def _pack_rows(
    sorted_table: pa.Table, features: Sequence[str]
) -> dict[str, np.ndarray]:
    usages = sorted_table["uses"].combine_chunks()
    return {
        "features": np.column_stack(
            [sorted_table[name].to_numpy() for name in features]
        ).astype(float),
        "row": pc.list_parent_indices(usages).to_numpy(),
        **{
            name: usages.flatten().field(name).to_numpy()
            for name in ("run", "position", "target")
        },
    }


def _unpack_examples(
    chunks: Sequence[dict[str, np.ndarray]], run: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return one run's example positions and feature matrix, with the target as the last column."""
    positions, values = [], []
    for chunk in chunks:
        run_mask = chunk["run"] == run
        positions.append(chunk["position"][run_mask])
        values.append(
            np.column_stack(
                [chunk["features"][chunk["row"][run_mask]], chunk["target"][run_mask]]
            )
        )
    return np.concatenate(positions), np.concatenate(values)
