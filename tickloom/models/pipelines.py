"""Fits a custom MLlib estimator per pair for a limited number of pairs, and saves pipelines that pass validation."""

import math
import uuid
from collections.abc import Callable
from functools import partial

import pyarrow as pa
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col
from pyspark.sql.pandas.types import to_arrow_schema

from tickloom.functions.numbers import all_of
from tickloom.models.fitting import TrainingSet
from tickloom.models.own import MAX_PIPELINES, SparkRegressor
from tickloom.models.passes import STUDY_RESULT
from tickloom.models.search import Parameters, Search, serialize_search_results
from tickloom.operators.series import get_rows_per_block
from tickloom.schemas import TEXT, record
from tickloom.sources.files import Folder
from tickloom.sources.scratch import cached, meanwhile


def fit_pipelines(
    training: TrainingSet,
    regressor: SparkRegressor,
    search: Search,
    output_dir: str,
    should_save: Callable[[float, float], bool],
) -> DataFrame:
    """Like ``TrainingSet.fit``, but add the ``location`` of each ``PipelineModel`` saved under ``output_dir``.

    A model is saved if ``should_save(test_mae, baseline_mae)`` is true. Pairs are fitted concurrently, each on its own
    cached DataFrame, which is repartitioned according to its row count.
    """
    spark = training.sizes.sparkSession
    jobs = training.sizes.limit(MAX_PIPELINES + 1).collect()
    if len(jobs) > MAX_PIPELINES:
        raise ValueError(
            f"an MLlib estimator can be fitted for {MAX_PIPELINES} pairs and times at once; choose fewer"
        )
    outcomes = []

    def run_study(job: dict) -> None:
        with cached(_get_job_rows(training, job)) as job_df:
            fit = partial(_fit_and_test, job_df, regressor)
            results = []
            while pending_trials := search.next_trials(results, job["train_rows"]):
                for parameters in pending_trials:
                    fold_maes = [
                        fit(parameters, **fold)[1]
                        for fold in search.fold_sizes(job["train_rows"])
                    ]
                    search.record(results, parameters, fold_maes)
            model, test_mae = fit(
                search.best(results), job["train_rows"], job["test_rows"]
            )

        location, scaler = None, model.stages[1]
        if test_mae is not None and should_save(test_mae, job["baseline_mae"]):
            location = Folder(spark, f"{output_dir}/{uuid.uuid4().hex}").full_path
            model.save(location)
        scales = [stddev or 1.0 for stddev in scaler.std.toArray().tolist()]
        terms = {
            "means": scaler.mean.toArray().tolist(),
            "scales": scales,
            "weights": [0.0] * len(scales),
        }
        metadata = {
            "learner": regressor.name,
            "kind": regressor.name,
            "location": location,
            "test_mae": test_mae,
        }
        outcomes.append(
            job
            | terms
            | metadata
            | serialize_search_results(search.best(results), results)
        )

    with meanwhile(spark, [partial(run_study, job.asDict()) for job in jobs]):
        schema = record(
            training.sizes.schema, STUDY_RESULT, learner=TEXT, location=TEXT
        )
    return spark.createDataFrame(
        pa.Table.from_pylist(outcomes, to_arrow_schema(schema)), schema
    )


def _get_job_rows(training: TrainingSet, job: dict) -> DataFrame:
    job_df = training.examples.rows.where(
        all_of(col(key) == job[key] for key in training.keys)
    )
    num_partitions = -(-job["row_count"] // get_rows_per_block(job_df.sparkSession))
    labeled_df = job_df.select(
        "position", *training.features, col("target").alias("label")
    )
    return labeled_df.repartition(num_partitions, "position").sortWithinPartitions(
        "position"
    )


def _fit_and_test(
    rows: DataFrame,
    regressor: SparkRegressor,
    parameters: Parameters,
    train_rows: int,
    test_rows: int,
) -> tuple[PipelineModel, float | None]:
    """Return a pipeline fitted on the first ``train_rows`` and its MAE on the next ``test_rows`` (None if not finite)."""
    stages = [
        VectorAssembler(inputCols=list(regressor.features), outputCol="unscaled"),
        StandardScaler(inputCol="unscaled", outputCol="features", withMean=True),
        regressor.build(**parameters),
    ]
    model = Pipeline(stages=stages).fit(rows.where(col("position") <= train_rows))
    scored_df = model.transform(
        rows.where(col("position").between(train_rows + 1, train_rows + test_rows))
    )
    (mae,) = scored_df.agg(avg(F.abs(col("label") - col("prediction")))).first()
    return model, mae if mae is not None and math.isfinite(mae) else None
