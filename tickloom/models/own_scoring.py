"""Scoring for stored custom models: a learner with its serialized state, or a saved MLlib pipeline."""

from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrays_zip,
    arrow_udf,
    coalesce,
    col,
    inline,
    lit,
    struct,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType

from tickloom.functions.numbers import finite_or_null
from tickloom.models.learners import Learner, Rows, deserialize_fit
from tickloom.operators.lookup import Lookup
from tickloom.operators.rows import is_complete
from tickloom.schemas import record


def apply_learners(
    df: DataFrame,
    join_keys: Sequence[str],
    models: Lookup,
    learners: Mapping[str, Learner],
    id_columns: Sequence[str],
) -> DataFrame:
    """Join rows to models that have a ``kind`` and a ``state``, adding the models' ``id_columns`` and ``predicted_price``.

    Rows are first grouped by join key within each Arrow batch, so model state is transferred once per group instead of
    once per row. The grouping needs no shuffle, and a high-volume pair simply produces more groups.
    """
    schema = record(
        df.select(*join_keys).schema, bundle=ArrayType(df.schema)
    ).toNullable()
    arrow_schema = to_arrow_schema(schema)

    def group_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed = pa.table(batch.select(list(join_keys))).append_column(
                "row", pa.array(np.arange(len(batch)))
            )
            for groups in (
                indexed.group_by(list(join_keys), use_threads=False)
                .aggregate([("row", "list")])
                .to_batches()
            ):
                row_indices = groups["row_list"]
                row_lists = pa.ListArray.from_arrays(
                    row_indices.offsets,
                    batch.to_struct_array().take(row_indices.values),
                )
                yield pa.record_batch(
                    [*(groups[key] for key in join_keys), row_lists], schema.names
                ).cast(arrow_schema)

    def predict(kinds, states, row_lists):
        groups = zip(kinds.to_pylist(), states.to_pylist(), row_lists)
        prices = [
            _predict_prices(learners[kind], state, rows.values)
            for kind, state, rows in groups
        ]
        return pa.array(prices, pa.list_(pa.float64()))

    grouped = models.join(
        models.join(df, join_keys, "left_semi")
        .select(*df.columns)
        .mapInArrow(group_rows, schema),
        join_keys,
    )
    prices = arrow_udf(predict, "array<double>")("kind", "state", "bundle").alias(
        "price"
    )
    exploded = grouped.select(*id_columns, inline(arrays_zip("bundle", prices)))
    return exploded.select(
        "bundle.*", *id_columns, finite_or_null("price").alias("predicted_price")
    )


def _predict_prices(learner: Learner, state: bytes, rows: pa.StructArray) -> np.ndarray:
    fit = deserialize_fit(state)
    prices = np.full(len(rows), np.nan)
    columns = dict(zip(rows.type.names, rows.flatten()))
    if all(name in columns for name in fit.features):
        values = np.column_stack(
            [columns[name].to_numpy(zero_copy_only=False) for name in fit.features]
        ).astype(float)
        is_finite = np.isfinite(values).all(axis=1)
        prices[is_finite] = learner.predict(fit, Rows(fit, values[is_finite]))
    return prices


def apply_pipeline(df: DataFrame, pipeline: PipelineModel) -> DataFrame:
    """Add ``predicted_price``, which is null for rows missing any of the pipeline's features."""
    features = pipeline.stages[0].getInputCols()
    imputed_features = (
        coalesce(finite_or_null(name), lit(0)).alias(name) for name in features
    )
    inputs = df.select(
        struct("*").alias("row"),
        is_complete(df, features).alias("is_usable"),
        *imputed_features
    )
    price = when(col("is_usable"), finite_or_null("prediction")).alias(
        "predicted_price"
    )
    return pipeline.transform(inputs).select("row.*", price)
