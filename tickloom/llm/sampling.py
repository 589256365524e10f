"""Bounded, reproducible samples of labelled documents for training classifiers.

Rows are selected by a hash of their id, so a sample is unaffected by partitioning and task retries.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    concat_ws,
    create_map,
    floor,
    greatest,
    least,
    lit,
    octet_length,
    pmod,
    substring,
    when,
    xxhash64,
)

from tickloom.llm.expressions import clean_text
from tickloom.llm.frames import literal_table
from tickloom.sources.scratch import materialize, temporary_checkpoints

MAX_CLASSES = 1000

_PASSAGES = 16


def labelled_sample(
    documents: DataFrame,
    labels: DataFrame,
    label_col: str,
    max_rows: int,
    balanced: bool = False,
    least_share: float = 0.0,
) -> DataFrame:
    """Sample at most ``max_rows`` distinct labelled rows of ``(doc_id, priority, label, class_rows, text)``.

    Labels are sampled proportionally, but even the rarest gets a fraction of about ``least_share``. If ``balanced``,
    all labels get an equal fraction instead. In both cases a label is limited by its ``class_rows``. Rows with a null
    id or label are dropped. A document with conflicting labels appears once per label.
    """
    labels = labels.select("doc_id", col(label_col).alias("label")).dropna()
    counts = dict(labels.groupBy("label").count().limit(MAX_CLASSES + 1).collect())
    if len(counts) > MAX_CLASSES:
        raise ValueError(f"{label_col} has more than {MAX_CLASSES} different values")
    class_rows = population = lit(sum(counts.values()))
    if counts:
        class_rows = create_map(
            *(lit(value) for pair in counts.items() for value in pair)
        )[col("label")]
    if balanced or least_share:
        population = (
            class_rows if balanced else least(population, class_rows / least_share)
        )

    # Priority approximates a row's rank within its population, so few rows pass the filter regardless of input size.
    priority = pmod(xxhash64("doc_id"), lit(2**52)) / 2**52 * population
    eligible = (
        labels.withColumn("priority", priority)
        .where(col("priority") <= 2 * max_rows)
        .distinct()
    )
    sampled = eligible.orderBy("priority", "doc_id", "label").limit(max_rows)
    joined = documents.select("doc_id", clean_text().alias("text")).join(
        broadcast(sampled), "doc_id"
    )
    return joined.groupBy("doc_id", "priority", "label").agg(
        class_rows.alias("class_rows"), F.min("text").alias("text")
    )


def collect_texts(
    sample: DataFrame, max_bytes: int, text_bytes: int | None = None
) -> pa.Table:
    """Collect sample rows in priority order, up to a total of ``max_bytes`` of text.

    Half of the budget is first split equally among the labels, so no label is excluded for having long texts. A text
    larger than half a label's budget, or than ``text_bytes``, is reduced to evenly spaced passages: the first ``width``
    of every ``stride`` characters, joined by spaces. Only the selected texts are sent to the driver.
    """
    with temporary_checkpoints():
        materialized = materialize(sample)
        label_budget = max_bytes // (
            2 * max(materialized.select("label").distinct().count(), 1)
        )
        excerpts = _excerpts(
            materialized, min(label_budget // 2, text_bytes or label_budget)
        )
        sizes = (
            excerpts.select("priority", "label", octet_length("text").alias("size"))
            .toArrow()
            .sort_by("priority")
        )
        selected = (
            sizes.select(["priority"])
            .filter(_select_within_budget(sizes, label_budget, max_bytes))
            .to_pylist()
        )
        selected_df = broadcast(
            literal_table(sample.sparkSession, selected, "priority: double")
        )
        collected = excerpts.join(selected_df, "priority", "left_semi").toArrow()
    return collected.sort_by(
        [(name, "ascending") for name in ("priority", "label", "text")]
    )


def map_to_excerpt_offsets(
    positions: np.ndarray, strides: np.ndarray, widths: np.ndarray
) -> np.ndarray:
    """Map full-text positions to ``collect_texts`` excerpt offsets. Omitted characters map to their passage's end."""
    passage, offset = np.divmod(positions, strides)
    return passage * (widths + 1) + np.minimum(offset, widths)


def _excerpts(df: DataFrame, max_bytes: int) -> DataFrame:
    text = col("text")
    stride = col("stride")
    width = col("width")
    is_long = octet_length(text) > max_bytes
    length = F.length(text).cast("long")
    with_stride = df.withColumn(
        "stride", when(is_long, floor(length / _PASSAGES)).otherwise(length) + 1
    )
    passage_width = greatest(floor(stride * max_bytes / octet_length(text)) - 1, lit(1))
    passages = concat_ws(
        " ", *(substring(text, i * stride + 1, width) for i in range(_PASSAGES))
    )
    with_width = with_stride.withColumn(
        "width", when(is_long, passage_width).otherwise(stride)
    )
    return with_width.withColumn("text", when(is_long, passages).otherwise(text))


def _select_within_budget(
    sizes: pa.Table, label_budget: int, max_bytes: int
) -> np.ndarray:
    """Return a mask selecting each label's first rows up to ``label_budget``, then other rows up to ``max_bytes``."""
    row_bytes = sizes["size"].to_numpy()
    labels = sizes["label"].combine_chunks().dictionary_encode()
    is_reserved = np.zeros(len(row_bytes), bool)
    codes = labels.indices.to_numpy()
    for code in range(len(labels.dictionary)):
        is_reserved[codes == code] = np.cumsum(row_bytes[codes == code]) <= label_budget
    return is_reserved | (
        np.cumsum(row_bytes * ~is_reserved) <= max_bytes - row_bytes[is_reserved].sum()
    )
