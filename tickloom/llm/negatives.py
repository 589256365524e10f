"""Hard negative mining for contrastive training: find rows of another label that score almost as high as a positive.

The search is exact. Anchors are broadcast in blocks, and each task scans its partition as described in
``shared_lists``, first for positives and then for the corresponding negatives. Only each task's top k are shuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, forall, size

from tickloom.llm.frames import staged
from tickloom.llm.searches import HIGHEST, LOWEST, run_queries_in_blocks, top_k_per_key
from tickloom.llm.shared_lists import AnchorSearch, cluster_anchors
from tickloom.llm.words import sizes_to_offsets, concat_ranges
from tickloom.schemas import INT, LONG, record

TRIPLET_SCHEMA = record(
    anchor_id=LONG,
    positive_id=LONG,
    rank=INT,
    negative_id=LONG,
    positive_score=LONG,
    negative_score=LONG,
)


@dataclass(frozen=True)
class MiningConfig:
    """Each anchor gets its top ``positives``, and each positive gets the top ``negatives`` that score between
    ``least_percent`` and ``most_percent`` of its score. The upper bound excludes rows that are probably mislabelled.

    Scores are inner products of vectors quantized as ``floor(scale * x)``, so they are integers and ties are exact.
    ``cluster_size`` anchors share a candidate list: smaller clusters terminate earlier, and larger ones sort less.
    ``block_bytes`` is the approximate task memory for a block of anchors and its results, and also bounds the
    broadcast size. Neither of these two settings affects the result.
    """

    positives: int = 5
    negatives: int = 5
    least_percent: int = 80
    most_percent: int = 100
    scale: int = 256
    cluster_size: int = 64
    block_bytes: int = 32 * 2**20

    def __post_init__(self) -> None:
        if (
            min(
                self.positives,
                self.negatives,
                self.scale,
                self.cluster_size,
                self.block_bytes,
            )
            < 1
        ):
            raise ValueError("counts, sizes and the scale must be positive")
        if not 0 <= self.least_percent <= self.most_percent <= 100:
            raise ValueError("the limits must be percentages in ascending order")


def mine_hard_negatives(
    embeddings: DataFrame, is_anchor: Column, config: MiningConfig = MiningConfig()
) -> DataFrame:
    """Mine triplets for the ``(vec_id, embedding, label)`` rows matching ``is_anchor``, using all rows as candidates.

    Returns ``anchor_id, positive_id``, the negative's 1-based ``rank``, ``negative_id`` and both scores. Positives are
    other rows with the anchor's label. Candidates are ranked by descending score, with ties broken by ascending id.

    Rows with a null id, label or vector, or with a null or non-finite component, are dropped. Rows are deduplicated by
    id, keeping the first by label and vector. Shorter vectors are zero-padded, so an empty vector scores 0.
    Anchors without positives, positives without negatives and empty input produce no rows. Other columns are used
    only by ``is_anchor``. Scores that would overflow 64 bits raise an error.
    """
    is_finite = forall(
        "embedding", lambda value: F.abs(value.cast("double")) < float("inf")
    )
    valid_rows = embeddings.where(is_finite).dropna(subset=["vec_id", "label"])
    projected = valid_rows.select(
        col("vec_id").cast("long"), "label", "embedding", is_anchor.alias("is_anchor")
    )
    deduped = top_k_per_key(
        projected, ["vec_id"], ["label", "embedding", desc("is_anchor")], 1
    )
    rows = staged(deduped.drop("rank"), "vectors")
    candidates = rows.drop("is_anchor")
    anchors = rows.where("is_anchor").drop("is_anchor")

    def mine_block(
        block: pa.Table, broadcast: Callable[[object], Broadcast]
    ) -> DataFrame:
        block = block.sort_by("vec_id").combine_chunks().to_batches()[0]
        anchors_bc = broadcast(_group_anchors_by_label(block, config))
        band_shape = (len(block), 1)
        unbounded_bands = {
            "lows": np.full(band_shape, LOWEST),
            "highs": np.full(band_shape, HIGHEST),
        }
        positives = _search(
            candidates,
            anchors_bc,
            broadcast(unbounded_bands),
            True,
            config.positives,
            config.scale,
        )
        positives = staged(
            positives.withColumn("band", col("rank") - 1).drop("rank"), "positives"
        )
        bands = _negative_score_bands(
            positives.toArrow(), block["vec_id"].to_numpy(), config
        )
        negatives = _search(
            candidates,
            anchors_bc,
            broadcast(bands),
            False,
            config.negatives,
            config.scale,
        )
        join_sides = [
            df.withColumnsRenamed(
                {"vec_id": f"{prefix}_id", "score": f"{prefix}_score"}
            )
            for prefix, df in (("positive", positives), ("negative", negatives))
        ]
        return join_sides[0].join(join_sides[1], ["anchor_id", "band"])

    anchor_bytes = (
        8 * size("embedding").cast("long") + 24 * config.positives * config.negatives
    )
    return run_queries_in_blocks(
        anchors,
        ["label", "vec_id"],
        anchor_bytes,
        config.block_bytes,
        mine_block,
        TRIPLET_SCHEMA,
    )


def _group_anchors_by_label(
    anchors: pa.RecordBatch, config: MiningConfig
) -> tuple[pa.Array, dict]:
    """Return the distinct labels in a block of anchors, and the ``AnchorSearch`` fields that describe the block."""
    num_dims = pc.max(pc.list_value_length(anchors["embedding"])).as_py()
    vectors = _quantize(anchors["embedding"], num_dims, config.scale)
    labels = anchors["label"].dictionary_encode()
    return labels.dictionary, {
        "vectors": vectors,
        "ids": anchors["vec_id"].to_numpy(),
        "labels": labels.indices.to_numpy(),
        "clusters": cluster_anchors(vectors, config.cluster_size),
    }


def _quantize(embeddings: pa.ListArray, num_dims: int, scale: int) -> np.ndarray:
    """Quantize into a matrix of ``num_dims`` columns. Extra dimensions are truncated, as every anchor is zero there."""
    sizes = pc.list_value_length(embeddings).to_numpy()
    truncated_sizes = np.minimum(sizes, num_dims)
    values = embeddings.flatten().to_numpy()[
        concat_ranges(sizes_to_offsets(sizes)[:-1], truncated_sizes)
    ]
    matrix = np.zeros((len(sizes), num_dims))
    matrix[np.arange(num_dims) < truncated_sizes[:, None]] = np.floor(
        scale * values.astype(float)
    )
    return matrix


def _negative_score_bands(
    positives: pa.Table, anchor_ids: np.ndarray, config: MiningConfig
) -> dict[str, np.ndarray]:
    """Compute the minimum and maximum score of a negative per anchor and positive. Empty bands need no search."""
    hundreds, remainder = np.divmod(positives["score"].to_numpy(), 100)
    low = hundreds * config.least_percent - (-remainder * config.least_percent // 100)
    high = hundreds * config.most_percent + remainder * config.most_percent // 100
    indices = (
        np.searchsorted(anchor_ids, positives["anchor_id"].to_numpy()),
        positives["band"].to_numpy(),
    )
    lows, highs = (
        np.full((len(anchor_ids), config.positives), limit)
        for limit in (HIGHEST, LOWEST)
    )
    lows[indices], highs[indices] = np.where(low <= high, low, HIGHEST), high
    return {"lows": lows, "highs": highs}


def _search(
    candidates: DataFrame,
    anchors_bc: Broadcast,
    bands_bc: Broadcast,
    same_label: bool,
    k: int,
    scale: int,
) -> DataFrame:
    """Return the ``vec_id``, ``score`` and ``rank`` of the top ``k`` candidates per ``anchor_id`` and ``band``."""

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchor_labels, block = anchors_bc.value
        search = AnchorSearch(**block, **bands_bc.value, same_label=same_label, size=k)
        for batch in batches:
            labels = pc.index_in(batch["label"], anchor_labels).fill_null(-1).to_numpy()
            search.visit(
                _quantize(batch["embedding"], search.vectors.shape[1], scale),
                batch["vec_id"].to_numpy(),
                labels,
            )
        list_indices, scores, ids, _ = search.leaders.entries()
        anchor_indices, band = np.divmod(list_indices, search.lows.shape[1])
        yield pa.record_batch(
            {
                "anchor_id": search.ids[anchor_indices],
                "band": band,
                "vec_id": ids,
                "score": scores,
            }
        )

    partition_top_k = candidates.mapInArrow(
        search_partition, "anchor_id long, band long, vec_id long, score long"
    )
    return top_k_per_key(
        partition_top_k, ["anchor_id", "band"], [desc("score"), "vec_id"], k
    )
