"""Exact BM25 search using integer arithmetic, scoring each distinct bag of words only once.

For a given set of queries, a document's scores depend only on its query term frequencies and its length normalization
factor ``m``. Documents that agree on both form an equivalence class: exact duplicates, and texts that differ only in
non-query terms. Classes are grouped by hash, verified on the counts and scored once. Only the top-k classes are
expanded to their member documents.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    isnotnull,
    octet_length,
    xxhash64,
)
from pyspark.sql.types import ArrayType, DataType

from tickloom.llm.expressions import clean_text
from tickloom.llm.frames import staged
from tickloom.llm.searches import TopKBuffer, run_queries_in_blocks, top_k_per_key
from tickloom.llm.words import (
    Words,
    arrow_to_numpy,
    sizes_to_offsets,
    get_binary_buffers,
    iter_chunks,
    map_text_chunks,
    concat_ranges,
    runs,
)
from tickloom.schemas import INT, LONG, record

# Byte translation table applied before splitting on spaces. Keeps ASCII letters, digits and all non-ASCII UTF-8 bytes.
_TERM_BYTES = np.array(
    [byte if byte > 127 or chr(byte).isalnum() else ord(" ") for byte in range(256)],
    np.uint8,
)
_TERM_BYTES[ord("A") : ord("Z") + 1] += ord("a") - ord("A")

# Approximate limit on the scores and per-term score contributions that a task holds in memory at once.
_CELLS = 2**20


@dataclass(frozen=True)
class RankingConfig:
    """BM25 settings: ``top`` results per query, ``k1`` in tenths and ``b`` in percent.

    Given ``N`` documents with at least one term and ``L`` terms in total, a term with document frequency ``df`` has
    weight ``floor(1000 * ln((2 * N + 2) / (2 * df + 1)))``. A document of ``n`` terms has
    ``m = 100 - b + b * n * N div L``, and a term with frequency ``tf`` adds
    ``weight * (10^9 * tf div (1000 * tf + k1 * m))`` to its score.

    Queries are processed in blocks of about ``block_bytes`` of terms to bound the broadcast size. Each block scans
    the documents once.
    """

    top: int = 10
    k1: int = 8
    b: int = 90
    block_bytes: int = 16 * 2**20

    def __post_init__(self) -> None:
        if (
            self.top < 1
            or self.k1 < 0
            or not 0 <= self.b <= 100
            or self.block_bytes < 1
        ):
            raise ValueError(
                "top and block_bytes must be positive, k1 must not be negative, and b is a percentage"
            )


def rank_documents(
    documents: DataFrame, items: DataFrame, ranking: RankingConfig = RankingConfig()
) -> DataFrame:
    """Return the top documents per ``(item_id, text)`` query: ``item_id``, 1-based ``rank``, ``doc_id`` and ``score``.

    Terms are runs of ASCII letters, digits and non-ASCII characters, with A to Z lowercased. Query terms are
    deduplicated. Only positive scores are returned, and ties are broken by ascending ``doc_id``.

    Texts are never truncated. A null or empty text has no terms and never matches, and an empty input on either side
    returns no rows. ``documents`` is not deduplicated, so a repeated row can take two ranks; a document with a null id
    counts towards corpus statistics but is not returned. Rows of ``items`` that share an id, including null, are
    merged into one query with all their terms. Other columns are ignored.
    """
    texts = documents.select(col("doc_id").cast("long"), clean_text().alias("text"))
    terms = items.select(
        "item_id",
        explode(map_text_chunks(_tokenize_to_lists, "array<string>", "text")).alias(
            "term"
        ),
    )
    size = F.sum(octet_length("term") + 8).alias("size")
    queries = (
        terms.distinct()
        .groupBy("item_id")
        .agg(collect_list("term").alias("terms"), size)
    )
    schema = record(items.select("item_id").schema, rank=INT, doc_id=LONG, score=LONG)

    def search_block(
        block: pa.Table, broadcast: Callable[[object], Broadcast]
    ) -> DataFrame:
        query_terms = block["terms"].combine_chunks()
        vocabulary = query_terms.flatten().dictionary_encode()
        bags = staged(
            _build_bags_of_words(texts, broadcast(vocabulary.dictionary)), "bags"
        )
        n_documents, n_terms = bags.agg(count("*"), F.sum("length")).first()
        term_ids = vocabulary.indices.to_numpy()
        index = {
            "item_ids": block["item_id"].combine_chunks(),
            "weights": _compute_idf_weights(
                bags, len(vocabulary.dictionary), n_documents
            ),
            "bounds": sizes_to_offsets(np.bincount(term_ids)),
            "askers": pc.list_parent_indices(query_terms)
            .to_numpy()[np.argsort(term_ids, kind="stable")]
            .astype(np.int32),
        }
        classes = group_equivalent_bags(bags, n_documents, n_terms or 1, ranking)
        return _expand_to_documents(
            _top_classes_per_partition(
                classes, broadcast(index), schema["item_id"].dataType, ranking
            ),
            ranking,
        )

    return run_queries_in_blocks(
        queries, ["item_id"], col("size"), ranking.block_bytes, search_block, schema
    )


def group_equivalent_bags(
    bags: DataFrame, n_documents: int, n_terms: int, ranking: RankingConfig
) -> DataFrame:
    """Return one row per distinct ``(terms, counts, m)``, with its smallest document ids sorted in ``members``.

    Members tie on every query, so only the first ``ranking.top`` of a class can ever be returned. Each task keeps at
    most that many, so only a few rows per class are shuffled regardless of its size.
    """
    length_norm = expr(
        f"{100 - ranking.b} + {ranking.b * n_documents}BD * length div {n_terms}"
    ).alias("m")
    candidates = bags.where(isnotnull("doc_id") & (F.size("terms") > 0)).select(
        "doc_id", "terms", "counts", length_norm
    )
    hashed = candidates.withColumn("hash", xxhash64("terms", "counts", "m"))
    # The sort compares the full vectors only when hashes are equal, so a hash collision cannot merge classes.
    group_keys = ["hash", "m", "terms", "counts"]
    members_window = (
        Window.partitionBy(*group_keys)
        .orderBy("doc_id")
        .rowsBetween(Window.currentRow, Window.unboundedFollowing)
    )
    ranked = top_k_per_key(hashed, group_keys, ["doc_id"], ranking.top).withColumn(
        "members", collect_list("doc_id").over(members_window)
    )
    return ranked.where(col("rank") == 1).select("terms", "counts", "m", "members")


def _tokenize(texts: pa.Array) -> Words:
    data, offsets = get_binary_buffers(texts)
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int32)),
        pa.py_buffer(_TERM_BYTES[data]),
    ]
    return Words.of(pa.Array.from_buffers(pa.string(), len(texts), buffers))


def _tokenize_to_lists(texts: pa.Array) -> pa.Array:
    words = _tokenize(texts)
    return pa.ListArray.from_arrays(
        words.bounds.astype(np.int32), words.vocabulary.take(words.codes)
    )


def _build_bags_of_words(texts: DataFrame, vocabulary: Broadcast) -> DataFrame:
    """Return ``length``, in-vocabulary term ids (``terms``) and their ``counts`` for each document with any term."""

    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocab_size = len(vocabulary.value)
        for batch in batches:
            for chunk in iter_chunks(batch["text"]):
                words = _tokenize(batch["text"][chunk])
                term_ids = (
                    pc.index_in(words.vocabulary, vocabulary.value)
                    .fill_null(-1)
                    .to_numpy()[words.codes]
                )
                flat_indices, counts = np.unique(
                    (words.owners * vocab_size + term_ids)[term_ids >= 0],
                    return_counts=True,
                )
                offsets = np.searchsorted(
                    flat_indices, np.arange(len(words.bounds)) * vocab_size
                ).astype(np.int32)
                list_arrays = (
                    pa.ListArray.from_arrays(offsets, values.astype(np.int32))
                    for values in (flat_indices % vocab_size, counts)
                )
                columns = [batch["doc_id"][chunk], words.counts, *list_arrays]
                yield pa.record_batch(
                    columns, ["doc_id", "length", "terms", "counts"]
                ).filter(words.counts > 0)

    return texts.mapInArrow(
        count_terms, "doc_id long, length long, terms array<int>, counts array<int>"
    )


def _compute_idf_weights(bags: DataFrame, width: int, n_documents: int) -> np.ndarray:
    """Compute the IDF weight of each vocabulary term. At most one count per term is collected to the driver."""
    term_counts = (
        bags.select(explode("terms").alias("term")).groupBy("term").count().toArrow()
    )
    doc_frequencies = np.zeros(width, np.int64)
    doc_frequencies[term_counts["term"].to_numpy()] = term_counts["count"].to_numpy()
    return np.floor(
        1000 * np.log((2 * n_documents + 2) / (2 * doc_frequencies + 1))
    ).astype(np.int64)


def _top_classes_per_partition(
    classes: DataFrame, shared: Broadcast, item_type: DataType, ranking: RankingConfig
) -> DataFrame:
    """Return the top-k equivalence classes for each query within each partition.

    Ties are broken by smallest member id. A higher-ranked class therefore has a document that outranks every member
    of a lower-ranked class, so the top-k documents are always among the members of the top-k classes.
    """

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = _InvertedIndex(**shared.value)
        top_k = TopKBuffer(len(index.item_ids), ranking.top)
        for batch in batches:
            for chunk in runs(index.cells(batch["terms"]), _CELLS):
                scores = index.scores(batch[chunk], ranking.k1)
                members = batch["members"][chunk]
                min_scores = np.maximum(top_k.scores[:, -1], 1)
                if len(scores) > ranking.top:
                    min_scores = np.maximum(
                        min_scores,
                        np.partition(scores, -ranking.top, axis=0)[-ranking.top],
                    )
                rows, query_indices = np.nonzero(scores >= min_scores)
                min_doc_ids = pc.list_element(members, 0).to_numpy()
                top_k.offer(
                    query_indices,
                    scores[rows, query_indices],
                    min_doc_ids[rows],
                    arrow_to_numpy(members.take(rows)),
                )
        query_indices, scores, _, members = top_k.entries()
        columns = [
            index.item_ids.take(query_indices),
            scores,
            pa.array(members, pa.list_(pa.int64())),
        ]
        yield pa.record_batch(columns, ["item_id", "score", "members"])

    return classes.mapInArrow(
        score_partition, record(item_id=item_type, score=LONG, members=ArrayType(LONG))
    )


def _expand_to_documents(classes: DataFrame, ranking: RankingConfig) -> DataFrame:
    top_classes = top_k_per_key(
        classes, ["item_id"], [desc("score"), col("members")[0]], ranking.top
    )
    members = top_classes.select("item_id", explode("members").alias("doc_id"), "score")
    return top_k_per_key(members, ["item_id"], [desc("score"), "doc_id"], ranking.top)


@dataclass(frozen=True)
class _InvertedIndex:
    """Inverted index over a block of queries. The posting list of term ``t`` is ``askers[bounds[t]:bounds[t + 1]]``."""

    item_ids: pa.Array
    weights: np.ndarray
    bounds: np.ndarray
    askers: np.ndarray

    def cells(self, terms: pa.ListArray) -> np.ndarray:
        """Return the number of array elements needed to score each class."""
        class_indices = pc.list_parent_indices(terms).to_numpy()
        posting_counts = np.bincount(
            class_indices, self._demand(terms.flatten().to_numpy()), len(terms)
        )
        return posting_counts.astype(np.int64) + len(self.item_ids)

    def scores(self, classes: pa.RecordBatch, k1: int) -> np.ndarray:
        """Return the BM25 score matrix, with one row per class and one column per query."""
        class_indices = pc.list_parent_indices(classes["terms"]).to_numpy()
        terms, counts = (
            classes[name].flatten().to_numpy().astype(np.int64)
            for name in ("terms", "counts")
        )
        term_scores = self.weights[terms] * (
            10**9
            * counts
            // (1000 * counts + k1 * classes["m"].to_numpy()[class_indices])
        )
        posting_counts = self._demand(terms)
        n_queries = len(self.item_ids)
        flat_indices = (
            np.repeat(class_indices * n_queries, posting_counts)
            + self.askers[concat_ranges(self.bounds[terms], posting_counts)]
        )
        scores = np.zeros(len(classes) * n_queries, np.int64)
        np.add.at(scores, flat_indices, np.repeat(term_scores, posting_counts))
        return scores.reshape(-1, n_queries)

    def _demand(self, terms: np.ndarray) -> np.ndarray:
        return self.bounds[terms + 1] - self.bounds[terms]
