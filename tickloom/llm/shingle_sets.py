"""Word n-gram sets for the distinct texts of a corpus, in one global order with rare n-grams first.

Texts are hash-partitioned into blocks of a few megabytes. Each block pre-aggregates its n-gram counts, so even the most
common n-gram is shuffled only once per block. Counts are summed in hash-range buckets and returned to the blocks in
their original order, as one byte each. With many blocks, the counts are tree-aggregated through relays: each relay sums
one hash range for a bounded number of senders and splits that range further. The number of messages therefore grows
linearly with the number of blocks, not quadratically.

Counting identifies an n-gram by its bucket and 32 more hash bits. A collision can only overestimate an n-gram's
frequency, and does so equally for all texts, so it never changes which sets overlap.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    lit,
    md5,
    octet_length,
    pmod,
    unhex,
    xxhash64,
)

from tickloom.functions.numbers import floor_div
from tickloom.llm.expressions import clean_text
from tickloom.llm.frames import releasing_shuffles, staged
from tickloom.llm.words import (
    Words,
    arrow_to_numpy,
    to_binary_array,
    sizes_to_offsets,
    distinct,
)
from tickloom.operators.rows import cogroup

# An n-gram's global sort key is a long: its log2 frequency in the high bits, followed by this many bits of its hash.
HASH_BITS = 57

# Maximum number of peers that a block or relay exchanges messages with.
_FAN_OUT = 256
_BLOCKS_PER_TASK = 16

# Each 64-bit word of a parity sketch covers between half this many and this many n-grams.
_SHINGLES_PER_WORD = 16

_COUNTS_SCHEMA = "bucket long, block long, keys binary, counts binary"
_LOG_FREQUENCIES_SCHEMA = "block long, bucket long, octaves binary"
_SETS_SCHEMA = "set_id long, text_key binary, first_id long, size long, shared array<long>, parities array<long>"


def text_key(text: Column | str = "text") -> Column:
    """Return the MD5 digest of the cleaned text, used to identify exact duplicates."""
    return unhex(md5(clean_text(text)))


def shingle_sets(
    documents: DataFrame, width: int, threshold: Fraction, block_bytes: int
) -> DataFrame:
    """Persist one row per distinct text: ``set_id, text_key, first_id`` (its smallest doc_id), ``size`` and ``shared``.

    ``shared`` lists the n-grams that also occur in another text, in the global order. It is empty if there are too few
    for the text to reach ``threshold`` with any other. ``parities`` is a sketch of that list whose length in 64-bit
    words is a power of two: each n-gram flips the bit indexed by the low bits of its hash.
    """
    total_bytes = documents.agg(F.sum(octet_length(clean_text()) + 32)).first()[0] or 0
    blocks = total_bytes // block_bytes + 1

    def build_sets(texts: pa.Table, log_freqs: pa.Table) -> pa.Table:
        return _ShingleBlock.of(texts, width).sets(
            _concat_buffers(log_freqs.sort_by("bucket")["octaves"], np.uint8), threshold
        )

    texts = _deduplicate_texts(documents, blocks)
    log_freqs = _ngram_log_frequencies(texts, width, blocks)
    with releasing_shuffles(documents.sparkSession):
        return staged(
            cogroup(texts, log_freqs, ["block"]).applyInArrow(build_sets, _SETS_SCHEMA),
            "shingle-sets",
        )


def _ngram_log_frequencies(texts: DataFrame, width: int, blocks: int) -> DataFrame:
    """Compute the log2 document frequency of each n-gram, with one row per block and bucket."""
    depth = next(n for n in count(1) if _FAN_OUT**n >= blocks)
    fan = next(n for n in count(1) if n**depth >= blocks)
    buckets = [
        *(fan**level for level in range(1, depth)),
        fan ** (depth - 1) * (fan // 2 + 1),
    ]

    def count_ngrams(block: pa.Table) -> pa.Table:
        shingles = _ShingleBlock.of(block, width)
        return _partition_counts(
            shingles.number, shingles.hashes, np.bincount(shingles.codes), buckets
        )

    return _answered(
        texts.groupBy("block").applyInArrow(count_ngrams, _COUNTS_SCHEMA), buckets, fan
    )


def _answered(counts: DataFrame, buckets: list[int], fan: int) -> DataFrame:
    """Tree-aggregate counts into log-frequency replies. ``buckets`` holds the bucket count of each remaining level."""
    if len(buckets) == 1:
        return counts.groupBy("bucket").applyInArrow(
            _compute_log_frequencies, _LOG_FREQUENCIES_SCHEMA
        )

    def forward_counts(messages: pa.Table) -> pa.Table:
        hashes, _, totals = _merge_counts(messages, np.uint64)
        return _partition_counts(
            messages["relay"][0].as_py(), hashes, totals, buckets[1:]
        )

    def route_replies(messages: pa.Table, replies: pa.Table) -> pa.Table:
        log_freqs = _concat_buffers(replies.sort_by("part")["octaves"], np.uint8)
        return _build_replies(
            messages, log_freqs[_merge_counts(messages, np.uint64)[1]]
        )

    with_relay = counts.withColumn("relay", floor_div("block", fan))
    replies = _answered(
        with_relay.groupBy("bucket", "relay").applyInArrow(
            forward_counts, _COUNTS_SCHEMA
        ),
        buckets[1:],
        fan,
    )
    parent_bucket = floor_div("bucket", buckets[1] // buckets[0]).alias("bucket")
    rekeyed = replies.select(
        parent_bucket,
        col("block").alias("relay"),
        col("bucket").alias("part"),
        "octaves",
    )
    return cogroup(with_relay, rekeyed, ["bucket", "relay"]).applyInArrow(
        route_replies, _LOG_FREQUENCIES_SCHEMA
    )


def _deduplicate_texts(documents: DataFrame, blocks: int) -> DataFrame:
    """Return distinct texts with their smallest id, partitioned by block. Deduplicates batches before the shuffle."""

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            id_order = pc.sort_indices(batch["first_id"]).to_numpy()
            codes = batch["text_key"].dictionary_encode().indices.to_numpy()
            yield batch.take(id_order[np.unique(codes[id_order], return_index=True)[1]])

    first_id = col("doc_id").cast("long").alias("first_id")
    texts = documents.select(
        first_id, text_key().alias("text_key"), clean_text().alias("text")
    )
    texts = texts.mapInArrow(deduplicate_batches, texts.schema).withColumn(
        "block", pmod(xxhash64("text_key"), lit(blocks))
    )
    row_number = F.row_number().over(
        Window.partitionBy("block", "text_key").orderBy(asc_nulls_last("first_id"))
    )
    num_partitions = blocks // _BLOCKS_PER_TASK
    needs_more_partitions = num_partitions > int(
        documents.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    partitioned = (
        texts.repartition(num_partitions, "block")
        if needs_more_partitions
        else texts.repartition("block")
    )
    return partitioned.withColumn("copy", row_number).where("copy = 1").drop("copy")


@dataclass(frozen=True)
class _ShingleBlock:
    """A block's texts and their n-grams: text ``owners[i]`` contains the n-gram ``hashes[codes[i]]``."""

    number: int
    texts: pa.Table
    hashes: np.ndarray
    owners: np.ndarray
    codes: np.ndarray

    @classmethod
    def of(cls, texts: pa.Table, width: int) -> _ShingleBlock:
        texts = texts.sort_by("text_key")
        words = Words.of(pc.ascii_lower(texts["text"].combine_chunks()))
        starts, hashes = words.shingles(width)
        hashes, codes = np.unique(hashes, return_inverse=True)
        pairs = distinct(words.owners[starts] << 32 | codes)
        return cls(
            texts["block"][0].as_py(), texts, hashes, pairs >> 32, pairs & 0xFFFFFFFF
        )

    def sets(self, log_freqs: np.ndarray, threshold: Fraction) -> pa.Table:
        num_texts = len(self.texts)
        is_shared = log_freqs[self.codes] > 0
        sizes = np.bincount(self.owners, minlength=num_texts)
        shared_counts = np.bincount(self.owners[is_shared], minlength=num_texts)
        is_candidate = (
            shared_counts * threshold.denominator >= sizes * threshold.numerator
        )
        is_included = is_shared & is_candidate[self.owners]
        text_indices = self.owners[is_included]
        codes = self.codes[is_included]
        sort_keys = log_freqs[codes].astype(np.int64) << HASH_BITS | (
            self.hashes[codes] >> 64 - HASH_BITS
        ).astype(np.int64)
        offsets = sizes_to_offsets(shared_counts * is_candidate).astype(np.int32)
        return pa.table(
            {
                "set_id": self.number << 32 | np.arange(num_texts),
                "text_key": self.texts["text_key"],
                "first_id": self.texts["first_id"],
                "size": sizes,
                "shared": pa.ListArray.from_arrays(
                    offsets, sort_keys[np.lexsort((sort_keys, text_indices))]
                ),
                "parities": _parities(
                    text_indices, sort_keys, shared_counts * is_candidate
                ),
            }
        )


def _parities(
    text_indices: np.ndarray, sort_keys: np.ndarray, sizes: np.ndarray
) -> pa.ListArray:
    widths = (sizes > 0) << np.ceil(
        np.log2(np.maximum(sizes / _SHINGLES_PER_WORD, 1))
    ).astype(np.int64)
    offsets = sizes_to_offsets(widths)
    bitmaps = np.zeros(offsets[-1], np.int64)
    np.bitwise_xor.at(
        bitmaps,
        offsets[text_indices] + (sort_keys >> 6) % widths[text_indices],
        1 << (sort_keys & 63),
    )
    return pa.ListArray.from_arrays(offsets.astype(np.int32), bitmaps)


def _partition_counts(
    sender_id: int, hashes: np.ndarray, counts: np.ndarray, buckets: list[int]
) -> pa.Table:
    """Partition a sender's sorted n-grams and their document counts into the buckets of the next level."""
    bucket_ids = ((hashes >> 32) * buckets[0] >> 32).astype(np.int64)
    offsets = np.append(
        np.flatnonzero(np.diff(bucket_ids, prepend=-1)), len(bucket_ids)
    )
    return pa.table(
        {
            "bucket": bucket_ids[offsets[:-1]],
            "block": np.full(len(offsets) - 1, sender_id),
            "keys": to_binary_array(
                hashes if len(buckets) > 1 else hashes.astype(np.uint32), offsets
            ),
            "counts": to_binary_array(
                np.minimum(counts, 2**32 - 1).astype(np.uint32), offsets
            ),
        }
    )


def _merge_counts(
    messages: pa.Table, key_type: type
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct n-grams in ``messages``, each entry's index into them, and their summed counts."""
    keys, codes = np.unique(
        _concat_buffers(messages["keys"], key_type), return_inverse=True
    )
    return (
        keys,
        codes,
        np.bincount(codes, _concat_buffers(messages["counts"], np.uint32)),
    )


def _compute_log_frequencies(messages: pa.Table) -> pa.Table:
    """Return ``ceil(log2(frequency))`` for each sender's n-grams. This is 0 for n-grams found in only one text."""
    _, codes, totals = _merge_counts(messages, np.uint32)
    return _build_replies(messages, np.ceil(np.log2(totals)).astype(np.uint8)[codes])


def _build_replies(messages: pa.Table, log_freqs: np.ndarray) -> pa.Table:
    offsets = sizes_to_offsets(pc.binary_length(messages["counts"]).to_numpy() // 4)
    return messages.select(["block", "bucket"]).append_column(
        "octaves", to_binary_array(log_freqs, offsets)
    )


def _concat_buffers(buffers: pa.ChunkedArray, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(arrow_to_numpy(buffers.combine_chunks())), kind)
