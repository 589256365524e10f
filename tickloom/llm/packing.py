"""Pack tokenized documents into as few fixed-size training sequences as possible, without unnecessary splits.

A single packing plan for the whole corpus is computed from the histogram of piece lengths. Each piece is then assigned
to a slot by its rank among pieces of the same length.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    call_function,
    col,
    collect_list,
    concat,
    crc32,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    sort_array,
    struct,
    xxhash64,
)

from tickloom.llm.expressions import clean_text
from tickloom.llm.frames import staged
from tickloom.llm.packing_plan import Pattern, plan_packing
from tickloom.llm.tokens import SharedTokenizer
from tickloom.llm.words import to_binary_array, concat_ranges

_PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"
_SLOT_FIELDS = (
    "length",
    "first_rank",
    "stop_rank",
    "copies",
    "first_sequence",
    "first_offset",
)


def pack_documents(
    documents: DataFrame, tokenizer_path: str, end_id: int, capacity: int = 4096
) -> DataFrame:
    """Return one row per piece: ``doc_id, piece, start, length, ids, ids_crc32``, its ``sequence_id`` and ``offset``.

    Each document is encoded as its token ids followed by ``end_id``. Only documents longer than ``capacity`` are split,
    into full-length pieces and a remainder. ``start`` is the piece's token offset in the document, and ``offset`` is
    its offset in the sequence. Sequences are numbered from 0 and filled contiguously.
    The checksum is computed before pieces are assigned, so the ids are shuffled only if the caller selects them.

    A null or empty text yields only the end token. Every input row is packed, even if its id is null or duplicated, and
    other columns are ignored. Pieces of equal length are assigned by a hash of their id, regardless of partitioning.
    Empty input returns no pieces.
    """
    if capacity < 1:
        raise ValueError(f"capacity must be positive, got {capacity}")
    spark = documents.sparkSession
    pieces = _cut(documents, SharedTokenizer(spark, tokenizer_path), end_id, capacity)
    pieces = pieces.withColumn("ids_crc32", crc32("ids"))
    # Materialize the serial number so that it breaks ties between identical rows consistently across task retries.
    pieces = staged(
        pieces.withColumn("serial", monotonically_increasing_id()), "pieces"
    )

    counts = np.zeros(capacity + 1, np.int64)
    for length, count in pieces.groupBy("length").count().collect():
        counts[length] = count
    slots = spark.createDataFrame(_build_slot_table(plan_packing(counts)))

    rank = col("rank")
    rank_in_slot = col("rank") - col("first_rank")
    with_slots = _rank_within_length(pieces, counts).join(broadcast(slots), "length")
    return with_slots.where(
        (rank >= col("first_rank")) & (rank < col("stop_rank"))
    ).select(
        *("doc_id", "piece", "start", "length", "ids", "ids_crc32"),
        (
            col("first_sequence") + call_function("div", rank_in_slot, col("copies"))
        ).alias("sequence_id"),
        (col("first_offset") + rank_in_slot % col("copies") * col("length")).alias(
            "offset"
        ),
    )


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Return one row per packed sequence: its ``ids``, and the ``doc_ids`` and ``offsets`` for attention masks."""
    parts = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("length"), parts.alias("parts")
    )
    return sequences.select(
        "sequence_id",
        "length",
        aggregate("parts.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
            "ids"
        ),
        col("parts.doc_id").alias("doc_ids"),
        col("parts.offset").alias("offsets"),
    )


def _cut(
    documents: DataFrame, tokenizer: SharedTokenizer, end_id: int, capacity: int
) -> DataFrame:
    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for encoded in tokenizer.encode(batches, end_id):
            piece_counts = -(-np.diff(encoded.bounds) // capacity)
            doc_indices = np.repeat(np.arange(len(piece_counts)), piece_counts)
            piece_indices = concat_ranges(np.zeros_like(piece_counts), piece_counts)
            offsets = np.append(
                encoded.bounds[doc_indices] + piece_indices * capacity, len(encoded.ids)
            )
            yield pa.record_batch(
                {
                    "doc_id": encoded.doc_ids.take(doc_indices),
                    "piece": piece_indices.astype(np.int32),
                    "start": piece_indices * capacity,
                    "length": np.diff(offsets),
                    "ids": to_binary_array(encoded.ids, offsets),
                }
            )

    return documents.select(
        col("doc_id").cast("long"), clean_text().alias("text")
    ).mapInArrow(tokenize_and_split, _PIECE_SCHEMA)


def _rank_within_length(pieces: DataFrame, counts: np.ndarray) -> DataFrame:
    """Add a 0-based ``rank`` per length. The ``n`` pieces of each length are ranked in ``sqrt(n)`` salted groups."""
    salt_counts = pa.table(
        {"length": np.arange(len(counts)), "salts": np.sqrt(counts).astype(np.int64)}
    )
    salted = pieces.join(
        broadcast(pieces.sparkSession.createDataFrame(salt_counts)), "length"
    )
    salted = salted.withColumn("salt", pmod(xxhash64("doc_id", "piece"), "salts"))
    rank_offset = F.sum("count").over(
        Window.partitionBy("length").orderBy("salt")
    ) - col("count")
    group_offsets = (
        salted.groupBy("length", "salt")
        .count()
        .select("length", "salt", rank_offset.alias("earlier"))
    )
    rank_in_group = row_number().over(
        Window.partitionBy("length", "salt").orderBy("doc_id", "piece", "serial")
    )
    return salted.join(group_offsets, ["length", "salt"]).withColumn(
        "rank", col("earlier") + rank_in_group - 1
    )


def _build_slot_table(patterns: Sequence[Pattern]) -> pa.Table:
    """Build one row per pattern and length, with its rank range and the sequence and offset of its first piece."""
    rows, next_rank, next_sequence = [], {}, 0
    for lengths, repeats in patterns:
        offset = 0
        for length, copies in sorted(lengths.items(), reverse=True):
            first_rank = next_rank.get(length, 0)
            next_rank[length] = first_rank + copies * repeats
            rows.append(
                (length, first_rank, next_rank[length], copies, next_sequence, offset)
            )
            offset += copies * length
        next_sequence += repeats
    return pa.table(
        dict(
            zip(_SLOT_FIELDS, np.array(rows, np.int64).reshape(-1, len(_SLOT_FIELDS)).T)
        )
    )
