"""Byte-level BPE encoding and decoding using only a merge ranks file. Neither operation requires a shuffle.

``pretokens`` splits a batch of texts into pre-tokens, which are slices of the batch's buffer. ``pair_merging`` encodes
each distinct pre-token once. Each token's original byte offset is stored, so decoding can return any byte range of a
text and detect a vocabulary mismatch.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, octet_length, when
from pyspark.sql.types import BinaryType

from tickloom.llm.expressions import clean_text
from tickloom.llm.pair_merging import ID_TYPE, Merger, Ranks
from tickloom.llm.pretokens import PreTokenizer, character_classes
from tickloom.llm.words import (
    to_binary_array,
    sizes_to_offsets,
    get_binary_buffers,
    iter_chunks,
    concat_ranges,
    reduce_segments,
)
from tickloom.schemas import LONG, record

_CHUNK_BYTES = 2**20


class ByteBpe:
    """BPE tokenizer whose ranks are loaded once and broadcast, so executors do not need a copy of the ranks file."""

    def __init__(self, spark: SparkSession, ranks_path: str):
        self._shared = spark.sparkContext.broadcast(
            {"ranks": vars(Ranks.read(ranks_path)), "kinds": character_classes()}
        )

    @property
    def codec(self) -> Codec:
        """Return the per-process codec. It is stored on the broadcast value so its cache is reused across tasks."""
        state = self._shared.value
        if "codec" not in state:
            state["codec"] = Codec(Ranks(**state["ranks"]), state["kinds"])
        return state["codec"]


def encode_documents(documents: DataFrame, bpe: ByteBpe) -> DataFrame:
    """Tokenize each row, returning ``doc_id``, ``n_tokens``, the token ``ids`` and their starting byte ``offsets``.

    IDs and offsets are binary columns of packed little-endian uint32 values. There are no special tokens, so
    special-token strings are encoded as plain text. Pairs with equal rank are merged left to right.

    Texts and words are never truncated. Null text is treated as empty and yields no tokens, and invalid UTF-8 is
    replaced with U+FFFD. Duplicate rows and null document IDs are preserved, empty input returns no rows, and other
    columns are ignored.
    """
    schema = record(
        documents.select("doc_id").schema,
        n_tokens=LONG,
        ids=BinaryType(),
        offsets=BinaryType(),
    )

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in iter_chunks(batch["text"], _CHUNK_BYTES):
                ids, offsets, bounds = bpe.codec.encode(batch["text"][chunk])
                binary_columns = to_binary_array(ids, bounds), to_binary_array(
                    offsets, bounds
                )
                yield pa.record_batch(
                    [batch["doc_id"][chunk], np.diff(bounds), *binary_columns],
                    schema.names,
                )

    return documents.select("doc_id", clean_text().alias("text")).mapInArrow(
        encode, schema
    )


def decode_documents(
    encoded_df: DataFrame,
    bpe: ByteBpe,
    start: Column | int = 0,
    end: Column | int | None = None,
) -> DataFrame:
    """Add a ``decoded`` column with the byte range ``[start, end)`` of each row's text (the full text by default).

    The result is binary because a byte range or model-generated IDs may not align with character boundaries. If an
    ``offsets`` column is present, each decoded token's offset must match the stored one. Rows with an offset mismatch,
    or with null or out-of-vocabulary ``ids``, decode to null. All input rows and columns are preserved.
    """

    def decode(ids, offsets, starts, ends):
        chunks = iter_chunks(ids.fill_null(b""), ID_TYPE.itemsize * _CHUNK_BYTES)
        return pa.concat_arrays(
            [
                bpe.codec.decode(ids[chunk], offsets[chunk], starts[chunk], ends[chunk])
                for chunk in chunks
            ]
        )

    offsets = (
        col("offsets") if "offsets" in encoded_df.columns else lit(None).cast("binary")
    )
    n_bytes = octet_length("ids")
    is_well_formed = (n_bytes % ID_TYPE.itemsize == 0) & (
        coalesce(octet_length(offsets), n_bytes) == n_bytes
    )
    byte_range = (
        coalesce(lit(bound).cast("long"), lit(default))
        for bound, default in ((start, 0), (end, 2**32))
    )
    udf_args = (
        when(is_well_formed, col("ids")),
        when(is_well_formed, offsets),
        *byte_range,
    )
    return encoded_df.withColumn("decoded", arrow_udf(decode, "binary")(*udf_args))


class Codec:
    """Encodes and decodes batches of texts."""

    def __init__(self, ranks: Ranks, kinds: np.ndarray):
        self._ranks = ranks
        self._splitter = PreTokenizer(kinds)
        # Append a sentinel entry for out-of-vocabulary IDs. Like unused IDs, it has size -1.
        self._sizes = np.append(
            pc.binary_length(ranks.tokens).fill_null(-1).to_numpy(), -1
        )

    @cached_property
    def _merger(self) -> Merger:
        return Merger(self._ranks)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return flattened token IDs, their byte offsets, and bounds (each text's start index, then the ID count)."""
        data, text_bounds = get_binary_buffers(texts)
        pretoken_bounds = self._splitter.piece_bounds(texts)
        pretokens = to_binary_array(data, pretoken_bounds).dictionary_encode()
        ids_per_pretoken = self._merger.encode(pretokens.dictionary).take(
            pretokens.indices
        )
        ids = ids_per_pretoken.values.to_numpy()
        bounds = ids_per_pretoken.offsets.to_numpy()[
            np.searchsorted(pretoken_bounds, text_bounds)
        ].astype(np.int64)
        return ids, _token_offsets(self._sizes[ids], bounds).astype(ID_TYPE), bounds

    def decode(
        self, encoded: pa.Array, offsets: pa.Array, starts: pa.Array, ends: pa.Array
    ) -> pa.Array:
        """Return the requested byte range of each text, decoding only the tokens that overlap it."""
        ids, bounds = _unpack_integers(encoded)
        token_counts = np.diff(bounds)
        sizes = self._sizes.take(ids, mode="clip")
        decoded_offsets = _token_offsets(sizes, bounds)
        is_invalid_token = sizes < 0
        has_offset = np.repeat(
            offsets.is_valid().to_numpy(zero_copy_only=False), token_counts
        )
        is_invalid_token[has_offset] |= (
            decoded_offsets[has_offset] != _unpack_integers(offsets)[0]
        )

        slice_starts = np.maximum(
            np.repeat(starts.to_numpy(), token_counts) - decoded_offsets, 0
        )
        slice_sizes = np.maximum(
            np.minimum(
                np.repeat(ends.to_numpy(), token_counts) - decoded_offsets, sizes
            )
            - slice_starts,
            0,
        )
        vocab_bytes, token_bounds = get_binary_buffers(self._ranks.tokens)
        data = vocab_bytes[
            concat_ranges(
                token_bounds.take(ids, mode="clip") + slice_starts, slice_sizes
            )
        ]
        is_valid_row = pc.and_(
            encoded.is_valid(),
            ~reduce_segments(is_invalid_token, bounds, np.logical_or),
        )
        return pc.if_else(
            is_valid_row,
            to_binary_array(data, sizes_to_offsets(slice_sizes)[bounds]),
            None,
        )


def _token_offsets(sizes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Compute each token's byte offset relative to the start of its text."""
    global_offsets = sizes_to_offsets(sizes)
    return global_offsets[:-1] - np.repeat(global_offsets[bounds[:-1]], np.diff(bounds))


def _unpack_integers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, bounds = get_binary_buffers(column.fill_null(b""))
    return data.view(ID_TYPE), bounds // ID_TYPE.itemsize
