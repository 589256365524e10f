"""Array representations of text batches, for operators that run in Python workers.

Words repeat, so each batch is dictionary-encoded into its distinct words and one code per occurrence. Expensive work
then runs once per distinct word.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

from tickloom.llm.expressions import clean_text

CHUNK_BYTES = 2**21

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

# 2^64 divided by the golden ratio: the standard odd multiplier for Fibonacci hashing.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def runs(sizes: np.ndarray, target_size: int) -> Iterator[slice]:
    """Partition a sequence into consecutive slices that each total about ``target_size``, without splitting items."""
    split_points = (
        np.flatnonzero(np.diff(np.cumsum(sizes, dtype=np.int64) // target_size)) + 1
    )
    return (
        slice(start, stop)
        for start, stop in pairwise([0, *split_points.tolist(), len(sizes)])
    )


def iter_chunks(texts: pa.Array, target_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Iterate over slices of whole texts of about ``target_bytes`` each, to bound memory usage."""
    return runs(pc.binary_length(texts).to_numpy(), target_bytes)


def limit_arrow_batches(spark: SparkSession) -> None:
    """Cap the session's Arrow batch size at a few chunks, unless a limit is already set. Operators never call this.

    Each batch is copied several times during transfer to Python, mostly off-heap, so small batches greatly reduce the
    memory usage of jobs that read texts.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, 3 * CHUNK_BYTES)


def map_text_chunks(
    func: Callable[[pa.Array], pa.Array], result_type: str, text: Column | str
) -> Column:
    """Apply ``func`` to a text column with an Arrow UDF, passing it chunks of whole, non-null texts."""

    def apply(texts):
        return pa.concat_arrays([func(texts[chunk]) for chunk in iter_chunks(texts)])

    return arrow_udf(apply, result_type)(clean_text(text))


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert the sizes of consecutive segments to their start offsets, followed by the total size."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the indices of the given ranges into one array."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def reduce_segments(
    values: np.ndarray, offsets: np.ndarray, operation: np.ufunc = np.add
) -> np.ndarray:
    """Reduce each consecutive segment of ``values``, returning 0 for empty segments."""
    is_nonempty = np.diff(offsets) > 0
    reduced = operation.reduceat(values, offsets[:-1][is_nonempty])
    result = np.zeros(len(is_nonempty), reduced.dtype)
    result[is_nonempty] = reduced
    return result


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct values. Sorting is several times faster here than ``np.unique``'s hashing."""
    ordered = np.sort(values)
    return np.concatenate([ordered[:1], ordered[1:][ordered[1:] != ordered[:-1]]])


def arrow_to_numpy(values: pa.Array) -> np.ndarray:
    return values.to_numpy(zero_copy_only=False)


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def get_binary_buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of a string or binary column's bytes, and the offsets of its values."""
    _, offsets_buffer, data = column.buffers()
    dtype = (
        np.int64 if column.type in (pa.large_string(), pa.large_binary()) else np.int32
    )
    offsets = np.frombuffer(offsets_buffer, dtype, column.offset + len(column) + 1)[
        column.offset :
    ].astype(np.int64)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Wrap the consecutive segments of a numeric array as a binary column, without copying."""
    byte_offsets = (offsets * values.itemsize).astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(byte_offsets), pa.py_buffer(values)],
    )


def normalize_characters(texts: pa.Array, categories: str) -> pa.Array:
    """Lowercase the characters in the given major Unicode categories and replace all others with spaces.

    Character offsets are preserved.
    """
    points = code_points("".join(arrow_to_numpy(texts)))
    is_present = np.zeros(int(points.max(initial=0)) + 1, bool)
    is_present[points] = True
    translation_table = np.full(len(is_present), ord(" "), "<u4")
    for character in map(chr, np.flatnonzero(is_present)):
        if unicodedata.category(character)[0] in categories:
            translation_table[ord(character)] = ord(character.lower()[0])
    joined = translation_table[points].tobytes().decode("utf-32-le")
    offsets = sizes_to_offsets(pc.utf8_length(texts).to_numpy()).tolist()
    return pa.array(
        [joined[start:stop] for start, stop in pairwise(offsets)], pa.string()
    )


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words of a text batch. Text ``i`` is ``vocabulary[codes[bounds[i]:bounds[i + 1]]]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Words:
        """Tokenize the texts on ASCII whitespace."""
        word_lists = pc.ascii_split_whitespace(texts.cast(pa.string()))
        words = word_lists.flatten()
        offsets = word_lists.offsets.to_numpy()
        is_empty = pc.binary_length(words).to_numpy() == 0
        if is_empty.any():
            words = words.filter(~is_empty)
            offsets = offsets - np.searchsorted(np.flatnonzero(is_empty), offsets)
        encoded = words.dictionary_encode()
        return cls(
            encoded.dictionary, encoded.indices.to_numpy(), offsets.astype(np.int64)
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts)

    def select(self, indices: np.ndarray) -> Words:
        """Return the texts at the given indices, sharing the same vocabulary."""
        counts = self.counts[indices]
        return Words(
            self.vocabulary,
            self.codes[concat_ranges(self.bounds[indices], counts)],
            sizes_to_offsets(counts),
        )

    def total(self, word_values: np.ndarray) -> np.ndarray:
        """Sum ``word_values``, which has one value per distinct word, over the words of each text."""
        return reduce_segments(word_values[self.codes], self.bounds)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each distinct word."""
        word_bytes = arrow_to_numpy(self.vocabulary.cast(pa.binary()))
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
        )

    def shingles(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start position and 64-bit hash of every shingle of ``width`` words.

        A shorter text produces a single shingle, or none if it is empty.
        """
        word_hashes = np.concatenate(
            [self.hashes()[self.codes], np.zeros(width, np.uint64)]
        )
        num_words = len(self.codes)
        remaining = np.repeat(self.bounds[1:], self.counts) - np.arange(num_words)
        hashes = np.zeros(num_words, np.uint64)
        for step in range(width):
            hashes += word_hashes[step : step + num_words] * (remaining > step)
            hashes *= HASH_MULTIPLIER
            hashes ^= hashes >> np.uint64(29)
        is_start = remaining >= width
        is_start[self.bounds[:-1][self.counts > 0]] = True
        return np.flatnonzero(is_start), hashes[is_start]
