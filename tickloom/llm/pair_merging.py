"""Byte-pair encoding (BPE): merge a piece's lowest-ranked adjacent pair, leftmost first, until no merge applies."""

from __future__ import annotations

import base64
import heapq
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa

from tickloom.llm.words import (
    arrow_to_numpy,
    to_binary_array,
    sizes_to_offsets,
    get_binary_buffers,
)

ID_TYPE = np.dtype("<u4")

# Pieces of up to this many bytes use vectorized merging, one merge per piece per round. Longer pieces each use a heap.
_MAX_VECTORIZED_LENGTH = 64
_CACHED_PIECES = 300_000
_NO_RANK = np.iinfo(np.int32).max


@dataclass(frozen=True)
class Ranks:
    """A BPE vocabulary in which a token's id is its rank. ``tokens`` holds each id's bytes, or null for an unused id.

    Two tokens merge into ``joined[i]`` if ``left * len(tokens) + right`` equals ``pairs[i]``. ``pairs`` is sorted.
    """

    tokens: pa.Array
    byte_ids: np.ndarray
    pairs: np.ndarray
    joined: np.ndarray

    @classmethod
    def read(cls, path: str) -> Ranks:
        """Load a vocabulary from a file with a Base64-encoded token and its rank on each line."""
        lines = (
            line.rpartition(b" ")
            for line in Path(path).read_bytes().splitlines()
            if line
        )
        return cls.of({base64.b64decode(token): int(rank) for token, _, rank in lines})

    @classmethod
    def of(cls, ids: dict[bytes, int]) -> Ranks:
        tokens_by_rank = {rank: token for token, rank in ids.items()}
        if len(tokens_by_rank) < len(ids) or any(
            bytes([byte]) not in ids for byte in range(256)
        ):
            raise ValueError(
                "a byte-level vocabulary needs a token for every byte, and no rank twice"
            )
        vocab_size = max(tokens_by_rank) + 1
        merges = sorted(
            (ids[token[:split]] * vocab_size + ids[token[split:]], rank)
            for token, rank in ids.items()
            for split in range(1, len(token))
            if token[:split] in ids and token[split:] in ids
        )
        pair_keys, merged_ids = np.array([*merges, (vocab_size**2, _NO_RANK)]).T
        tokens = pa.array(map(tokens_by_rank.get, range(vocab_size)), pa.binary())
        return cls(
            tokens,
            np.array([ids[bytes([byte])] for byte in range(256)]),
            pair_keys.copy(),
            merged_ids.copy(),
        )

    @cached_property
    def ids(self) -> dict[bytes, int]:
        return {
            token: rank
            for rank, token in enumerate(self.tokens.to_pylist())
            if token is not None
        }

    @cached_property
    def of_byte_pairs(self) -> np.ndarray:
        return self.of_pairs(self.byte_ids[:, None], self.byte_ids)

    def of_pairs(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pair_keys = left * len(self.tokens) + right
        indices = np.searchsorted(self.pairs, pair_keys)
        return np.where(
            self.pairs[indices] == pair_keys, self.joined[indices], _NO_RANK
        )


class Merger:
    """Encodes pieces as token ids and caches the results. A piece that is already a vocabulary token is never split."""

    def __init__(self, ranks: Ranks):
        self._ranks = ranks
        self._whole = {
            token: rank.to_bytes(ID_TYPE.itemsize, "little")
            for token, rank in ranks.ids.items()
        }
        self._cache = dict(self._whole)

    def encode(self, pieces: pa.Array) -> pa.ListArray:
        """Return the token ids of each piece. Pieces must be distinct and non-empty."""
        if len(self._cache) > len(self._whole) + _CACHED_PIECES:
            self._cache = dict(self._whole)
        piece_bytes = arrow_to_numpy(pieces)
        encoded = np.fromiter(map(self._cache.get, piece_bytes), object, len(pieces))
        cache_misses = np.flatnonzero(np.equal(encoded, None))
        is_short = (
            np.diff(get_binary_buffers(pieces)[1])[cache_misses]
            <= _MAX_VECTORIZED_LENGTH
        )
        short_indices = cache_misses[is_short]
        encoded[short_indices] = arrow_to_numpy(
            _merge_in_rounds(self._ranks, pieces.take(short_indices))
        )
        for index in cache_misses[~is_short]:
            encoded[index] = _merge_by_heap(self._ranks.ids, piece_bytes[index])
        self._cache.update(zip(piece_bytes[short_indices], encoded[short_indices]))
        data, offsets = get_binary_buffers(pa.array(encoded, pa.binary()))
        return pa.ListArray.from_arrays(
            (offsets // ID_TYPE.itemsize).astype(np.int32), data.view(ID_TYPE)
        )


def _merge_in_rounds(ranks: Ranks, pieces: pa.Array) -> pa.Array:
    """Return each piece's ids as bytes. ``pair_ranks`` holds each token's merge rank with the next one in its piece."""
    data, offsets = get_binary_buffers(pieces)
    ids = ranks.byte_ids[data]
    positions = np.arange(len(data))
    sizes = np.diff(offsets)
    pair_ranks = ranks.of_byte_pairs[data, np.roll(data, -1)]
    pair_ranks[offsets[1:] - 1] = _NO_RANK
    # Each final token id is stored at the position of the token's first byte.
    final_ids = np.full(len(data), -1)
    while len(sizes):
        starts = sizes_to_offsets(sizes)
        best_pairs = np.minimum.reduceat(
            pair_ranks << 32 | np.arange(len(pair_ranks)), starts[:-1]
        )
        can_merge = best_pairs >> 32 < _NO_RANK
        left = best_pairs[can_merge] & 0xFFFFFFFF
        ids[left], pair_ranks[left] = best_pairs[can_merge] >> 32, _NO_RANK
        with_prev = left[left > starts[:-1][can_merge]]
        with_next = left[left + 2 < starts[1:][can_merge]]
        pair_ranks[with_prev - 1] = ranks.of_pairs(ids[with_prev - 1], ids[with_prev])
        pair_ranks[with_next] = ranks.of_pairs(ids[with_next], ids[with_next + 2])

        is_active = np.repeat(can_merge, sizes)
        final_ids[positions[~is_active]] = ids[~is_active]
        is_active[left + 1] = False
        ids = ids[is_active]
        pair_ranks = pair_ranks[is_active]
        positions = positions[is_active]
        sizes = sizes[can_merge] - 1
    token_starts = np.flatnonzero(final_ids >= 0)
    return to_binary_array(
        final_ids[token_starts].astype(ID_TYPE), np.searchsorted(token_starts, offsets)
    )


def _merge_by_heap(ids: dict[bytes, int], piece: bytes) -> bytes:
    """Return one piece's ids as bytes in ``O(n log n)`` time. Tokens form a linked list indexed by start offset."""
    size = len(piece)
    ends = list(range(1, size + 1))
    prev_starts = list(range(-1, size))

    def get_pair_rank(start: int) -> int | None:
        return (
            ids.get(piece[start : ends[ends[start]]])
            if 0 <= start < ends[start] < size
            else None
        )

    heap = [
        rank * size + start
        for start in range(size)
        if (rank := get_pair_rank(start)) is not None
    ]
    heapq.heapify(heap)
    while heap:
        rank, start = divmod(heapq.heappop(heap), size)
        if get_pair_rank(start) == rank:
            right_start = ends[start]
            ends[start], ends[right_start] = ends[right_start], 0
            prev_starts[ends[start]] = start
            for pair_start in (prev_starts[start], start):
                if (rank := get_pair_rank(pair_start)) is not None:
                    heapq.heappush(heap, rank * size + pair_start)
    return np.array(
        [ids[piece[start:end]] for start, end in enumerate(ends) if end], ID_TYPE
    ).tobytes()
