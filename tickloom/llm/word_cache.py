"""A fixed-size cache of token ids for recently seen words, with vectorized lookups."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from tickloom.llm.words import (
    HASH_MULTIPLIER,
    sizes_to_offsets,
    get_binary_buffers,
    concat_ranges,
)

_KEY_BYTES = 32
_MAX_IDS = 16
_MAX_CREDIT = 8

# Row ``n`` pads the key of an ``n``-byte word with 0xFF, which never occurs in UTF-8.
_PADDING = (
    (0xFF * (np.arange(_KEY_BYTES) >= np.arange(_KEY_BYTES + 1)[:, None]))
    .astype(np.uint8)
    .view(np.uint64)
)


class WordCache:
    """A direct-mapped cache with ``size`` slots of about 100 bytes each.

    Each hit earns the entry one credit, up to ``_MAX_CREDIT``, and each credit blocks one eviction. Words are compared
    in full, so hash collisions cost time but never return wrong ids. Words with too many bytes or ids to fit in a slot
    are re-encoded on every lookup.
    """

    def __init__(self, size: int, encode: Callable[[pa.Array], pa.ListArray]):
        self._encode = encode
        self._keys = np.tile(_PADDING[0], (size, 1))
        self._counts = np.zeros(size, np.uint8)
        self._credit = np.zeros(size, np.uint8)
        self._ids = np.zeros(size * _MAX_IDS, np.uint32)

    def ids_of(self, words: pa.Array) -> pa.ListArray:
        """Return the token ids of each word, encoding only the cache misses."""
        keys, fits = _keys(words)
        slots = self._places(keys)
        is_hit = fits & (self._keys.take(slots, axis=0) == keys).all(axis=1)
        hit_slots = slots[is_hit]
        self._credit[hit_slots] = np.minimum(self._credit[hit_slots] + 1, _MAX_CREDIT)
        counts = self._counts[hit_slots]
        cached = self._ids[concat_ranges(hit_slots * _MAX_IDS, counts)]
        encoded = self._encode(words.filter(~is_hit))
        should_cache = fits & ~is_hit
        self._remember(
            slots[should_cache], keys[should_cache], encoded.filter(fits[~is_hit])
        )
        return interleave(
            is_hit,
            pa.ListArray.from_arrays(sizes_to_offsets(counts).astype(np.int32), cached),
            encoded,
        )

    def _places(self, keys: np.ndarray) -> np.ndarray:
        hashes = np.zeros(len(keys), np.uint64)
        for part in keys.T:
            hashes = (hashes ^ part) * HASH_MULTIPLIER
            hashes ^= hashes >> np.uint64(32)
        return (hashes % np.uint64(len(self._keys))).astype(np.int64)

    def _remember(self, slots: np.ndarray, keys: np.ndarray, ids: pa.ListArray) -> None:
        offsets = ids.offsets.to_numpy()
        cacheable = np.flatnonzero(np.diff(offsets) <= _MAX_IDS)
        slots, first_indices = np.unique(slots[cacheable], return_index=True)
        is_evictable = self._credit[slots] == 0
        self._credit[slots[~is_evictable]] -= 1
        slots = slots[is_evictable]
        admitted = cacheable[first_indices[is_evictable]]
        counts = offsets[admitted + 1] - offsets[admitted]
        self._keys[slots], self._counts[slots] = keys[admitted], counts
        self._ids[concat_ranges(slots * _MAX_IDS, counts)] = ids.values.to_numpy()[
            concat_ranges(offsets[admitted], counts)
        ]


def interleave(is_first: np.ndarray, first: pa.Array, second: pa.Array) -> pa.Array:
    """Merge two arrays in order, taking from ``first`` where ``is_first`` is true and from ``second`` otherwise."""
    indices = (
        np.where(is_first, np.cumsum(is_first), len(first) + np.cumsum(~is_first)) - 1
    )
    return pa.concat_arrays([first, second]).take(indices)


def _keys(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's padded bytes as a row of integers, and a mask of the words that fit without truncation."""
    data, offsets = get_binary_buffers(words)
    windows = sliding_window_view(np.pad(data, (0, _KEY_BYTES)), _KEY_BYTES)
    sizes = np.diff(offsets)
    return (
        windows[offsets[:-1]].view(np.uint64)
        | _PADDING.take(sizes, axis=0, mode="clip"),
        sizes <= _KEY_BYTES,
    )
