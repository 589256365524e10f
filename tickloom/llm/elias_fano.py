"""Elias-Fano encoding of sorted integers, with random access (Vigna, 2013).

``n`` values up to ``u`` take about ``2 + log2(u / n)`` bits each. The low bits of a value are stored verbatim. The high
bits are encoded by setting position ``high + index`` in a bit vector. Decoding uses a *select* query to find the n-th
set bit; sampling the position of every 256th set bit reduces this to a short scan.
"""

from __future__ import annotations

import struct
from dataclasses import dataclass
from typing import BinaryIO

import numpy as np

SAMPLE_RATE = 256

# Header fields: value count, low bits per value, and the byte lengths of the low and high arrays.
_HEADER = "<IBII"
_SAMPLE = np.dtype("<u4")


@dataclass(frozen=True)
class EliasFano:
    count: int
    low_bits: int
    low: np.ndarray
    high: np.ndarray
    samples: np.ndarray

    @classmethod
    def of(cls, values: np.ndarray) -> EliasFano:
        """Encode a non-decreasing sequence of unsigned 64-bit integers."""
        values = np.asarray(values, np.uint64)
        if (values[1:] < values[:-1]).any():
            raise ValueError("values must not decrease")
        count = len(values)
        low_bits = max(
            (int(values.max(initial=0)) // max(count, 1)).bit_length() - 1, 0
        )
        low = np.unpackbits(
            values.astype("<u8").view(np.uint8).reshape(-1, 8),
            axis=1,
            bitorder="little",
        )[:, :low_bits]
        set_bits = (values >> np.uint64(low_bits)).astype(np.int64) + np.arange(count)
        high = np.zeros(set_bits.max(initial=-1) + 1, bool)
        high[set_bits] = True
        packed = [np.packbits(bits, bitorder="little") for bits in (low, high)]
        return cls(count, low_bits, *packed, set_bits[::SAMPLE_RATE].astype(_SAMPLE))

    @classmethod
    def read(cls, source: BinaryIO) -> EliasFano:
        count, low_bits, *sizes = struct.unpack(
            _HEADER, source.read(struct.calcsize(_HEADER))
        )
        low, high = (np.frombuffer(source.read(size), np.uint8, size) for size in sizes)
        n_samples = -(-count // SAMPLE_RATE)
        return cls(
            count,
            low_bits,
            low,
            high,
            np.frombuffer(
                source.read(n_samples * _SAMPLE.itemsize), _SAMPLE, n_samples
            ),
        )

    def to_bytes(self) -> bytes:
        header = struct.pack(
            _HEADER, self.count, self.low_bits, len(self.low), len(self.high)
        )
        return b"".join(
            [header, self.low.tobytes(), self.high.tobytes(), self.samples.tobytes()]
        )

    def select(self, start: int, stop: int) -> np.ndarray:
        """Decode only the values in the index range ``[start, stop)``."""
        if not 0 <= start <= stop <= self.count:
            raise IndexError(f"{start}:{stop} is not within {self.count} values")
        if start == stop:
            return np.empty(0, np.uint64)
        start_sample, offset = divmod(start, SAMPLE_RATE)
        stop_sample = -(-stop // SAMPLE_RATE)
        start_bit = int(self.samples[start_sample])
        stop_bit = (
            int(self.samples[stop_sample])
            if stop_sample < len(self.samples)
            else 8 * len(self.high)
        )
        set_bits = (
            start_bit
            + np.flatnonzero(_unpack_bits(self.high, start_bit, stop_bit))[
                offset : offset + stop - start
            ]
        )
        high = (set_bits - np.arange(start, stop)).astype(np.uint64) << np.uint64(
            self.low_bits
        )
        low = _unpack_bits(
            self.low, start * self.low_bits, stop * self.low_bits
        ).reshape(stop - start, self.low_bits)
        return high | low @ (np.uint64(1) << np.arange(self.low_bits, dtype=np.uint64))


def _unpack_bits(packed: np.ndarray, start: int, stop: int) -> np.ndarray:
    return np.unpackbits(packed[start // 8 : -(-stop // 8)], bitorder="little")[
        start % 8 :
    ][: stop - start]
