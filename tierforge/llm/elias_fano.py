"""Elias-Fano encoding: stores a non-decreasing sequence in near-minimal space with random access.

Each of ``n`` values below ``u`` is split into low and high bits. The low ``log2(u / n)`` bits are
bit-packed. The high bits are unary-encoded by setting bit ``high + index`` of a shared bit vector.
This takes about ``2 + log2(u / n)`` bits per value. Values are decoded with a *select* query, which
finds the position of the index-th set bit by scanning from the preceding sampled position.
"""

import struct
from dataclasses import dataclass

import numpy as np

_SAMPLE_INTERVAL = 256

# Header fields: value count, first value, low-bit width, unary vector size in bytes.
_HEADER = struct.Struct("<IqBI")


@dataclass(frozen=True)
class EliasFano:
    """An encoded sequence of 64-bit integers. Supports indexing and bulk reads via ``decode``."""

    count: int
    base: int
    low_width: int
    low: np.ndarray
    high: np.ndarray
    samples: np.ndarray

    @classmethod
    def encode(cls, values: np.ndarray) -> "EliasFano":
        values = np.asarray(values, np.int64)
        if (values[1:] < values[:-1]).any():
            raise ValueError("Values must not decrease")
        count = len(values)
        base = int(values[0]) if len(values) else 0
        relative_values = values.view(np.uint64) - np.uint64(base % (1 << 64))
        width = max(
            (int(relative_values.max(initial=0)) // max(count, 1)).bit_length() - 1, 0
        )
        low = np.empty((count, width), np.uint8)
        for bit in range(width):
            low[:, bit] = relative_values >> bit & 1
        positions = (relative_values >> width).astype(np.int64) + np.arange(count)
        high = np.zeros(positions.max(initial=-1) + 1, np.uint8)
        high[positions] = 1
        samples = positions[::_SAMPLE_INTERVAL].astype("<u4")
        return cls(
            count, base, width, _pack_bits(low.ravel()), _pack_bits(high), samples
        )

    @classmethod
    def from_bytes(cls, data: bytes, offset: int = 0) -> tuple["EliasFano", int]:
        """Deserialize the sequence at ``offset`` and return it with the next unread offset."""
        count, base, width, high_bytes = _HEADER.unpack_from(data, offset)
        offset += _HEADER.size
        low_bytes = -(-count * width // 8)
        n_samples = -(-count // _SAMPLE_INTERVAL)
        arrays = []
        for dtype, size in ("u1", low_bytes), ("u1", high_bytes), ("<u4", n_samples):
            arrays.append(np.frombuffer(data, dtype, size, offset))
            offset += arrays[-1].nbytes
        return cls(count, base, width, *arrays), offset

    def to_bytes(self) -> bytes:
        header = _HEADER.pack(self.count, self.base, self.low_width, len(self.high))
        return (
            header + self.low.tobytes() + self.high.tobytes() + self.samples.tobytes()
        )

    def __len__(self) -> int:
        return self.count

    def __getitem__(self, index: int) -> int:
        if not 0 <= index < self.count:
            raise IndexError(index)
        return int(self.decode(index, index + 1)[0])

    def decode(self, start: int = 0, stop: int | None = None) -> np.ndarray:
        """Decode values ``start .. stop - 1``, reading only the bits between enclosing samples."""
        stop = self.count if stop is None else min(stop, self.count)
        if start >= stop:
            return np.empty(0, np.int64)
        relative_values = (self._select(start, stop) - np.arange(start, stop)).astype(
            np.uint64
        )
        width = self.low_width
        low = _unpack_bits(self.low, start * width, stop * width).reshape(
            stop - start, width
        )
        for bit in reversed(range(width)):
            relative_values = relative_values << 1 | low[:, bit]
        return (relative_values + np.uint64(self.base % (1 << 64))).view(np.int64)

    def _select(self, start: int, stop: int) -> np.ndarray:
        """Return the positions of set bits with ranks ``start .. stop - 1`` in the unary vector."""
        start_sample = start // _SAMPLE_INTERVAL
        stop_sample = -(-stop // _SAMPLE_INTERVAL)
        start_bit = int(self.samples[start_sample])
        stop_bit = (
            int(self.samples[stop_sample])
            if stop_sample < len(self.samples)
            else 8 * len(self.high)
        )
        positions = start_bit + np.flatnonzero(
            _unpack_bits(self.high, start_bit, stop_bit)
        )
        return positions[start % _SAMPLE_INTERVAL :][: stop - start]


def _pack_bits(bits: np.ndarray) -> np.ndarray:
    return np.packbits(bits, bitorder="little")


def _unpack_bits(packed: np.ndarray, start: int, stop: int) -> np.ndarray:
    bits = np.unpackbits(packed[start // 8 : -(-stop // 8)], bitorder="little")
    return bits[start % 8 :][: stop - start]
