"""Elias-Fano encoding of a non-decreasing integer sequence, with a sampled select index.

``n`` values below ``u`` take about ``2 + log2(u / n)`` bits each. The low bits of every value are
packed unchanged. The value at index ``i`` sets bit ``i + (its high bits)`` of a bit vector, so its
high bits can be recovered from the position of the i-th set bit. Every 256th position is stored in
32 bits, and a lookup scans only from the nearest preceding sample.
"""

import struct
from dataclasses import dataclass

import numpy as np

SELECT_STEP = 256
MAX_VALUES = 1 << 30

# Number of values, bytes of the high bit vector, low bits per value.
_HEADER_FORMAT = "<IIB"


@dataclass(frozen=True)
class EliasFano:
    """An encoded sequence of unsigned 64-bit integers."""

    count: int
    low_width: int
    samples: np.ndarray
    high: np.ndarray
    low: np.ndarray

    @classmethod
    def encode(cls, values: np.ndarray) -> "EliasFano":
        """Encode non-decreasing values."""
        values = np.asarray(values, np.uint64)
        count = len(values)
        if count > MAX_VALUES or np.any(values[1:] < values[:-1]):
            raise ValueError(
                f"expected at most {MAX_VALUES:,} values in ascending order"
            )
        low_width = max((int(values[-1]) // count).bit_length() - 1, 0) if count else 0
        set_bit_positions = (values >> low_width).astype(np.int64) + np.arange(count)
        high = np.zeros(set_bit_positions.max(initial=-1) + 1, np.uint8)
        high[set_bit_positions] = 1
        low = _unpack_bits(values.astype("<u8").view(np.uint8)).reshape(count, 64)[
            :, :low_width
        ]
        packed = (np.packbits(bits, bitorder="little") for bits in (high, low))
        return cls(
            count, low_width, set_bit_positions[::SELECT_STEP].astype("<u4"), *packed
        )

    def select(self, start: int, stop: int) -> np.ndarray:
        """Return the values at indices ``start`` to ``stop - 1`` without decoding the others."""
        if not 0 <= start <= stop <= self.count:
            raise IndexError(f"values {start} to {stop} of {self.count}")
        if start == stop:
            return np.zeros(0, np.uint64)
        sample = start // SELECT_STEP
        next_sample = -(-stop // SELECT_STEP)
        from_bit = int(self.samples[sample])
        to_bit = (
            int(self.samples[next_sample])
            if next_sample < len(self.samples)
            else 8 * len(self.high)
        )
        set_bit_positions = (
            from_bit
            + np.flatnonzero(_unpack_bit_range(self.high, from_bit, to_bit))[
                start % SELECT_STEP :
            ][: stop - start]
        )
        low_bits = _unpack_bit_range(
            self.low, start * self.low_width, stop * self.low_width
        )
        low = low_bits.reshape(stop - start, self.low_width) @ (
            1 << np.arange(self.low_width, dtype=np.uint64)
        )
        return (set_bit_positions - np.arange(start, stop)).astype(
            np.uint64
        ) << self.low_width | low

    def to_bytes(self) -> bytes:
        """Serialize the header, select samples, high bits and low bits."""
        header = struct.pack(_HEADER_FORMAT, self.count, len(self.high), self.low_width)
        return b"".join(
            [header, self.samples.tobytes(), self.high.tobytes(), self.low.tobytes()]
        )

    @classmethod
    def read(cls, stream) -> "EliasFano":
        """Deserialize :meth:`to_bytes` output from a binary stream, leaving the stream positioned after it."""
        count, high_bytes, low_width = struct.unpack(
            _HEADER_FORMAT, stream.read(struct.calcsize(_HEADER_FORMAT))
        )
        sections = (
            ("<u4", -(-count // SELECT_STEP)),
            ("u1", high_bytes),
            ("u1", -(-count * low_width // 8)),
        )
        arrays = (
            np.frombuffer(stream.read(size * np.dtype(dtype).itemsize), dtype, size)
            for dtype, size in sections
        )
        return cls(count, low_width, *arrays)


def _unpack_bits(packed: np.ndarray) -> np.ndarray:
    return np.unpackbits(packed, bitorder="little")


def _unpack_bit_range(packed: np.ndarray, start: int, stop: int) -> np.ndarray:
    return _unpack_bits(packed[start // 8 : -(-stop // 8)])[start % 8 :][: stop - start]
