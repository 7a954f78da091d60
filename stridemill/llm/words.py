"""Vectorized word splitting and hashing on UTF-8 bytes."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from stridemill.llm.batches import flatten_bytes

_LONG_WORD_BYTES = 32
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective mixing function on 64-bit integers."""
    values = values ^ (values >> 30)
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> 27
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> 31
    return values


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Return the 8-byte sliding window at each position as a uint64, zero-padded at the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=(1,))


def is_white_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of ASCII whitespace bytes: space, and tab through carriage return."""
    return (data == 32) | (data - np.uint8(9) < 5)


def find_true_runs(
    mask: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end indices of each run of true values, splitting runs at ``offsets``."""
    padded = np.concatenate([[False], mask, [False]])
    before, after = padded[:-1], padded[1:]
    is_start, is_end = after > before, before > after
    is_start[offsets], is_end[offsets] = after[offsets], before[offsets]
    return np.flatnonzero(is_start), np.flatnonzero(is_end)


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each non-empty byte span."""
    windows = sliding_uint64(data)
    sizes = ends - starts
    hashes = mix64(
        windows[starts] & _LOW_BYTE_MASKS[np.minimum(sizes, 8)]
    ) + sizes.view(np.uint64)
    pending = np.flatnonzero(sizes > 8)
    for offset in range(8, _LONG_WORD_BYTES, 8):
        remaining_bytes = sizes[pending] - offset
        hashes[pending] = mix64(
            mix64(hashes[pending])
            ^ (
                windows[starts[pending] + offset]
                & _LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
            )
        )
        pending = pending[remaining_bytes > 8]
    for span in pending:
        hashes[span] = xxhash.xxh3_64_intdigest(data[starts[span] : ends[span]])
    return hashes


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Lowercase A-Z, split on ASCII whitespace, and return the word hashes and each text's offset into them."""
    data, offsets = flatten_bytes(pc.ascii_lower(texts))
    starts, ends = find_true_runs(~is_white_space(data), offsets)
    return hash_spans(data, starts, ends), np.searchsorted(starts, offsets)
