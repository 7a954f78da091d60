"""Shingle sets and their min-max hash signatures (Ji, Li, Yan, Tian and Zhang, 2013).

Under a random permutation, the probability that two sets have the same minimum equals their Jaccard
similarity, and the same holds for the maximum. Using both halves the number of permutations a
signature needs. The two cannot come from the same element, which slightly reduces the variance.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from stridemill.layout import SEED
from stridemill.llm.batches import expand_ranges, list_array, sizes_to_offsets
from stridemill.llm.words import hash_words, mix64

SIGNATURE_SCHEMA = (
    "n_shingles bigint, digest_high bigint, digest_low bigint, buckets array<bigint>"
)

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class Resemblance:
    """LSH settings for matching texts whose shingle sets have a Jaccard similarity of at least ``percent``.

    Signatures have ``bands`` bands of ``band_rows`` values, and texts are compared if any band matches.
    With the defaults, the false negative rate for a pair at exactly 80% is below one in a million.
    """

    shingle_words: int = 5
    percent: int = 80
    bands: int = 36
    band_rows: int = 5
    seed: int = SEED

    def __post_init__(self):
        if (
            min(self.shingle_words, self.bands, self.band_rows) < 1
            or self.bands % 2
            or not 0 < self.percent <= 100
        ):
            raise ValueError(
                "expected positive sizes, an even number of bands and a percentage above 0"
            )

    def miss_probability(self) -> float:
        """Return the probability that two texts at the similarity threshold have no matching band."""
        return (1 - (self.percent / 100) ** self.band_rows) ** self.bands

    def shingle_sets(self, texts: pa.Array) -> pa.ListArray:
        """Return the distinct 64-bit shingle hashes of each text.

        A text with fewer than ``shingle_words`` words yields one shingle, or none if it has no words.
        """
        word_hashes, word_offsets = hash_words(texts)
        n_words = np.diff(word_offsets)
        pad_size = self.shingle_words - 1
        padded = np.insert(word_hashes, np.repeat(word_offsets[1:], pad_size), 0)
        combined = padded[: len(padded) - pad_size].copy()
        for step in range(1, self.shingle_words):
            combined *= _HASH_MULTIPLIER
            combined += padded[step:][: len(combined)]
        sizes = np.maximum(n_words - pad_size, n_words > 0)
        hashes = mix64(
            combined[
                expand_ranges(
                    word_offsets[:-1] + pad_size * np.arange(len(texts)), sizes
                )
            ]
        )
        offsets = sizes_to_offsets(sizes)
        for text_hashes in np.split(hashes, offsets[1:-1]):
            text_hashes.sort()
        is_run_start = np.ones(len(hashes) + 1, bool)
        is_run_start[1:-1] = hashes[1:] != hashes[:-1]
        is_run_start[offsets] = True
        unique_indices = np.flatnonzero(is_run_start[:-1])
        return list_array(
            hashes[unique_indices].view(np.int64),
            np.searchsorted(unique_indices, offsets),
        )

    def extremes(self, hashes: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Return one signature column per non-empty set: the minima under all permutations, then the maxima."""
        n_permutations = self.bands // 2 * self.band_rows
        multipliers, increments = np.random.default_rng(self.seed).integers(
            1 << 32, size=(2, n_permutations), dtype=np.uint32
        )
        values = hashes.astype(np.uint32)
        permuted = np.empty_like(values)
        signatures = np.empty((2 * n_permutations, len(starts)), np.uint32)
        for i, (multiplier, increment) in enumerate(zip(multipliers | 1, increments)):
            np.multiply(values, multiplier, out=permuted)
            permuted += increment
            signatures[i] = np.minimum.reduceat(permuted, starts)
            signatures[n_permutations + i] = np.maximum.reduceat(permuted, starts)
        return signatures

    def sign(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's shingle count, 128-bit set digest and one LSH bucket per band (none for an empty set)."""
        sets = self.shingle_sets(texts)
        hashes = sets.values.to_numpy().view(np.uint64)
        offsets = sets.offsets.to_numpy()
        sizes = np.diff(offsets).astype(np.int64)
        starts = offsets[:-1][sizes > 0]
        digests = np.zeros((2, len(texts)), np.uint64)
        digests[:, sizes > 0] = np.add.reduceat(hashes, starts), np.add.reduceat(
            mix64(hashes), starts
        )
        bands = self.extremes(hashes, starts).reshape(
            self.bands, self.band_rows, len(starts)
        )
        buckets = np.arange(self.bands, dtype=np.uint64)[:, None] << 32
        for row in range(self.band_rows):
            buckets = mix64(buckets + bands[:, row])
        bucket_lists = list_array(
            buckets.T.ravel().view(np.int64), sizes_to_offsets((sizes > 0) * self.bands)
        )
        field_names = ["n_shingles", "digest_high", "digest_low", "buckets"]
        return pa.StructArray.from_arrays(
            [sizes, *digests.view(np.int64), bucket_lists], field_names
        )
