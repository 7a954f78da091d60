"""Exact corpus word counts and the mapping from words to the network's vocabulary slots.

The most frequent words get dedicated slots, and the rest are hashed into shared slots. The network predicts
slots; a word's probability within its slot comes from its count, looked up in a distributed table.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stridemill.frames import collect_bounded
from stridemill.llm.batches import SLICE_BYTES, slice_batches
from stridemill.llm.corpus import materialize, text_or_empty
from stridemill.llm.words import hash_words, mix64

# Pseudocount for out-of-vocabulary words, added to every shared slot.
UNSEEN_COUNT = 0.1

# Logarithms are summed as fixed-point integers so the result does not depend on summation order.
_SCALE = 1 << 24


@dataclass(frozen=True)
class Vocabulary:
    """``frequent`` holds word hashes by slot; ``counts`` is a materialized table of each ``word`` hash and its count ``n``."""

    frequent: np.ndarray
    slot_counts: np.ndarray
    counts: DataFrame
    n_tokens: int

    @classmethod
    def count(cls, docs: DataFrame, n_slots: int) -> "Vocabulary":
        """Count all words in the corpus and assign up to three quarters of the slots to the most frequent."""
        partial_counts = docs.select(text_or_empty().alias("text")).mapInArrow(
            _count_words, "word bigint, n bigint"
        )
        counts = materialize(partial_counts.groupBy("word").agg(F.sum("n").alias("n")))
        top_words = (
            counts.orderBy(F.desc("n"), "word").limit(3 * n_slots // 4).toArrow()
        )
        top_words = top_words.sort_by([("n", "descending"), ("word", "ascending")])
        top_hashes = top_words["word"].to_numpy()
        top_counts = top_words["n"].to_numpy()

        n_shared = n_slots - len(top_hashes)
        counts_by_slot = counts.groupBy(
            F.pmod("word", F.lit(n_shared)).alias("slot")
        ).agg(F.sum("n").alias("n"))
        collected = collect_bounded(
            counts_by_slot, n_shared, "the table of shared slots"
        )
        slot_totals = np.bincount(
            collected["slot"].to_numpy(), collected["n"].to_numpy(), n_shared
        )
        shared_counts = (
            slot_totals
            - np.bincount(top_hashes % n_shared, top_counts, n_shared)
            + UNSEEN_COUNT
        )
        return cls(
            top_hashes,
            np.concatenate([top_counts, shared_counts]),
            counts,
            int(slot_totals.sum()),
        )

    def __getstate__(self) -> dict:
        """Exclude the ``counts`` DataFrame when pickling; tasks access word counts through a join."""
        return {**vars(self), "counts": None}

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each word's slot, its log-probability within that slot, and the text boundary offsets.

        Words in shared slots are treated as unseen here; :meth:`count_gains` computes the correction.
        """
        words, offsets = _words(texts)
        slots = pd.Index(self.frequent).get_indexer(words)
        rare_indices = np.flatnonzero(slots < 0)
        slots[rare_indices] = len(self.frequent) + words[rare_indices] % (
            len(self.slot_counts) - len(self.frequent)
        )
        in_slot_log_probs = np.zeros(len(words))
        in_slot_log_probs[rare_indices] = np.log(UNSEEN_COUNT / self.slot_counts)[
            slots[rare_indices]
        ]
        return slots.astype(np.uint16), in_slot_log_probs, offsets

    def count_gains(self, docs: DataFrame, key: Column) -> DataFrame:
        """Compute the log-probability ``gain`` per integer ``key`` from using actual counts for words in shared slots.

        Rows with the same key must have the same text. Texts with no gain are omitted.
        """

        def count_rare_words(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in slice_batches(batches, "text"):
                words, offsets = _words(batch["text"])
                is_rare = pd.Index(self.frequent).get_indexer(words) < 0
                if is_rare.any():
                    codes, unique_words = pd.factorize(words[is_rare])
                    rows = np.repeat(np.arange(len(batch)), np.diff(offsets))[is_rare]
                    pair_codes, counts = np.unique(
                        rows * len(unique_words) + codes, return_counts=True
                    )
                    rows, codes = np.divmod(pair_codes, len(unique_words))
                    yield pa.record_batch(
                        [batch["key"].take(rows), unique_words[codes], counts],
                        ["key", "word", "uses"],
                    )

        texts = docs.select(key.alias("key"), text_or_empty().alias("text"))
        rare_counts = texts.mapInArrow(
            count_rare_words, "key bigint, word bigint, uses bigint"
        )
        gain = F.col("uses") * F.rint(F.log(F.col("n") / UNSEEN_COUNT) * _SCALE).cast(
            "bigint"
        )
        total_gains = (
            rare_counts.join(self.counts.hint("merge"), "word")
            .groupBy("key")
            .agg(F.sum(gain).alias("sum"))
        )
        with_row_counts = total_gains.join(
            texts.groupBy("key").agg(F.count("*").alias("copies")), "key"
        )
        return with_row_counts.select(
            "key", (F.expr("sum div copies") / _SCALE).alias("gain")
        )


def _words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    words, offsets = hash_words(texts)
    return mix64(words).view(np.int64), offsets


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, "text", 16 * SLICE_BYTES):
        words = np.concatenate(
            [
                _words(sub_batch["text"])[0]
                for sub_batch in slice_batches([batch], "text")
            ]
        )
        yield pa.record_batch(list(np.unique(words, return_counts=True)), ["word", "n"])
