"""Train the window network on a full corpus and use it to score documents."""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stridemill.frames import collect_bounded
from stridemill.layout import SEED
from stridemill.llm.batches import (
    binary_array,
    flatten_bytes,
    apply_arrow_kernel,
    with_text_results,
)
from stridemill.llm.corpus import (
    broadcast_keys_if_small,
    shields_columns,
    materialize,
    text_or_empty,
    with_row_numbers,
)
from stridemill.llm.language_model.network import WindowNetwork
from stridemill.llm.language_model.vocabulary import Vocabulary
from stridemill.operators.ranking import max_group_size

SHARD_TOKENS = 1 << 19

# Weights are averaged as fixed-point integers so the result does not depend on summation order.
_SCALE = 1 << 24


@dataclass(frozen=True)
class MaskedLanguageModel:
    """Predicts each word from its left and right context. Text is split on ASCII whitespace, with A-Z lowercased."""

    vocabulary: Vocabulary
    network: WindowNetwork

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        reach: int = 2,
        side: int = 32,
        embedding: int = 16,
        hidden: int = 32,
        epochs: int = 1,
        syncs: int = 4,
        rate: float = 0.005,
        shard_tokens: int = SHARD_TOKENS,
        seed: int = SEED,
    ) -> "MaskedLanguageModel":
        """Train a network with ``side * side`` slots on every token of every document, once per epoch.

        Documents are hash-partitioned into shards of about ``shard_tokens`` tokens. Each shard trains a
        replica of the network, and an aggregation averages the replicas ``syncs`` times per epoch
        (McDonald, Hall and Mann, 2010). Only the average is collected to the driver. The model does not
        depend on the input partitioning. It remains untrained if the corpus has no words.
        """
        if not 2 <= side < 256:
            raise ValueError("side must lie between 2 and 255")
        vocabulary = Vocabulary.count(docs, side * side)
        network = WindowNetwork.untrained(
            vocabulary.slot_counts, reach, embedding, hidden, seed
        )

        def encode_batch(texts: pa.Array) -> pa.Array:
            slots, _, offsets = vocabulary.encode(texts)
            return binary_array(slots, slots.itemsize * offsets)

        n_shards = syncs * max(math.ceil(vocabulary.n_tokens / shard_tokens / syncs), 1)
        encoded = assign_shards(
            docs, apply_arrow_kernel(encode_batch, text_or_empty(), "binary"), n_shards
        )
        for step in range(epochs * syncs):
            step_shards = encoded.where(
                (F.col("shard") % syncs == step % syncs) & (F.length("slots") > 0)
            )
            network = _train_and_average_replicas(
                network, step_shards, rate / math.sqrt(1 + step), seed + step
            )
        return cls(vocabulary, network)

    def score(self, docs: DataFrame) -> DataFrame:
        """Add ``n_tokens``, ``pseudo_log_likelihood`` and ``pseudo_perplexity``.

        The log-likelihood is the sum of the natural logs of all words' conditional probabilities.
        A shared slot's probability is split among its words in proportion to their counts, via a join with the corpus counts.
        Null texts and texts with no words have 0 tokens, a log-likelihood of 0 and a null perplexity.
        """

        def score_batch(texts: pa.Array) -> pa.StructArray:
            slots, in_slot_log_probs, offsets = self.vocabulary.encode(texts)
            log_probs = (
                self.network.log_probabilities(slots, offsets) + in_slot_log_probs
            )
            totals = np.bincount(
                np.repeat(np.arange(len(texts)), np.diff(offsets)),
                log_probs,
                len(texts),
            ).astype(float)
            return pa.StructArray.from_arrays(
                [np.diff(offsets), totals], ["n_tokens", "pseudo_log_likelihood"]
            )

        scored = with_text_results(
            docs, score_batch, "n_tokens bigint, pseudo_log_likelihood double"
        )
        scored = _with_leave_one_out_likelihood(scored, docs, self.vocabulary)
        return scored.withColumn(
            "pseudo_perplexity",
            F.exp(-F.try_divide("pseudo_log_likelihood", "n_tokens")),
        )


def assign_shards(docs: DataFrame, slots: Column, n_shards: int) -> DataFrame:
    """Materialize each row's ``slots`` and assign its ``shard`` by hash. Duplicate rows are assigned independently."""
    encoded = materialize(
        docs.select(F.xxhash64("doc_id", "text").alias("ticket"), slots.alias("slots"))
    )
    if (max_copies := max_group_size(encoded, ["ticket"])) > 1:
        numbered = with_row_numbers(encoded, ["ticket"], [], max_copies)
        encoded = materialize(
            numbered.select(F.xxhash64("ticket", "number").alias("ticket"), "slots")
        )
    return encoded.select(F.pmod("ticket", F.lit(n_shards)).alias("shard"), "slots")


@shields_columns
def _with_leave_one_out_likelihood(
    scored: DataFrame, docs: DataFrame, vocabulary: Vocabulary
) -> DataFrame:
    join_key = F.xxhash64(text_or_empty())
    gains = broadcast_keys_if_small(
        materialize(vocabulary.count_gains(docs, join_key)).toDF("_key", "_gain")
    )
    joined = scored.withColumn("_key", join_key).join(gains, "_key", "left")
    log_likelihood = F.col("pseudo_log_likelihood") + F.coalesce("_gain", F.lit(0.0))
    return joined.withColumn("pseudo_log_likelihood", log_likelihood).drop(
        "_key", "_gain"
    )


def _train_and_average_replicas(
    network: WindowNetwork, encoded: DataFrame, rate: float, seed: int
) -> WindowNetwork:
    def train_replica(shard: pa.Table) -> pa.Table:
        data, offsets = flatten_bytes(shard["slots"].combine_chunks().sort())
        weights = network.trained(
            data.view(np.uint16), offsets // 2, rate, seed
        ).flat_weights()
        return pa.table(
            {
                "number": np.arange(len(weights)),
                "weight": np.rint(weights * _SCALE).astype(np.int64),
            }
        )

    replica_weights = encoded.groupBy("shard").applyInArrow(
        train_replica, "number bigint, weight bigint"
    )
    mean_weights = replica_weights.groupBy("number").agg(
        (F.sum("weight") / F.count("*") / _SCALE).alias("weight")
    )
    collected = collect_bounded(
        mean_weights, len(network.flat_weights()), "the averaged network"
    ).sort_by("number")
    return (
        network.with_flat_weights(collected["weight"].to_numpy())
        if len(collected)
        else network
    )
