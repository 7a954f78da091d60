"""Tests for the masked language model: normalized probabilities, bidirectional context, and scoring of unseen text."""

import random
from collections import Counter
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from stridemill.llm import queries
from stridemill.llm.language_model import MaskedLanguageModel
from stridemill.llm.language_model.network import WindowNetwork
from stridemill.llm.language_model.scoring import assign_shards
from stridemill.llm.language_model.vocabulary import UNSEEN_COUNT
from stridemill.operators import ranking
from tests.llm.support import (
    EDGE_CASE_ROWS,
    assert_gradients,
    sort_nulls_first,
    make_corpus,
    make_duplicate_rows,
)
from tests.support import collect_sorted_rows

SETTINGS = {"side": 6, "syncs": 2, "rate": 0.03, "shard_tokens": 30_000}


def bracketed(seed: int) -> str:
    """Generate pairs like "(3 3)", where predicting the first token needs right context and the second left context."""
    return " ".join(
        f"({digit} {digit})" for digit in random.Random(seed).choices(range(10), k=100)
    )


def shuffle_words(text: str) -> str:
    return " ".join(random.Random(0).sample(text.split(), len(text.split())))


def tokenize_words(text: str | None) -> list[bytes]:
    return (text or "").encode().lower().split()


def reference_log_likelihood(
    model: MaskedLanguageModel, word_counts: Counter, text: str | None
) -> float:
    slots, _, offsets = model.vocabulary.encode(pa.array([text or ""]))
    within_slot_probs = [
        word_counts.get(word, UNSEEN_COUNT) for word in tokenize_words(text)
    ] / model.vocabulary.slot_counts[slots]
    return (
        model.network.log_probabilities(slots, offsets) + np.log(within_slot_probs)
    ).sum()


@pytest.fixture(scope="module")
def model(spark):
    return MaskedLanguageModel.fit(
        make_corpus(spark, map(bracketed, range(600))), **SETTINGS
    )


@pytest.fixture
def random_network():
    rng = np.random.default_rng(0)
    network = WindowNetwork.untrained(
        rng.integers(1, 99, 16), reach=2, embedding=3, hidden=5, seed=0
    )
    return replace(
        network,
        weights={
            name: rng.normal(size=values.shape)
            for name, values in network.weights.items()
        },
    )


def test_masked_token_probabilities_sum_to_one(random_network):
    sequences = np.array([[3, 7, slot, 1, 15] for slot in range(16)], np.uint16)
    log_probs = random_network.log_probabilities(sequences.ravel(), np.arange(0, 81, 5))
    assert np.exp(log_probs[2::5]).sum() == pytest.approx(1)


def test_gradients_match_finite_differences(random_network):
    contexts = np.random.default_rng(1).integers(17, size=(16, 4))
    targets = np.arange(16)

    def compute_loss() -> float:
        row_probs, column_probs, *_ = random_network.forward(contexts, targets)
        return -np.log(
            row_probs[targets // 4, targets] * column_probs[targets % 4, targets]
        ).sum()

    assert_gradients(
        compute_loss,
        random_network.weights,
        random_network.gradients(contexts, targets),
    )


def test_predicts_unseen_text_from_left_and_right_context(model):
    slots, _, offsets = model.vocabulary.encode(pa.array([bracketed(9000)]))
    probabilities = np.exp(model.network.log_probabilities(slots, offsets))
    assert model.vocabulary.n_tokens == 600 * 200
    assert probabilities[::2].mean() > 0.8 and probabilities[1::2].mean() > 0.8


def test_unseen_text_has_lower_perplexity_than_shuffled_or_unknown_words(spark, model):
    texts = [bracketed(9001), shuffle_words(bracketed(9001)), "words it has never met"]
    ordered, shuffled, unknown = collect_sorted_rows(
        model.score(make_corpus(spark, texts)), "doc_id", "pseudo_perplexity"
    )
    assert 10 * ordered[1] < shuffled[1] < unknown[1]


def test_rare_words_are_scored_by_exact_count_in_large_vocabulary(spark):
    texts = [" ".join(f"w{row}x{i}" for i in range(3000)) for row in range(100)]
    texts += texts[:10] + 3 * texts[:2]
    fitted_model = MaskedLanguageModel.fit(make_corpus(spark, texts), **SETTINGS)
    word_counts = Counter(word for text in texts for word in tokenize_words(text))
    eval_texts = [f"w{row}x{i}" for row in (0, 5, 50, 500) for i in range(20)] + 2 * [
        "w5x1 W5X1 w50x1 w500x1"
    ]
    scores = collect_sorted_rows(
        fitted_model.score(make_corpus(spark, eval_texts)),
        "doc_id",
        "pseudo_log_likelihood",
    )
    expected = [
        reference_log_likelihood(fitted_model, word_counts, text) for text in eval_texts
    ]
    assert [score for _, score in scores] == pytest.approx(expected, rel=1e-5)


def test_training_is_independent_of_partitioning(spark, model):
    refitted_model = MaskedLanguageModel.fit(
        make_corpus(spark, map(bracketed, range(600))).repartition(5), **SETTINGS
    )
    assert np.array_equal(
        refitted_model.network.flat_weights(), model.network.flat_weights()
    )


def test_duplicate_row_sharding_is_balanced_and_independent_of_partitioning(
    spark, monkeypatch
):
    def get_shard_sizes(partitions: int) -> list[int]:
        sharded_df = assign_shards(
            make_duplicate_rows(spark, "a b", 2000, partitions), F.col("text"), 4
        )
        return [
            size for _, size in collect_sorted_rows(sharded_df.groupBy("shard").count())
        ]

    sizes = get_shard_sizes(3)
    assert sum(sizes) == 2000 and max(sizes) < 600
    monkeypatch.setattr(ranking, "WINDOW_ROWS", 10)
    assert get_shard_sizes(8) == sizes


def test_fits_edge_case_documents_and_scores_them_independently(spark):
    docs_df = make_corpus(spark, EDGE_CASE_ROWS).withColumns(
        {"n_tokens": F.lit("mine"), "shard": F.lit(1)}
    )
    fitted_model = MaskedLanguageModel.fit(docs_df, **SETTINGS)
    word_counts = Counter(
        word for row in EDGE_CASE_ROWS for word in tokenize_words(row[1])
    )

    def score_document(text: str | None) -> tuple:
        return len((text or "").split()), reference_log_likelihood(
            fitted_model, word_counts, text
        )

    scored_rows = collect_sorted_rows(
        fitted_model.score(docs_df),
        "doc_id",
        "n_tokens",
        "pseudo_log_likelihood",
        "pseudo_perplexity",
    )
    expected = sort_nulls_first(
        (row[0], *score_document(row[1])) for row in EDGE_CASE_ROWS
    )
    for actual, (doc_id, n_tokens, log_likelihood) in zip(
        scored_rows, expected, strict=True
    ):
        perplexity = (
            pytest.approx(np.exp(-log_likelihood / n_tokens), rel=1e-4)
            if n_tokens
            else None
        )
        assert actual == (
            doc_id,
            n_tokens,
            pytest.approx(log_likelihood, rel=1e-5),
            perplexity,
        )


def test_empty_corpus_has_no_scores(spark):
    assert (
        MaskedLanguageModel.fit(make_corpus(spark, []), **SETTINGS)
        .score(make_corpus(spark, []))
        .count()
        == 0
    )


def test_symbol_heavy_text_has_high_perplexity_in_sample_corpus(spark, data_dir):
    scores = dict(
        collect_sorted_rows(
            queries.pseudo_likelihoods(spark, data_dir), "doc_id", "pseudo_perplexity"
        )
    )
    docs = [
        doc
        for doc in pq.read_table(f"{data_dir}/documents.parquet").to_pylist()
        if doc["text"]
    ]
    symbol_scores, other_scores = (
        [scores[doc["doc_id"]] for doc in docs if ("$$$" in doc["text"]) == has_symbols]
        for has_symbols in (True, False)
    )
    assert np.median(symbol_scores) > np.quantile(other_scores, 0.9)
