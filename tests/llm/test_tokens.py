"""Test token encoding, Elias-Fano token shards and length statistics against the reference tokenizer."""

import io
import itertools
import math
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer, normalizers
from tokenizers.pre_tokenizers import ByteLevel

from stridemill.frames import create_local_dataframe
from stridemill.llm import queries
from stridemill.llm.tokens import encoding, lengths
from stridemill.llm.tokens.elias_fano import EliasFano
from stridemill.llm.tokens.encoding import TextEncoder, read_vocabulary, vocabulary_path
from stridemill.llm.tokens.shards import (
    TokenShard,
    read_token_shards,
    write_token_shards,
)
from tests.llm.support import (
    EDGE_CASE_ROWS,
    sort_nulls_first,
    make_corpus,
    generate_text,
    make_duplicate_rows,
)
from tests.support import collect_sorted_rows

WORD_BPE_PATH = vocabulary_path("word_bpe_49k.json")
BYTE_BPE_PATH = vocabulary_path("byte_bpe_50k.json")
FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\t",
    "\x0b",
    "a",
    "The",
    "'s",
    "'",
    "é",
    "́",
    "Σ",
    " ",
    "12",
    ".",
    "&",
    "<|endoftext|>",
]


def encode_reference(tokenizer: Tokenizer, text: str | None) -> list[int]:
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("path", [WORD_BPE_PATH, BYTE_BPE_PATH])
def test_per_word_encoding_matches_full_text_encoding(path):
    encoder = TextEncoder(read_vocabulary(path))
    tokenizer = Tokenizer.from_file(path)
    assert encoder.by_word

    @given(
        st.lists(
            st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3)).map("".join),
            max_size=5,
        )
    )
    @settings(deadline=None, max_examples=200)
    def assert_matches_reference(texts):
        assert encoder.encode(pa.array(texts, pa.string())).to_pylist() == [
            encode_reference(tokenizer, t) for t in texts
        ]

    assert_matches_reference()


@pytest.mark.parametrize(
    ("part", "replacement"),
    [
        ("normalizer", normalizers.Prepend("#")),
        ("pre_tokenizer", ByteLevel(add_prefix_space=False, use_regex=False)),
    ],
)
def test_cross_word_tokenizer_falls_back_to_full_text_encoding(part, replacement):
    tokenizer = Tokenizer.from_file(BYTE_BPE_PATH)
    setattr(tokenizer, part, replacement)
    encoder = TextEncoder(tokenizer.to_str().encode())
    assert not encoder.by_word
    assert encoder.encode(pa.array(["one two"])).to_pylist() == [
        encode_reference(tokenizer, "one two")
    ]


def test_word_cache_eviction_does_not_change_token_ids(monkeypatch):
    monkeypatch.setattr(encoding, "MEMO_BYTES", 500)
    encoder = TextEncoder(read_vocabulary(WORD_BPE_PATH))
    tokenizer = Tokenizer.from_file(WORD_BPE_PATH)
    for text in (generate_text(seed % 3, 200) for seed in range(6)):
        assert encoder.encode(pa.array([text])).to_pylist() == [
            encode_reference(tokenizer, text)
        ]


@given(
    st.lists(st.integers(0, 50) | st.integers(0, 2**64 - 1), max_size=40),
    st.integers(1, 30),
    st.data(),
)
@settings(deadline=None)
def test_elias_fano_selects_any_range_after_round_trip(values, n_copies, data):
    values = sorted(values * n_copies)
    encoded = EliasFano.read(
        io.BytesIO(EliasFano.encode(np.array(values, np.uint64)).to_bytes())
    )
    start = data.draw(st.integers(0, len(values)))
    stop = data.draw(st.integers(start, len(values)))
    assert encoded.select(0, len(values)).tolist() == values
    assert encoded.select(start, stop).tolist() == values[start:stop]


def test_elias_fano_size_is_near_theoretical_minimum():
    boundaries = np.cumsum(np.random.default_rng(0).integers(1, 2000, 100_000))
    bits_per_value = 8 * len(EliasFano.encode(boundaries).to_bytes()) / len(boundaries)
    assert bits_per_value < math.log2(boundaries[-1] / len(boundaries)) + 2.2


def test_elias_fano_rejects_unsorted_values_and_out_of_bounds_ranges():
    with pytest.raises(ValueError):
        EliasFano.encode(np.array([2, 1]))
    with pytest.raises(IndexError):
        EliasFano.encode(np.array([1, 2])).select(1, 3)


@pytest.mark.parametrize("end_id", [1, 70_000])
def test_edge_case_documents_round_trip_through_multiple_shards(
    spark, configure, tmp_path, end_id
):
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.shuffle.partitions": "3",
        }
    )
    rows = EDGE_CASE_ROWS + [
        (100 - seed, generate_text(seed, 80)) for seed in range(30)
    ]
    output_dir = tmp_path / "a folder"
    docs_df = make_corpus(spark, rows).withColumn("start", F.lit("mine"))
    manifest_df = write_token_shards(
        docs_df, str(output_dir), WORD_BPE_PATH, end_id, shard_tokens=900
    )
    (output_dir / "shards" / "of-a-lost-attempt.ids").write_bytes(b"\0\0")
    stored_rows = (
        read_token_shards(spark, str(output_dir)).toArrow().sort_by("start").to_pylist()
    )

    tokenizer = Tokenizer.from_file(WORD_BPE_PATH)
    expected = [
        (row[0], [*encode_reference(tokenizer, row[1]), end_id]) for row in rows
    ]
    actual = [
        (row["doc_id"], np.frombuffer(row["ids"], "<u4").tolist())
        for row in stored_rows
    ]
    assert sort_nulls_first(actual) == sort_nulls_first(expected)
    assert [doc_id for doc_id, _ in actual] == [
        doc_id for doc_id, _ in sort_nulls_first(expected)
    ]
    assert [row["start"] for row in stored_rows] == [
        0,
        *itertools.accumulate(row["n_tokens"] for row in stored_rows[:-1]),
    ]

    entries = manifest_df.orderBy("start").collect()
    last_shard = TokenShard(str(output_dir / "shards" / entries[-1]["name"]))
    assert len(entries) > 3
    assert (
        last_shard.ids(len(last_shard) - 1, len(last_shard)).tolist() == actual[-1][1]
    )


def test_duplicate_rows_are_written_by_multiple_tasks(spark, configure, tmp_path):
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.shuffle.partitions": "4",
        }
    )
    manifest_df = write_token_shards(
        make_duplicate_rows(spark, "one two", 1600), str(tmp_path), WORD_BPE_PATH, 1
    )
    assert (
        max(n_docs for (n_docs,) in collect_sorted_rows(manifest_df, "n_docs")) <= 800
    )
    assert collect_sorted_rows(read_token_shards(spark, str(tmp_path)), "start") == [
        (start,) for start in range(0, 4800, 3)
    ]


def test_empty_corpus_has_no_shards_and_empty_length_statistics(spark, tmp_path):
    assert (
        write_token_shards(
            make_corpus(spark, []), str(tmp_path), WORD_BPE_PATH, 1
        ).count()
        == 0
    )
    assert read_token_shards(spark, str(tmp_path)).count() == 0
    histogram_df = lengths.length_histogram(
        lengths.with_token_counts(make_corpus(spark, []), WORD_BPE_PATH)
    )
    assert collect_sorted_rows(histogram_df) == []
    assert collect_sorted_rows(lengths.corpus_totals(histogram_df)) == [(0, 0)]
    assert collect_sorted_rows(lengths.length_quantiles(histogram_df, [0.5])) == [
        (0.5, None)
    ]


def test_counts_tokens_for_all_edge_case_documents(spark):
    tokenizer = Tokenizer.from_file(BYTE_BPE_PATH)
    counts_df = lengths.with_token_counts(
        make_corpus(spark, EDGE_CASE_ROWS).withColumn("n_tokens", F.lit("mine")),
        BYTE_BPE_PATH,
    )
    expected = [
        (row[0], len(encode_reference(tokenizer, row[1]))) for row in EDGE_CASE_ROWS
    ]
    assert collect_sorted_rows(counts_df, "doc_id", "n_tokens") == sort_nulls_first(
        expected
    )


def test_histogram_totals_quantiles_and_truncation_match_numpy(spark):
    sizes = np.concatenate(
        [np.random.default_rng(1).integers(0, 5000, 170), [0] * 5, [700] * 25]
    )
    counts_df = create_local_dataframe(
        spark, [(int(size),) for size in sizes], "n_tokens bigint"
    )
    histogram_df = lengths.length_histogram(counts_df).cache()
    for row in histogram_df.collect():
        assert row["truncated_tokens"] == np.minimum(sizes, row["n_tokens"]).sum()
        assert row["share_at_most"] == pytest.approx((sizes <= row["n_tokens"]).mean())
    probabilities = [0.0, 0.1, 0.25, 0.5, 0.99, 1.0]
    limits = [0, 1, 700, 2048, 10_000]
    assert collect_sorted_rows(lengths.corpus_totals(histogram_df)) == [
        (200, sizes.sum())
    ]
    assert collect_sorted_rows(
        lengths.length_quantiles(histogram_df, probabilities)
    ) == [(p, np.quantile(sizes, p, method="inverted_cdf")) for p in probabilities]
    assert collect_sorted_rows(lengths.truncated_totals(histogram_df, limits)) == [
        (
            limit,
            (sizes > limit).sum(),
            np.minimum(sizes, limit).sum(),
            np.maximum(sizes - limit, 0).sum(),
        )
        for limit in limits
    ]


def test_token_queries_match_tokenizer_on_sample_corpus(spark, small_dir):
    tokenizer = Tokenizer.from_file(WORD_BPE_PATH)
    docs = pq.read_table(f"{small_dir}/documents.parquet").sort_by("doc_id").to_pylist()
    encoded_docs = [
        np.array([*encode_reference(tokenizer, doc["text"]), 1], "<u4") for doc in docs
    ]
    starts = [0, *itertools.accumulate(map(len, encoded_docs))]
    expected = [
        (doc["doc_id"], start, len(token_ids), zlib.crc32(token_ids))
        for doc, start, token_ids in zip(docs, starts, encoded_docs)
    ]
    assert collect_sorted_rows(queries.token_shards(spark, small_dir)) == expected
    length_counts = Counter(len(token_ids) - 1 for token_ids in encoded_docs)
    assert collect_sorted_rows(
        queries.token_lengths(spark, small_dir), "n_tokens", "n_docs"
    ) == sorted(length_counts.items())
