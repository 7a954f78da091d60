"""Tests for SimHash fingerprints, blocking recall within the Hamming radius, and benchmark leak detection."""

import itertools
import random
import re

import pyarrow.parquet as pq
import pytest
import xxhash
from pyspark.sql import functions as F

from stridemill.frames import create_local_dataframe
from stridemill.llm import queries
from stridemill.llm.corpus import BENCHMARK_SCHEMA
from stridemill.llm.decontamination import (
    FINGERPRINT_BITS,
    LeakSearchConfig,
    find_leaks,
    window_fingerprints,
    with_leaks,
)
from tests.llm.support import (
    EDGE_CASE_ROWS,
    sort_nulls_first,
    make_corpus,
    replace_words,
    generate_text,
)
from tests.support import get_physical_plan, collect_sorted_rows


def words_of(text: str) -> list[str]:
    return re.findall(r"[^\W_]+", text.lower())


def simhash(words: list[str]) -> int:
    bigrams = itertools.pairwise(word.encode() for word in words)
    hashes = [
        xxhash.xxh64_intdigest(second, xxhash.xxh64_intdigest(first, 42))
        for first, second in bigrams
    ]
    return sum(
        (2 * sum(value >> bit & 1 for value in hashes) > len(hashes)) << bit
        for bit in range(FINGERPRINT_BITS)
    )


def similarity(left: str, right: str) -> float:
    left_trigrams, right_trigrams = (
        {" ".join(w[i : i + 3]) for i in range(len(w) - 2)}
        for w in map(words_of, (left, right))
    )
    return sum(map(len, left_trigrams & right_trigrams)) / sum(
        map(len, left_trigrams | right_trigrams)
    )


def best_passage(item: str, text: str) -> tuple[float, int]:
    """Return the similarity and starting word index of the best-matching passage, found by brute force."""
    item_words = words_of(item)
    doc_words = words_of(text)
    index_pairs = itertools.product(
        range(len(doc_words) - 2), range(len(item_words) - 2)
    )
    starts = {
        i - offset
        for i, offset in index_pairs
        if doc_words[i : i + 3] == item_words[offset : offset + 3]
    }
    starts = sorted(starts | set(range(max(len(doc_words) - len(item_words), 0) + 1)))
    scored = [
        (
            similarity(item, " ".join(doc_words[max(i, 0) : i + len(item_words)])),
            max(i, 0),
        )
        for i in starts
    ]
    return max(scored, key=lambda passage: passage[0])


def apply_random_edits(item: str, n_edits: int, rng: random.Random) -> str:
    """Randomly replace, insert or delete words in an item, then pad it with synthetic text to form a test document."""
    words = words_of(item)
    for i in range(n_edits):
        position, (n_deleted, n_inserted) = rng.randrange(len(words)), rng.choice(
            [(1, 1), (1, 1), (0, 1), (1, 0)]
        )
        words[position : position + n_deleted] = [f"edit{i}"] * n_inserted
    prefix, suffix = (
        generate_text(rng.randrange(5000, 9000), rng.choice([0, rng.randrange(70)]))
        for _ in range(2)
    )
    return " ".join([prefix, *words, suffix])


@pytest.mark.parametrize("step", [1, 4])
def test_window_fingerprints_match_reference_simhash_across_tiles(spark, step):
    words = generate_text(1, 600).split() + ["same"] * 600
    sizes = [8, 20, 60]
    windows_df = window_fingerprints(
        create_local_dataframe(spark, [(words,), ([],)], "words array<string>"),
        step,
        sizes,
    )
    expected = [
        (i, n, simhash(words[i : i + n + 1]))
        for n in sizes
        for i in range(0, len(words) - n, step)
    ]
    assert collect_sorted_rows(windows_df, "start", "size", "fingerprint") == sorted(
        expected
    )
    assert not re.search("Python|Arrow|Pandas|Exchange", get_physical_plan(windows_df))


@pytest.mark.parametrize(
    "search",
    [
        LeakSearchConfig(),
        LeakSearchConfig(radius=3),
        LeakSearchConfig(radius=5, blocks=2),
    ],
)
def test_fingerprints_within_hamming_radius_share_join_key(spark, search):
    rng = random.Random(0)
    originals = [rng.getrandbits(FINGERPRINT_BITS) for _ in range(500)]
    flip_masks = [
        sum(1 << bit for bit in rng.sample(range(FINGERPRINT_BITS), search.radius))
        for _ in originals
    ]

    def build_join_keys(fingerprints):
        fingerprints_df = create_local_dataframe(
            spark, enumerate(fingerprints), "pair int, fingerprint bigint"
        )
        return search.with_keys(fingerprints_df.withColumn("rung", F.lit(3))).select(
            "pair", "key"
        )

    variants_df = build_join_keys(originals).withColumn(
        "flip", F.explode(search.flips(search.radius))
    )
    variants_df = variants_df.withColumn("key", F.expr("key ^ flip"))
    matched_df = variants_df.join(
        build_join_keys([value ^ mask for value, mask in zip(originals, flip_masks)]),
        ["pair", "key"],
    )
    assert matched_df.select("pair").distinct().count() == len(originals)


@pytest.mark.parametrize(
    ("search", "index_rows"),
    [(LeakSearchConfig(), 300), (LeakSearchConfig(exhaustive=False), 25_000)],
)
def test_sharded_index_finds_leaks_at_any_offset_and_ignores_partial_quotes(
    spark, search, index_rows
):
    items = {size: generate_text(size, size) for size in (12, 14, 27, 40, 59, 700)}
    rows, expected = [], []
    for size, item in items.items():
        for offset in (0, 1, 2, 3, 250, 263, 318):
            expected.append((len(rows), size, 1.0, offset))
            rows.append(
                f"{generate_text(1000 + offset, offset)}\n{item.upper().replace(' ', '!! ')} {generate_text(2000, offset % 7)}"
            )
    for edited_item in (
        replace_words(items[40], 3),
        replace_words(items[40], 20),
        replace_words(items[40], 30, 36),
    ):
        expected.append(
            (len(rows), 40, pytest.approx(similarity(items[40], edited_item)), 9)
        )
        rows.append(f"{generate_text(3000, 9)} {edited_item} {generate_text(3001, 30)}")
    words = items[59].split()
    rows += [
        f"{generate_text(4000, 50)} {' '.join(words[:28])} {generate_text(4001, 50)}",
        " ".join(reversed(words)),
    ]
    leaks_df = find_leaks(
        make_corpus(spark, rows),
        create_local_dataframe(spark, items.items(), BENCHMARK_SCHEMA),
        search,
        index_rows,
    )
    assert (
        collect_sorted_rows(leaks_df, "doc_id", "item_id", "similarity", "first_word")
        == expected
    )


def test_leaks_with_random_edits_match_brute_force(spark):
    rng = random.Random(0)
    items = {size: generate_text(size, size) for size in range(10, 60)} | {
        0: " ".join(3 * [generate_text(0, 7)])
    }
    edited_items = [
        (item_id, apply_random_edits(item, n_edits, rng))
        for item_id, item in items.items()
        for n_edits in range(1, 9)
    ]
    best_matches = [
        (doc_id, item_id, *best_passage(items[item_id], text))
        for doc_id, (item_id, text) in enumerate(edited_items)
    ]
    expected = [row for row in best_matches if row[2] >= 0.5]
    leaks_df = find_leaks(
        make_corpus(spark, [text for _, text in edited_items]),
        create_local_dataframe(spark, items.items(), BENCHMARK_SCHEMA),
    )
    assert 150 < len(expected) < len(edited_items) - 100
    assert (
        collect_sorted_rows(leaks_df, "doc_id", "item_id", "similarity", "first_word")
        == expected
    )


def test_handles_edge_case_documents_and_benchmark_items(spark):
    short_item, long_item = (
        " ".join(generate_text(seed, 70).split()[20:end])
        for seed, end in ((902, 25), (904, 50))
    )
    items = [
        (1, None),
        (2, ""),
        (3, "word"),
        (4, short_item),
        (4, short_item),
        (5, long_item),
        (None, generate_text(901, 30)),
    ]
    docs_df = make_corpus(spark, EDGE_CASE_ROWS).withColumns(
        {"similarity": F.lit("mine"), "key": F.lit(1), "item_id": F.lit(2)}
    )
    result_df = with_leaks(
        docs_df, create_local_dataframe(spark, items, BENCHMARK_SCHEMA)
    )
    item_ids_by_text = {
        generate_text(902, 70): [4],
        generate_text(904, 65): [5],
        generate_text(901, 60): [],
    }
    expected = [
        (row[0], row[1] in item_ids_by_text, item_ids_by_text.get(row[1], []), 1)
        for row in EDGE_CASE_ROWS
    ]
    assert collect_sorted_rows(
        result_df, "doc_id", "contaminated", "item_ids", "key"
    ) == sort_nulls_first(expected)


def test_empty_tables_have_no_leaks(spark):
    assert (
        with_leaks(
            make_corpus(spark, []),
            create_local_dataframe(
                spark, [(1, generate_text(1, 20))], BENCHMARK_SCHEMA
            ),
        ).count()
        == 0
    )
    unmatched_df = with_leaks(
        make_corpus(spark, [generate_text(1, 20)]),
        create_local_dataframe(spark, [], BENCHMARK_SCHEMA),
    )
    assert collect_sorted_rows(unmatched_df, "contaminated", "similarity") == [
        (False, 0.0)
    ]


def test_sample_corpus_leaks_match_substring_search(spark, data_dir):
    docs, items = (
        pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()
        for name in ("documents", "benchmark")
    )
    passages = [" ".join(words_of(item["text"])) for item in items]
    texts = {doc["doc_id"]: " ".join(words_of(doc["text"] or "")) for doc in docs}
    expected_ids = {
        doc_id
        for doc_id, text in texts.items()
        if any(passage in text for passage in passages)
    }
    contaminated_df = queries.benchmark_leaks(spark, data_dir).where("contaminated")
    assert (
        expected_ids
        and {row["doc_id"] for row in contaminated_df.collect()} == expected_ids
    )
