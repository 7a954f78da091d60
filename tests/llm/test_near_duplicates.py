"""Tests that near-duplicate groups match a brute-force pairwise comparison, even with skewed buckets."""

import random
import re
import string

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from stridemill.frames import create_local_dataframe
from stridemill.llm import queries
from stridemill.llm.near_duplicates import (
    Resemblance,
    drop_near_duplicates,
    near_duplicate_groups,
)
from stridemill.llm.near_duplicates.components import EDGES_SCHEMA, connected_components
from tests.llm.support import (
    EDGE_CASE_ROWS,
    sort_nulls_first,
    make_corpus,
    replace_words,
    generate_text,
)
from tests.support import collect_sorted_rows

ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def reference_shingles(text: str | None, shingle_size: int) -> set:
    words = re.findall(
        r"[^\x20\x09-\x0D]+", (text or "").translate(ASCII_LOWERCASE_TABLE)
    )
    return {
        tuple(words[i : i + shingle_size])
        for i in range(max(len(words) - shingle_size + 1, bool(words)))
    }


def brute_force_duplicate_groups(
    texts: dict[int, str], shingle_size: int
) -> list[tuple]:
    shingles_by_id = {
        doc_id: set(map(hash, reference_shingles(text, shingle_size)))
        for doc_id, text in sorted(texts.items())
    }
    component_ids = {}
    for root in shingles_by_id:
        frontier = [] if root in component_ids else [root]
        component_ids.setdefault(root, root)
        for shingles in map(shingles_by_id.get, frontier):
            for other_id, other_shingles in shingles_by_id.items():
                if (
                    other_id not in component_ids
                    and shingles
                    and 180 * len(shingles & other_shingles)
                    >= 80 * (len(shingles) + len(other_shingles))
                ):
                    component_ids[other_id] = root
                    frontier.append(other_id)
    return [
        (doc_id, len(shingles), component_ids[doc_id], component_ids[doc_id] == doc_id)
        for doc_id, shingles in shingles_by_id.items()
    ]


def test_similarity_estimates_are_unbiased_with_lower_variance_than_minhash():
    resemblance, n_trials = Resemblance(), 4000
    elements = np.random.default_rng(0).integers(
        1 << 64, size=(n_trials, 4), dtype=np.uint64
    )
    starts = np.arange(0, 3 * n_trials, 3)
    left_signatures, right_signatures = (
        resemblance.extremes(subset.ravel(), starts)
        for subset in (elements[:, :3], elements[:, 1:])
    )
    estimates = (left_signatures == right_signatures).mean(axis=0)
    assert estimates.mean() == pytest.approx(0.5, abs=0.005)
    assert estimates.var() < 0.8 * 0.25 / len(left_signatures)
    assert resemblance.miss_probability() < 1e-6


def test_contraction_finds_connected_components_of_path_and_star_graphs(spark):
    path = random.Random(0).sample(range(100), 100)
    edges = [
        *zip(path, path[1:]),
        *((500, leaf) for leaf in range(400, 450)),
        (900, 901),
        (901, 900),
        (999, 999),
    ]
    expected = (
        [(n, 0) for n in range(100)]
        + [(n, 400) for n in (*range(400, 450), 500)]
        + [(900, 900), (901, 900)]
    )
    assert (
        collect_sorted_rows(
            connected_components(
                create_local_dataframe(spark, edges, EDGES_SCHEMA), task_edges=30
            )
        )
        == expected
    )


def test_groups_match_brute_force_with_skewed_buckets(spark):
    rng = random.Random(1)
    variants = [generate_text(1, 120)]
    for i in range(150):
        variants.append(
            replace_words(
                rng.choice(variants),
                *rng.sample(range(120), rng.randint(1, 4)),
                mark=f"x{i}-",
            )
        )
    boilerplate = [
        f"{generate_text(2, 60)} {generate_text(100 + i, rng.randint(3, 25))}"
        for i in range(80)
    ]
    at_threshold = [
        generate_text(3, 43),
        generate_text(3, 53),
        generate_text(4, 42),
        generate_text(4, 53),
    ]
    short_texts = ["One two", "one\tTWO", "one two three", "É", "é", "", None]
    texts = (
        variants
        + boilerplate
        + at_threshold
        + short_texts
        + [generate_text(5, 30)] * 120
    )
    rng.shuffle(texts)
    groups_df = near_duplicate_groups(
        make_corpus(spark, texts), Resemblance(shingle_words=4), block_sets=8
    )
    assert collect_sorted_rows(groups_df) == brute_force_duplicate_groups(
        dict(enumerate(texts)), 4
    )


def test_assigns_all_edge_case_rows_to_groups(spark):
    rows = [
        *EDGE_CASE_ROWS,
        (8, replace_words(generate_text(905, 30_000), 5, 900)),
        (9, generate_text(901, 60)),
    ]
    groups_df = near_duplicate_groups(
        make_corpus(spark, rows).withColumns({"node": F.lit(1), "kept": F.lit("mine")})
    )
    duplicate_of = {(1 << 63) - 1: 8}
    expected = [
        (
            r[0],
            len(reference_shingles(r[1], 5)),
            duplicate_of.get(r[0], r[0]),
            r[0] not in duplicate_of,
        )
        for r in rows
    ]
    assert collect_sorted_rows(groups_df) == sort_nulls_first(expected)


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    text = generate_text(1, 100)
    rows = [
        (3, text),
        (2, replace_words(text, 50)),
        (2, replace_words(text, 50)),
        (None, text),
        (7, None),
        (8, None),
        (9, "x"),
    ]
    docs_df = make_corpus(spark, rows).select(
        F.lit("mine").alias("kept"), "*", F.create_map(F.lit(1), F.lit(2)).alias("a.b")
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert collect_sorted_rows(deduplicated_df, "doc_id", "kept") == [
        (doc_id, "mine") for doc_id in (None, 2, 7, 8, 9)
    ]


def test_duplicate_ids_do_not_cause_false_or_missed_matches(spark):
    cross_id_text = "z " + generate_text(1, 100)
    unique_text = generate_text(2, 100)
    same_id_text = generate_text(3, 100)
    rows = [
        (1, cross_id_text),
        (2, replace_words(cross_id_text, 50)),
        (2, unique_text),
        (3, same_id_text),
        (3, replace_words(same_id_text, 50)),
        (4, "a"),
        (4, "b"),
    ]
    deduplicated_rows = collect_sorted_rows(
        drop_near_duplicates(make_corpus(spark, rows)), "doc_id", "text"
    )
    assert [doc_id for doc_id, _ in deduplicated_rows] == [1, 2, 3, 4, 4]
    assert deduplicated_rows[1] == (2, unique_text)


def test_heavily_duplicated_row_is_compared_once(spark):
    text = generate_text(1, 60)
    rows = [(2, text)] * 60_000 + [
        (1, replace_words(text, 59)),
        (3, generate_text(2, 60)),
    ]
    groups_df = near_duplicate_groups(make_corpus(spark, rows, partitions=6))
    assert collect_sorted_rows(groups_df.groupBy("doc_id", "component_id").count()) == [
        (1, 1, 1),
        (2, 1, 60_000),
        (3, 3, 1),
    ]


def test_empty_corpus_has_no_groups(spark):
    assert drop_near_duplicates(make_corpus(spark, [])).count() == 0


def test_sample_corpus_groups_match_brute_force(spark, small_dir):
    texts = {
        doc["doc_id"]: doc["text"]
        for doc in pq.read_table(f"{small_dir}/documents.parquet").to_pylist()
    }
    assert collect_sorted_rows(
        queries.near_duplicates(spark, small_dir)
    ) == brute_force_duplicate_groups(texts, 4)
