"""Test repeated-substring removal and repeat groups against a brute-force sliding-window reference."""

import hashlib
import itertools
import random
from collections import defaultdict

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from stridemill.llm import queries
from stridemill.llm.batches import flatten_bytes
from stridemill.llm.repeats import remove_repeats, repeat_groups
from stridemill.llm.repeats.anchors import find_anchor_runs
from stridemill.llm.repeats.intervals import find_maximal_repeats
from stridemill.llm.repeats.pieces import assign_row_keys
from stridemill.operators import ranking
from tests.llm.support import (
    EDGE_CASE_ROWS,
    sort_nulls_first,
    make_corpus,
    replace_words,
    generate_text,
    make_duplicate_rows,
)
from tests.support import collect_sorted_rows


def remove_repeats_reference(texts: list[str | None], length: int) -> list[tuple]:
    seen, results = set(), []
    for content in ((text or "").encode() for text in texts):
        removed = bytearray(len(content))
        for pos in range(len(content) - length + 1):
            if content[pos : pos + length] in seen:
                removed[pos : pos + length] = b"\1" * length
            seen.add(content[pos : pos + length])
        boundaries = [
            pos
            for pos, (a, b) in enumerate(itertools.pairwise([0, *removed, 0]))
            if a != b
        ]
        kept_bytes = bytes(
            byte for byte, is_removed in zip(content, removed) if not is_removed
        )
        results.append(
            (len(content), list(zip(boundaries[::2], boundaries[1::2])), kept_bytes)
        )
    return results


def index_substring_positions(contents: list[bytes], size: int) -> dict[bytes, set]:
    positions = defaultdict(set)
    for doc_id, content in enumerate(contents):
        for pos in range(len(content) - size + 1):
            positions[content[pos : pos + size]].add((doc_id, pos))
    return positions


def is_maximal_repeat(contents: list[bytes], positions: set, size: int) -> bool:
    left_contexts = {
        contents[doc_id][pos - 1 : pos] or (doc_id, pos) for doc_id, pos in positions
    }
    right_contexts = {
        contents[doc_id][pos + size : pos + size + 1] or (doc_id, pos)
        for doc_id, pos in positions
    }
    return len(left_contexts) > 1 and len(right_contexts) > 1


def make_overlapping_texts() -> list[str]:
    rng = random.Random(0)
    passage = generate_text(1, 60)
    inner = generate_text(2, 70)
    nested = f"{generate_text(3, 25)} {inner} {generate_text(4, 25)}"
    prefixes = (generate_text(10 + n, rng.randint(0, 9)) for n in range(20))
    texts = [
        f"{prefix} {passage[rng.randint(0, 90) :]}{generate_text(40 + n, 3)}"
        for n, prefix in enumerate(prefixes)
    ]
    texts += [
        nested,
        inner,
        nested,
        replace_words(nested, 12),
        "ab" * 200,
        "x" + "ab" * 70,
        "é" * 101,
        "\0" * 150,
        "",
    ]
    return [*texts, passage[:60], passage[60:], generate_text(5, 20) * 3]


@given(
    st.lists(
        st.lists(st.sampled_from([b"\0", b"a", b"a" * 5, b"abab"]), min_size=8).map(
            b"".join
        ),
        unique=True,
    )
)
@settings(deadline=None)
def test_find_maximal_repeats_matches_brute_force(contents):
    contents = [*contents, b"a piece of its own"]
    doc_ids = range(len(contents))
    constants = {
        name: [value] * len(contents)
        for name, value in (("twin", 0), ("start", 0), ("copies", 1))
    }
    actual = defaultdict(set)
    for batch in find_maximal_repeats(
        pa.record_batch({"piece": contents, "doc": doc_ids, **constants}), 8
    ):
        for piece_index, offset, size, *first_position in zip(*batch):
            actual[size, *first_position].add((piece_index, offset))
    expected = {
        (size, *min(positions)): positions
        for size in range(8, max(map(len, contents)) + 1)
        for positions in index_substring_positions(contents, size).values()
        if is_maximal_repeat(contents, positions, size)
    }
    assert actual == expected


def test_identical_windows_have_same_anchor_at_any_offset():
    contents = [
        text.encode()
        for text in (
            generate_text(1, 12_000),
            "short",
            "xyz" * 400,
            "-" + generate_text(1, 12_000),
        )
    ]
    runs = find_anchor_runs(*flatten_bytes(pa.array(contents)), 100)
    anchors, covered = {}, []
    for doc_id, start, n_windows, anchor, _ in zip(*runs):
        for pos in range(start, start + n_windows):
            assert (
                anchors.setdefault(contents[doc_id][pos : pos + 100], anchor) == anchor
            )
            covered.append((doc_id, pos))
    assert covered == [
        (doc_id, pos)
        for doc_id, content in enumerate(contents)
        for pos in range(len(content) - 99)
    ]
    assert len(runs.start) < len(covered) / 30


@pytest.mark.parametrize(
    ("length", "crowded_runs"), [(100, 1000), (100, 4), (13, 1000)]
)
def test_remove_repeats_matches_brute_force(spark, length, crowded_runs):
    texts = make_overlapping_texts()
    deduplicated_df = remove_repeats(
        make_corpus(spark, texts, partitions=5), length, crowded_runs
    )
    assert collect_sorted_rows(deduplicated_df) == [
        (doc_id, *result)
        for doc_id, result in enumerate(remove_repeats_reference(texts, length))
    ]


def test_repeat_groups_are_maximal_and_cover_all_repeated_windows(spark):
    texts = make_overlapping_texts()
    contents = [text.encode() for text in texts]
    groups = defaultdict(dict)
    for row in repeat_groups(make_corpus(spark, texts), crowded_runs=15).collect():
        groups[row["group_id"], row["length"]][row["doc_id"], row["start"]] = row[
            "is_first"
        ]
    covered = set()
    for (_, size), positions in groups.items():
        doc_id, pos = min(positions)
        assert (
            set(positions)
            == index_substring_positions(contents, size)[
                contents[doc_id][pos : pos + size]
            ]
        )
        assert is_maximal_repeat(contents, set(positions), size)
        assert [position for position, is_first in positions.items() if is_first] == [
            min(positions)
        ]
        covered |= {
            frozenset((doc_id, pos + shift) for doc_id, pos in positions)
            for shift in range(size - 99)
        }
    assert {
        frozenset(positions)
        for positions in index_substring_positions(contents, 100).values()
        if len(positions) > 1
    } <= covered


def test_remove_repeats_returns_one_result_per_edge_case_row(spark):
    rows = sort_nulls_first(
        row[:2] for row in [*EDGE_CASE_ROWS, (9, generate_text(901, 30))]
    )
    deduplicated_df = remove_repeats(
        make_corpus(spark, rows).withColumns({"doc": F.lit(1), "kept": F.lit("mine")})
    )
    expected = [
        (row[0], *result)
        for row, result in zip(
            rows, remove_repeats_reference([text for _, text in rows], 100)
        )
    ]
    assert collect_sorted_rows(deduplicated_df) == sort_nulls_first(expected)


def test_duplicate_rows_are_keyed_by_multiple_tasks_and_one_keeps_its_text(
    spark, configure, monkeypatch
):
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.shuffle.partitions": "4",
        }
    )
    monkeypatch.setattr(ranking, "WINDOW_ROWS", 10)
    docs_df = make_duplicate_rows(spark, generate_text(1, 30), 80)
    assert len(assign_row_keys(docs_df).inputFiles()) > 2
    assert collect_sorted_rows(remove_repeats(docs_df), "kept") == [(b"",)] * 79 + [
        (generate_text(1, 30).encode(),)
    ]


def test_empty_or_short_corpus_has_no_repeats(spark):
    assert remove_repeats(make_corpus(spark, [])).count() == 0
    assert repeat_groups(make_corpus(spark, ["too short"])).count() == 0


def test_repeated_passages_query_matches_brute_force_on_sample_corpus(spark, small_dir):
    docs = pq.read_table(f"{small_dir}/documents.parquet").sort_by("doc_id").to_pydict()
    expected = [
        (
            doc_id,
            size,
            size - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, (size, spans, kept_bytes) in zip(
            docs["doc_id"], remove_repeats_reference(docs["text"], 100)
        )
    ]
    assert collect_sorted_rows(queries.repeated_passages(spark, small_dir)) == expected
