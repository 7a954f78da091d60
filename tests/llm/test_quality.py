"""Tests that quality metrics match a reference implementation and outlier thresholds are fitted per group."""

import random
import re
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from stridemill.llm import quality, queries
from tests.llm.support import (
    EDGE_CASE_ROWS,
    sort_nulls_first,
    make_corpus,
    generate_text,
)
from tests.support import get_physical_plan, collect_sorted_rows

METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)
WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def compute_reference_metrics(text: str | None) -> tuple:
    text = text or ""
    words = WORD_PATTERN.findall(text)
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    n_repeat_words = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text)
    base_failed = len(words) < 50 or 100 * n_repeat_words > 50 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def add_symbols(text: str) -> str:
    return " ".join(word + "#" * (i % 2) for i, word in enumerate(text.split()))


def test_metrics_match_reference_without_python_udfs(spark):
    rng = random.Random(0)
    fragments = [
        "a",
        "b",
        "A",
        "a b c",
        "é🙂",
        "<#>",
        " ",
        " ",
        "\n",
        "\n",
        "\r",
        "\t",
        "\x0b",
        "\x0c",
        " ",
        "\x1f",
    ]
    rows = EDGE_CASE_ROWS + [
        (100 + n, "".join(rng.choices(fragments, k=rng.randint(1, 200))))
        for n in range(150)
    ]
    metrics_df = quality.with_measures(make_corpus(spark, rows))
    assert collect_sorted_rows(
        metrics_df, "doc_id", *METRIC_COLUMNS
    ) == sort_nulls_first((r[0], *compute_reference_metrics(r[1])) for r in rows)
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(metrics_df))


def test_outlier_thresholds_depend_on_source(spark):
    symbol_heavy_text = add_symbols(generate_text(0, 80))
    rows = [(n, generate_text(n, 80), "en", "news") for n in range(1, 200)]
    rows += [
        (n, add_symbols(generate_text(n, 80)), "en", None) for n in range(200, 260)
    ]
    rows += [
        (1000, symbol_heavy_text, "en", "news"),
        (1001, symbol_heavy_text, "en", None),
        (1002, symbol_heavy_text, "en", "tiny"),
    ]
    rows += [
        (1003, symbol_heavy_text, None, "tiny"),
        (1004, generate_text(0, 80).upper(), "en", "news"),
        (1005, "too short", "fr", "x"),
    ]
    rejected_df = quality.judge_quality(make_corpus(spark, rows)).where("NOT kept")
    assert collect_sorted_rows(rejected_df, "doc_id", "failed_rules") == [
        (1000, ["symbols"]),
        (1002, ["symbols"]),
        (1003, ["symbols"]),
        (1004, ["capitals"]),
        (1005, []),
    ]


def test_merged_sketches_match_full_dataset_quartiles(spark):
    word_lengths = np.random.default_rng(0).integers(4, 40, 120)
    texts = [" ".join(f"{n:0{length}}" for n in range(60)) for length in word_lengths]
    metrics_df = quality.with_measures(make_corpus(spark, texts)).cache()
    sketch_dfs = [
        quality.build_quantile_sketches(metrics_df.where(F.col("doc_id") % 2 == parity))
        for parity in (0, 1)
    ]
    bounds = quality.fit_fences(sketch_dfs[0].union(sketch_dfs[1]), spreads=0).first()[
        "fences"
    ]["word_length"]
    assert list(bounds) == pytest.approx(
        np.quantile(word_lengths, [0.25, 0.75], method="inverted_cdf"), rel=0.0101
    )


def test_filtering_preserves_columns_duplicate_rows_and_null_ids(spark):
    docs_df = make_corpus(spark, EDGE_CASE_ROWS).withColumns(
        {"kept": F.lit("mine"), "n_words": F.lit(-1), "a.b": F.lit(2)}
    )
    filtered_df = quality.drop_low_quality(docs_df)
    assert filtered_df.columns == docs_df.columns
    assert collect_sorted_rows(filtered_df) == [
        row
        for row in collect_sorted_rows(docs_df)
        if not compute_reference_metrics(row[1])[-1]
    ]


def test_empty_corpus_returns_no_rows(spark):
    assert quality.judge_quality(make_corpus(spark, [])).count() == 0


def test_sample_corpus_quality_results_match_labels(spark, data_dir):
    results_by_id = {
        row["doc_id"]: row
        for row in queries.quality_verdicts(spark, data_dir).collect()
    }
    for doc in pq.read_table(f"{data_dir}/documents.parquet").to_pylist():
        assert tuple(
            results_by_id[doc["doc_id"]][name] for name in METRIC_COLUMNS
        ) == compute_reference_metrics(doc["text"])
    labels = pq.read_table(f"{data_dir}/labels.parquet").to_pylist()
    labeled_results = [
        (label["quality"], results_by_id[label["doc_id"]]) for label in labels
    ]
    confusion_matrix = Counter(
        (label, result["kept"])
        for label, result in labeled_results
        if not result["base_failed"]
    )
    assert confusion_matrix[1, False] <= 0.01 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] <= 0.05 * confusion_matrix[0, False]
