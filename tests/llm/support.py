"""Synthetic corpora and helpers for testing the training-data operators."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from stridemill.frames import create_local_dataframe
from stridemill.llm.corpus import DOCUMENTS_SCHEMA

SYLLABLES = "ba be di do fu ga hi jo ka lé mi no pu ra si tü va wo xe zy".split()


def generate_text(seed: int, n_words: int) -> str:
    """Generate sentences of synthetic words. Texts from different seeds share almost no bigrams."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(SYLLABLES, k=rng.randint(2, 3))) for _ in range(n_words)
    ]
    return " ".join(
        word + "." if i % 11 == 10 else word for i, word in enumerate(words)
    )


def replace_words(text: str, *positions: int, mark: str = "x") -> str:
    """Replace the word at each given position with ``mark`` followed by that position."""
    return " ".join(
        f"{mark}{i}" if i in positions else word
        for i, word in enumerate(text.split(" "))
    )


def make_corpus(spark, rows, partitions: int = 2):
    """Build a documents DataFrame from texts (assigned sequential ids) or ``(doc_id, text[, lang, source])`` tuples."""
    rows = [
        row if isinstance(row, tuple) else (doc_id, row)
        for doc_id, row in enumerate(rows)
    ]
    records = [
        (*(*row, "en", "web")[:4], None if row[1] is None else len(row[1]))
        for row in rows
    ]
    return create_local_dataframe(spark, records, DOCUMENTS_SCHEMA).coalesce(partitions)


def make_duplicate_rows(spark, text: str, n_rows: int, partitions: int = 8):
    """Build a DataFrame of rows with identical id and text, distributed evenly across partitions."""
    return spark.range(0, n_rows, 1, partitions).select(
        F.lit(7).alias("doc_id"), F.lit(text).alias("text")
    )


def sort_nulls_first(rows) -> list[tuple]:
    """Sort rows with nulls first, matching the order of ``tests.support.collect_sorted_rows``."""
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )


def assert_gradients(loss_fn, weights: dict, gradients: dict) -> None:
    """Check gradients against central finite differences along a random direction in each array of ``weights``."""
    for name, values in weights.items():
        step = 1e-7 * np.random.default_rng(0).normal(size=values.shape)
        values += step
        loss_plus = loss_fn()
        values -= 2 * step
        assert (loss_plus - loss_fn()) / 2 == pytest.approx(
            (gradients[name] * step).sum(), rel=1e-3
        ), name
        values += step


EDGE_CASE_ROWS = [
    (1, None, None, None),
    (2, "", "en", None),
    (3, " \t\n\x0b\x0c\r ", None, "web"),
    (4, "word"),
    (None, generate_text(901, 60)),
    (None, None),
    (5, generate_text(902, 70)),
    (5, generate_text(902, 70)),
    (6, generate_text(903, 55)),
    (6, generate_text(904, 65)),
    (-(1 << 63), "Ünï  çödé 字符 🙂🙂 é \x00 nul\r\nline  two  "),
    ((1 << 63) - 1, generate_text(905, 30_000)),
    (7, "a" * 3000),
]
