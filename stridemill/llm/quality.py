"""Quality rules with adaptive thresholds per language and source. Uses only built-in Spark functions.

Metrics are computed once per document. For documents that pass two base rules, they are aggregated
into quantile sketches, one per language, source and metric. A sketch counts values in logarithmic
buckets (DDSketch; Masson, Rim and Lee, 2019), so it has bounded size and 1% relative error, merges by
adding counts, and is independent of partitioning. Outlier thresholds (Tukey fences) are derived from
each sketch's quartiles and joined back to the documents.

Unlike a percentile cutoff, fences reject nothing in a group that has no outliers.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stridemill.frames import broadcast_if_small, null_safe_join
from stridemill.functions.numeric import quoted
from stridemill.llm.corpus import shields_columns, text_or_empty
from stridemill.llm.expressions import let, array_sum
from stridemill.workspace import materialize_columns

GROUP_COLUMNS = ("lang", "source")
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
RELATIVE_ERROR = 0.01

_BUCKET_GROWTH_FACTOR = (1 + RELATIVE_ERROR) / (1 - RELATIVE_ERROR)
# Sorts below the bucket of any positive ratio of two counts.
_ZERO_BUCKET = -100_000
_WINDOW_WORDS = 3


@dataclass(frozen=True)
class QualityRule:
    """A ratio of two counts that must fall within its group's outlier fences.

    ``least_spread`` is a lower bound on the interquartile range, for groups where most documents have
    the same value, typically 0. Without it, a single symbol would make a document an outlier.
    """

    name: str
    count: str
    per: str
    least_spread: float
    rejects_low: bool = False
    rejects_high: bool = True

    @property
    def value(self) -> Column:
        """The ratio; null for a text without words."""
        return F.try_divide(self.count, self.per)


RULES = (
    QualityRule("word_length", "word_chars", "n_words", 0.3, rejects_low=True),
    QualityRule("symbols", "n_symbols", "n_words", 0.02),
    QualityRule("duplicate_lines", "n_dup_lines", "n_lines", 0.1),
    QualityRule("repeated_words", "n_repeat_words", "n_words", 0.075),
    QualityRule("capitals", "n_capitals", "word_chars", 0.04),
    QualityRule(
        "letters", "n_letters", "word_chars", 0.05, rejects_low=True, rejects_high=False
    ),
)


@shields_columns
def with_measures(docs: DataFrame) -> DataFrame:
    """Add the count columns used by the rules, and ``base_failed``. A null text gets zero counts and fails.

    Words are split on ASCII whitespace. ``n_lines`` counts non-blank lines and ``n_dup_lines``
    those that duplicate an earlier line. ``n_repeat_words`` counts the words covered by repeated
    trigrams. The base rules require at least 50 words, at most half of them repeated.
    """
    text = text_or_empty()
    normalized = reduce(
        lambda acc, char: F.replace(acc, F.lit(char), F.lit(" ")), "\t\n\v\f\r", text
    )
    lines = F.filter(
        F.split(text, "\n"), lambda line: F.btrim(line, F.lit(" \t\v\f\r")) != ""
    )
    word_counts = let(
        F.array_remove(F.split(normalized, " "), ""),
        lambda w: F.array(F.size(w), _count_repeated_words(w)),
    )
    line_counts = let(
        lines,
        lambda arr: F.array(F.size(arr), F.size(arr) - F.size(F.array_distinct(arr))),
    )
    # Most text is lowercase letters and whitespace; stripping them makes the other character classes cheap to count.
    other_chars = F.regexp_replace(text, r"[a-z\x20\x09-\x0D]+", "")
    word_chars = F.length(F.replace(normalized, F.lit(" ")))
    temp_columns = {
        "_words": word_counts,
        "_lines": line_counts,
        "_rest": other_chars,
        "_word_chars": word_chars,
    }
    counts = {
        "n_words": F.col("_words")[0],
        "word_chars": F.col("_word_chars"),
        "n_symbols": _count_matching_chars(r"#*$%&|<>"),
        "n_dup_lines": F.col("_lines")[1],
        "n_repeat_words": F.col("_words")[1],
        "n_lines": F.col("_lines")[0],
        "n_capitals": _count_matching_chars(r"\p{Lu}"),
        "n_letters": F.col("_word_chars")
        - F.length("_rest")
        + _count_matching_chars(r"\p{L}\p{M}"),
    }
    metrics = docs.withColumns(temp_columns).withColumns(
        {name: count.cast("bigint") for name, count in counts.items()}
    )
    is_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col(
        "n_words"
    )
    return metrics.drop(*temp_columns).withColumn(
        "base_failed", (F.col("n_words") < MIN_WORDS) | is_repetitive
    )


def build_quantile_sketches(
    metrics: DataFrame, rules: Sequence[QualityRule] = RULES
) -> DataFrame:
    """Build quantile sketches from documents that pass the base rules: ``lang, source, rule, bucket, n_docs``."""

    def assign_bucket(rule: QualityRule) -> Column:
        bucket = F.when(
            rule.value > 0, F.ceil(F.log(rule.value) / math.log(_BUCKET_GROWTH_FACTOR))
        ).otherwise(_ZERO_BUCKET)
        return F.struct(F.lit(rule.name).alias("rule"), bucket.alias("bucket"))

    buckets = metrics.where(~F.col("base_failed")).select(
        *GROUP_COLUMNS, F.inline(F.array(*map(assign_bucket, rules)))
    )
    return buckets.groupBy(*GROUP_COLUMNS, "rule", "bucket").agg(
        F.count("*").alias("n_docs")
    )


def fit_fences(
    sketches: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    spreads: float = 6.0,
    min_group_docs: int = 50,
) -> DataFrame:
    """Compute ``fences`` for each language and source: a map from rule to its ``low`` and ``high`` bounds.

    The bounds lie ``spreads`` interquartile ranges beyond the quartiles. A group with fewer than
    ``min_group_docs`` documents falls back to the merged sketches of its language, then of the
    whole corpus. ``sketches`` may be a union of sketches from several corpora.
    """
    scopes = {"own": GROUP_COLUMNS, "language": GROUP_COLUMNS[:1], "corpus": ()}
    quartiles = _estimate_quartiles(sketches, GROUP_COLUMNS, "own")
    for scope in ("language", "corpus"):
        quartiles = null_safe_join(
            quartiles,
            _estimate_quartiles(sketches, scopes[scope], scope),
            [*scopes[scope], "rule"],
        )
    eligible_stats = (
        F.when(F.col(scope)["n_docs"] >= min_group_docs, F.col(scope))
        for scope in scopes
    )
    stats = F.coalesce(*eligible_stats, F.col("corpus"))
    min_iqr = F.create_map(
        *(F.lit(part) for rule in rules for part in (rule.name, rule.least_spread))
    )
    margin = spreads * F.greatest(stats["q3"] - stats["q1"], min_iqr[F.col("rule")])
    bounds = F.struct(
        (stats["q1"] - margin).alias("low"), (stats["q3"] + margin).alias("high")
    )
    return quartiles.groupBy(*GROUP_COLUMNS).agg(
        F.map_from_entries(F.collect_list(F.struct("rule", bounds))).alias("fences")
    )


@shields_columns
def judge_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    spreads: float = 6.0,
    min_group_docs: int = 50,
    keep_text: bool = True,
) -> DataFrame:
    """Add the quality metrics, ``failed_rules`` and ``kept`` to every document.

    A document is kept if it passes the base rules and no value lies strictly outside its fences.
    A null language or source forms its own group. The rows are materialized once with their metrics,
    so pass ``keep_text=False`` to drop the text when only the quality results are needed.
    """
    metrics = with_measures(docs)
    metrics = materialize_columns(metrics if keep_text else metrics.drop("text"))
    sketches = materialize_columns(build_quantile_sketches(metrics, rules))
    fences = materialize_columns(fit_fences(sketches, rules, spreads, min_group_docs))
    fences = broadcast_if_small(
        fences.withColumnRenamed("fences", "_fences"), fences.count()
    )

    def check_rule(rule: QualityRule) -> Column:
        bounds = F.col("_fences")[rule.name]
        too_low = rule.value < bounds["low"]
        too_high = rule.value > bounds["high"]
        return F.when(
            too_low & F.lit(rule.rejects_low) | too_high & F.lit(rule.rejects_high),
            rule.name,
        )

    evaluated = null_safe_join(metrics, fences, GROUP_COLUMNS, "left")
    evaluated = evaluated.withColumn(
        "failed_rules", F.array_compact(F.array(*map(check_rule, rules)))
    ).drop("_fences")
    return evaluated.withColumn(
        "kept", ~F.col("base_failed") & (F.size("failed_rules") == 0)
    )


def drop_low_quality(docs: DataFrame, **options) -> DataFrame:
    """Return the documents that pass :func:`judge_quality`, with their columns unchanged."""
    aliases = {
        name: f"_column_{index}"
        for index, name in enumerate(docs.columns)
        if name not in ("text", *GROUP_COLUMNS)
    }
    passing_docs = judge_quality(
        docs.toDF(*(aliases.get(name, name) for name in docs.columns)), **options
    ).where("kept")
    return passing_docs.select(
        *(F.col(quoted(aliases.get(name, name))).alias(name) for name in docs.columns)
    )


def _count_matching_chars(character_class: str) -> Column:
    return F.length(F.regexp_replace("_rest", f"[^{character_class}]+", ""))


def _count_repeated_words(words: Column) -> Column:
    """Count words in repeated n-grams: sort by a short hash to find the few candidates, then compare those as text."""

    def encode_ngram_key(word: Column, start: Column) -> Column:
        next_words = (F.get(words, start + step) for step in range(1, _WINDOW_WORDS))
        return F.shiftleft(F.xxhash64(word, *next_words), 32).bitwiseOR(
            start.cast("bigint")
        )

    def decode_ngram_key(key: Column) -> Column:
        start = key.bitwiseAND(0xFFFFFFFF).cast("int")
        return F.struct(
            F.array_join(F.slice(words, start + 1, _WINDOW_WORDS), " ").alias("text"),
            start.alias("start"),
        )

    def count_covered_words(starts: Column) -> Column:
        return array_sum(
            F.transform(
                starts,
                lambda start, i: F.least(
                    F.lit(_WINDOW_WORDS), start - F.get(starts, i - 1)
                ),
            )
        )

    first_words = F.slice(
        words, 1, F.greatest(F.size(words) - (_WINDOW_WORDS - 1), F.lit(0))
    )
    candidates = _keep_duplicate_keys(
        F.transform(first_words, encode_ngram_key), lambda key: F.shiftright(key, 32)
    )
    repeated_ngrams = _keep_duplicate_keys(
        F.transform(candidates, decode_ngram_key), lambda ngram: ngram["text"]
    )
    return let(F.sort_array(repeated_ngrams["start"]), count_covered_words)


def _keep_duplicate_keys(items: Column, key) -> Column:
    """Return the items whose ``key`` occurs more than once. The key must be a prefix of the items' sort key."""

    def keep_adjacent_duplicates(sorted_items: Column) -> Column:
        def equals_neighbour(item: Column, i: Column) -> Column:
            return (key(item) == key(F.get(sorted_items, i - 1))) | (
                key(item) == key(F.get(sorted_items, i + 1))
            )

        return F.filter(sorted_items, equals_neighbour)

    return let(F.sort_array(items), keep_adjacent_duplicates)


def _estimate_quartiles(
    sketches: DataFrame, group_columns: Sequence[str], output_column: str
) -> DataFrame:
    """Merge the sketches by ``group_columns`` and return each rule's document count and quartiles as a struct."""
    merged = sketches.groupBy(*group_columns, "rule", "bucket").agg(
        F.sum("n_docs").alias("n_docs")
    )
    window = Window.partitionBy(*group_columns, "rule")
    ranked = merged.withColumn(
        "rank",
        F.sum("n_docs").over(window.orderBy("bucket")) / F.sum("n_docs").over(window),
    )

    def quantile(q: float) -> Column:
        return (
            2
            * F.pow(
                F.lit(_BUCKET_GROWTH_FACTOR),
                F.min(F.when(F.col("rank") >= q, F.col("bucket"))),
            )
            / (_BUCKET_GROWTH_FACTOR + 1)
        )

    summary = F.struct(
        F.sum("n_docs").alias("n_docs"),
        quantile(0.25).alias("q1"),
        quantile(0.75).alias("q3"),
    )
    return ranked.groupBy(*group_columns, "rule").agg(summary.alias(output_column))
