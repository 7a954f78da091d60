"""Exact token statistics from a histogram of encoded document lengths.

The corpus is tokenized once. The histogram has one row per distinct length, so it has fewer than
``sqrt(2 * tokens) + 1`` rows regardless of the document count. All statistics are computed from
its suffix sums without rescanning the texts.
"""

from collections.abc import Sequence
from decimal import Decimal

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stridemill.llm.batches import apply_arrow_kernel, get_value_lengths
from stridemill.llm.corpus import text_or_empty, with_running_totals
from stridemill.llm.tokens.encoding import broadcast_encoder
from stridemill.workspace import materialize_columns


def with_token_counts(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add ``n_tokens``, the length of the encoded text (0 for null or empty text)."""
    encoder = broadcast_encoder(docs.sparkSession, tokenizer_path)
    counts = apply_arrow_kernel(
        lambda texts: pa.array(get_value_lengths(encoder().encode(texts))),
        text_or_empty(),
        "int",
    )
    return docs.withColumn("n_tokens", counts.cast("bigint"))


def length_histogram(token_counts_df: DataFrame) -> DataFrame:
    """Return one row per distinct ``n_tokens``. Duplicate documents are included in the counts.

    Each row has ``n_docs`` and the suffix sums ``docs_at_least`` and ``tokens_at_least`` over documents
    of at least that length. Two columns are derived from these: ``share_at_most``, the fraction of documents
    of at most that length, and ``truncated_tokens``, the corpus size after truncating every document to it.
    """
    bins = materialize_columns(
        token_counts_df.groupBy("n_tokens").agg(F.count("*").alias("n_docs"))
    )
    length = F.col("n_tokens")
    n_docs = F.col("n_docs")
    total_docs, total_tokens = bins.agg(F.sum(n_docs), F.sum(length * n_docs)).first()
    cumulative_df = with_running_totals(
        bins, -length, {"docs_at_least": n_docs, "tokens_at_least": length * n_docs}
    )
    longer_docs = F.col("docs_at_least") - n_docs
    dropped_tokens = F.col("tokens_at_least") - length * F.col("docs_at_least")
    return cumulative_df.withColumns(
        {
            "share_at_most": 1 - longer_docs / (total_docs or 1),
            "truncated_tokens": (total_tokens or 0) - dropped_tokens,
        }
    )


def corpus_totals(histogram: DataFrame) -> DataFrame:
    """Return one row with the total ``n_docs`` and ``n_tokens``, both zero for an empty corpus."""
    return histogram.agg(
        _suffix_sum_above(-1, "docs_at_least").alias("n_docs"),
        _suffix_sum_above(-1, "tokens_at_least").alias("n_tokens"),
    )


def length_quantiles(histogram: DataFrame, probabilities: Sequence[float]) -> DataFrame:
    """Return the exact ``n_tokens`` quantile for each probability (``share``), or null for an empty corpus.

    The quantile is the smallest length that covers at least that fraction of documents.
    """
    if not all(0 <= probability <= 1 for probability in probabilities):
        raise ValueError("shares must lie between 0 and 1")
    n_docs = corpus_totals(histogram).first()["n_docs"]
    longer_docs = F.col("docs_at_least") - F.col("n_docs")

    def quantile(probability: float) -> Column:
        max_longer_docs = int((1 - Decimal(str(probability))) * n_docs)
        length = F.min(F.when(longer_docs <= max_longer_docs, F.col("n_tokens")))
        return F.struct(
            F.lit(float(probability)).alias("share"), length.alias("n_tokens")
        )

    return histogram.agg(
        F.array(*map(quantile, probabilities)).alias("answers")
    ).select(F.inline("answers"))


def truncated_totals(histogram: DataFrame, context_limits: Sequence[int]) -> DataFrame:
    """Count ``truncated_docs``, ``kept_tokens`` and ``lost_tokens`` when truncating to each ``context_limit``."""

    def build_truncation_stats(limit: int) -> Column:
        lost_tokens = _suffix_sum_above(
            limit, "tokens_at_least"
        ) - limit * _suffix_sum_above(limit, "docs_at_least")
        return F.struct(
            F.lit(limit).cast("bigint").alias("context_limit"),
            _suffix_sum_above(limit, "docs_at_least").alias("truncated_docs"),
            (_suffix_sum_above(-1, "tokens_at_least") - lost_tokens).alias(
                "kept_tokens"
            ),
            lost_tokens.alias("lost_tokens"),
        )

    return histogram.agg(
        F.array(*map(build_truncation_stats, context_limits)).alias("answers")
    ).select(F.inline("answers"))


def _suffix_sum_above(length: int, sum_column: str) -> Column:
    """Return the suffix sum over documents longer than ``length``.

    Suffix sums decrease with length, so the maximum over the longer bins is the value of the next bin.
    """
    return F.coalesce(
        F.max(F.when(F.col("n_tokens") > length, F.col(sum_column))), F.lit(0)
    )
