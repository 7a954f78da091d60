"""Scan documents for secrets in a map-only pass, without a shuffle."""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stridemill.llm.batches import apply_arrow_kernel
from stridemill.llm.corpus import shields_columns, text_or_empty, with_updated_text
from stridemill.llm.secret_scan.classifier import SecretClassifier
from stridemill.llm.secret_scan.rules import (
    RULES,
    Span,
    find_candidates,
    find_rule_spans,
)

MODEL_KIND = "model"
KINDS = (*(kind for kind, _, _ in RULES), MODEL_KIND)

_SPANS_SCHEMA = "array<struct<kind: string, start: bigint, end: bigint, probability: double, match_start: bigint>>"
_SPAN_TYPE = pa.struct(
    zip(Span._fields, (pa.string(), pa.int64(), pa.int64(), pa.float64(), pa.int64()))
)


def with_secrets(docs: DataFrame, classifier: SecretClassifier) -> DataFrame:
    """Add a ``secrets`` array of ``kind``, ``start``, ``end`` and ``probability``; it is empty for null or empty text.

    All matches of the ``assign``, ``access`` and ``hex`` rules are reported. The classifier scores
    every candidate, and positives not contained in a rule match are added as ``model``. Spans are
    sorted by start, then by kind in that order. For an assignment, the span covers only the value;
    the whole match, including the name, begins at ``match_start``.
    """

    def scan(texts: pa.Array) -> pa.Array:
        return pa.array(_find_secret_spans(texts, classifier), pa.list_(_SPAN_TYPE))

    return docs.withColumn(
        "secrets", apply_arrow_kernel(scan, text_or_empty(), _SPANS_SCHEMA)
    )


@shields_columns
def redact_secrets(
    docs: DataFrame, classifier: SecretClassifier, mark: str = "[SECRET]"
) -> DataFrame:
    """Replace each secret, or run of overlapping secrets, with ``mark``. Other texts, including nulls, are unchanged."""

    def redact(texts: pa.Array) -> pa.Array:
        texts_with_spans = zip(texts, _find_secret_spans(texts, classifier))
        return pa.array(
            [
                _mask_spans(text.as_py(), spans, mark) if spans else None
                for text, spans in texts_with_spans
            ],
            pa.string(),
        )

    redacted = docs.withColumn(
        "_redacted", apply_arrow_kernel(redact, text_or_empty(), "string")
    )
    return with_updated_text(redacted, F.col("_redacted")).drop("_redacted")


def _find_secret_spans(
    texts: pa.Array, classifier: SecretClassifier
) -> list[list[Span]]:
    spans = [[] for _ in range(len(texts))]
    for row, span in find_rule_spans(texts):
        spans[row].append(span)
    candidates = list(find_candidates(texts))
    for (row, start, finding), probability, is_secret in zip(
        candidates, *classifier.judge([candidate[-1] for candidate in candidates])
    ):
        if is_secret:
            spans[row].append(
                Span(
                    MODEL_KIND,
                    start,
                    start + len(finding.candidate),
                    float(probability),
                    start,
                )
            )
    return [_sort_and_deduplicate_spans(row_spans) for row_spans in spans]


def _sort_and_deduplicate_spans(spans: list[Span]) -> list[Span]:
    deduplicated, max_end = [], 0
    for span in sorted(spans, key=lambda span: span.start):
        if span.kind != MODEL_KIND or span.end > max_end:
            deduplicated.append(span)
        max_end = max(max_end, span.end)
    return deduplicated


def _mask_spans(text: str, spans: list[Span], mark: str) -> str:
    parts, max_end = [], 0
    for span in spans:
        if span.start >= max_end:
            parts += [text[max_end : span.start], mark]
        max_end = max(max_end, span.end)
    return "".join([*parts, text[max_end:]])
