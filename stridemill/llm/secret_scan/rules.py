"""Rule-based secret detection and candidate extraction for the classifier."""

import itertools
import re
import string
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from stridemill.llm.batches import flatten_bytes
from stridemill.llm.words import find_true_runs

# Each rule is (kind, pattern whose last group captures the secret, minimum length of that group).
RULES = (
    (
        "assign",
        r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        8,
    ),
    ("access", r"(AKIA[A-Z0-9]+)", 16),
    ("hex", r"([0-9a-f]{32,})", 32),
)
BYTES_BEFORE, BYTES_AFTER = 24, 8
SHORTEST_CANDIDATE = 8
SHORTEST_WITHOUT_DIGITS = 20

# A cue is the text immediately before a value: a credential name, or an assignment to any name.
_CREDENTIAL_NAME_PATTERN = rb"(?:pass(?:word|wd|phrase|code)?|pwd|pin|secret|token|key|auth(?:orization)?|credentials?|bearer|basic)"
_SEPARATOR_PATTERN = rb"""[\s"'`:=>]"""
_CUE = re.compile(
    rb"%b(?:\s+(?:is|was))?%b+|[:=]%b*"
    % (_CREDENTIAL_NAME_PATTERN, _SEPARATOR_PATTERN, _SEPARATOR_PATTERN)
)
# A credential name that is just a suffix, as in "apiKey" or "monkey", counts only in an assignment.
FINAL_CREDENTIAL_CUE = re.compile(
    rb"(?:(?<![a-z])%b(?:\s+(?:is|was))?%b|%b%b*[:=])%b*\Z"
    % (
        _CREDENTIAL_NAME_PATTERN,
        _SEPARATOR_PATTERN,
        _CREDENTIAL_NAME_PATTERN,
        _SEPARATOR_PATTERN,
        _SEPARATOR_PATTERN,
    ),
    re.IGNORECASE,
)

_PUNCTUATION = b".-_~!#$%*"
_IS_CANDIDATE_BYTE = np.isin(
    np.arange(256),
    list((string.ascii_letters + string.digits + "+/").encode() + _PUNCTUATION),
)


class Finding(NamedTuple):
    """A candidate secret and the context bytes on either side of it."""

    before: bytes
    candidate: bytes
    after: bytes


class Span(NamedTuple):
    """A secret's location in a text, in code points with an exclusive end. Rule matches have no probability.

    ``match_start`` is where the whole match begins: at the name for an assignment, otherwise at the secret.
    """

    kind: str
    start: int
    end: int
    probability: float | None
    match_start: int


def find_rule_spans(texts: pa.Array) -> Iterator[tuple[int, Span]]:
    """Yield (row index, span) for each rule's leftmost non-overlapping matches, skipping those that are too short."""
    for kind, pattern, min_length in RULES:
        for row in np.flatnonzero(
            pc.match_substring_regex(texts, pattern).to_numpy(zero_copy_only=False)
        ):
            for match in re.finditer(pattern, texts[row].as_py(), re.ASCII):
                if len(match[1]) >= min_length:
                    yield row, Span(kind, *match.span(1), None, match.start())


def find_candidates(texts: pa.Array) -> Iterator[tuple[int, int, Finding]]:
    """Yield (row index, start code point, finding) for candidate tokens of at least ``SHORTEST_CANDIDATE`` characters.

    A token qualifies if it follows an assignment or a credential name, or if it contains letters and
    has either a digit or at least ``SHORTEST_WITHOUT_DIGITS`` characters.
    """
    data, offsets = flatten_bytes(texts)
    starts, ends = find_true_runs(_IS_CANDIDATE_BYTE[data], offsets)
    long_enough = ends - starts >= SHORTEST_CANDIDATE
    starts, ends = starts[long_enough], ends[long_enough]
    digits = np.flatnonzero(data - np.uint8(48) < 10)
    has_digit = np.searchsorted(digits, starts) < np.searchsorted(digits, ends)
    follows_cue = np.isin(starts, _find_cue_ends(data, offsets))
    is_candidate = follows_cue | has_digit | (ends - starts >= SHORTEST_WITHOUT_DIGITS)
    starts, ends, follows_cue = (
        starts[is_candidate],
        ends[is_candidate],
        follows_cue[is_candidate],
    )
    rows = np.searchsorted(offsets, starts, "right") - 1
    continuation_offsets = np.flatnonzero(data >> 6 == 2)
    continuation_counts = np.searchsorted(
        continuation_offsets, starts
    ) - np.searchsorted(continuation_offsets, offsets[rows])
    for row, start, end, n_continuations, has_cue in zip(
        *(
            values.tolist()
            for values in (rows, starts, ends, continuation_counts, follows_cue)
        )
    ):
        token = data[start:end].tobytes().lstrip(_PUNCTUATION)
        start = end - len(token)
        token = token.rstrip(_PUNCTUATION)
        min_length = (
            SHORTEST_CANDIDATE
            if re.search(rb"[0-9]", token)
            else SHORTEST_WITHOUT_DIGITS
        )
        if (has_cue and token) or (
            len(token) >= min_length and re.search(rb"[A-Za-z]", token)
        ):
            text = data[offsets[row] : offsets[row + 1]]
            byte_offset = start - int(offsets[row])
            before = text[max(byte_offset - BYTES_BEFORE, 0) : byte_offset]
            after = text[byte_offset + len(token) :][:BYTES_AFTER]
            yield row, byte_offset - n_continuations, Finding(
                before.tobytes(), token, after.tobytes()
            )


def _find_cue_ends(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the byte offsets that immediately follow a cue within the same text."""
    lowercased = data.tobytes().lower()
    text_bounds = itertools.pairwise(offsets.tolist())
    cue_ends = (
        cue.end()
        for start, end in text_bounds
        for cue in _CUE.finditer(lowercased, start, end)
        if cue.end() < end
    )
    return np.fromiter(cue_ends, np.int64)
