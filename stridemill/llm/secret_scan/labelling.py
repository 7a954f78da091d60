"""Build labelled findings for a corpus without manual annotations.

Rules label the high-confidence candidates in the corpus. Training on those alone would only
reproduce the rules, so synthetic strings in the formats of common credentials and benign
look-alikes are added. None of the synthetic strings is a real credential.
"""

import random
import re
import string
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stridemill.frames import create_local_dataframe
from stridemill.layout import SEED
from stridemill.llm.batches import slice_batches
from stridemill.llm.corpus import materialize, text_or_empty
from stridemill.llm.secret_scan.classifier import balanced_sample
from stridemill.llm.secret_scan.rules import (
    FINAL_CREDENTIAL_CUE,
    Finding,
    find_candidates,
    find_rule_spans,
)

FINDINGS_SCHEMA = "before binary, candidate binary, after binary, is_secret boolean"
MAX_EXAMPLE_LENGTH = 200

# Host and file names, and plain words.
_BENIGN_PATTERN = (
    rb"(?i:[a-z0-9.-]+\.(?:com|org|net|edu|gov|html|txt|pdf|png))|[A-Z]?[a-z]+|[A-Z]+"
)

# In a template, <x:m-n> expands to m to n characters of alphabet x, and <w> to a synthetic word.
_ALPHABETS = {
    "d": string.digits,
    "h": "0123456789abcdef",
    "H": "0123456789ABCDEF",
    "l": string.ascii_lowercase + string.digits,
    "U": string.ascii_uppercase + string.digits,
    "A": string.ascii_letters,
    "a": string.ascii_letters + string.digits,
    "b": string.ascii_letters + string.digits + "+/",
    "u": string.ascii_letters + string.digits + "-_",
    "p": string.ascii_letters + 2 * string.digits + "!#$%*",
}
# Choices for a syllable's onset, nucleus and coda.
_SYLLABLE = (
    [*"bcdfghjklmnpqrstvwxyz", *"th st pr pl ch sch tr".split(), *[""] * 8],
    [*"aeiouaeiouy", *"ai ea ou ie io".split()],
    [*"dlmnrstx", *"ng nd ck mp nt".split(), *[""] * 10],
)
_SECRET_TEMPLATES = (
    *(
        "<a:16-48>",
        "<b:24-88>",
        "<u:20-64>",
        "<l:24-40>",
        "<U:20-40>",
        "<h:24-64>",
        "<H:24-64>",
        "<p:12-24>",
    ),
    *(
        "ghp_<a:36-36>",
        "sk-<a:32-48>",
        "sk_live_<a:24-24>",
        "AIza<u:35-35>",
        "ASIA<U:16-16>",
        "glpat-<u:20-20>",
    ),
    *("xoxb-<d:10-12>-<a:24-24>", "eyJ<u:17-33>.eyJ<u:20-40>.<u:43-43>"),
)
_BENIGN_TEMPLATES = (
    *(
        "<w><w><w><w>",
        "<w>_<w>_<w>_<w>",
        "<w>-<w>-<w>-<d:1-4>",
        "<w><W><W><d:0-2>",
        "<W><W><W><W>",
        "<w><d:1-4>",
    ),
    *(
        "<w>.<d:2-2>@<w><d:1-2>.<w>.com",
        "<w>/<w>/<w><d:0-2>.py",
        "www.<w>.org/<w>/<d:2-6>",
        "IMG_<d:4-8>.jpg",
    ),
    *(
        "<w>@<w><d:1-3>.<w>.com",
        "<w>@<w><d:1-1>.<w>.org",
        "<w>-<d:1-2>.<w>.net",
        "<w><w>.<d:1-4>@<w>.de",
    ),
    *(
        "v<d:1-2>.<d:1-2>.<d:1-3>-rc<d:1-1>",
        "20<d:2-2>-0<d:1-1>-1<d:1-1>T1<d:1-1>",
        "<w>-<d:4-9>",
        "<d:3-4>x<d:4-4>",
    ),
    *(
        "<h:8-8>-<h:4-4>-<h:4-4>-<h:4-4>-<h:12-12>",
        "your_<w>_api_key_here",
        "xxxxxxxxxxxxxxxxxxxxxxxx",
    ),
)
# Text surrounding a generated value: either neutral or indicating a credential.
_NEUTRAL_CONTEXTS = (
    "{}",
    "{}",
    "{}",
    "{}.",
    "{},",
    "{}!!",
    "({})",
    '"{}"',
    "| {} |",
    "\n{}\n",
    "<w> = {}",
    "<w>: '{}'",
)
_SECRET_CONTEXTS = (
    "Bearer {}",
    "key = '{}'",
    "pwd={};",
    '"auth": "{}",',
    "password is {}",
    "?sig={}&",
    "//<w>:{}@db",
)
# Short all-letter or all-digit values and their contexts. They are candidates only after a cue.
_PLAIN_SECRET_TEMPLATES = ("<A:8-19>", "<A:12-19>", "<d:8-20>")
_PLAIN_WORD_TEMPLATES = ("<w><w>", "<W><w>")
_CREDENTIAL_CONTEXTS = (*_SECRET_CONTEXTS[:5], "pwd={}", "pin: {}", "token {}")
_ASSIGNMENT_CONTEXTS = ("<w> = {}", "<w>: '{}'", "<w>: {}", "<w>={}")
_LINE_PREFIXES = (
    "",
    "<W> <w> ",
    "<w> <w>é <w>, <w> <w> ",
    "<w>. <W> <w> <w> <w> ",
    "<w> " * 4,
    "## <w> *<w>* & <w>% ",
)
_LINE_SUFFIXES = ("", " <w> <w>", " <w>ü <w>", "$ <w>")


def labelled_findings(
    docs: DataFrame,
    max_corpus_findings: int = 2000,
    n_synthetic_lines: int = 8000,
    seed: int = SEED,
) -> DataFrame:
    """Return up to ``max_corpus_findings`` rule-labelled findings, plus those in ``n_synthetic_lines`` generated lines."""
    labelled = materialize(
        docs.select(text_or_empty().alias("text")).mapInArrow(
            _label_by_rule, FINDINGS_SCHEMA
        )
    )
    sample = balanced_sample(
        labelled.where(F.length("candidate") <= MAX_EXAMPLE_LENGTH),
        max_corpus_findings // 2,
    )
    return materialize(sample).union(
        create_local_dataframe(
            docs.sparkSession,
            generate_synthetic_findings(n_synthetic_lines, seed),
            FINDINGS_SCHEMA,
        )
    )


def generate_synthetic_findings(
    count: int, seed: int
) -> list[tuple[bytes, bytes, bytes, bool]]:
    """Return labelled candidates from ``count`` synthetic lines, where every other line contains a secret."""
    lines = generate_synthetic_lines(count, seed)
    candidates = find_candidates(pa.array([line for line, _ in lines], pa.string()))
    return [
        (*finding, bool(row % 2) and start in lines[row][1])
        for row, start, finding in candidates
    ]


def generate_synthetic_lines(count: int, seed: int) -> list[tuple[str, range]]:
    """Generate lines with the code point range of their value, which is benign in even lines and secret in odd ones."""
    rng = random.Random(seed)
    return [_generate_line(rng, is_secret=bool(i % 2)) for i in range(count)]


def _generate_line(rng: random.Random, is_secret: bool) -> tuple[str, range]:
    def generate_word() -> str:
        return "".join(
            rng.choice(options) for options in _SYLLABLE * rng.choice((1, 1, 2, 2, 3))
        )

    def expand_placeholder(match: re.Match) -> str:
        if match[1] in _ALPHABETS:
            return "".join(
                rng.choices(
                    _ALPHABETS[match[1]], k=rng.randint(int(match[2]), int(match[3]))
                )
            )
        return generate_word().title() if match[1] == "W" else generate_word()

    if rng.random() < 0.8:
        use_secret_context = rng.random() < (0.4 if is_secret else 0.1)
        contexts = _SECRET_CONTEXTS if use_secret_context else _NEUTRAL_CONTEXTS
        templates = _SECRET_TEMPLATES if is_secret else _BENIGN_TEMPLATES
    elif is_secret:
        contexts = _CREDENTIAL_CONTEXTS
        templates = _PLAIN_SECRET_TEMPLATES
    elif rng.random() < 0.4:
        contexts = _CREDENTIAL_CONTEXTS
        templates = _PLAIN_WORD_TEMPLATES
    else:
        contexts = _ASSIGNMENT_CONTEXTS
        templates = (*_PLAIN_WORD_TEMPLATES, "<d:8-20>", "<d:3-4>-<d:2-3>-<d:2-4>")
    prefix, suffix = rng.choice(contexts).split("{}")
    parts = (
        rng.choice(_LINE_PREFIXES) + prefix,
        rng.choice(templates),
        suffix + rng.choice(_LINE_SUFFIXES),
    )
    before, value, after = (
        re.sub(r"<(\w)(?::(\d+)-(\d+))?>", expand_placeholder, part) for part in parts
    )
    line = before + value + after
    return line.upper() if rng.random() < 0.1 else line, range(
        len(before), len(before) + len(value)
    )


def _label_by_rule(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Label non-hex rule matches with a digit as secrets, and host/file names, words and email local parts as benign."""
    for batch in slice_batches(batches, "text"):
        matched_rules = defaultdict(set)
        for row, span in find_rule_spans(batch["text"]):
            matched_rules[row, span.start].add(span.kind)
        rows = []
        for row, start, finding in find_candidates(batch["text"]):
            is_benign = re.fullmatch(
                _BENIGN_PATTERN, finding.candidate
            ) or _is_email_local_part(finding)
            if matched_rules[row, start] - {"hex"} and re.search(
                rb"[0-9]", finding.candidate
            ):
                rows.append({**finding._asdict(), "is_secret": True})
            elif (
                is_benign
                and not matched_rules[row, start]
                and not _is_ambiguous_word(finding)
            ):
                rows.append({**finding._asdict(), "is_secret": False})
        if rows:
            yield pa.RecordBatch.from_pylist(rows)


def _is_ambiguous_word(finding: Finding) -> bool:
    """Check for an all-letter token after a credential name; it may be a word or a password, so it stays unlabelled."""
    return finding.candidate.isalpha() and bool(
        FINAL_CREDENTIAL_CUE.search(finding.before)
    )


def _is_email_local_part(finding: Finding) -> bool:
    return finding.after.startswith(b"@") and not finding.before.endswith(b":")
