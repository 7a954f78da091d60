"""Format-preserving pseudonymization of personally identifiable information (PII).

Each valid value is mapped to its index among all valid values of its format. A keyed Feistel network
permutes that index, repeating until the result is in range (cycle walking; Black and Rogaway,
2002). The mapping is therefore one-to-one and consistent across documents, with no lookup table
and no shuffle. Anyone with the key can restore the original values.
"""

import datetime
import hashlib
import math
import re
import string
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stridemill.llm.batches import with_text_results
from stridemill.llm.corpus import shields_columns, with_updated_text

FEISTEL_ROUNDS = 10
FIRST_DATE = datetime.date(1900, 1, 1)
LAST_DATE = datetime.date(2099, 12, 31)
MONTHS = "January February March April May June July August September October November December".split()

_PII_SPAN_TYPE = pa.struct(
    {"kind": pa.string(), "start": pa.int64(), "end": pa.int64()}
)
_RESULT_SCHEMA = (
    "_changed string, pii array<struct<kind: string, start: bigint, end: bigint>>"
)
_OCTETS = {1: range(10), 2: range(10, 100), 3: range(100, 256)}
_SSN_PARTS = (
    [area for area in range(1, 900) if area != 666],
    range(1, 100),
    range(1, 10_000),
)


@dataclass(frozen=True)
class FeistelCipher:
    """A keyed permutation of any integer range; each ``tweak`` selects an independent permutation."""

    key: bytes
    inverse: bool = False

    def permute(self, value: int, size: int, tweak: str) -> int:
        """Permute ``value`` within ``range(size)``."""
        half_bits = ((size - 1).bit_length() + 1) // 2
        base_hasher = hashlib.blake2b(
            f"{tweak}/{size}/".encode(), key=hashlib.blake2b(self.key).digest()
        )
        while True:
            left, right = divmod(value, 1 << half_bits)
            for round_index in (
                reversed(range(FEISTEL_ROUNDS))
                if self.inverse
                else range(FEISTEL_ROUNDS)
            ):
                round_hasher = base_hasher.copy()
                round_hasher.update(b"%d/%d" % (round_index, right))
                left, right = right, left ^ int.from_bytes(round_hasher.digest()) % (
                    1 << half_bits
                )
            if (value := right << half_bits | left) < size:
                return value

    def permute_choices(
        self, elements: Sequence, choices: Sequence[Sequence], tweak: str
    ) -> list:
        """Permute the tuple ``elements`` within the Cartesian product of ``choices``."""
        value = 0
        for element, options in zip(elements, choices):
            value = value * len(options) + options.index(element)
        value = self.permute(value, math.prod(map(len, choices)), tweak)
        permuted = []
        for options in reversed(choices):
            value, index = divmod(value, len(options))
            permuted.insert(0, options[index])
        return permuted

    def permute_text(self, text: str, tweak: str) -> str:
        """Map digits to digits and letters to same-case letters. Other characters pass through without affecting the mapping."""
        chars = re.findall("[a-z0-9]", text.lower())
        choices = [
            string.digits if char.isdigit() else string.ascii_lowercase
            for char in chars
        ]
        permuted = iter(self.permute_choices(chars, choices, tweak))
        return re.sub(
            "[A-Za-z0-9]",
            lambda match: (
                next(permuted).upper() if match[0].isupper() else next(permuted)
            ),
            text,
        )


@dataclass(frozen=True)
class PiiFormat:
    """A PII type and its pattern. ``replace`` returns the pseudonym for a match, or None if the value is invalid."""

    kind: str
    pattern: str
    replace: Callable[[re.Match, FeistelCipher], str | None]


def luhn_remainder(number: str) -> int:
    """Return the Luhn checksum modulo 10, which is 0 if the check digit is valid."""
    digits = [int(digit) for digit in reversed(number) if digit.isdigit()]
    return (
        sum(digits[::2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    ) % 10


def iban_check_digits(country: str, account: str) -> str:
    """Compute the two IBAN check digits for a country code and account number."""
    number = int(
        "".join(str(int(char, 36)) for char in f"{account}{country}00" if char != " ")
    )
    return f"{98 - number % 97:02}"


def _pseudonymize_email(match: re.Match, cipher: FeistelCipher) -> str:
    local_part, domain = match[0].split("@")
    return f"{cipher.permute_text(local_part, f'email@{domain.lower()}')}@{domain}"


def _pseudonymize_iban(match: re.Match, cipher: FeistelCipher) -> str | None:
    country = match[0][:2]
    check_digits = match[0][2:4]
    account = match[0][4:]
    if check_digits != iban_check_digits(country, account):
        return None
    account = cipher.permute_text(account, f"iban{country}")
    return country + iban_check_digits(country, account) + account


def _pseudonymize_card(match: re.Match, cipher: FeistelCipher) -> str | None:
    if luhn_remainder(match[0]):
        return None
    payload = cipher.permute_text(match[0][:-1], "card")
    return f"{payload}{-luhn_remainder(payload + '0') % 10}"


def _pseudonymize_ssn(match: re.Match, cipher: FeistelCipher) -> str | None:
    parts = [int(part) for part in match[0].split("-")]
    if not all(part in options for part, options in zip(parts, _SSN_PARTS)):
        return None
    return "{:03}-{:02}-{:04}".format(*cipher.permute_choices(parts, _SSN_PARTS, "ssn"))


def _pseudonymize_phone(match: re.Match, cipher: FeistelCipher) -> str | None:
    if not 8 <= sum(map(str.isdigit, match[0])) <= 15:
        return None
    country_prefix = re.match(r"(\+([17]|\d\d?))?", match[0])[0]
    return country_prefix + cipher.permute_text(
        match[0].removeprefix(country_prefix), "phone"
    )


def _pseudonymize_ip_address(match: re.Match, cipher: FeistelCipher) -> str | None:
    octets, choices = zip(
        *((int(octet), _OCTETS[len(octet)]) for octet in match[0].split("."))
    )
    if not all(octet in options for octet, options in zip(octets, choices)):
        return None
    return ".".join(map(str, cipher.permute_choices(octets, choices, "ip")))


def _pseudonymize_date(match: re.Match, cipher: FeistelCipher) -> str | None:
    has_month_name = match["month"] in MONTHS
    month = MONTHS.index(match["month"]) + 1 if has_month_name else int(match["month"])
    # A date like 25/12/2020 is unambiguously day-first, so its pseudonym must be too.
    is_swapped = "/" in match[0] and month > 12
    try:
        date = datetime.date(
            int(match["year"]), *(month, int(match["day"]))[:: -1 if is_swapped else 1]
        )
    except ValueError:
        return None
    if not FIRST_DATE <= date <= LAST_DATE:
        return None
    while True:
        days = cipher.permute(
            (date - FIRST_DATE).days, (LAST_DATE - FIRST_DATE).days + 1, "date"
        )
        date = FIRST_DATE + datetime.timedelta(days)
        if date.day > 12 or not is_swapped:
            break
    month_day = (
        (MONTHS[date.month - 1], str(date.day))
        if has_month_name
        else (f"{date.month:02}", f"{date.day:02}")
    )
    parts = dict(
        zip(
            ("year", "month", "day"),
            (str(date.year), *month_day[:: -1 if is_swapped else 1]),
        )
    )
    text = match[0]
    for name in sorted(parts, key=match.start, reverse=True):
        text = (
            text[: match.start(name) - match.start()]
            + parts[name]
            + text[match.end(name) - match.start() :]
        )
    return text


_MONTH_PATTERN = f"(?P<month>{'|'.join(MONTHS)})"

# In priority order: when matches overlap, the format listed first takes precedence.
PII_FORMATS = (
    PiiFormat(
        "email",
        r"\b[\w.%+-]{1,64}@(?:[A-Za-z0-9-]{1,63}\.){1,8}[A-Za-z]{2,}",
        _pseudonymize_email,
    ),
    PiiFormat(
        "iban",
        r"\b[A-Z]{2}\d\d(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{0,2}\d)?\b",
        _pseudonymize_iban,
    ),
    PiiFormat(
        "phone",
        r"(?:\+1[ .-]?)?(?:\(\d{3}\) ?|\b\d{3}[.-])\d{3}[ .-]\d{4}\b",
        _pseudonymize_phone,
    ),
    PiiFormat("ip_address", r"\b\d{1,3}(?:\.\d{1,3}){3}\b", _pseudonymize_ip_address),
    PiiFormat("ssn", r"\b\d{3}-\d\d-\d{4}\b", _pseudonymize_ssn),
    PiiFormat(
        "date",
        r"\b(?P<year>\d{4})-(?P<month>\d\d)-(?P<day>\d\d)(?:T|\b)",
        _pseudonymize_date,
    ),
    PiiFormat(
        "date",
        r"\b(?P<day>\d\d?)\.(?P<month>\d\d?)\.(?P<year>\d{4})\b",
        _pseudonymize_date,
    ),
    PiiFormat(
        "date",
        r"\b(?P<month>\d\d?)/(?P<day>\d\d?)/(?P<year>\d{4})\b",
        _pseudonymize_date,
    ),
    PiiFormat(
        "date",
        rf"\b(?P<day>\d\d?) {_MONTH_PATTERN} (?P<year>\d{{4}})\b",
        _pseudonymize_date,
    ),
    PiiFormat(
        "date",
        rf"\b{_MONTH_PATTERN} (?P<day>\d\d?), (?P<year>\d{{4}})\b",
        _pseudonymize_date,
    ),
    PiiFormat(
        "phone",
        r"\+\d{1,3}[ .-]?(?:\(\d{1,4}\) ?|\d[ .-])?\d{2,12}(?:[ .-]\d{2,8}){0,3}\b",
        _pseudonymize_phone,
    ),
    PiiFormat(
        "card",
        r"\b(?:\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5})\b",
        _pseudonymize_card,
    ),
)


def pseudonymize(
    docs: DataFrame, key: bytes, formats: Sequence[PiiFormat] = PII_FORMATS
) -> DataFrame:
    """Pseudonymize PII in ``text`` and add ``pii``: the ``kind``, ``start`` and ``end`` of each span in the output.

    Check digits are recomputed. Separators, letter case, email domains and country codes are
    preserved. A value maps to the same pseudonym regardless of formatting or date notation.
    Numeric dates are written with two-digit days and months. Invalid values, texts without PII
    and null texts are left unchanged. ``n_chars`` is updated if the column exists.
    """
    return _replace_pii(docs, FeistelCipher(key), formats)


def depseudonymize(
    docs: DataFrame, key: bytes, formats: Sequence[PiiFormat] = PII_FORMATS
) -> DataFrame:
    """Reverse :func:`pseudonymize`, given the same key and formats."""
    return _replace_pii(docs, FeistelCipher(key, inverse=True), formats)


@shields_columns
def _replace_pii(
    docs: DataFrame, cipher: FeistelCipher, formats: Sequence[PiiFormat]
) -> DataFrame:
    if len(cipher.key) < 16:
        raise ValueError("the key must have at least 16 bytes")

    def replace_in_batch(texts: pa.Array) -> pa.StructArray:
        updated_texts = [None] * len(texts)
        spans = [[]] * len(texts)
        format_masks = (
            pc.match_substring_regex(texts, fmt.pattern).to_numpy(zero_copy_only=False)
            for fmt in formats
        )
        has_match = np.column_stack(list(format_masks))
        for row in np.flatnonzero(has_match.any(axis=1)):
            matched_formats = [
                fmt for fmt, is_present in zip(formats, has_match[row]) if is_present
            ]
            updated_texts[row], spans[row] = _replace_pii_in_text(
                texts[row].as_py(), cipher, matched_formats
            )
        columns = [
            pa.array(updated_texts, pa.string()),
            pa.array(spans, pa.list_(_PII_SPAN_TYPE)),
        ]
        return pa.StructArray.from_arrays(columns, ["_changed", "pii"])

    return with_updated_text(
        with_text_results(docs, replace_in_batch, _RESULT_SCHEMA), F.col("_changed")
    ).drop("_changed")


def _replace_pii_in_text(
    text: str, cipher: FeistelCipher, formats: Sequence[PiiFormat]
) -> tuple[str | None, list[tuple]]:
    replaced_mask = bytearray(len(text))
    replacements = []
    for fmt in formats:
        pattern = re.compile(fmt.pattern, re.ASCII)
        pos = 0
        while match := pattern.search(text, pos):
            start, pos = match.start(), match.start() + 1
            if (overlap_start := replaced_mask.find(1, start, match.end())) >= 0:
                match = pattern.match(text, start, overlap_start)
            if match and (pseudonym := fmt.replace(match, cipher)) is not None:
                pos = match.end()
                replaced_mask[start:pos] = b"\1" * (pos - start)
                replacements.append((start, pos, fmt.kind, pseudonym))
    parts, spans, prev_end, shift = [], [], 0, 0
    for start, end, kind, pseudonym in sorted(replacements):
        parts += [text[prev_end:start], pseudonym]
        spans.append((kind, start + shift, start + shift + len(pseudonym)))
        prev_end = end
        shift = shift + len(pseudonym) - (end - start)
    return "".join([*parts, text[prev_end:]]) if spans else None, spans
