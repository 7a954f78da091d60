"""Strict JSON parsing on top of ``from_json``.

``from_json`` stops after the first value and ignores trailing content. To validate the whole input,
it is wrapped in an array and followed by an unguessable sentinel. The input is exactly one JSON
value if and only if this envelope parses and the sentinel is the array's second and last element.

Spark's parser also rejects valid JSON with a number over 1,000 characters long or nesting over 1,000
levels deep. :func:`parse_large_json_fields` is the fallback for inputs long enough to hit those limits.
"""

import json
import re
import uuid
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StringType, StructField, StructType

_MARKER = f"end_{uuid.uuid4().hex}"
_ERROR = f"{_MARKER}_error"
_END_SENTINEL = f'{{"{_MARKER}":""}}'
_STRICT_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": _ERROR,
}

# Inputs up to this length cannot exceed Spark's parser limits.
_MAX_SAFE_LENGTH = 1_000
_TOKEN = re.compile(
    r"""[ \t\r\n]*+(?:(?P<string>"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+")"""
    r"|(?P<scalar>-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?|true|false|null)|(?P<sign>.))",
    re.DOTALL,
)
_VALUE_STARTS = ("string", "scalar", "{", "[")


def _parse_with_envelope(text: Column, element_type: DataType) -> Column:
    schema = StructType(
        [
            StructField(_MARKER, ArrayType(element_type)),
            StructField(_ERROR, StringType()),
        ]
    )
    return F.from_json(
        F.concat(F.lit(f'{{"{_MARKER}":['), text, F.lit(f",{_END_SENTINEL}]}}")),
        schema,
        _STRICT_OPTIONS,
    )


def _parse_single_value(text: Column, element_type: DataType) -> Column:
    def unwrap(envelope: Column) -> Column:
        values = envelope[_MARKER]
        last = F.get(values, 1)
        has_sentinel = (
            last[_MARKER].isNotNull()
            if isinstance(element_type, StructType)
            else last == _END_SENTINEL
        )
        return F.when(
            envelope[_ERROR].isNull() & (F.size(values) == 2) & has_sentinel,
            F.get(values, 0),
        )

    # Bind the envelope to a lambda variable so it is parsed once rather than on every reference.
    return F.transform(F.array(_parse_with_envelope(text, element_type)), unwrap)[0]


def parse_json_fields(text: Column, field_names: Sequence[str]) -> Column:
    """Parse the named top-level fields into a struct of strings, or null unless ``text`` is exactly one JSON object.

    For duplicate keys, the last value is used.
    """
    return _parse_single_value(
        text,
        StructType(
            [StructField(name, StringType()) for name in (*field_names, _MARKER)]
        ),
    )


def parse_large_json_fields(text: Column, field_names: Sequence[str]) -> Column:
    """Parse fields like :func:`parse_json_fields`, but without Spark's parser limits.

    Returns an array in ``field_names`` order, or null for inputs too short to hit those limits.
    """

    @F.arrow_udf("array<string>")
    def parse_batch(batch: pa.Array) -> pa.Array:
        return pa.array(
            [raw and _scan_json_fields(raw, field_names) for raw in batch.to_pylist()],
            pa.list_(pa.string()),
        )

    return parse_batch(F.when(F.octet_length(text) > _MAX_SAFE_LENGTH, text))


def _scan_json_fields(text: str, field_names: Sequence[str]) -> list[str | None] | None:
    """Validate a JSON object and extract the named fields token by token, without recursion or numeric conversion."""
    fields = {}
    bracket_stack = []
    expected_types = ("{",)
    expects_key = False
    key = None
    for token in _TOKEN.finditer(text.rstrip(" \t\r\n")):
        token_type = token["sign"] or token.lastgroup
        token_text = token[token.lastgroup]
        if token_type not in expected_types:
            return None
        if expects_key and token_type == "string":
            key = json.loads(token_text)
            expected_types = (":",)
            expects_key = False
            continue
        if len(bracket_stack) == 1 and token_type in _VALUE_STARTS:
            fields[key] = (
                json.loads(token_text).encode(errors="replace").decode()
                if token_type == "string"
                else token_text
            )
        if token_type in ("{", "["):
            bracket_stack.append("}" if token_type == "{" else "]")
        elif token_type in ("}", "]"):
            bracket_stack.pop()
        expects_key = token_type in ("{", ",") and bracket_stack[-1] == "}"
        if token_type in ("{", "[", ",", ":"):
            allowed_closers = bracket_stack[-1:] if token_type in ("{", "[") else ()
            expected_types = (
                *(("string",) if expects_key else _VALUE_STARTS),
                *allowed_closers,
            )
        else:
            expected_types = (",", bracket_stack[-1]) if bracket_stack else ()
    return None if expected_types else [fields.get(name) for name in field_names]


def is_json(text: Column) -> Column:
    """Check whether ``text`` is exactly one complete JSON value of any type."""
    is_null_literal = text.rlike(r"\A[ \t\r\n]*+null[ \t\r\n]*+\z")
    is_valid_value = (
        _parse_single_value(text, StringType()).isNotNull() | is_null_literal
    )
    # For objects, skip the fields instead of copying them, which is several times faster.
    return F.when(
        text.startswith("{"), parse_json_fields(text, ()).isNotNull()
    ).otherwise(is_valid_value)
