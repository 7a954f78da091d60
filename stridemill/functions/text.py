"""Expressions for parsing lines, CSV fields and numbers from text."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from stridemill.functions.numeric import INFINITY, quoted

BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"

# Possessive quantifiers prevent the regex engine from recursing, regardless of field length.
_QUOTED_CONTENT = r'(?:[^"]++|"")*+'
_FIELD_AFTER_COMMA = rf',("{_QUOTED_CONTENT}[^,]*+|[^,]*+)'
_ENCLOSING_QUOTES = rf'\A"({_QUOTED_CONTENT})"?'


def non_empty_lines(text: Column) -> Column:
    """Split file contents on LF or CRLF, dropping empty lines and any leading byte-order mark."""
    body = F.when(text.startswith(BYTE_ORDER_MARK), F.substr(text, F.lit(2))).otherwise(
        text
    )
    return F.array_remove(
        F.split(F.replace(body, F.lit("\r\n"), F.lit("\n")), "\n"), ""
    )


def first_line(text: Column) -> Column:
    """Return the first of :func:`non_empty_lines`, or null if there is none, without splitting the whole text."""
    line = F.regexp_extract(
        text, rf"\A{BYTE_ORDER_MARK}?+(?:\r?\n)*+([^\n]*?)(?:\r?\n|\z)", 1
    )
    return F.nullif(line, F.lit(""))


def has_unclosed_quote(line: Column) -> Column:
    """Check whether a CSV line has an unterminated quoted field."""
    closed_fields_pattern = rf'(?:(?:"{_QUOTED_CONTENT}"|(?!"))[^,]*+,)*+'
    return line.contains('"') & line.rlike(
        rf'\A{closed_fields_pattern}"{_QUOTED_CONTENT}\z'
    )


def parse_csv_fields(line: Column) -> Column:
    """Parse a CSV line with any number of fields into an array of unquoted values."""

    def unquote(field: Column) -> Column:
        content = F.replace(
            F.regexp_extract(field, _ENCLOSING_QUOTES, 1), F.lit('""'), F.lit('"')
        )
        trailing = F.regexp_replace(field, _ENCLOSING_QUOTES, "")
        return F.when(field.startswith('"'), F.concat(content, trailing)).otherwise(
            field
        )

    raw_fields = F.regexp_extract_all(
        F.concat(F.lit(","), line), F.lit(_FIELD_AFTER_COMMA)
    )
    return F.when(line.contains('"'), F.transform(raw_fields, unquote)).otherwise(
        F.split(line, ",")
    )


def parse_decimal(name: str) -> str:
    """Return SQL that parses a string column as a finite decimal number, or null if invalid.

    A sign, an exponent and surrounding spaces are allowed. The regex rejects the other
    formats a cast accepts (``NaN``, ``inf``, ``1f``, hexadecimal). Taking the value modulo infinity
    preserves finite numbers and turns an overflow such as ``1e999`` into NaN, without a second cast.
    """
    value = f"nanvl(try_cast({quoted(name)} AS DOUBLE) % {INFINITY}, NULL)"
    return f"if({quoted(name)} RLIKE '[^0-9eE.+ -]', NULL, {value})"


def parse_integer(name: str) -> str:
    """Return SQL that parses a string column as a 32-bit integer, or null. ``3.0`` gives 3; ``3.7`` gives null."""
    value = parse_decimal(name)
    return f"if({value} % 1 = 0, try_cast({value} AS INT), NULL)"
