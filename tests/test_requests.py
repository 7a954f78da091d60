"""Tests for request body validation. All bodies, including the deliberately malformed ones, are synthetic."""

import json
import random

from pyspark.sql import functions as F

from stridemill.functions.strict_json import (
    is_json,
    parse_large_json_fields,
    parse_json_fields,
)
from stridemill.layout import CHANNELS

OTHER_CHANNELS_JSON = ", ".join(f'"{channel}": 1' for channel in CHANNELS[1:])
VALID_REQUEST = f'{{"al_x": 0.5, {OTHER_CHANNELS_JSON}}}'

REJECTION_REASONS = {
    VALID_REQUEST: None,
    f" \n{VALID_REQUEST}\t": None,
    f'{{"al_x": " -1e3 ", {OTHER_CHANNELS_JSON}, "more": [{{"al_x": null}}]}}': None,
    f'{{"al_x": null, {OTHER_CHANNELS_JSON}, "al_x": 1e308}}': None,
    f'{{"al\\u005fx": 123456789012345678901234567890, {OTHER_CHANNELS_JSON}}}': None,
    f'{{"al_x": 0.25{"0" * 1200}, {OTHER_CHANNELS_JSON}}}': None,
    **{
        f'{{"al_x": 2, {OTHER_CHANNELS_JSON}, "more": {extra}}}': None
        for extra in ("7" * 1200, "[" * 50_000 + "]" * 50_000)
    },
    f'{{"{"n" * 60_000}": 0, "al_x": "3", {OTHER_CHANNELS_JSON}}}': None,
    f'{{"al_x": {"7" * 1200}, {OTHER_CHANNELS_JSON}}}': "al_x",
    f'{{"al_x": 2, {OTHER_CHANNELS_JSON}, "more": {"[" * 1100 + "]" * 1099}}}': "malformed",
    f'{{"al_x": 1, {OTHER_CHANNELS_JSON}, "al_x": null}}': "al_x",
    f'{{"AL_X": 1, "alx": 1, {OTHER_CHANNELS_JSON}}}': "al_x",
    **{
        f'{{"al_x": {value}, {OTHER_CHANNELS_JSON}}}': "al_x"
        for value in ("true", "[1]", '{"v": 1}', '"NaN"', '""', "1e999", '"1f"')
    },
    "{}": ",".join(CHANNELS),
    **{
        f'{{"al_x": {x}, {OTHER_CHANNELS_JSON}}}': "malformed"
        for x in ("NaN", "Infinity", "01", "+1", ".5", '"a\tb"', "[1,]")
    },
    **{
        VALID_REQUEST + suffix: "malformed"
        for suffix in (
            "x",
            "}",
            ",",
            VALID_REQUEST,
            f",{VALID_REQUEST}",
            "]}",
            "// note",
        )
    },
    **dict.fromkeys(
        [None, "", " ", "null", "1", '"text"', f"[{VALID_REQUEST}]"], "malformed"
    ),
    **dict.fromkeys([VALID_REQUEST[:-1], VALID_REQUEST.replace('"', "'")], "malformed"),
}


def get_strict_json_type(text):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        return type(json.loads(text, parse_constant=reject_constant))
    except ValueError:
        return None


def test_strict_json_validation_matches_stdlib_parser(spark):
    rng = random.Random(11)
    tokens = [*'{}[],:" \\', "null", "true", "1", "-0.5e3", '"a"', '"a":', "NaN", "'"]
    texts = {"".join(rng.choices(tokens, k=rng.randint(0, 5))) for _ in range(5000)}
    for valid_json in ('{"a": [1, {"b": "x\\n"}], "c": null}', '[{"a": 1.5}, [], "z"]'):
        for _ in range(3000):
            offset = rng.randrange(len(valid_json) + 1)
            texts.add(
                valid_json[:offset]
                + rng.choice(["", *tokens])
                + valid_json[offset + rng.randint(0, 2) :]
            )
    text_col = F.col("text")
    df = spark.createDataFrame([(value,) for value in texts], "text string")
    parsed_cols = (
        parse_json_fields(text_col, ["a"]),
        parse_large_json_fields(F.lpad(text_col, 1100, " "), ["a"]),
    )
    for value, *validity_flags in df.select(
        text_col, is_json(text_col), *map(F.isnotnull, parsed_cols)
    ).collect():
        json_type = get_strict_json_type(value)
        assert (value, *validity_flags) == (
            value,
            json_type is not None,
            json_type is dict,
            json_type is dict,
        )
