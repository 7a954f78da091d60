"""Tests for CSV parsing. All test files, including the intentionally malformed ones, are synthetic."""

import csv
import io
import random

import pytest
from pyspark.sql import functions as F
from stridemill.frames import create_local_dataframe
from stridemill.functions.text import parse_csv_fields, parse_decimal, parse_integer
from stridemill.layout import CHANNELS
from stridemill.operators import cleaning

HEADER = ",".join([*CHANNELS, "Activity", "subject"])
CHANNEL_VALUES_CSV = ",".join(str(i) for i in range(1, 13))


def create_uploads_df(spark, *file_texts):
    return create_local_dataframe(
        spark, enumerate(file_texts), "upload_id bigint, file_text string"
    )


def test_parse_csv_fields_matches_stdlib_csv_reader(spark):
    rng = random.Random(5)
    lines = {
        "".join(rng.choices('ab,,"" \\#é', k=rng.randint(1, 12))) for _ in range(3000)
    }
    lines.add('"' + 'long, ""quoted"" remark ' * 4000 + '",end')
    parsed_df = spark.createDataFrame(
        [(line,) for line in lines], "line string"
    ).select("line", parse_csv_fields(F.col("line")))
    assert dict(parsed_df.collect()) == {
        line: next(csv.reader(io.StringIO(line))) for line in lines
    }


def test_parse_decimal_accepts_only_finite_decimals(spark):
    valid_cases = {
        "1": 1,
        " -2.5 ": -2.5,
        "+1.5E+2": 150,
        ".5": 0.5,
        "5.": 5,
        "1e-999": 0,
        "1.7e308": 1.7e308,
    }
    invalid_inputs = [
        "",
        " ",
        "NaN",
        "inf",
        "-Infinity",
        "1e999",
        "null",
        "1f",
        "2d",
        "0x1p3",
        "1,5",
        "1 2",
        "1.2.3",
        "e",
        "\t1",
    ]
    invalid_inputs.append("\N{ARABIC-INDIC DIGIT ONE}")
    input_df = spark.createDataFrame(
        [(text,) for text in [*valid_cases, *invalid_inputs, None]], "x string"
    )
    assert dict(
        input_df.selectExpr("x", parse_decimal("x")).collect()
    ) == valid_cases | dict.fromkeys([*invalid_inputs, None])


def test_parse_integer_accepts_only_whole_numbers_in_int32_range(spark):
    expected = {
        "3.0": 3,
        "3.7": None,
        "1e2": 100,
        "-2147483648": -(2**31),
        "2147483647": 2**31 - 1,
        "2147483648": None,
    }
    input_df = spark.createDataFrame([(text,) for text in expected], "x string")
    assert dict(input_df.selectExpr("x", parse_integer("x")).collect()) == expected


def test_normalize_columns_expands_only_lowercase_compact_names(spark):
    input_df = spark.range(1).selectExpr("1 AS alx", "2 AS ALY", "3 AS gr_z")
    assert cleaning.normalize_columns(input_df).columns == ["al_x", "ALY", "gr_z"]


@pytest.fixture
def dirty(spark):
    lines = [
        HEADER,
        f"{CHANNEL_VALUES_CSV},3.0,ann",
        "",
        f"{CHANNEL_VALUES_CSV},3.0,ann",
        HEADER,
        f"{CHANNEL_VALUES_CSV},3.7,bo",
        f"{CHANNEL_VALUES_CSV},1",
        "1,2",
    ]
    return create_uploads_df(
        spark,
        "\n".join([*lines, f'{CHANNEL_VALUES_CSV},2," b,""o"" ",surplus']),
        f"note,subject,Activity,{','.join(reversed(CHANNELS))}\r\nhello,cy,4,{CHANNEL_VALUES_CSV}\r\n",
        f"{HEADER.lower()}\n{CHANNEL_VALUES_CSV},1,refused",
    )
