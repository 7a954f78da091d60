"""Tests that pseudonymization preserves format and validity, is deterministic, and is reversible with the key."""

import datetime
import re

import pytest
from pyspark.sql import functions as F

from stridemill.llm import queries
from stridemill.llm.corpus import read_documents
from stridemill.llm.pseudonyms import FeistelCipher, pseudonymize, depseudonymize
from tests.llm.support import EDGE_CASE_ROWS, make_corpus, generate_text
from tests.support import collect_sorted_rows

# The key and all PII in this file are synthetic test data.
SECRET_KEY = b"sixteen bytes or more"
PII_TYPE_BY_VALUE = {
    "Jane.Doe+7@example.org": "email",
    "GB82 WEST 1234 5698 7654 32": "iban",
    "4111 1111 1111 1111": "card",
    "378282246310005": "card",
    "123-45-6789": "ssn",
    "+1 (212) 555-0187": "phone",
    "+44 20 7946 0958": "phone",
    "203.0.113.77": "ip_address",
    "1987-06-05": "date",
    "29.02.2000": "date",
    "25/12/1999": "date",
}


def shape(text: str) -> str:
    return re.sub("[A-Z]", "A", re.sub("[a-z]", "a", re.sub("[0-9]", "0", text)))


def is_luhn_valid(number: str) -> bool:
    return (
        sum(
            sum(divmod(int(digit) << i % 2, 10))
            for i, digit in enumerate(reversed(number))
        )
        % 10
        == 0
    )


def pseudonymize_texts(spark, texts, key=SECRET_KEY) -> list[str]:
    return [
        text
        for _, text in collect_sorted_rows(
            pseudonymize(make_corpus(spark, list(texts)), key), "doc_id", "text"
        )
    ]


@pytest.mark.parametrize("size", [1, 2, 10, 257, 1000])
def test_feistel_cipher_is_invertible_permutation_for_any_domain_size(size):
    ciphertexts = [
        FeistelCipher(SECRET_KEY).permute(value, size, "t") for value in range(size)
    ]
    assert sorted(ciphertexts) == list(range(size))
    assert [
        FeistelCipher(SECRET_KEY, inverse=True).permute(ciphertext, size, "t")
        for ciphertext in ciphertexts
    ] == list(range(size))
    assert size < 10 or ciphertexts != [
        FeistelCipher(SECRET_KEY).permute(value, size, "u") for value in range(size)
    ]


def test_pseudonyms_differ_from_originals_and_remain_valid(spark):
    pseudonyms = pseudonymize_texts(spark, PII_TYPE_BY_VALUE)
    assert all(
        pseudonym != original and shape(pseudonym) == shape(original)
        for original, pseudonym in zip(PII_TYPE_BY_VALUE, pseudonyms)
    )
    _, iban, card, short_card, ssn, _, _, ip_address, *dates = pseudonyms
    assert (
        int(
            "".join(
                str(int(char, 36)) for char in (iban[4:] + iban[:4]).replace(" ", "")
            )
        )
        % 97
        == 1
    )
    assert is_luhn_valid(card.replace(" ", "")) and is_luhn_valid(short_card)
    assert re.fullmatch(r"(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}", ssn)
    assert max(map(int, ip_address.split("."))) <= 255
    for date, date_format in zip(
        dates, ("%Y-%m-%d", "%d.%m.%Y", "%d/%m/%Y"), strict=True
    ):
        assert 1900 <= datetime.datetime.strptime(date, date_format).year <= 2099
    assert not set(pseudonyms) & set(
        pseudonymize_texts(spark, PII_TYPE_BY_VALUE, b"quite another key!")
    )


def test_pseudonyms_are_consistent_across_documents_and_formats(spark):
    texts = [
        "4111 1111 1111 1111",
        "4111111111111111",
        "1987-06-05",
        "June 5, 1987",
        "(212) 555-0187",
        "212.555.0187",
    ]
    spaced_card, plain_card, iso_date, long_date, parenthesized_phone, dotted_phone = (
        pseudonymize_texts(spark, texts)
    )
    assert spaced_card.replace(" ", "") == plain_card
    assert datetime.datetime.strptime(
        long_date, "%B %d, %Y"
    ) == datetime.datetime.fromisoformat(iso_date)
    assert re.findall(r"\d", parenthesized_phone) == re.findall(r"\d", dotted_phone)


def test_invalid_values_are_unchanged(spark):
    texts = [
        "4111 1111 1111 1112",
        "GB83 WEST 1234 56",
        "666-45-6789",
        "300.1.2.3",
        "2021-02-29",
        "2.0 of 1999",
    ]
    assert pseudonymize_texts(spark, texts) == texts


def test_pseudonymization_round_trips_edge_case_documents(spark):
    pii_text = f"{generate_text(1, 9000)} 5 May 2001 {' é '.join(PII_TYPE_BY_VALUE)}."
    docs_df = make_corpus(
        spark,
        [
            *EDGE_CASE_ROWS,
            (8, pii_text),
            (8, pii_text),
            (None, " ".join(PII_TYPE_BY_VALUE)),
        ],
    )
    docs_df = docs_df.withColumns({"_changed": F.lit("mine"), "_result": F.lit(1)})
    pseudonymized_df = pseudonymize(
        docs_df.withColumn("pii", F.lit("mine")), SECRET_KEY
    ).cache()
    row = pseudonymized_df.where("doc_id = 8").first()
    spans = [
        (shape(row["text"][start:end]), pii_type) for pii_type, start, end in row["pii"]
    ]
    assert spans[1:] == [
        (shape(value), pii_type) for value, pii_type in PII_TYPE_BY_VALUE.items()
    ]
    assert row["n_chars"] == len(row["text"])
    assert not any(
        value in (text or "")
        for value in PII_TYPE_BY_VALUE
        for (text,) in collect_sorted_rows(pseudonymized_df, "text")
    )
    assert collect_sorted_rows(
        depseudonymize(pseudonymized_df, SECRET_KEY).drop("pii")
    ) == collect_sorted_rows(docs_df)
    assert pseudonymize(make_corpus(spark, []), SECRET_KEY).count() == 0


def test_replaces_all_pii_in_sample_corpus(spark, data_dir):
    with pytest.warns(UserWarning, match="reverse"):
        pseudonymized_df = queries.pseudonymized_texts(spark, data_dir).cache()
    original_rows = collect_sorted_rows(
        read_documents(spark, data_dir), "doc_id", "text"
    )
    pii_pattern = r"\S+@\S+|\b\d{16}\b|\(\d+\) \d+-\d+|\d+\.\d+\.\d+\.\d+"
    for (_, old_text), (_, new_text) in zip(
        original_rows,
        collect_sorted_rows(pseudonymized_df, "doc_id", "text"),
        strict=True,
    ):
        pii_values = [
            value
            for value in re.findall(pii_pattern, old_text or "")
            if not value.isdigit() or is_luhn_valid(value)
        ]
        assert not any(value in new_text for value in pii_values) and (
            pii_values or new_text == old_text
        )
    restored_df = depseudonymize(pseudonymized_df, queries.DEMO_KEY.encode())
    assert collect_sorted_rows(restored_df, "doc_id", "text") == original_rows
