"""Test that pseudonyms are valid, format-preserving, deterministic and reversible with the key.

All PII in this module is synthetic test data.
"""

from __future__ import annotations

import re
from datetime import datetime
from ipaddress import IPv4Address
from itertools import product

import pytest
from pyspark.sql import functions as F

from tests.llm.support import (
    DOCUMENT_COLUMNS,
    LONG_TEXT,
    assert_preserves_columns,
    documents,
    read_exported_rows,
)
from tests.support import collect_column, create_df, rows_of
from tickflow.llm import plans
from tickflow.llm.feistel import permute
from tickflow.llm.pseudonyms import pseudonymise

KEY = "a key for the tests"
PII_SAMPLES = {
    "card": [
        "4111111111111111",
        "4111 1111 1111 1111",
        "3782-822463-10005",
        "4222222222222",
    ],
    "iban": [
        "DE89 3704 0044 0532 0130 00",
        "DE89370400440532013000",
        "GB82 WEST 1234 5698 7654 32",
        "FR1420041010050500013M02606",
        "BE68 5390 0754 7034",
    ],
    "phone": ["+1 (017) 555-7713", "017-555-7713", "+10175557713", "+49 30 1234567"],
    "ssn": ["123-45-6789", "665-01-0001", "667-99-9999"],
    "ip": ["10.0.113.255", "8.8.8.8"],
    "date": ["2024-02-29", "29.02.2024", "02/29/2024", "1900-01-01", "2099-12-31"],
    "email": [
        "ann.34@mail7.example.com",
        "ANN.34@MAIL7.EXAMPLE.COM",
        "zoë+1@example.org",
    ],
}
INVALID_PII_TEXT = (
    "4111111111111112 2023-02-29 13/13/2020 1899-12-31 256.1.1.1 1.2.3.4.5 666-12-3456 "
    "DE88370400440532013000 DE8937040044053201300 "
    "x4111111111111111 0.4111111111111111 version 2.0, 12345 a@b ٤١١١١١١١١١١١١١١١"
)


def format_mask(text):
    return re.sub("[A-Z]", "A", re.sub("[a-z]", "a", re.sub("[0-9]", "9", text)))


def digits(text):
    return re.sub(r"\D", "", text)


def luhn_sum(number):
    weighted_digits = (
        int(digit) * (1 + i % 2) for i, digit in enumerate(reversed(number))
    )
    return sum(sum(divmod(value, 10)) for value in weighted_digits)


def pseudonymise_texts(spark, texts, key=KEY, **options):
    return collect_column(
        pseudonymise(documents(spark, texts), key, **options), "doc_id", "text"
    )


@pytest.fixture(scope="module")
def pseudonyms(spark):
    texts = [" and ".join(values) + "." for values in PII_SAMPLES.values()]
    rows = pseudonymise(documents(spark, texts), KEY).orderBy("doc_id").collect()
    assert [{entry.kind for entry in row.pseudonyms} for row in rows] == [
        {kind} for kind in PII_SAMPLES
    ]
    return {
        kind: row.text[:-1].split(" and ")
        for kind, row in zip(PII_SAMPLES, rows, strict=True)
    }


def test_feistel_network_is_an_invertible_permutation(spark):
    radices = [7, 1, 10, 3, 2]
    domain = [list(number) for number in product(*map(range, radices))]
    domain_df = create_df(spark, "digits array<long>", [(number,) for number in domain])
    encrypted_col = permute(F.col("digits"), F.lit(radices), KEY, F.lit("tweak"))
    decrypted_col = permute(
        F.col("there"), F.lit(radices), KEY, F.lit("tweak"), reverse=True
    )
    rows = rows_of(
        domain_df.withColumn("there", encrypted_col).withColumn("back", decrypted_col)
    )
    assert (
        sorted(encrypted for _, encrypted, _ in rows)
        == domain
        == [decrypted for *_, decrypted in rows]
    )
    assert sum(number == encrypted for number, encrypted, _ in rows) < 8


def test_replaces_every_value_and_preserves_format(pseudonyms):
    for kind, values in PII_SAMPLES.items():
        for value, pseudonym in zip(values, pseudonyms[kind], strict=True):
            assert pseudonym != value and format_mask(pseudonym) == format_mask(value)


def test_pseudonyms_are_valid(pseudonyms):
    assert [luhn_sum(digits(card)) % 10 for card in pseudonyms["card"]] == [0] * 4
    assert [card[0] for card in pseudonyms["card"]] == ["4", "4", "3", "4"]
    assert [str(IPv4Address(address)) for address in pseudonyms["ip"]] == pseudonyms[
        "ip"
    ]
    assert pseudonyms["phone"][3].startswith("+49") and pseudonyms["email"][2].endswith(
        ".org"
    )


def test_iban_preserves_country_code_and_has_valid_check_digits(spark, pseudonyms):
    ibans = [iban.replace(" ", "") for iban in pseudonyms["iban"]]
    assert [iban[:2] for iban in ibans] == ["DE", "DE", "GB", "FR", "BE"]
    assert ibans[0] == ibans[1]
    for iban in ibans:
        assert (
            int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97 == 1
        )
    texts_with_amount = pseudonymise_texts(
        spark, [f"{PII_SAMPLES['iban'][-1]} 2500 EUR"]
    )
    assert texts_with_amount == [f"{pseudonyms['iban'][-1]} 2500 EUR"]


def test_pseudonyms_are_consistent_across_formats(pseudonyms):
    dates_with_formats = zip(
        pseudonyms["date"], ("%Y-%m-%d", "%d.%m.%Y", "%m/%d/%Y"), strict=False
    )
    assert len({datetime.strptime(*pair) for pair in dates_with_formats}) == 1
    assert len({digits(card) for card in pseudonyms["card"][:2]}) == 1
    assert len({digits(phone)[-10:] for phone in pseudonyms["phone"][:3]}) == 1
    assert pseudonyms["email"][0].upper() == pseudonyms["email"][1]


def test_pseudonyms_are_reversible_and_key_dependent(spark):
    pii_text = ", ".join(value for values in PII_SAMPLES.values() for value in values)
    texts = [
        pii_text,
        f"{LONG_TEXT} {INVALID_PII_TEXT} ({pii_text})",
        "at 2024-02-29T10:00",
    ]
    pseudonymised = pseudonymise_texts(spark, texts)
    assert (
        pseudonymised[1] == f"{LONG_TEXT} {INVALID_PII_TEXT} ({pseudonymised[0]})"
        and pseudonymised[2] != texts[2]
    )
    assert pseudonymise_texts(spark, pseudonymised, reverse=True) == texts
    other_key_texts = pseudonymise_texts(spark, texts[:1], "another key")
    assert not set(other_key_texts[0].split(", ")) & set(pseudonymised[0].split(", "))


def test_handles_edge_case_rows(odd_docs, no_docs):
    result_df = pseudonymise(odd_docs, KEY)
    assert rows_of(result_df, *DOCUMENT_COLUMNS) == rows_of(odd_docs, *DOCUMENT_COLUMNS)
    assert_preserves_columns(result_df, "pseudonyms")
    assert pseudonymise(no_docs, KEY).collect() == []


def test_plan_replaces_pii_without_python_udfs_or_shuffles(spark, sample_data, capsys):
    result_df = plans.pseudonymised_texts(spark, sample_data)
    result_df.explain()
    assert not re.search("Python|Arrow|Pandas|Exchange", capsys.readouterr().out)
    texts = dict(rows_of(result_df, "doc_id", "text"))
    pii_pattern = re.compile(r"\S+@\S+\.com|\(\d{3}\) \d{3}-\d{4}|\d+\.\d+\.\d+\.\d+")
    docs = read_exported_rows(sample_data, "documents")
    matches = [
        (doc["doc_id"], value)
        for doc in docs
        for value in pii_pattern.findall(doc["text"])
    ]
    assert matches and not [
        value for doc_id, value in matches if value in texts[doc_id]
    ]
    assert all(
        format_mask(doc["text"]) == format_mask(texts[doc["doc_id"]]) for doc in docs
    )
