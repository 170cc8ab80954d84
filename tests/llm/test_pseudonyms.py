"""All names, numbers and keys in this module are synthetic test data."""

import re
from datetime import date, datetime, timedelta
from ipaddress import ip_address

import pytest
from pyspark.sql.functions import col, expr, lit

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents_df,
    generate_text,
    table,
)
from txrisk.llm.pseudonyms import permute_digits, pseudonymize

HEX_KEY = "0123456789abcdef" * 2
MIXED_KEY = "MadeUp123" * 4
VALID_PII = {
    "4111111111111111": "card",
    "4111 1111 1111 1111": "card",
    "3782-822463-10005": "card",
    "DE89 3704 0044 0532 0130 00": "iban",
    "GB82WEST12345698765432": "iban",
    "123-45-6789": "social_security",
    "2024-02-29": "date",
    "29.02.2024": "date",
    "02/29/2024": "date",
    "192.0.2.41": "ip_address",
    "+1 (013) 555-0187": "phone",
    "013-555-0187": "phone",
    "7:12:013-555-0187": "phone",
    "+49 30 1234567": "phone",
    "Jo.Roé7@mail.example.com": "email",
    "jo.roé7@mail.example.com": "email",
    "2001:db8::8a2e:370:7334": "ipv6_address",
    "2001:0DB8:0000:0000:0000:8A2E:0370:7334": "ipv6_address",
    "2001:db8:85a3::": "ipv6_address",
    "00:00:5e:00:53:af": "mac_address",
    "00-00-5E-00-53-AF": "mac_address",
    "fe:ed:fa:ce:be:ef": "mac_address",
    f'token = "{HEX_KEY}"': "access_key",
    f"API_KEY={HEX_KEY.upper()}": "access_key",
    f"Bearer ghp_{MIXED_KEY}": "access_key",
    f"ghp_{MIXED_KEY}": "access_key",
    "AKIA" + "MADEUPXX" * 2: "access_key",
}
INVALID_PII = [
    "4111111111111112",
    "DE88 3704 0044 0532 0130 00",
    "666-45-6789",
    "2023-02-29",
    "1492-10-12",
    "192.0.2.256",
    "1.2.3.4.5",
    "at 12:30:45, 1::2::3, x[1::2], abc::def::fade, 1:2:3:4:5:6:7:8:9, 01:02:03:04:05:06:07",
    f"commit {HEX_KEY}, token = read_token_from_v2_store(), secret: counterrevolutionaries",
    "version 4.0, 12345 items, ab4111111111111111cd, @home",
]
DATE_STRINGS = [str(date(1999, 1, 1) + timedelta(days)) for days in range(400)]
LONG_TEXT = f"{generate_text(1, 50_000)} 192.0.2.41 {'7' * 50_000} {'a.' * 50_000}@"
TEXTS = [
    *(f"Call ({value})." for value in VALID_PII),
    *VALID_PII,
    *INVALID_PII,
    *EDGE_CASE_TEXTS,
    " ".join(DATE_STRINGS),
    LONG_TEXT,
]


@pytest.fixture(scope="module")
def results(spark):
    return dict(
        zip(
            TEXTS,
            collect_sorted_by_id(pseudonymize(make_documents_df(spark, TEXTS), "key")),
            strict=True,
        )
    )


def extract_digits(value):
    return re.sub(r"\D", "", value)


@pytest.mark.parametrize("value", VALID_PII)
def test_pseudonyms_preserve_format_and_are_consistent_across_documents(results, value):
    def get_format_pattern(text):
        return re.sub("[a-zà-þ]", "a", re.sub("[A-Z]", "A", re.sub("[0-9]", "9", text)))

    row = results[value]
    assert (row.n_replaced, row.kinds_replaced) == (1, [VALID_PII[value]])
    assert row.text != value and get_format_pattern(row.text) == get_format_pattern(
        value
    )
    assert results[f"Call ({value})."].text == f"Call ({row.text})."


def test_pseudonyms_are_valid_and_consistent_across_formats(results):
    card = results["4111111111111111"].text
    luhn_digits = [
        sum(divmod(int(digit) * (1 + i % 2), 10))
        for i, digit in enumerate(reversed(card))
    ]
    assert sum(luhn_digits) % 10 == 0 and card[0] == "4"
    assert extract_digits(results["4111 1111 1111 1111"].text) == card
    iban = results["GB82WEST12345698765432"].text
    assert int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97 == 1
    parsed_date = datetime.fromisoformat(results["2024-02-29"].text)
    assert (results["29.02.2024"].text, results["02/29/2024"].text) == (
        f"{parsed_date:%d.%m.%Y}",
        f"{parsed_date:%m/%d/%Y}",
    )
    assert max(map(int, results["192.0.2.41"].text.split("."))) <= 255
    assert extract_digits(results["+1 (013) 555-0187"].text) == "1" + extract_digits(
        results["013-555-0187"].text
    )
    assert (
        results["Jo.Roé7@mail.example.com"].text.lower()
        == results["jo.roé7@mail.example.com"].text
    )
    assert len(
        set(map(date.fromisoformat, results[" ".join(DATE_STRINGS)].text.split()))
    ) == len(DATE_STRINGS)


def test_address_and_access_key_pseudonyms_are_consistent_across_formats(results):
    compressed = "2001:db8::8a2e:370:7334"
    expanded = "2001:0DB8:0000:0000:0000:8A2E:0370:7334"
    assert ip_address(results[compressed].text) == ip_address(results[expanded].text)
    assert (
        results["00-00-5E-00-53-AF"].text.lower().replace("-", ":")
        == results["00:00:5e:00:53:af"].text
    )
    key = re.fullmatch(
        'token = "([0-9a-f]{32})"', results[f'token = "{HEX_KEY}"'].text
    )[1]
    assert results[f"API_KEY={HEX_KEY.upper()}"].text == f"API_KEY={key.upper()}"
    github_token = results[f"ghp_{MIXED_KEY}"].text
    assert (
        github_token.startswith("ghp_")
        and results[f"Bearer ghp_{MIXED_KEY}"].text == f"Bearer {github_token}"
    )


def test_invalid_pii_and_other_text_are_unchanged(results):
    for text in (*INVALID_PII, *EDGE_CASE_TEXTS):
        assert tuple(results[text])[1:] == (text, 0, [])
    assert results[LONG_TEXT].text == LONG_TEXT.replace(
        "192.0.2.41", results["192.0.2.41"].text
    )


def test_pseudonymization_is_reversible_only_with_same_key(spark, results):
    pseudonymized_df = make_documents_df(spark, [results[text].text for text in TEXTS])
    assert [
        row.text
        for row in collect_sorted_by_id(
            pseudonymize(pseudonymized_df, "key", reverse=True)
        )
    ] == TEXTS
    assert not {
        row.text
        for row in pseudonymize(pseudonymized_df, "other", reverse=True).collect()
    } & set(VALID_PII)


def test_permute_digits_is_bijective_on_mixed_radix_domain(spark):
    digits_expr = (
        "array(struct(id % 7, 7), struct(id div 7 % 10, 10), struct(id div 70, 3))"
    )
    domain_df = spark.range(210).select(
        expr(digits_expr).cast("array<struct<digit: int, radix: int>>").alias("places")
    )
    pairs = domain_df.select(
        "places.digit", permute_digits(col("places"), "key", lit("tweak"))
    ).collect()
    assert sorted(permuted for _, permuted in pairs) == sorted(
        original for original, _ in pairs
    )
    assert sum(original == permuted for original, permuted in pairs) < 6


def test_handles_null_ids_duplicates_column_collisions_and_empty_input(spark):
    schema = "doc_id bigint, text string, n_replaced string, `a.b` string"
    input_df = table(spark, [(None, "192.0.2.41", "x", "y")] * 2, schema)
    result_df = pseudonymize(input_df, "key")
    first, second = result_df.collect()
    assert first == second and (first.doc_id, first.n_replaced, first["a.b"]) == (
        None,
        1,
        "y",
    )
    assert not re.search(
        "Python|Exchange", result_df._jdf.queryExecution().executedPlan().toString()
    )
    assert pseudonymize(input_df.limit(0), "key").collect() == []
    with pytest.raises(ValueError):
        pseudonymize(input_df, "")
