"""Tests that pseudonymization is format-preserving, consistent and reversible. All PII and secrets are synthetic."""

import re
from collections import Counter
from datetime import date, datetime
from ipaddress import IPv4Address

import pytest
from pyspark.sql import functions as F

from patronlens.llm import queries
from patronlens.llm.pseudonyms import feistel_permute, pseudonymize
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    preserves_conflicting_columns,
    generate_text,
)
from tests.support import read_rows, collect_tuples

PII_VALUES = {
    "4111111111111111": "card",
    "4111 1111 1111 1111": "card",
    "3782-822463-10005": "card",
    "DE89370400440532013000": "iban",
    "GB82 WEST 1234 5698 7654 32": "iban",
    "078-05-1120": "ssn",
    "899-99-9999": "ssn",
    "+1 (017) 555-7713": "phone",
    "017-555-7713": "phone",
    "+442079460958": "phone",
    "+44 20 7946 0958": "phone",
    "203.0.113.42": "ip_address",
    "Jane.Doe+99@mail7.example.com": "email",
    "jane.doe+99@example.org": "email",
    "2024-02-29": "date",
    "02/29/2024": "date",
    "29.02.2024": "date",
}
NON_PII_VALUES = [
    "4111111111111112",
    "9111111111111110",
    "41111111111111110000",
    "x4111111111111111",
    "DE00370400440532013000",
    "666-05-1120",
    "078-00-1120",
    "256.1.1.1",
    "1.2.3.4.5",
    "Version 2.0.",
    "2023-02-29",
    "13/13/2020",
    "1899-12-31",
    "+1 22 33",
    "someone@localhost",
    "1,204.50 at 10:30",
]


def pseudonymise_texts(spark, texts, secret: str = "test secret", **options) -> list:
    result = pseudonymize(documents(spark, enumerate(texts)), secret, **options)
    return [row[1:] for row in collect_tuples(result, "doc_id", "text", "pii_kinds")]


def shape(text: str) -> str:
    return re.sub("[A-Z]", "A", re.sub("[a-z]", "a", re.sub(r"\d", "9", text)))


def extract_digits(text: str) -> str:
    return re.sub(r"\D", "", text)


@pytest.fixture(scope="module")
def new(spark) -> dict[str, str]:
    results = pseudonymise_texts(spark, [f"see {value}." for value in PII_VALUES])
    assert [kinds for _, kinds in results] == [[kind] for kind in PII_VALUES.values()]
    return {value: text[4:-1] for value, (text, _) in zip(PII_VALUES, results)}


def test_feistel_network_is_invertible_permutation_of_mixed_radix_domain(spark):
    digits = F.expr("array(id % 3, id div 3 % 10, id div 30)")
    radices = F.lit([3, 10, 7])
    permuted = spark.range(210).select(
        digits.alias("old"), feistel_permute(digits, radices, "k").alias("new")
    )
    original, permuted, restored = zip(
        *permuted.withColumn(
            "back", feistel_permute(F.col("new"), radices, "k", reverse=True)
        ).collect()
    )
    assert (
        sorted(permuted) == sorted(original)
        and restored == original
        and sum(a == b for a, b in zip(original, permuted)) < 8
    )


def test_pseudonyms_differ_from_input_and_keep_valid_format(new):
    assert all(
        new[value] != value and shape(new[value]) == shape(value)
        for value in PII_VALUES
    )
    for value, kind in PII_VALUES.items():
        if kind == "card":
            luhn_terms = (
                int(digit) * (1 + i % 2)
                for i, digit in enumerate(extract_digits(new[value])[::-1])
            )
            assert (
                sum(sum(divmod(term, 10)) for term in luhn_terms) % 10 == 0
                and new[value][0] == value[0]
            )
        elif kind == "iban":
            rearranged = (new[value][4:] + new[value][:4]).replace(" ", "")
            assert (
                int("".join(str(int(character, 36)) for character in rearranged)) % 97
                == 1
            )
    assert IPv4Address(new["203.0.113.42"]) and new["+442079460958"].startswith("+44")


def test_pseudonyms_are_consistent_across_formats(new):
    assert extract_digits(new["4111 1111 1111 1111"]) == new["4111111111111111"]
    assert extract_digits(new["+1 (017) 555-7713"]) == "1" + extract_digits(
        new["017-555-7713"]
    )
    assert extract_digits(new["+44 20 7946 0958"]) == extract_digits(
        new["+442079460958"]
    )
    assert (
        new["Jane.Doe+99@mail7.example.com"][:11].lower()
        == new["jane.doe+99@example.org"][:11]
    )
    day = date.fromisoformat(new["2024-02-29"])
    assert (new["02/29/2024"], new["29.02.2024"]) == (
        f"{day:%m/%d/%Y}",
        f"{day:%d.%m.%Y}",
    )


def test_date_without_leading_zeros_gets_same_pseudonym(spark, new):
    ((text, _),) = pseudonymise_texts(spark, ["2/29/2024"])
    assert datetime.strptime(text, "%m/%d/%Y").date() == date.fromisoformat(
        new["2024-02-29"]
    )


def test_date_with_month_name_or_time_gets_same_pseudonym(spark, new):
    day = date.fromisoformat(new["2024-02-29"])
    texts = ["29 February 2024", "February 29, 2024", "2024-02-29T10:30Z"]
    expected = [
        f"{day.day} {day:%B %Y}",
        f"{day:%B} {day.day}, {day.year}",
        f"{day}T10:30Z",
    ]
    assert pseudonymise_texts(spark, texts) == [(text, ["date"]) for text in expected]
    assert [
        text for text, _ in pseudonymise_texts(spark, expected, reverse=True)
    ] == texts
    assert pseudonymise_texts(spark, ["30 February 2024", "March 2024"]) == [
        ("30 February 2024", []),
        ("March 2024", []),
    ]


def test_detects_card_after_year_and_iban_before_uppercase_word(spark):
    values = [
        "4111 1111 1111 1111",
        "2223 0031 2200 3222",
        "BE68 5390 0754 7034",
        "SA03 8000 0000 6080 1016 7519",
    ]
    template = "since 2023 {} and 2024 {} to {} BIC or {}."
    *standalone_results, (text, kinds) = pseudonymise_texts(
        spark, [*values, template.format(*values)]
    )
    assert kinds == ["card", "card", "iban", "iban"] and text == template.format(
        *(pseudonym for pseudonym, _ in standalone_results)
    )
    assert not any(value in text for value in values)
    assert pseudonymise_texts(spark, [text], reverse=True)[0][0] == template.format(
        *values
    )


def test_adjacent_values_at_end_of_long_text_round_trip(spark, new):
    prefix = generate_text(1, 100_000)
    values = list(PII_VALUES)
    original = " ".join([prefix, *values, *NON_PII_VALUES, *values[::-1]])
    ((text, kinds),) = pseudonymise_texts(spark, [original])
    assert text == " ".join(
        [prefix, *map(new.get, values), *NON_PII_VALUES, *map(new.get, values[::-1])]
    )
    assert (
        len(kinds) == 2 * len(values)
        and pseudonymise_texts(spark, [text], reverse=True)[0][0] == original
    )


def test_pseudonyms_depend_on_secret_and_only_selected_kinds_are_replaced(spark, new):
    ((text, kinds),) = pseudonymise_texts(
        spark, ["4111111111111111 2024-02-29"], "another", kinds=["card"]
    )
    assert (
        kinds == ["card"]
        and text[16:] == " 2024-02-29"
        and text[:16] not in ("4111111111111111", *new.values())
    )


def test_edge_case_rows_and_non_pii_values_are_unchanged(spark):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, *NON_PII_VALUES, "1" * 50_000, "a.b@" * 9_000]),
        (3, "one"),
        (None, "x"),
    ]
    result = pseudonymize(documents(spark, rows), "test secret")
    assert Counter(collect_tuples(result, "doc_id", "text")) == Counter(
        rows
    ) and preserves_conflicting_columns(result)
    assert (
        result.filter("size(pii_kinds) = 0").count() == len(rows)
        and pseudonymise_texts(spark, []) == []
    )


def test_sample_documents_are_pseudonymized_without_python_udfs_or_shuffle(
    spark, sample_dir
):
    result = queries.pseudonymized_documents(spark, sample_dir)
    original_texts = {
        row["doc_id"]: row["text"] for row in read_rows(sample_dir, "documents")
    }
    pii_count = 0
    for doc_id, text, n_replaced in collect_tuples(
        result, "doc_id", "text", "n_replaced"
    ):
        values = re.findall(
            r"[\w.]+@[\w.]+|\+1 \(\d{3}\) \d{3}-\d{4}|\b\d+\.\d+\.\d+\.\d+\b",
            original_texts[doc_id],
        )
        assert (text == original_texts[doc_id]) == (n_replaced == 0) and not any(
            value in text for value in values
        )
        pii_count += len(values)
    assert pii_count and not re.search(
        "Python|Exchange", result._jdf.queryExecution().executedPlan().toString()
    )
