"""All numbers, addresses and keys in this file are synthetic test data."""

from __future__ import annotations

import ipaddress
import re
from datetime import date, datetime
from itertools import product

import pytest
from pyspark.sql.functions import col, lit

from linkgauge.llm.pseudonyms import permute, pseudonymise
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, collect_sorted, generate_text

CARDS = ["4111111111111111", "4111 1111 1111 1111", "4111-1111-1111-1111"]
PHONES = [
    "+1 (202) 555-0143",
    "202-555-0143",
    "202.555.0143",
    "(202) 555 0143",
    "+12025550143",
]
DATES = {"2024-02-29": "%Y-%m-%d", "29.02.2024": "%d.%m.%Y", "02/29/2024": "%m/%d/%Y"}
IBANS = ["GB82WEST12345698765432", "GB82 WEST 1234 5698 7654 32"]
KINDS = {
    **dict.fromkeys([*CARDS, "378282246310005"], "card"),
    **dict.fromkeys([*PHONES, "+44 20 7946 0958"], "phone"),
    **dict.fromkeys([*DATES, "29/02/2024"], "date"),
    **dict.fromkeys(IBANS, "iban"),
    "078-05-1120": "ssn",
    "192.0.2.45": "ip",
    "Jo.doe.77@mail3.example.com": "email",
    "token = '0123456789abcdef0123456789ABCDEF'": "secret",
}
LOOK_ALIKES = [
    "4111111111111112",
    "0.4111111111111111",
    "2023-02-29",
    "666-12-3456",
    "256.1.1.1",
    "1.2.3.4.5",
    "GB83WEST12345698765432",
    "version 4.0. of 1999",
    "commit 0123456789abcdef0123456789abcdef",
    "9" * 100_000,
    generate_text(0, 20_000),
    *EDGE_CASE_TEXTS,
]
SENTENCE = "Pay {}, call {}### or see {} {}."
PARTS = [CARDS[0], PHONES[0], "192.0.2.45", "2024-02-29"]


@pytest.fixture(scope="module")
def replaced(spark) -> dict:
    texts = [
        *KINDS,
        *LOOK_ALIKES,
        SENTENCE.format(*PARTS),
        f"{LOOK_ALIKES[0]} {CARDS[0]}",
    ]
    return dict(
        zip(
            texts,
            collect_sorted(pseudonymise(documents(spark, texts), "one")),
            strict=True,
        )
    )


def extract_digits(text: str) -> str:
    return re.sub(r"\D", "", text)


def format_mask(text: str) -> str:
    return re.sub("[A-Z]", "A", re.sub("[a-z]", "a", re.sub(r"\d", "9", text)))


@pytest.mark.parametrize("value", KINDS)
def test_replaces_pii_and_preserves_format(replaced, value):
    assert replaced[value]["pii_kinds"] == [KINDS[value]]
    assert replaced[value]["text"] != value
    assert format_mask(replaced[value]["text"]) == format_mask(value)


def test_pseudonyms_are_valid(replaced):
    card = [int(digit) for digit in replaced[CARDS[0]]["text"]]
    assert card[0] == 4
    assert (
        sum(card[1::2]) + sum(sum(divmod(2 * digit, 10)) for digit in card[::2])
    ) % 10 == 0
    iban = replaced[IBANS[0]]["text"]
    assert (
        int("".join(str(int(character, 36)) for character in iban[4:] + iban[:4])) % 97
        == 1
    )
    assert ipaddress.ip_address(replaced["192.0.2.45"]["text"])
    assert date.fromisoformat(replaced["2024-02-29"]["text"]).year in range(1900, 2100)


def test_pseudonyms_are_consistent_across_formats_and_documents(replaced):
    for variants in (CARDS, PHONES, IBANS):
        assert (
            len({extract_digits(replaced[value]["text"])[-10:] for value in variants})
            == 1
        )
    assert (
        len(
            {
                datetime.strptime(replaced[value]["text"], fmt)
                for value, fmt in DATES.items()
            }
        )
        == 1
    )
    expected = SENTENCE.format(*(replaced[part]["text"] for part in PARTS))
    assert replaced[SENTENCE.format(*PARTS)]["text"] == expected


def test_date_in_timestamp_gets_same_pseudonym(spark, replaced):
    texts = ["born 2024-02-29T10:05:00Z", "part 2024-02-29TX"]
    rows = collect_sorted(pseudonymise(documents(spark, texts), "one"))
    date_pseudonym = replaced["2024-02-29"]["text"]
    assert [row["text"] for row in rows] == [
        f"born {date_pseudonym}T10:05:00Z",
        texts[1],
    ]


def test_non_pii_text_is_unchanged(replaced):
    for text in LOOK_ALIKES:
        assert (replaced[text]["text"], replaced[text]["pii_kinds"]) == (text, [])
    mixed_row = replaced[f"{LOOK_ALIKES[0]} {CARDS[0]}"]
    assert mixed_row["text"] == f"{LOOK_ALIKES[0]} {replaced[CARDS[0]]['text']}"


def test_different_keys_produce_different_pseudonyms(spark, replaced):
    rows = collect_sorted(pseudonymise(documents(spark, list(KINDS)), "two"))
    assert all(
        row["text"] != replaced[v]["text"] for v, row in zip(KINDS, rows, strict=True)
    )


def test_permute_is_bijective(spark):
    domain = list(map(list, product(range(7), range(10), range(3))))
    input_df = spark.createDataFrame(
        [(value,) for value in domain], "digits array<int>"
    )
    permuted_df = input_df.select(
        "digits", permute(col("digits"), lit([7, 10, 3]), lit("key"))
    )
    pairs = permuted_df.collect()
    assert sorted(permuted for _, permuted in pairs) == domain
    assert sum(value == permuted for value, permuted in pairs) < 10
