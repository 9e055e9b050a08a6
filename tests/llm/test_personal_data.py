"""Tests for anchor-based PII detection. All addresses, numbers and credentials here are synthetic."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gatelag.llm.anchor_parsers import BASE_PII_TYPES, CONTEXTUAL_PII_TYPES
from gatelag.llm.personal_data import (
    ALL_PII_TYPES,
    PiiScanner,
    find_personal_data,
    mask_personal_data,
)
from tests.comparing import assert_same_rows
from tests.llm import brute_force
from tests.llm.corpora import documents, with_conflicting_columns

TEXT_FRAGMENTS = [
    *"@.+-() _aZ09é\U0001f600İ",
    "255",
    "256",
    "1.2.3",
    "a@b.c",
    "4111 1111 1111 1111",
    "+49 30 1234",
    "0007",
]


@settings(max_examples=2000)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join))
def test_base_pii_types_match_reference_regexes(text):
    base_type_names = {pii_type.name for pii_type in BASE_PII_TYPES}
    assert [
        span
        for span in PiiScanner(ALL_PII_TYPES).spans(text)
        if span[0] in base_type_names
    ] == brute_force.find_pii(text)


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        (
            "write to Jo.Doe [AT] example [dot] org now",
            [("spelled_email", "Jo.Doe [AT] example [dot] org")],
        ),
        ("ask @jo_doe, not jo@example.org or @cache(1)", [("handle", "@jo_doe")]),
        (
            "see https://jo:pw1@example.org/ and https://example.org/@jo",
            [("url_login", "jo:pw1")],
        ),
        ("http://[2001:db8::7]/ and IPv6: 12:30", [("ipv6", "2001:db8::7")]),
        (
            "Phone: (030) 555-0100. A smartphone 12345678",
            [("local_phone", "(030) 555-0100")],
        ),
        (
            "Address: 12 Invented Oak Street, Town",
            [("street_address", "12 Invented Oak Street")],
        ),
        (
            "IBAN: GB82 WEST 1234 5698 7654 32 and more",
            [("iban", "GB82 WEST 1234 5698 7654 32")],
        ),
        ("IBAN: GB83 WEST 1234 5698 7654 32", []),
        ("Account no. 0012-345678; account 42", [("account", "0012-345678")]),
        ("SSN 123-45-6789, SSN 000-45-6789", [("ssn", "123-45-6789")]),
        ('api_key = "x1y2z3w4v5"; the password: forgotten', [("secret", "x1y2z3w4v5")]),
    ],
)
def test_detects_contextual_pii_types(text, expected):
    assert [
        (pii_type, text[start:end])
        for pii_type, start, end in PiiScanner(CONTEXTUAL_PII_TYPES).spans(text)
    ] == expected


@pytest.mark.parametrize(
    "unit", ["a", "1", "1.", "@", "+1(", "a@", "token=", "http://"]
)
def test_detects_pii_at_end_of_long_adversarial_text(unit):
    text = unit * 100_000 + " jo@example.org"
    assert ("email", len(text) - 14, len(text)) in PiiScanner(ALL_PII_TYPES).spans(text)


def test_handles_edge_case_rows(spark):
    df = with_conflicting_columns(
        documents(spark, [(1, None), (2, ""), *[(None, "\U0001f600 jo@10.0.0.1!")] * 2])
    )
    overlapping_spans = [("email", 2, 13), ("ip", 5, 13)]
    assert find_personal_data(df).collect() == [
        (1, []),
        (2, []),
        (None, overlapping_spans),
        (None, overlapping_spans),
    ]
    assert_same_rows(
        mask_personal_data(df), [(1, ""), (2, ""), *[(None, "\U0001f600 [email]!")] * 2]
    )
    assert find_personal_data(df.limit(0)).isEmpty()
