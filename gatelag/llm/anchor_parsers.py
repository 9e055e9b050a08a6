"""Anchor strings that indicate PII, and parsers that expand each anchor match to the full value.

A parser receives the text with ASCII letters lowercased, the anchor's offsets, and ``floor``, the lowest offset it
may consume. It only scans outward from the anchor, never searches, and reports the span it consumed even when
validation fails, so that no character is parsed twice for the same PII type.
"""

import ipaddress
import re
import string
from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple


class ParseResult(NamedTuple):
    """The span consumed by a parser, and whether it is valid PII."""

    start: int
    end: int
    is_valid: bool


Parser = Callable[[str, int, int, int], ParseResult | None]


@dataclass(frozen=True)
class PiiType:
    """A PII type, defined by its output name, anchor strings and parser."""

    name: str
    anchors: tuple[str, ...]
    parse: Parser


_LOCAL_PART_CHARS = frozenset(string.ascii_lowercase + string.digits + "._%+-")
_DOMAIN_PATTERN = r"[a-z0-9-]++(?:\.[a-z0-9-]++)++"
_OBFUSCATED_DOMAIN_PATTERN = r" ?[a-z0-9-]++(?:(?:\.| ?[\[(]dot[\])] ?)[a-z0-9-]++)++"
_DOTTED_NUMBER_RE = re.compile(r"[0-9]++(?:(?:\.[0-9]++){3})?")
_HANDLE_RE = re.compile(r"(?<![^\s(])@[a-z_][a-z0-9_]{2,29}+(?![\w@(-]|\.\w)")
_IBAN_GROUPS_RE = re.compile(r"[ :]{1,3}([a-z]{2}[0-9]{2}(?: ?[a-z0-9]){11,30})")
# Separator between a keyword and its value, as in "account no.: 123" or "'token' = 'abc'".
_KEYWORD_SEPARATOR_PATTERN = (
    r"(?: (?:number|no\.?|id))?[\"']?[ \t]{0,3}[:=#]?[ \t]{0,3}[\"']?"
)
_ASSIGNMENT_PATTERN = r"[\"']?[ \t]{0,3}[:=][ \t]{0,3}[\"']?"
_STREET_PATTERN = r"[0-9]{1,5}[a-z]? (?:[^\W\d]{1,30} ){1,4}(?:street|st|avenue|ave|road|rd|lane|drive|boulevard|blvd|way)\b"


def passes_luhn(digits: str) -> bool:
    """Return whether a card number passes the Luhn checksum."""
    reversed_digits = [int(digit) for digit in reversed(digits)]
    return (
        sum(reversed_digits[0::2])
        + sum(sum(divmod(2 * digit, 10)) for digit in reversed_digits[1::2])
    ) % 10 == 0


def _extract_digits(value: str) -> str:
    return re.sub(r"[^0-9]", "", value)


def _is_card_number(value: str) -> bool:
    digits = _extract_digits(value)
    return 16 <= len(digits) <= 19 and passes_luhn(digits)


def _make_digit_count_validator(
    min_digits: int, max_digits: int
) -> Callable[[str], bool]:
    return lambda value: min_digits <= len(_extract_digits(value)) <= max_digits


def _is_ipv6(value: str) -> bool:
    try:
        return not ipaddress.IPv6Address(value).is_unspecified
    except ValueError:
        return False


def _is_social_security_number(value: str) -> bool:
    area, group, serial = value.split("-")
    return (
        area not in ("000", "666")
        and area < "900"
        and group != "00"
        and serial != "0000"
    )


def _is_word_start(text: str, start: int) -> bool:
    return start == 0 or not text[start - 1].isalnum()


def _make_prefix_parser(value_pattern: str, is_valid: Callable[[str], bool]) -> Parser:
    """Build a parser for values that start with their anchor."""
    regex = re.compile(value_pattern)

    def parse(text: str, start: int, end: int, floor: int) -> ParseResult | None:
        match = regex.match(text, start)
        return match and ParseResult(start, match.end(), is_valid(match[0]))

    return parse


def _make_keyword_parser(
    value_pattern: str,
    is_valid: Callable[[str], bool] = bool,
    gap: str = _KEYWORD_SEPARATOR_PATTERN,
) -> Parser:
    """Build a parser for values that follow a keyword anchor. The anchor must start at a word boundary."""
    regex = re.compile(f"{gap}({value_pattern})")

    def parse(text: str, start: int, end: int, floor: int) -> ParseResult | None:
        match = regex.match(text, end) if _is_word_start(text, start) else None
        return match and ParseResult(*match.span(1), is_valid(match[1]))

    return parse


def _make_email_parser(domain_pattern: str) -> Parser:
    """Build a parser for email addresses, with the local part before the anchor and the domain after it."""
    regex = re.compile(domain_pattern)

    def parse(text: str, start: int, end: int, floor: int) -> ParseResult | None:
        local_start = start
        while local_start > floor and text[local_start - 1] in _LOCAL_PART_CHARS:
            local_start -= 1
        domain_match = regex.match(text, end) if local_start < start else None
        return domain_match and ParseResult(local_start, domain_match.end(), True)

    return parse


def _parse_ip(text: str, start: int, end: int, floor: int) -> ParseResult:
    match = _DOTTED_NUMBER_RE.match(text, start)
    octets = [octet.lstrip("0") for octet in match[0].split(".")]
    return ParseResult(
        start,
        match.end(),
        len(octets) == 4 and all((len(octet), octet) <= (3, "255") for octet in octets),
    )


def _parse_handle(text: str, start: int, end: int, floor: int) -> ParseResult | None:
    match = _HANDLE_RE.match(text, start)
    return match and ParseResult(start, match.end(), True)


def _parse_iban(text: str, start: int, end: int, floor: int) -> ParseResult | None:
    """Parse an IBAN. The regex may capture trailing words, so stop at the last word boundary with a valid checksum."""
    match = _IBAN_GROUPS_RE.match(text, end) if _is_word_start(text, start) else None
    if match is None:
        return None
    for iban_end in range(match.end(), match.start(1), -1):
        candidate = text[match.start(1) : iban_end].replace(" ", "")
        is_word_end = (
            text[iban_end - 1] != " " and not text[iban_end : iban_end + 1].isalnum()
        )
        if is_word_end and len(candidate) >= 15:
            numeric_iban = int(
                "".join(str(int(char, 36)) for char in candidate[4:] + candidate[:4])
            )
            if numeric_iban % 97 == 1:
                return ParseResult(match.start(1), iban_end, True)
    return None


# PII types that can be detected by format alone.
BASE_PII_TYPES = (
    PiiType("email", ("@",), _make_email_parser(_DOMAIN_PATTERN)),
    PiiType("ip", tuple(string.digits), _parse_ip),
    PiiType(
        "card",
        tuple(string.digits),
        _make_prefix_parser(r"[0-9](?:[ -]?[0-9])++", _is_card_number),
    ),
    PiiType(
        "phone",
        ("+",),
        _make_prefix_parser(
            r"\+[0-9][ ().0-9-]+[0-9]", _make_digit_count_validator(8, 15)
        ),
    ),
)

# PII types that need context to be detected, such as an adjacent URL scheme or keyword.
CONTEXTUAL_PII_TYPES = (
    PiiType(
        "spelled_email",
        ("[at]", " [at]", "(at)", " (at)"),
        _make_email_parser(_OBFUSCATED_DOMAIN_PATTERN),
    ),
    PiiType("handle", ("@",), _parse_handle),
    PiiType(
        "url_login",
        (
            "http://",
            "https://",
            "ftp://",
            "sftp://",
            "ssh://",
            "postgresql://",
            "mysql://",
            "mongodb://",
            "redis://",
        ),
        _make_keyword_parser(r"[^\s/?#@]++(?=@[a-z0-9\[])", gap=""),
    ),
    PiiType(
        "ipv6",
        ("http://[", "https://[", "ipv6", "ip address"),
        _make_keyword_parser(r"[0-9a-f:]{3,39}+(?!\w)", _is_ipv6),
    ),
    PiiType(
        "local_phone",
        ("tel:", "phone", "telephone", "mobile", "fax"),
        _make_keyword_parser(
            r"\(?[0-9][ ().0-9-]+[0-9]", _make_digit_count_validator(7, 15)
        ),
    ),
    PiiType(
        "street_address",
        ("address", "lives at", "ship to"),
        _make_keyword_parser(_STREET_PATTERN),
    ),
    PiiType("iban", ("iban",), _parse_iban),
    PiiType(
        "account",
        ("account", "acct"),
        _make_keyword_parser(
            r"[0-9](?:-?[0-9])++(?!\w)", _make_digit_count_validator(6, 17)
        ),
    ),
    PiiType(
        "ssn",
        ("ssn", "social security"),
        _make_keyword_parser(
            r"[0-9]{3}-[0-9]{2}-[0-9]{4}\b", _is_social_security_number
        ),
    ),
    PiiType(
        "secret",
        ("token", "password", "passwd", "secret", "api_key", "apikey", "api key"),
        _make_keyword_parser(
            r"[^\s\"',;]{8,}+",
            lambda value: bool(_extract_digits(value)),
            gap=_ASSIGNMENT_PATTERN,
        ),
    ),
)
