"""Regex-based detection of PII with a recognisable format. Every search is linear in the text length."""

import re
import string
from collections.abc import Iterator
from typing import NamedTuple

PII_KINDS = ("email", "ip", "card", "phone")

_EMAIL_LOCAL_CHARS = string.ascii_letters + string.digits + "._%+-"
_AT_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_DIGIT = re.compile(r"[0-9]")
_DOTTED_QUAD = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_DIGIT_GROUPS = re.compile(r"[0-9](?:[ -]?[0-9])++")
_INTERNATIONAL_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")


class Span(NamedTuple):
    """A labelled range of text. Offsets are in code points and ``end`` is exclusive."""

    kind: str
    start: int
    end: int


def extract_digits(text: str) -> str:
    return "".join(_DIGIT.findall(text))


def _is_ip(text: str) -> bool:
    return all(
        len(octet.lstrip("0")) <= 3 and int(octet[-3:]) <= 255
        for octet in text.split(".")
    )


def is_card(text: str) -> bool:
    """Return whether the text has 13 to 19 digits that pass the Luhn check."""
    digits = extract_digits(text)
    weighted_digits = (
        int(digit) * (1 + index % 2) for index, digit in enumerate(reversed(digits))
    )
    return (
        13 <= len(digits) <= 19
        and sum(value // 10 + value % 10 for value in weighted_digits) % 10 == 0
    )


def _is_phone(text: str) -> bool:
    return 9 <= len(extract_digits(text)) <= 15


def find_pattern_spans(text: str) -> list[Span]:
    """Return each kind's leftmost non-overlapping matches, sorted by kind and start. Invalid matches are dropped."""
    spans = list(_find_emails(text))
    if first_digit := _DIGIT.search(text):
        numeric_rules = (
            ("ip", _DOTTED_QUAD, _is_ip),
            ("card", _DIGIT_GROUPS, is_card),
            ("phone", _INTERNATIONAL_PHONE, _is_phone),
        )
        for kind, pattern, is_valid in numeric_rules:
            matches = pattern.finditer(text, max(0, first_digit.start() - 1))
            spans += (
                Span(kind, *match.span()) for match in matches if is_valid(match[0])
            )
    return spans


def _find_emails(text: str) -> Iterator[Span]:
    """Find emails by matching the domain and extending left; matching the local part first is quadratic on long words."""
    min_start = 0
    for domain in _AT_DOMAIN.finditer(text):
        start = min_start + len(
            text[min_start : domain.start()].rstrip(_EMAIL_LOCAL_CHARS)
        )
        if start < domain.start():
            yield Span("email", start, domain.end())
        min_start = domain.end() if start < domain.start() else domain.start()
