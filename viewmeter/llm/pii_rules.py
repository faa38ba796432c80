"""Detect standard PII formats in linear time using regular expressions and checksums."""

import re
from collections.abc import Iterable
from typing import NamedTuple

KINDS = ("email", "ip", "card", "phone")

# Also consume local parts without a domain, to avoid rescanning a long word from each character.
_EMAIL_PATTERN = re.compile(r"[A-Za-z0-9._%+-]+(@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)?")
_IP_PATTERN = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD_PATTERN = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE_PATTERN = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")


class Span(NamedTuple):
    """A PII mention of type ``kind`` at ``text[start:end]``, with offsets in code points."""

    kind: str
    start: int
    end: int


def in_order(spans: Iterable[Span]) -> list[Span]:
    return sorted(spans, key=lambda span: (span.start, KINDS.index(span.kind)))


def luhn_sum(digits: str) -> int:
    """Return the Luhn checksum, which is a multiple of ten for a valid card number."""
    weighted = (
        int(digit) << position % 2 for position, digit in enumerate(reversed(digits))
    )
    return sum(value // 10 + value % 10 for value in weighted)


def _extract_digits(match: re.Match) -> str:
    return re.sub("[^0-9]", "", match[0])


def _is_ip(match: re.Match) -> bool:
    octets = (octet.lstrip("0") for octet in match[0].split("."))
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_card(match: re.Match) -> bool:
    digits = _extract_digits(match)
    return 12 <= len(digits) <= 19 and luhn_sum(digits) % 10 == 0


def find_rule_spans(text: str) -> list[Span]:
    """Return each kind's leftmost, non-overlapping matches that pass validation.

    Spans of different kinds may overlap.
    """
    matches = {
        "email": (
            match
            for match in _EMAIL_PATTERN.finditer(text if "@" in text else "")
            if match[1]
        ),
        "ip": filter(_is_ip, _IP_PATTERN.finditer(text)),
        "card": filter(_is_card, _CARD_PATTERN.finditer(text)),
        "phone": (
            match
            for match in _PHONE_PATTERN.finditer(text)
            if 9 <= len(_extract_digits(match)) <= 15
        ),
    }
    return in_order(
        Span(kind, *match.span()) for kind in KINDS for match in matches[kind]
    )
