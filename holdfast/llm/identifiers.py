"""Regex-based PII detection for email addresses, IP addresses, card numbers and phone numbers.

Each kind is detected independently, using leftmost non-overlapping matches. A match that fails
validation is discarded without retrying shorter substrings. Runtime is linear in the text length.
"""

import re
import string
from collections.abc import Iterator
from typing import NamedTuple

_LOCAL_PART = string.ascii_letters + string.digits + "._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
# Prefilter: every non-email match lies within one of these runs, which are rare and cheap to find.
_NUMERIC = re.compile(r"[+0-9][+ ().0-9-]{6,}")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NON_DIGIT = re.compile("[^0-9]")
# Maps each digit d to the digit sum of 2 * d.
_LUHN_DOUBLED_DIGITS = str.maketrans("0123456789", "0246813579")


class Span(NamedTuple):
    """A PII match of one kind, from code point `start` (inclusive) to `end` (exclusive)."""

    kind: str
    start: int
    end: int


def is_card_number(digits: str) -> bool:
    """Return whether the number has 12 to 19 digits and a valid Luhn checksum."""
    if not 12 <= len(digits) <= 19:
        return False
    return (
        sum(map(int, digits[-1::-2] + digits[-2::-2].translate(_LUHN_DOUBLED_DIGITS)))
        % 10
        == 0
    )


def is_octet(digits: str) -> bool:
    """Return whether the number is at most 255, ignoring leading zeros."""
    significant = digits.lstrip("0")
    return len(significant) <= 3 and int(significant or 0) <= 255


_NUMERIC_DETECTORS = (
    ("ip", _IP, lambda match: all(map(is_octet, match.split(".")))),
    ("card", _CARD, lambda match: is_card_number(_NON_DIGIT.sub("", match))),
    ("phone", _PHONE, lambda match: 9 <= len(_NON_DIGIT.sub("", match)) <= 15),
)
KINDS = ("email", *(kind for kind, _, _ in _NUMERIC_DETECTORS))


def _find_emails(text: str) -> Iterator[Span]:
    """Find emails by scanning back from each domain, avoiding quadratic time on long words."""
    cursor = 0
    for domain in _DOMAIN.finditer(text):
        start = cursor + len(text[cursor : domain.start()].rstrip(_LOCAL_PART))
        if start < domain.start():
            yield Span("email", start, domain.end())
        cursor = domain.end() if start < domain.start() else start


def find_identifiers(text: str) -> list[Span]:
    """Return the spans of all PII matches that pass validation."""
    return [
        *_find_emails(text),
        *(
            Span(kind, *match.span())
            for candidate in _NUMERIC.finditer(text)
            for kind, pattern, is_valid in _NUMERIC_DETECTORS
            for match in pattern.finditer(text, *candidate.span())
            if is_valid(match[0])
        ),
    ]
