"""Regex-based PII detection for email addresses, IP addresses, card numbers and international phone numbers.

Matches of each kind are leftmost and non-overlapping. Invalid matches are dropped without trying a shorter match.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterator

from chalkreel.llm.spans import Span, sort_spans

PATTERN_KINDS = ("email", "ip", "card", "phone")

_MAILBOX_CHARS = string.ascii_letters + string.digits + "._%+-"
_EMAIL_DOMAIN_PATTERN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# The lookbehind does not affect the results. It avoids retrying the match from every digit of a long number.
_IP_PATTERN = re.compile(r"[0-9](?<![0-9]{2})[0-9]*(?:\.[0-9]+){3}")
_CARD_PATTERN = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE_PATTERN = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")


def find_pattern_spans(text: str) -> list[Span]:
    spans = list(_find_emails(text))
    if any(digit in text for digit in string.digits):
        spans += [
            ("ip", *match.span())
            for match in _IP_PATTERN.finditer(text)
            if all(map(_is_octet, match[0].split(".")))
        ]
        spans += [
            ("card", *match.span())
            for match in _CARD_PATTERN.finditer(text)
            if _is_card(_extract_digits(match[0]))
        ]
        spans += [
            ("phone", *match.span())
            for match in _PHONE_PATTERN.finditer(text)
            if 9 <= len(_extract_digits(match[0])) <= 15
        ]
    return sort_spans(spans, PATTERN_KINDS)


def _find_emails(text: str) -> Iterator[Span]:
    """Yield email spans by scanning left from each @. Unlike a full-address regex, this is linear on long words."""
    search_start = 0
    for domain in _EMAIL_DOMAIN_PATTERN.finditer(text):
        start = search_start + len(
            text[search_start : domain.start()].rstrip(_MAILBOX_CHARS)
        )
        search_start = domain.start()
        if start < domain.start():
            yield "email", start, domain.end()
            search_start = domain.end()


def _extract_digits(text: str) -> list[int]:
    return [int(character) for character in text if character.isdigit()]


def _is_octet(digits: str) -> bool:
    significant_digits = digits.lstrip("0")
    return len(significant_digits) <= 3 and int(significant_digits or 0) <= 255


def _is_card(digits: list[int]) -> bool:
    """Check that the digits have a valid card number length and Luhn checksum."""
    doubled = (sum(divmod(2 * digit, 10)) for digit in digits[-2::-2])
    return 12 <= len(digits) <= 19 and (sum(digits[::-2]) + sum(doubled)) % 10 == 0
