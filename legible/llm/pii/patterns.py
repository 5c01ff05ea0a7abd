"""Detect PII in standard formats that a regex and a validator identify unambiguously."""

import re
import string
from collections.abc import Iterator
from typing import NamedTuple

PATTERN_KINDS = ("email", "ip", "card", "phone")

KINDS = (*PATTERN_KINDS, "iban", "national_id", "secret", "person", "address")
"""All span kinds, in the order used to break ties between spans with the same start."""

_LOCAL_PART = string.ascii_letters + string.digits + "._%+-"
_AT_DOMAIN = re.compile(r"@(?=([A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++))")
_IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NOT_DIGITS = re.compile(r"[^0-9]+")


class Span(NamedTuple):
    """A labelled text range with offsets in code points. The end is exclusive."""

    kind: str
    start: int
    end: int


def find_pattern_spans(text: str) -> list[Span]:
    """Return each kind's leftmost non-overlapping matches, dropping those that fail validation."""
    spans = list(_find_emails(text))
    for kind, pattern, is_valid in (
        ("ip", _IP, _is_ip),
        ("card", _CARD, _is_card),
        ("phone", _PHONE, _is_phone),
    ):
        spans += (
            Span(kind, *match.span())
            for match in pattern.finditer(text)
            if is_valid(match[0])
        )
    return spans


def passes_luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def iban_mod97(iban: str) -> int:
    """Return the mod-97 checksum, which is 1 for a valid IBAN. The input must be alphanumeric."""
    return int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97


def _find_emails(text: str) -> Iterator[Span]:
    """Find emails by scanning back from each ``@``, which avoids quadratic time on long words."""
    search_start = 0
    for match in _AT_DOMAIN.finditer(text):
        at_index = match.start()
        start = search_start + len(text[search_start:at_index].rstrip(_LOCAL_PART))
        search_start = match.end(1) if start < at_index else at_index + 1
        if start < at_index:
            yield Span("email", start, match.end(1))


def _is_ip(address: str) -> bool:
    octets = (octet.lstrip("0") for octet in address.split("."))
    return all((len(octet), octet) <= (3, "255") for octet in octets)


def _is_card(number: str) -> bool:
    digits = _NOT_DIGITS.sub("", number)
    return 14 <= len(digits) <= 19 and passes_luhn(digits)


def _is_phone(number: str) -> bool:
    return 10 <= len(_NOT_DIGITS.sub("", number)) <= 15
