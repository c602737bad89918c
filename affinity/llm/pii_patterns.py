"""Regex patterns and validators for structured PII."""

import re
from collections.abc import Iterator
from typing import NamedTuple

PII_KINDS = (
    "email",
    "ip",
    "card",
    "phone",
    "iban",
    "ssn",
    "secret",
    "address",
    "birth_date",
    "name",
)


class Span(NamedTuple):
    """An occurrence of one of the ``PII_KINDS``, at code points ``start`` to ``end`` (exclusive)."""

    kind: str
    start: int
    end: int


# The suffix is optional so a non-matching run is consumed once, not rescanned from each character.
EMAIL_PATTERN = re.compile(
    r"[A-Za-z0-9._%+-]++(@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++)?"
)
IP_PATTERN = re.compile(r"[0-9]++((?:\.[0-9]++){3})?")
_CARD_PATTERN = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE_PATTERN = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGIT_PATTERN = re.compile(r"[0-9]")
_NUMERIC_RUN_PATTERN = re.compile(r"[+0-9][ ().+0-9-]{6,}")


def pattern_spans(text: str) -> list[Span]:
    """Find email addresses, IPv4 addresses, card numbers and international phone numbers.

    Each kind is matched left to right without overlaps, and matches that fail validation are
    dropped. Spans are sorted in ``PII_KINDS`` order, then by start offset.
    """
    spans = [Span("email", *match.span()) for match in _find_emails(text)]
    for numeric_run in _NUMERIC_RUN_PATTERN.finditer(text):
        for kind, pattern, is_valid in (
            ("ip", IP_PATTERN, is_ip),
            (
                "card",
                _CARD_PATTERN,
                lambda value: 16 <= len(digits(value)) <= 19 and passes_luhn(value),
            ),
            ("phone", _PHONE_PATTERN, lambda value: 8 <= len(digits(value)) <= 15),
        ):
            matches = pattern.finditer(text, *numeric_run.span())
            spans += [
                Span(kind, *match.span()) for match in matches if is_valid(match[0])
            ]
    return sort_spans(spans)


def sort_spans(spans: list[Span]) -> list[Span]:
    """Sort spans in ``PII_KINDS`` order, then by start and end offset."""
    return sorted(
        spans, key=lambda span: (PII_KINDS.index(span.kind), span.start, span.end)
    )


def digits(value: str) -> list[int]:
    """Extract the ASCII digits of a string as integers."""
    return list(map(int, _DIGIT_PATTERN.findall(value)))


def is_email(value: str) -> bool:
    return bool((match := EMAIL_PATTERN.fullmatch(value)) and match[1])


def is_ip(value: str) -> bool:
    if not ((match := IP_PATTERN.fullmatch(value)) and match[1]):
        return False
    octets = [octet.lstrip("0") or "0" for octet in value.split(".")]
    return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)


def passes_luhn(value: str) -> bool:
    """Return whether the digits pass the Luhn checksum used for card numbers."""
    reversed_digits = digits(value)[::-1]
    return (
        sum(reversed_digits[::2])
        + sum(2 * d - 9 * (d > 4) for d in reversed_digits[1::2])
    ) % 10 == 0


def is_iban(value: str) -> bool:
    """Return whether the value is an IBAN with valid mod-97 check digits."""
    normalized = value.replace(" ", "")
    if not re.fullmatch(r"[A-Z]{2}[0-9]{2}[A-Z0-9]{11,30}", normalized):
        return False
    return (
        int("".join(str(int(char, 36)) for char in normalized[4:] + normalized[:4]))
        % 97
        == 1
    )


def _find_emails(text: str) -> Iterator[re.Match]:
    """Yield email matches. Only words containing ``@`` are scanned, as addresses have no spaces."""
    end = 0
    while (at_pos := text.find("@", end)) >= 0:
        start, end = text.rfind(" ", 0, at_pos) + 1, text.find(" ", at_pos) % (
            len(text) + 1
        )
        yield from (
            match for match in EMAIL_PATTERN.finditer(text, start, end) if match[1]
        )
