"""Linear-time detection of PII in standard formats, using regexes and checksums."""

import re
import string
from collections.abc import Iterator
from typing import NamedTuple

PII_KINDS = ("email", "ip", "card", "phone")

_MAILBOX_CHARACTERS = string.ascii_letters + string.digits + "._%+-"
_MAIL_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)++")
_AT_SIGN = re.compile(r"\w\W{0,2}(?:@|[\W_]at[\W_])", re.IGNORECASE)
_LAST_DOT = re.compile(r"(?:\.|\W(?:\.|dot)\W ?)[^\W\d]{2,24}\Z", re.IGNORECASE)
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")


class Span(NamedTuple):
    """A labelled text range. Offsets are in code points, and `end` is exclusive."""

    kind: str
    start: int
    end: int

    def shifted(self, offset: int) -> "Span":
        return Span(self.kind, self.start + offset, self.end + offset)


def find_pattern_spans(text: str) -> list[Span]:
    """Return the leftmost non-overlapping matches for each PII kind, dropping those that fail validation."""
    spans = list(_find_emails(text)) if "@" in text else []
    if any(digit in text for digit in string.digits):
        for kind, pattern, is_valid in (
            ("ip", _IP, _is_ip),
            ("card", _CARD, _is_card),
            ("phone", _PHONE, _is_phone),
        ):
            spans += [
                Span(kind, *match.span())
                for match in pattern.finditer(text)
                if is_valid(match[0])
            ]
    return spans


def infer_number_kind(value: str) -> str:
    """Return the most likely kind of a numeric value already identified as PII."""
    if _is_ip(value):
        return "ip"
    return "card" if len(_digits(value)) >= 13 and value[0] not in "+0(" else "phone"


def is_plausible(text: str, span: Span) -> bool:
    """Check that a predicted span has no adjacent alphanumeric characters and is well formed for its kind."""
    value = text[span.start : span.end]
    if (
        text[span.start - 1 : span.start].isalnum()
        or text[span.end : span.end + 1].isalnum()
    ):
        return False
    match span.kind:
        case "email":
            return bool(_AT_SIGN.search(value) and _LAST_DOT.search(value))
        case "ip":
            return _is_ip(value)
        case "card":
            return _is_card(value, fewest_digits=13)
    return _is_phone(value)


def _find_emails(text: str) -> Iterator[Span]:
    """Match domains first and extend left, since searching for the local part takes quadratic time on long words."""
    min_start = 0
    for domain in _MAIL_DOMAIN.finditer(text):
        start = min_start + len(
            text[min_start : domain.start()].rstrip(_MAILBOX_CHARACTERS)
        )
        if start < domain.start():
            yield Span("email", start, domain.end())
        min_start = domain.end() if start < domain.start() else domain.start()


def _is_ip(value: str) -> bool:
    octets = [octet.lstrip("0") for octet in re.findall("[0-9]+", value)]
    return len(octets) == 4 and all(
        len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets
    )


def _is_card(value: str, fewest_digits: int = 16) -> bool:
    """Check that the value has between `fewest_digits` and 19 digits and passes the Luhn check."""
    digits = _digits(value)[::-1]
    checksum = sum(digits[::2]) + sum(
        2 * digit - 9 * (digit > 4) for digit in digits[1::2]
    )
    return fewest_digits <= len(digits) <= 19 and checksum % 10 == 0


def _is_phone(value: str) -> bool:
    return 8 <= len(_digits(value)) <= 15


def _digits(value: str) -> list[int]:
    return [int(character) for character in value if character in string.digits]
