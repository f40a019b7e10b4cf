"""PII span detection, and feature extraction for the model that classifies ambiguous candidates.

All searches run in time linear in the text length, even on long runs of letters or digits.
"""

import ipaddress
import re
import string
from collections.abc import Iterator
from typing import NamedTuple

from airshed.llm.boosting import NUM_BINS

PII_TYPES = ("email", "ip", "card", "phone")

# Keywords that typically precede each PII type. The "harmless" ones precede numbers that only resemble PII.
CONTEXT_KEYWORDS = {
    "email": ("email", "e-mail", "mail", "contact", "write", "courriel", "correo"),
    "ip": ("ip", "address", "host", "client", "server", "login"),
    "card": (
        "card",
        "visa",
        "mastercard",
        "amex",
        "credit",
        "debit",
        "karte",
        "carte",
        "tarjeta",
    ),
    "phone": (
        "phone",
        "tel",
        "call",
        "mobile",
        "cell",
        "fax",
        "telefon",
        "téléphone",
        "teléfono",
    ),
    "harmless": (
        "version",
        "isbn",
        "order",
        "invoice",
        "serial",
        "total",
        "date",
        "section",
        "page",
        "ref",
        "id",
    ),
}

_EMAIL = re.compile(r"[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_EMAIL_AT_BOUNDARY = re.compile(r"(?<![A-Za-z0-9._%+-])" + _EMAIL.pattern)
_IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")

_DOT = r"(?:\.| ?[\[(](?:dot|DOT|\.)[\])] ?| (?:dot|DOT) )"
_AT_DOMAIN = {
    at: re.compile(rf"{re.escape(at)} ?[\w-]{{1,63}}+(?:{_DOT}[\w-]{{1,63}}+){{1,8}}")
    for at in ("@", "[at]", "[AT]", "(at)", "(AT)", " at ", " AT ")
}
_LOCAL_PART = re.compile(rf"(?<![\w%+-])[\w%+-]++(?:{_DOT}[\w%+-]++)*+ ?\Z")
_MAX_LOCAL_PART_CHARS = 80
_DEFANGED_IP = re.compile(
    rf"[0-9](?<![0-9]{{2}})[0-9]{{0,2}}(?:{_DOT}[0-9]{{1,3}}){{3}}(?![0-9])"
)
_IPV6_CANDIDATE = re.compile(
    r"(?<![\w:])[0-9A-Fa-f]{0,4}(?::[0-9A-Fa-f]{0,4}){1,6}:[0-9A-Fa-f]{1,4}(?!\w)"
)
_NUMBER = re.compile(r"[0-9]++(?:[ ()./-]{1,3}[0-9]++)*+")
_DIGITS = re.compile(r"[0-9]+")
_MAX_GROUPS = 6
_DIGIT_RANGES = {"card": range(13, 20), "phone": range(7, 16)}

_CONTEXT_CHARS = 24
_CONTEXT_WORD = re.compile(r"[\w-]+")
_COUNTED_PUNCTUATION = " .-/:+()[@"


class Span(NamedTuple):
    """A PII type and its code point range, from `start` (inclusive) to `end` (exclusive)."""

    kind: str
    start: int
    end: int


def find_strict_spans(text: str) -> list[Span]:
    """Return the leftmost non-overlapping matches of each PII type's strict pattern that pass validation."""
    spans = []
    position = 0 if "@" in text else len(text)
    while match := _EMAIL.match(text, position) or _EMAIL_AT_BOUNDARY.search(
        text, position
    ):
        spans.append(Span("email", *match.span()))
        position = match.end()
    if (first_digit := _find_first_digit(text)) is not None:
        for kind, pattern, is_valid in (
            ("ip", _IP, _is_ipv4),
            ("card", _CARD, _is_card),
            ("phone", _PHONE, _is_phone),
        ):
            matches = pattern.finditer(text, max(first_digit - 1, 0))
            spans += (
                Span(kind, *match.span()) for match in matches if is_valid(match[0])
            )
    return spans


def find_candidate_spans(text: str) -> Iterator[Span]:
    """Yield every span that loosely matches a PII type. Candidates may overlap."""
    for domain in (
        match
        for at, pattern in _AT_DOMAIN.items()
        if at in text
        for match in pattern.finditer(text)
    ):
        if local_part := _LOCAL_PART.search(
            text, max(domain.start() - _MAX_LOCAL_PART_CHARS, 0), domain.start()
        ):
            yield Span("email", local_part.start(), domain.end())
    if ":" in text:
        yield from (
            Span("ip", *match.span()) for match in _IPV6_CANDIDATE.finditer(text)
        )
    if (first_digit := _find_first_digit(text)) is not None:
        yield from (
            Span("ip", *match.span())
            for match in _DEFANGED_IP.finditer(text, first_digit)
        )
        for number in _NUMBER.finditer(text, first_digit):
            yield from _digit_group_spans(
                text, [group.span() for group in _DIGITS.finditer(text, *number.span())]
            )


def _find_first_digit(text: str) -> int | None:
    """Return the first digit's index, or None. Most texts have no digits, where ten `find` calls beat one regex."""
    return min(
        (position for position in map(text.find, string.digits) if position >= 0),
        default=None,
    )


def _digit_group_spans(text: str, groups: list[tuple[int, int]]) -> Iterator[Span]:
    """Yield candidates from each short run of digit groups, since a number may adjoin a date or another number."""
    for index, (start, _) in enumerate(groups):
        start, n_digits = start - (start > 0 and text[start - 1] in "+("), 0
        for group_start, end in groups[index : index + _MAX_GROUPS]:
            n_digits += end - group_start
            yield from (
                Span(kind, start, end)
                for kind, valid_range in _DIGIT_RANGES.items()
                if n_digits in valid_range
            )


def features(text: str, span: Span) -> list[int]:
    """Extract integer features for a span's format and surrounding context, capped at `NUM_BINS - 1`."""
    value = text[span.start : span.end]
    after = text[span.end : span.end + 2].ljust(2)
    before = text[max(span.start - _CONTEXT_CHARS, 0) : span.start].rjust(2)
    groups = _DIGITS.findall(value) or [""]
    sizes = [len(group) for group in groups]
    context_words = set(_CONTEXT_WORD.findall(before.lower()))
    raw_features = [
        *(span.kind == kind for kind in PII_TYPES),
        *(
            len(value),
            sum(map(str.isalpha, value)),
            *map(value.count, _COUNTED_PUNCTUATION),
        ),
        *(sum(sizes), len(sizes), sizes[0], sizes[-1], min(sizes), max(sizes)),
        *(
            groups[0].startswith("0"),
            any(len(group) == 4 and group[:2] in ("19", "20") for group in groups),
        ),
        *(
            _is_card(value),
            _is_ipv4(value),
            _is_ipv6(value),
            " at " in value,
            value.lower().count("dot"),
        ),
        *map(_character_class, before[-2:] + value[0] + after),
        *(
            not context_words.isdisjoint(keywords)
            for keywords in CONTEXT_KEYWORDS.values()
        ),
    ]
    return [min(int(feature), NUM_BINS - 1) for feature in raw_features]


def luhn_remainder(digits: str) -> int:
    """Return the Luhn checksum modulo 10, which is zero if the check digit is valid."""
    return (
        sum(
            sum(divmod(int(digit) << index % 2, 10))
            for index, digit in enumerate(reversed(digits))
        )
        % 10
    )


def _is_card(value: str) -> bool:
    digits = "".join(_DIGITS.findall(value))
    return len(digits) in _DIGIT_RANGES["card"] and luhn_remainder(digits) == 0


def _is_phone(value: str) -> bool:
    return 9 <= sum(map(len, _DIGITS.findall(value))) <= 15


def _is_ipv4(value: str) -> bool:
    octets = [octet.lstrip("0") or "0" for octet in _DIGITS.findall(value)]
    return len(octets) == 4 and all(
        len(octet) <= 3 and int(octet) <= 255 for octet in octets
    )


def _is_ipv6(value: str) -> bool:
    try:
        return ":" in value and ipaddress.ip_address(value).version == 6
    except ValueError:
        return False


def _character_class(character: str) -> int:
    checks = (
        character.isspace(),
        character.isalpha(),
        character in ",;:!?",
        character in "+(",
        not character.isdigit(),
    )
    return [*checks, True].index(True)
