"""Regex rules for email addresses, IPv4 addresses, card numbers and phone numbers."""

import re
from collections.abc import Iterator

from tierforge.llm.span_tagger import Span

# One pattern per PII kind, capturing the value in the "found" group. To run in linear time, they
# skip a non-matching run of address characters or digits as a whole instead of backtracking.
_PATTERNS = {
    "email": re.compile(
        r"(?P<found>[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++)|[A-Za-z0-9._%+-]++"
    ),
    "ip": re.compile(r"(?P<found>[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3})"),
    "card": re.compile(r"(?P<found>[0-9](?:[\x20-]?[0-9])++)"),
    "phone": re.compile(r"(?P<found>\+[0-9][\x20().0-9-]+[0-9])"),
}
KINDS = tuple(_PATTERNS)

_DIGIT = re.compile("[0-9]")
_DIGIT_COUNTS = {"card": range(14, 20), "phone": range(10, 16)}


def find_candidate_spans(text: str) -> list[Span]:
    """Return the spans that match a PII pattern, without validating their values.

    Matches are leftmost and do not overlap within a kind. They are sorted by start, then by kind.
    """
    return sorted(_iter_matches(text), key=lambda span: span.start)


def is_valid(text: str, span: Span) -> bool:
    """Check that IPv4 octets are at most 255 and that card numbers pass the Luhn check."""
    value = text[span.start : span.end]
    if span.kind == "ip":
        octets = [octet.lstrip("0") or "0" for octet in value.split(".")]
        return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)
    if span.kind == "card":
        digits = [int(digit) for digit in reversed(_DIGIT.findall(value))]
        doubled = (sum(divmod(2 * digit, 10)) for digit in digits[1::2])
        return (sum(digits[::2]) + sum(doubled)) % 10 == 0
    return True


def generate_format_variants(kind: str, value: str) -> list[str]:
    """Return common alternative formats of a value, most of which the patterns do not match."""
    digits = "".join(_DIGIT.findall(value))
    if kind == "email":
        return [
            value.replace("@", replacement)
            for replacement in ("[at]", "(at)", " [at] ")
        ]
    if kind == "card":
        return [separator.join(re.findall(".{1,4}", digits)) for separator in " -"]
    if kind == "phone":
        area = digits[-10:-7]
        exchange = digits[-7:-4]
        line = digits[-4:]
        return [f"({area}) {exchange}-{line}", f"{area}-{exchange}-{line}"]
    return []


def _iter_matches(text: str) -> Iterator[Span]:
    has_digit = any(digit in text for digit in "0123456789")
    for kind, pattern in _PATTERNS.items():
        if "@" in text if kind == "email" else has_digit:
            digit_range = _DIGIT_COUNTS.get(kind)
            for match in pattern.finditer(text):
                value = match["found"]
                if value and (
                    digit_range is None or len(_DIGIT.findall(value)) in digit_range
                ):
                    yield Span(kind, *match.span())
