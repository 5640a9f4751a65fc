"""Regex patterns for finding definite and candidate PII spans in text. All searches run in linear time."""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

# Tie-break order for spans with the same start offset. The first four kinds have fixed patterns.
KINDS = (
    "email",
    "ip",
    "card",
    "phone",
    "national_id",
    "iban",
    "secret",
    "birth_date",
    "address",
    "name",
)
FIXED_KINDS = KINDS[:4]

DIGIT = re.compile(r"[0-9]")
# The empty alternative skips past a local part with no domain, which would otherwise be retried at every character.
EMAIL = re.compile(r"[A-Za-z0-9._%+-]++(@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++|)")
NUMBER_PATTERNS = {
    "ip": re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"),
    "card": re.compile(r"[0-9](?:[ -]?[0-9])++"),
    "phone": re.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
}

AT, DOT = r"[\[(]at[\])]", r"[\[(]dot[\])]"
CAPITALISED = r"[A-ZÀ-ÖØ-Þ][a-zß-öø-ÿ]{1,24}+"
STREET_TYPES = "Street|St|Avenue|Ave|Road|Rd|Boulevard|Blvd|Lane|Drive|Way|Court|Square"
# High-recall patterns that only generate candidates, each run only if the text passes a cheap prefilter. If a pattern
# has capture groups, the span runs from the first group to the last.
CANDIDATE_PATTERNS = [
    (kind, re.compile(prefilter), re.compile(pattern))
    for kind, prefilter, pattern in [
        (
            "email",
            AT,
            rf"[\w.+-]{{1,64}} ?{AT} ?[\w-]{{1,63}}(?:(?: ?{DOT} ?|\.)[\w-]{{1,63}})++",
        ),
        ("ip", ":", r"(?<![\w:])(?:[0-9a-fA-F]{1,4}::?){2,7}[0-9a-fA-F]{1,4}(?![\w:])"),
        ("ip", "[0-9]", r"(?<![\w.])[0-9]{1,3}(?:\.[0-9]{1,3}){3}(?!\.?\w)"),
        ("card", "[0-9]", r"\b(?:[0-9]{12,19}|[0-9]{4}(?:[ .-][0-9]{4}){3})\b"),
        (
            "phone",
            "[0-9]",
            r"(?:\+[0-9]{1,3} ?)?(?:\([0-9]{2,5}\) ?|\b[0-9]{3,5}[ ./-])[0-9]{3,4}[ .-][0-9]{4}\b",
        ),
        ("national_id", "[0-9]", r"\b[0-9]{3}-[0-9]{2}-[0-9]{4}\b"),
        (
            "iban",
            "[0-9]",
            r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[0-9]{1,3})?\b",
        ),
        (
            "secret",
            "[0-9]",
            r"(?<![\w-])(?=[\w-]{0,40}[0-9])(?=[\w-]{0,40}[A-Za-z])[A-Za-z0-9_-]{16,}+",
        ),
        (
            "secret",
            "[=:]",
            r"(?i:password|passwd|secret|token|key)[\"']? ?[=:] ?[\"']?([\w+/!@-]{6,}+)",
        ),
        (
            "birth_date",
            "[0-9]",
            r"\b(?:[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{1,2}[./][0-9]{1,2}[./][0-9]{4})\b",
        ),
        (
            "address",
            "[0-9]",
            rf"\b[0-9]{{1,5}} (?:{CAPITALISED} ){{1,3}}(?:{STREET_TYPES})\b",
        ),
        ("name", "", rf"({CAPITALISED}) (?=({CAPITALISED})\b)"),
    ]
]


class Span(NamedTuple):
    """A zero-based, end-exclusive range of code points."""

    start: int
    end: int
    kind: str


def sort_spans(spans: list[Span]) -> list[Span]:
    return sorted(
        spans, key=lambda span: (span.start, KINDS.index(span.kind), span.end)
    )


def fixed_spans(text: str) -> list[Span]:
    """Return the leftmost, non-overlapping matches of each fixed pattern, excluding those that fail validation."""
    spans = list(_find_emails(text))
    if DIGIT.search(text):
        for kind, pattern in NUMBER_PATTERNS.items():
            spans += [
                Span(*match.span(), kind)
                for match in pattern.finditer(text)
                if is_well_formed(kind, match[0])
            ]
    return sort_spans(spans)


def find_candidate_spans(text: str) -> set[Span]:
    """Return all spans that match a candidate PII pattern. The spans may overlap."""
    matched_prefilters = {
        prefilter
        for prefilter in {prefilter for _, prefilter, _ in CANDIDATE_PATTERNS}
        if prefilter.search(text)
    }
    return {
        Span(match.start(min(1, pattern.groups)), match.end(pattern.groups), kind)
        for kind, prefilter, pattern in CANDIDATE_PATTERNS
        if prefilter in matched_prefilters
        for match in pattern.finditer(text)
    }


def is_well_formed(kind: str, value: str) -> bool | None:
    """Return whether a value passes range or checksum validation for its kind, or None if no check applies."""
    digits = "".join(DIGIT.findall(value))
    match kind:
        case "email":
            return True
        case "ip" if ":" in value:
            return value.count("::") == 1 or value.count(":") == 7
        case "ip":
            return all(
                len(stripped := octet.lstrip("0")) <= 3 and int(stripped or 0) <= 255
                for octet in value.split(".")
            )
        case "card":
            return 12 <= len(digits) <= 19 and _passes_luhn(digits)
        case "phone":
            return 9 <= len(digits) <= 15 if value[0] in "+(" else None
        case "national_id":
            return (
                "000" < digits[:3] < "900"
                and digits[:3] != "666"
                and digits[3:5] != "00"
                and digits[5:] != "0000"
            )
        case "iban":
            return (
                int(
                    "".join(
                        str(int(char, 36))
                        for char in value[4:] + value[:4]
                        if char != " "
                    )
                )
                % 97
                == 1
            )
    return None


def _find_emails(text: str) -> Iterator[Span]:
    """Yield email spans. Addresses contain no spaces, so only space-delimited tokens with an @ are searched."""
    end = 0
    while (at_index := text.find("@", end)) >= 0:
        start, end = text.rfind(" ", 0, at_index) + 1, text.find(" ", at_index) % (
            len(text) + 1
        )
        yield from (
            Span(*match.span(), "email")
            for match in EMAIL.finditer(text, start, end)
            if match[1]
        )


def _passes_luhn(digits: str) -> bool:
    return (
        sum(
            sum(divmod(int(digit) << i % 2, 10))
            for i, digit in enumerate(reversed(digits))
        )
        % 10
        == 0
    )
