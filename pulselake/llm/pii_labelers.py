"""Noisy labeling functions that vote on candidate spans: 1 for PII, -1 for not PII, and 0 to abstain."""

from __future__ import annotations

import re
from typing import NamedTuple

from pulselake.llm.pii_patterns import Span, is_well_formed

CONTEXT_CHARS = 40
CONTEXT_WORDS = 3

# Common given and family names in English, German, French and Spanish.
GIVEN_NAMES = frozenset(
    """alice andreas anna antonio barbara bob camille carlos carmen charles claire daniel david elizabeth emily emma
    francisco françois george hans isabel james jane javier jean jennifer jessica john josé joseph juan julia jürgen
    karen klaus laura linda lucía luis manuel maria marie mary maría michael monika nathalie nicolas olivia patricia
    paul peter philippe pierre richard robert sabine sarah sophie stefan susan thomas ursula william wolfgang""".split()
)
FAMILY_NAMES = frozenset(
    """anderson becker bernard brown davis doe dubois dupont durand fernández fischer garcia garcía gonzález hoffmann
    jackson johnson jones lefebvre leroy lopez lópez martin martinez martínez meyer miller moore moreau müller pérez
    rodriguez rodríguez sánchez schmidt schneider schulz smith taylor thompson wagner weber williams wilson""".split()
)
# Commonly capitalised words that indicate a non-person entity.
IMPERSONAL_WORDS = frozenset(
    """avenue bank city college commons company county foundation general hospital inc institute international license
    ltd museum national new north public river road school south states street the united university version""".split()
)
# Access key prefixes of widely used services.
KEY_PREFIXES = (
    "AIza",
    "AKIA",
    "ghp_",
    "github_pat_",
    "glpat-",
    "sk-",
    "sk_live_",
    "xoxb-",
    "xoxp-",
)
# Context keywords that typically precede each kind of PII.
CUES = {
    "email": "contact correo courriel email mail write",
    "ip": "address client host ip login",
    "card": "amex card carte credit karte mastercard tarjeta visa",
    "phone": "call fax mobile phone tel telefon teléfono téléphone",
    "national_id": "security social ssn taxpayer",
    "iban": "account compte cuenta iban konto",
    "secret": "bearer credential key passwd password passwort secret token",
    "birth_date": "birth birthday born dob geboren nacida nacido né née",
    "address": "address live lives resides ship",
    "name": "contact dear name named patient regards signed sincerely",
}
# Context keywords that typically precede a non-PII number or code.
TECHNICAL_CUES = frozenset(
    "build checksum commit hash invoice isbn order release serial sha sku version".split()
)

PLACEHOLDER = re.compile(r"(?i)(\w)(?:[ .-]?\1){7}|^(?:changeme|example|required|your)")
TITLE_BEFORE = re.compile(r"\b(?:Mr|Mrs|Ms|Dr|Prof|Herr|Frau|Mme|Sra|Sr)\.? $")
ASSIGNMENT_BEFORE = re.compile(r"(?i:pass\w*|secret|token|key)[\"']? ?[=:] ?[\"']?$")


class Candidate(NamedTuple):
    """A candidate span's ``value``, with the context ``before`` and ``after`` it."""

    kind: str
    value: str
    before: str
    after: str

    @classmethod
    def at(cls, text: str, span: Span) -> Candidate:
        start, end, kind = span
        return cls(
            kind,
            text[start:end],
            text[max(0, start - CONTEXT_CHARS) : start],
            text[end : end + CONTEXT_CHARS],
        )

    @property
    def words(self) -> list[str]:
        return self.value.lower().split()

    @property
    def words_before(self) -> list[str]:
        return re.findall(r"[^\W\d_]+", self.before.lower())[-CONTEXT_WORDS:]


def regex_checksum(candidate: Candidate) -> int:
    return {True: 1, False: -1, None: 0}[
        is_well_formed(candidate.kind, candidate.value)
    ]


def regex_layout(candidate: Candidate) -> int:
    """Vote for distinctive formats: street addresses and phone numbers with 3-3-4 digit grouping."""
    return int(
        candidate.kind == "address"
        or bool(re.fullmatch(r"\d{3}([.-])\d{3}\1\d{4}", candidate.value))
    )


def regex_placeholder(candidate: Candidate) -> int:
    """Vote against repeated-character and placeholder values, unless ``regex_checksum`` already votes."""
    return -bool(PLACEHOLDER.search(candidate.value) and not regex_checksum(candidate))


def gazetteer_given_name(candidate: Candidate) -> int:
    return int(candidate.kind == "name" and candidate.words[0] in GIVEN_NAMES)


def gazetteer_family_name(candidate: Candidate) -> int:
    return int(candidate.kind == "name" and candidate.words[-1] in FAMILY_NAMES)


def gazetteer_impersonal(candidate: Candidate) -> int:
    return -(
        candidate.kind == "name" and not IMPERSONAL_WORDS.isdisjoint(candidate.words)
    )


def gazetteer_key_prefix(candidate: Candidate) -> int:
    return int(candidate.kind == "secret" and candidate.value.startswith(KEY_PREFIXES))


def context_cue(candidate: Candidate) -> int:
    """Vote for spans preceded by a context keyword. Abstain if ``context_lead_in`` votes, to avoid double counting."""
    has_cue = not set(CUES[candidate.kind].split()).isdisjoint(candidate.words_before)
    return int(has_cue and not context_lead_in(candidate))


def context_lead_in(candidate: Candidate) -> int:
    prefix_pattern = {"name": TITLE_BEFORE, "secret": ASSIGNMENT_BEFORE}.get(
        candidate.kind
    )
    return int(bool(prefix_pattern and prefix_pattern.search(candidate.before)))


def context_technical(candidate: Candidate) -> int:
    return -(not TECHNICAL_CUES.isdisjoint(candidate.words_before))


LABELERS = (
    regex_checksum,
    regex_layout,
    regex_placeholder,
    gazetteer_given_name,
    gazetteer_family_name,
    gazetteer_impersonal,
    gazetteer_key_prefix,
    context_cue,
    context_lead_in,
    context_technical,
)
