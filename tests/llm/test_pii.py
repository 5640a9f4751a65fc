"""Test PII detection against reference regexes and injected examples. All names, numbers and keys are synthetic."""

from __future__ import annotations

import hashlib
import random
import re
import time

import numpy as np
import pytest

from pulselake.llm import queries
from pulselake.llm.pii import (
    estimate_reliabilities,
    find_personal_data,
    fit_span_classifier,
    mask_personal_data,
)
from pulselake.llm.pii_patterns import fixed_spans, find_candidate_spans
from tests.compare import assert_same_rows
from tests.llm.samples import documents, build_edge_case_rows, generate_text, stored

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
MASKING_CASES = {
    "😀 write to kim.9@mail.example.com now": "😀 write to [EMAIL] now",
    "or kim [at] example [dot] org": "or [EMAIL]",
    "from 192.0.2.7 and 2001:db8::8a2e:370:7334": "from [IP] and [IP]",
    "both 4111111111111111 5500005555555559 expired": "both [CARD] [CARD] expired",
    "ring +1 (202) 555-0143 or (202) 555-0178": "ring [PHONE] or [PHONE]",
    "SSN 123-45-6789": "SSN [NATIONAL_ID]",
    "pay DE89 3704 0044 0532 0130 00 soon": "pay [IBAN] soon",
    'token = "04dbebab91ab85687d33eeaa" and password=hunter22': 'token = "[SECRET]" and password=[SECRET]',
    "Maria Schmidt was born 1984-03-09": "[NAME] was born [BIRTH_DATE]",
    "ask Dr. Okon Adeyemi at 12 Maple Street": "ask Dr. [NAME] at [ADDRESS]",
}
NON_PII_TEXTS = [
    "commit 9b0b3c6a43eb78aa99cbd7049c572391524f37a8 landed on 2024-01-30",
    "under the GNU General Public License, version 3.",
    "order 1234567812345678 and build 300.1.2.4 took 12:30:45",
    "Golden Gate is in New York, password=changeme",
]


def find_reference_spans(text: str) -> list[tuple]:
    def is_valid_match(kind: str, value: str) -> bool:
        digits = [int(digit) for digit in re.findall("[0-9]", value)]
        luhn_sum = sum(digits[::-2]) + sum(
            2 * digit - 9 * (digit > 4) for digit in digits[-2::-2]
        )
        if kind == "ip":
            return max(map(int, value.split("."))) <= 255
        if kind == "card":
            return 12 <= len(digits) <= 19 and luhn_sum % 10 == 0
        return kind == "email" or 9 <= len(digits) <= 15

    matches = [
        (kind, match)
        for kind, pattern in PATTERNS.items()
        for match in re.finditer(pattern, text)
    ]
    spans = [
        (*match.span(), kind)
        for kind, match in matches
        if is_valid_match(kind, match[0])
    ]
    return sorted(spans, key=lambda span: span[0])


def masked(docs):
    return mask_personal_data(find_personal_data(docs, fit_span_classifier(docs)))


def test_query_includes_fixed_spans_and_does_not_flag_clean_texts(spark, sample_dir):
    result = {
        row.doc_id: row for row in queries.personal_data(spark, sample_dir).collect()
    }
    for doc_id, text in stored(sample_dir, "documents", "doc_id", "text"):
        row, spans = result.pop(doc_id), [
            f"{kind}:{start}:{end}" for start, end, kind in find_reference_spans(text)
        ]
        counts = [sum(span.startswith(kind) for span in spans) for kind in PATTERNS]
        assert row[1:6] == (
            *counts,
            hashlib.sha256(",".join(spans).encode()).hexdigest(),
        )
        assert set(spans) <= set(row.spans.split(","))
        assert row.spans == "" or re.search(r"[0-9]{3}|@|=|[0-9]\.[0-9]+\.[0-9]", text)
        assert "secret" in row.spans or not re.search(r'password=\w|token = "', text)
    assert not result


def test_fixed_spans_match_reference_on_fuzzed_text():
    rng = random.Random(0)
    fragments = [
        *"@@..+- ()\n_aé٣",
        "1",
        "25",
        "007",
        "256",
        "a.b",
        "1.2.3",
        "4111",
        "+49",
        "0" * 6,
    ]
    for _ in range(20_000):
        text = "".join(rng.choices(fragments, k=rng.randint(0, 25)))
        assert fixed_spans(text) == find_reference_spans(text), text


@pytest.mark.parametrize(
    "unit", ["a", "1", "a@", "1.", "+1", "Ab ", "a:", "x-", "1 Ab "]
)
def test_scans_repetitive_input_in_linear_time(unit):
    start_time = time.process_time()
    text = f"{unit * 100_000} @ 1 = (at)"
    fixed_spans(text), find_candidate_spans(text)
    assert time.process_time() - start_time < 10


def test_masks_injected_pii_without_false_positives(spark):
    def build_rows(texts):
        return [
            (n, f"{generate_text(n, 5)} {text} {generate_text(-n, 5)}")
            for n, text in enumerate([*texts, *NON_PII_TEXTS], 1)
        ]

    assert_same_rows(
        masked(documents(spark, build_rows(MASKING_CASES))),
        documents(spark, build_rows(MASKING_CASES.values())),
    )


def test_estimates_reliabilities_without_labels():
    rng = np.random.default_rng(0)
    true_reliabilities = np.array([0.95, 0.85, 0.7, 0.55])
    labels = rng.choice([-1, 1], (50_000, 1))
    votes = np.where(rng.random((50_000, 4)) < true_reliabilities, labels, -labels) * (
        rng.random((50_000, 4)) < 0.7
    )
    assert estimate_reliabilities(
        *np.unique(votes, axis=0, return_counts=True)
    ) == pytest.approx(true_reliabilities, abs=0.02)


def test_edge_case_rows(spark):
    docs = documents(
        spark, [*build_edge_case_rows(), (None, "kim@example.org")], clashing=True
    )
    assert_same_rows(
        masked(docs),
        documents(spark, [*build_edge_case_rows(), (None, "[EMAIL]")], clashing=True),
    )


@pytest.mark.parametrize("rows", [[], [(1, "nothing to see")]])
def test_masking_is_noop_without_candidate_spans(spark, rows):
    assert_same_rows(masked(documents(spark, rows)), documents(spark, rows))
