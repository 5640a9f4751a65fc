"""Find and mask personal data by weak supervision.

Loose patterns propose spans, and regex, gazetteer and context labelers vote on them. Nobody says which votes are
right. Expectation-maximisation estimates each labeler's reliability from how the votes of the whole corpus agree. The
resulting soft labels train a span classifier, which also sees the spans' shapes and neighbours. It adds its finds to
those of the fixed patterns, which always stay.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulselake.llm.corpus import (
    make_row_udf,
    unwrap_documents,
    sanitised_text,
    document_struct,
)
from pulselake.llm.linear import SparseMatrix, fit_logistic, sigmoid
from pulselake.llm.pii_labelers import LABELERS, Candidate
from pulselake.llm.pii_patterns import (
    Span,
    fixed_spans,
    sort_spans,
    find_candidate_spans,
)
from pulselake.sources.scratch import Scratch

SPANS_SCHEMA = "array<struct<start: int, end: int, kind: string>>"
VOTE_PATTERN_KEY = ["kind", "votes"]
# Before it sees any data, the label model credits each labeler with this many right and wrong votes.
PRIOR_RIGHT, PRIOR_WRONG = 18, 2
# The soft label of a span on which every labeler abstains.
UNVOTED_LABEL = 0.05
# In training, the examples of each pattern of votes weigh this much together, so that rare patterns are learnt too.
PATTERN_WEIGHT = 100


@dataclass(frozen=True)
class SpanClassifier:
    """The labelers' estimated ``reliabilities``, and the ``weights`` of the span features."""

    reliabilities: dict[str, float]
    weights: dict[str, float]

    def probability(self, candidate: Candidate) -> float:
        return float(
            sigmoid(
                sum(
                    self.weights.get(name, 0.0)
                    for name in _featurise_candidate(candidate)[2]
                )
            )
        )

    def spans(self, text: str, threshold: float) -> tuple[list[Span], list[Span]]:
        """The fixed patterns' spans, and those together with the accepted proposals that cover anything more."""
        fixed = fixed_spans(text)
        proposed = find_candidate_spans(text).difference(fixed)
        accepted = {
            span
            for span in proposed
            if self.probability(Candidate.at(text, span)) > threshold
        }
        spans, reach = [], 0
        for span in sorted(
            [*fixed, *sort_spans(list(accepted))],
            key=lambda span: (span.start, -span.end),
        ):
            if span not in accepted or span.end > reach:
                spans.append(span)
            reach = max(reach, span.end)
        return fixed, sort_spans(spans)


def fit_span_classifier(
    docs: DataFrame, examples_per_pattern: int = 200
) -> SpanClassifier:
    """Learn from the texts of ``docs`` alone. Without any proposed span, the classifier adds nothing.

    The reliabilities rest on the votes of all spans, which Spark counts by kind and pattern of votes. Few labelers
    speak on each kind, so fewer than 500 patterns can occur. The classifier is fitted on a sample of at most
    ``examples_per_pattern`` different spans of each, chosen by hash.
    """

    def describe_all(text: str) -> list[tuple]:
        return [
            _featurise_candidate(Candidate.at(text, span))
            for span in find_candidate_spans(text).union(fixed_spans(text))
        ]

    described = make_row_udf(
        describe_all,
        "array<struct<kind: string, votes: array<int>, features: array<string>>>",
    )
    ticket = F.xxhash64("features")
    with Scratch(docs.sparkSession) as scratch:
        spans = docs.select(F.inline(described(sanitised_text())))
        spans = scratch.keep(spans.groupBy(*VOTE_PATTERN_KEY, "features").count())
        totals = F.sum("count").alias("spans"), F.ceil(
            F.count("*") / examples_per_pattern
        ).alias("stride")
        patterns = scratch.keep(
            spans.groupBy(*VOTE_PATTERN_KEY).agg(*totals, F.min(ticket).alias("first"))
        )
        # One span in every ``stride``, always including the one with the first ticket.
        is_drawn = F.pmod(ticket, "stride") == F.pmod("first", "stride")
        sample = (
            spans.join(F.broadcast(patterns), VOTE_PATTERN_KEY)
            .filter(is_drawn)
            .select(*VOTE_PATTERN_KEY, "spans", "features")
        )
        groups = [
            list(rows)[:examples_per_pattern]
            for _, rows in groupby(sorted(sample.collect()), itemgetter(0, 1))
        ]

    votes = np.array([rows[0].votes for rows in groups]).reshape(-1, len(LABELERS))
    reliabilities = estimate_reliabilities(
        votes, np.array([rows[0].spans for rows in groups])
    )
    labels = np.where(
        votes.any(axis=1), soft_labels(votes, reliabilities), UNVOTED_LABEL
    )
    sizes = np.fromiter(map(len, groups), int)
    columns: dict[str, int] = {}
    examples = [
        [columns.setdefault(name, len(columns)) for name in row.features]
        for rows in groups
        for row in rows
    ]
    weights = fit_logistic(
        SparseMatrix.of_sets(examples, len(columns)),
        np.repeat(labels, sizes),
        np.repeat(PATTERN_WEIGHT / sizes, sizes),
    )
    names = [labeler.__name__ for labeler in LABELERS]
    return SpanClassifier(
        dict(zip(names, reliabilities.tolist())), dict(zip(columns, weights.tolist()))
    )


def estimate_reliabilities(
    votes: np.ndarray, counts: np.ndarray, tolerance: float = 1e-7
) -> np.ndarray:
    """How often each labeler is right when it votes, by expectation-maximisation over counted patterns of ``votes``.

    A lone vote neither agrees nor disagrees with anything, so it carries no information on reliability.
    """
    counts = counts * (np.count_nonzero(votes, axis=1) > 1)
    reliabilities = np.full(votes.shape[1], PRIOR_RIGHT / (PRIOR_RIGHT + PRIOR_WRONG))
    while True:
        is_personal = soft_labels(votes, reliabilities)[:, None]
        right = counts @ ((votes > 0) * is_personal + (votes < 0) * (1 - is_personal))
        updated = (right + PRIOR_RIGHT) / (
            counts @ np.abs(votes) + PRIOR_RIGHT + PRIOR_WRONG
        )
        if np.abs(updated - reliabilities).max() < tolerance:
            return updated
        reliabilities = updated


def soft_labels(votes: np.ndarray, reliabilities: np.ndarray) -> np.ndarray:
    """The probability that a span is personal data, from even odds and independent votes."""
    return sigmoid(votes @ np.log(reliabilities / (1 - reliabilities)))


def find_personal_data(
    docs: DataFrame, classifier: SpanClassifier, threshold: float = 0.7
) -> DataFrame:
    """Each row as ``document``, with the ``fixed_spans`` of its text and all its ``spans``, in order of their starts.

    ``masked`` is the text with a tag such as ``[EMAIL]`` in place of each span, and null if there is none. Nothing is
    shuffled. Odd rows are treated as ``corpus`` describes.
    """

    def find(text: str) -> tuple:
        fixed, spans = classifier.spans(text, threshold)
        return fixed, spans, _mask_spans(text, spans) if spans else None

    found = make_row_udf(
        find, f"fixed_spans {SPANS_SCHEMA}, spans {SPANS_SCHEMA}, masked string"
    )(sanitised_text())
    return docs.select(document_struct(), found.alias("found")).select(
        "document", "found.*"
    )


def mask_personal_data(found: DataFrame) -> DataFrame:
    """All documents of ``find_personal_data``, with their masked texts."""
    return unwrap_documents(found, F.col("masked"))


def format_spans(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(
        F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        ),
        ",",
    )


def _featurise_candidate(candidate: Candidate) -> tuple[str, list[int], list[str]]:
    """A span's kind, votes and features. The features hold its shape, never its value, so a model leaks none."""
    votes = [labeler(candidate) for labeler in LABELERS]
    shape = re.sub(r"\d+", "9", re.sub(r"[^\W\d]\w*", "a", candidate.value))
    traits = [
        f"shape {shape:.16}",
        f"length {len(candidate.value).bit_length()}",
        f"after word {''.join(candidate.words_before[-1:])}",
        f"between {candidate.before[-1:]!r} {candidate.after[:1]!r}",
        f"votes {np.count_nonzero(votes)}",
        *(
            f"{labeler.__name__} {vote}"
            for labeler, vote in zip(LABELERS, votes)
            if vote
        ),
    ]
    return (
        candidate.kind,
        votes,
        [candidate.kind, *(f"{candidate.kind}: {trait}" for trait in traits)],
    )


def _mask_spans(text: str, spans: list[Span]) -> str:
    parts, reach = [], 0
    for start, end, kind in spans:
        if end > reach:
            parts += text[reach:start], f"[{kind.upper()}]"
            reach = end
    return "".join(parts) + text[reach:]
