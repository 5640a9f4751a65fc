"""Quality filters: remove per-host boilerplate lines and drop documents with too little remaining content.

Boilerplate such as menus, footers and notices is detected by its document frequency within a host. Texts are scanned
once to compute metrics and line hashes. Only the hashes are shuffled to make the filtering decisions.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulselake.llm.corpus import (
    coverage_mask,
    make_row_udf,
    row_key,
    text_bytes,
    unwrap_documents,
    hash_windows,
    hash_words,
    document_struct,
)
from pulselake.operators.skew import prepare_skew_join_lookup
from pulselake.sources.scratch import materialize

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 5
# Normalise digits so that footers differing only in dates or counters still match.
DIGITS_TO_ZERO = bytes.maketrans(b"123456789", b"0" * 9)
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
PROFILE_SCHEMA = ", ".join(
    [
        *(f"{name} bigint" for name in MEASURES),
        "lines array<struct<line: bigint, number: int, words: int>>",
    ]
)


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds for boilerplate removal and document filtering.

    A line is removed if its document frequency within a host exceeds both ``max_documents`` and ``max_host_share``.
    A document fails the base checks if it has fewer than ``min_words`` words, or if more than ``max_repeat_percent`` of
    them are in repeated n-grams. It is also rejected if fewer than ``min_words`` words, or less than
    ``min_left_percent`` of them, remain after line removal.
    """

    max_documents: int = 10
    max_host_share: float = 0.005
    min_words: int = 10
    max_repeat_percent: int = 20
    min_left_percent: int = 20


def evaluate_document_quality(
    docs_df: DataFrame,
    host_col: str = "source",
    limits: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Compute quality metrics for each document and flag whether it is ``kept``.

    Returns ``doc_id``, the ``MEASURES``, ``base_failed``, ``kept``, ``removed_lines`` (zero-based) and
    ``n_words_left``. Lines are compared after lowercasing, collapsing whitespace and replacing every digit with 0;
    blank lines are always retained. Rows with the same host and text count as one document, so exact duplicates do not
    inflate line frequencies. A null host is its own group. See ``corpus`` for null and duplicate handling.
    """
    return _compute_quality_results(docs_df, host_col, limits).drop("key")


def remove_frequent_lines(
    docs_df: DataFrame,
    host_col: str = "source",
    limits: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Return documents that pass ``evaluate_document_quality``, with all columns and with frequent lines removed."""
    changes_df = (
        _compute_quality_results(docs_df, host_col, limits)
        .filter(~F.col("kept") | (F.size("removed_lines") > 0))
        .select("key", "kept", "removed_lines")
        .distinct()
    )
    filtered_df = (
        docs_df.select(document_struct(), row_key(host_col))
        .join(materialize(changes_df), "key", "left")
        .filter(F.coalesce("kept", F.lit(True)))
        .withColumn("lines", F.when(F.col("kept"), F.split("document.text", "\n")))
    )
    retained_indices = F.array_except(
        F.sequence(F.lit(0), F.array_size("lines") - 1), "removed_lines"
    )
    return unwrap_documents(
        filtered_df,
        F.array_join(F.transform(retained_indices, lambda i: F.get("lines", i)), "\n"),
    )


def _compute_quality_results(
    docs_df: DataFrame, host_col: str, limits: QualityThresholds
) -> DataFrame:
    profile = make_row_udf(_profile_text, PROFILE_SCHEMA)(text_bytes())
    nested_df = docs_df.select(
        row_key(host_col), F.xxhash64(host_col).alias("host"), profile.alias("profile")
    )
    profiles_df = materialize(nested_df.select("key", "host", "profile.*"))
    lines_df = profiles_df.select("key", "host", F.inline("lines"))

    doc_count = F.count_distinct("key.version")
    recurring_df = (
        lines_df.groupBy("host", "line")
        .agg(doc_count.alias("texts"))
        .filter(F.col("texts") > limits.max_documents)
    )
    host_counts_df = profiles_df.groupBy("host").agg(doc_count.alias("host_texts"))
    is_frequent = F.col("texts") > limits.max_host_share * F.col("host_texts")
    frequent_df = materialize(
        recurring_df.join(prepare_skew_join_lookup(host_counts_df), "host")
        .filter(is_frequent)
        .select("host", "line")
    )
    removals_df = (
        lines_df.join(frequent_df, ["host", "line"], "left_semi")
        .groupBy("key")
        .agg(F.array_sort(F.collect_set(F.struct("number", "words"))).alias("removed"))
    )

    removed_lines = F.coalesce("removed", F.array())
    n_words = F.col("n_words")
    n_words_left = F.aggregate(removed_lines["words"], n_words, lambda acc, x: acc - x)
    base_failed = (n_words < limits.min_words) | (
        100 * F.col("n_repeat_words") > limits.max_repeat_percent * n_words
    )
    too_few_words_left = (n_words_left < limits.min_words) | (
        100 * n_words_left < limits.min_left_percent * n_words
    )
    return profiles_df.join(
        prepare_skew_join_lookup(removals_df), "key", "left"
    ).select(
        "key",
        "key.doc_id",
        *MEASURES,
        base_failed.alias("base_failed"),
        (~base_failed & ~too_few_words_left).alias("kept"),
        removed_lines["number"].alias("removed_lines"),
        n_words_left.alias("n_words_left"),
    )


def _profile_text(text: bytes) -> tuple:
    words = []
    lines = []
    distinct_lines = set()
    word_chars = 0
    for line_number, line in enumerate(text.split(b"\n")):
        if line_words := line.split():
            normalised = b" ".join(line_words).translate(DIGITS_TO_ZERO).decode()
            digest = xxhash.xxh3_64_digest(normalised.lower().encode())
            lines.append(
                (int.from_bytes(digest, signed=True), line_number, len(line_words))
            )
            distinct_lines.add(line)
            word_chars += len(normalised) - len(line_words) + 1
            words += line_words
    n_symbols = len(text) - len(text.translate(None, SYMBOLS))
    return (
        len(words),
        word_chars,
        n_symbols,
        len(lines) - len(distinct_lines),
        _count_repeated_words(words),
        lines,
    )


def _count_repeated_words(words: list[bytes]) -> int:
    """Count the words covered by repeated n-grams. Candidates are found by hash and verified by exact comparison."""
    hashes = hash_windows(hash_words(words), REPEAT_WINDOW)
    sorted_hashes = np.sort(hashes)
    duplicate_hashes = sorted_hashes[1:][sorted_hashes[1:] == sorted_hashes[:-1]]
    if not len(duplicate_hashes):
        return 0
    candidate_starts = np.flatnonzero(np.isin(hashes, duplicate_hashes))
    ngrams = [
        b" ".join(words[start : start + REPEAT_WINDOW])
        for start in candidate_starts.tolist()
    ]
    counts = Counter(ngrams)
    starts = candidate_starts[[counts[ngram] > 1 for ngram in ngrams]]
    return int(coverage_mask(len(words), starts, starts + REPEAT_WINDOW).sum())
