"""Test line frequency rules against a brute-force reference implementation."""

from __future__ import annotations

import re
from collections import Counter

from pulselake.llm import queries
from pulselake.llm.line_frequency import (
    QualityThresholds,
    evaluate_document_quality,
    remove_frequent_lines,
)
from tests.compare import assert_same_rows
from tests.llm.samples import (
    documents,
    build_edge_case_rows,
    generate_text,
    stored,
    words_of,
)


def brute_force_line_frequency(
    rows: list[tuple], thresholds: QualityThresholds = QualityThresholds()
) -> list[tuple]:
    def normalise_line(line: str) -> str:
        return re.sub("[0-9]", "0", " ".join(words_of(line)).lower())

    distinct_docs = {(source, text or "") for _, text, source in rows}
    docs_per_source = Counter(source for source, _ in distinct_docs)
    line_counts = Counter(
        (source, line)
        for source, text in distinct_docs
        for line in set(map(normalise_line, text.split("\n")))
    )
    results = []
    for doc_id, text, source in rows:
        words, lines = words_of(text), (text or "").split("\n")
        ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
        ngram_counts = Counter(ngrams)
        num_repeated_words = len(
            {
                start + offset
                for start, ngram in enumerate(ngrams)
                if ngram_counts[ngram] > 1
                for offset in range(5)
            }
        )
        non_blank_lines = list(filter(words_of, lines))
        max_frequency = max(
            thresholds.max_documents,
            thresholds.max_host_share * docs_per_source[source],
        )
        removed_indices = [
            i
            for i, line in enumerate(lines)
            if words_of(line)
            and line_counts[source, normalise_line(line)] > max_frequency
        ]
        num_remaining_words = len(words) - sum(
            len(words_of(lines[i])) for i in removed_indices
        )
        failed = len(words) < 10 or 100 * num_repeated_words > 20 * len(words)
        num_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
        metrics = (
            len(words),
            len("".join(words)),
            num_symbols,
            len(non_blank_lines) - len(set(non_blank_lines)),
            num_repeated_words,
        )
        results.append(
            (
                doc_id,
                *metrics,
                failed,
                not failed and num_remaining_words >= max(10, len(words) / 5),
                removed_indices,
                num_remaining_words,
            )
        )
    return results


def test_query_matches_brute_force(spark, sample_dir):
    expected = brute_force_line_frequency(
        stored(sample_dir, "documents", "doc_id", "text", "source")
    )
    assert_same_rows(
        queries.line_quality(spark, sample_dir),
        [(*row[:8], row[9], len(row[8])) for row in expected],
    )


def test_edge_case_rows(spark):
    thresholds = QualityThresholds(max_documents=1)
    quality_results = evaluate_document_quality(
        documents(spark, build_edge_case_rows(), clashing=True), limits=thresholds
    )
    assert_same_rows(
        quality_results, brute_force_line_frequency(build_edge_case_rows(), thresholds)
    )


def test_removes_footer_only_from_hosts_above_frequency_threshold(spark):
    footer = "Copyright {} by the Shop and all of its many friends abroad"
    frequent_footer_rows = [
        (n, f"{generate_text(n, 20)}\n\n{footer.format(2000 + n)}", "shop")
        for n in range(10)
    ]
    short_row = (10, f"two words\n  {footer.format(1999).upper()}\r", "shop")
    at_threshold_rows = [
        (n, f"{generate_text(n, 20)}\n{footer.format(2000)}", None)
        for n in range(20, 30)
    ]
    duplicate_text_rows = [(n, generate_text(99, 20), "shop") for n in range(40, 60)]

    result = remove_frequent_lines(
        documents(
            spark,
            [
                *frequent_footer_rows,
                short_row,
                *at_threshold_rows,
                *duplicate_text_rows,
            ],
        )
    )

    cleaned_rows = [(n, f"{generate_text(n, 20)}\n", "shop") for n in range(10)]
    assert_same_rows(
        result,
        documents(spark, [*cleaned_rows, *at_threshold_rows, *duplicate_text_rows]),
    )


def test_removes_line_only_above_max_host_share(spark):
    rows = [(n, generate_text(n, 12) + "\nmenu" * (n < 11)) for n in range(22)]
    for share, expected in (0.5, 0), (0.49, 11):
        quality_results = evaluate_document_quality(
            documents(spark, rows), limits=QualityThresholds(max_host_share=share)
        )
        assert quality_results.filter("size(removed_lines) > 0").count() == expected


def test_empty_table(spark):
    assert evaluate_document_quality(documents(spark, [])).collect() == []
