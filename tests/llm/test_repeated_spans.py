"""Test substring deduplication against a brute-force n-gram index."""

from __future__ import annotations

import cProfile
import hashlib
import math
import pstats
import random

import pyarrow as pa
import pytest

from pulselake.llm import queries, repeated_spans
from pulselake.llm.repeated_spans import (
    STEP_SCHEMA,
    compact_paths,
    remove_repeated_spans,
    find_repeated_edges,
)
from tests.compare import assert_matches_sql, assert_same_rows
from tests.llm.samples import documents, build_edge_case_rows, generate_text, words_of


def brute_force_repeated_spans(rows: list[tuple], width: int) -> list[tuple]:
    def extract_ngrams(words: list[str]) -> list[tuple]:
        return [
            tuple(words[start : start + width])
            for start in range(len(words) - width + 1)
        ]

    docs = [
        (row[0], math.inf if row[0] is None else row[0], words_of(row[1]))
        for row in rows
    ]
    min_rank_by_ngram = {
        ngram: rank
        for _, rank, words in sorted(docs, key=lambda doc: -doc[1])
        for ngram in extract_ngrams(words)
    }
    results = []
    for doc_id, rank, words in docs:
        removed_indices = {
            i + offset
            for i, ngram in enumerate(extract_ngrams(words))
            if min_rank_by_ngram[ngram] < rank
            for offset in range(width)
        }
        results.append(
            (
                doc_id,
                len(words),
                len(removed_indices),
                [word for i, word in enumerate(words) if i not in removed_indices],
            )
        )
    return results


def outcome(docs, width: int) -> list[tuple]:
    rows = remove_repeated_spans(docs, width).collect()
    return [
        (row.document.doc_id, row.n_words, row.n_removed, words_of(row.text))
        for row in rows
    ]


def test_query_matches_sql(spark, sample_dir):
    assert_matches_sql(
        queries.repeated_passages(spark, sample_dir),
        queries.REPEATED_PASSAGES_SQL,
        sample_dir,
    )


@pytest.mark.parametrize(
    ("alphabet", "width"), [("ab", 9), ("abc", 5), ("abcdefghijklmnop", 1)]
)
def test_handles_graphs_with_branches_and_cycles(spark, alphabet, width):
    rng = random.Random(width)
    rows = [
        (n, " ".join(rng.choices(alphabet, k=rng.randint(0, 30)))) for n in range(40)
    ]
    rows += [(40, "a b " * 20), (41, "b a " * 9), (42, "a " * 30), (43, "a " * width)]
    assert_same_rows(
        outcome(documents(spark, rows), width), brute_force_repeated_spans(rows, width)
    )


def test_edge_case_rows(spark):
    assert_same_rows(
        outcome(documents(spark, build_edge_case_rows(), clashing=True), 13),
        brute_force_repeated_spans(build_edge_case_rows(), 13),
    )


def test_removes_duplicate_passage_and_preserves_layout(spark):
    passage = generate_text(1, 60)
    short_passage = generate_text(2, 12)
    rows = [
        (1, f"{passage} x {short_passage}"),
        (2, f" Title\n\n{passage}\nlast\t{short_passage}"),
    ]
    first, second = (
        remove_repeated_spans(documents(spark, rows))
        .orderBy("document.doc_id")
        .collect()
    )
    assert (first.text, first.removed) == (rows[0][1], [])
    assert (second.text, second.removed) == (
        f" Title\n\nlast\t{short_passage}",
        [(1, 61)],
    )


def test_compacted_paths_end_where_walks_branch_or_merge(spark):
    walks = {
        (0, 1): [1, 2, 3, 4, 5, 6],
        (100, 1): [1, 2, 3, 4, 5, 7],
        (200, 1): [8, 4, 5],
        (300, 2): [10, 11],
    }
    steps = [
        (*walk_key, *step)
        for walk_key, walk in walks.items()
        for step in zip(range(9), walk, [*walk[1:], ~walk[-1]])
    ]
    edges = find_repeated_edges(spark.createDataFrame(steps, STEP_SCHEMA))
    assert_same_rows(compact_paths(edges), [(1, 3), (4, 2), (10, 2)])


def test_empty_table(spark):
    assert outcome(documents(spark, []), 13) == []


def test_handles_spans_and_whitespace_at_document_boundaries(spark):
    rows = [
        (1, "a b c d"),
        (2, "x\ta b \n"),
        (3, "\nc d y a b c d z "),
        (4, "a"),
        (5, "b"),
        (6, " a b"),
    ]
    deduplicated = (
        remove_repeated_spans(documents(spark, rows).coalesce(1), 2)
        .orderBy("document.doc_id")
        .collect()
    )
    assert [(row.text, row.removed) for row in deduplicated] == [
        ("a b c d", []),
        ("x\t", [(1, 3)]),
        ("\ny z ", [(0, 2), (3, 7)]),
        ("a", []),
        ("b", []),
        (" ", [(0, 2)]),
    ]


def test_digest_normalises_ascii_whitespace(spark, tmp_path):
    separators = [
        first + second
        for first in " \t\n\x0b\x0c\r"
        for second in ("", " ", "\n", " \t ")
    ]
    rows = [(n, f"{sep}a{sep}b\xa0c{sep}") for n, sep in enumerate(separators)]
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    digests = [
        row.kept_sha256
        for row in queries.repeated_passages(spark, str(tmp_path)).collect()
    ]
    assert digests == [hashlib.sha256("a b\xa0c".encode()).hexdigest()] * len(rows)


def test_walk_step_generation_avoids_per_row_python_calls():
    num_rows = 2000
    texts = [generate_text(n, 20).encode() for n in range(num_rows)]
    batch = pa.record_batch(
        {"stretch": range(0, 8 * num_rows, 8), "copies": [1] * num_rows, "words": texts}
    )
    with cProfile.Profile() as profile:
        steps = list(repeated_spans._generate_walk_steps(13, iter([batch])))
    assert len(pa.Table.from_batches(steps)["edge"].unique()) == 8 * num_rows
    assert pstats.Stats(profile).total_calls < num_rows
