"""Test bit-sliced search against brute-force inner products."""

from __future__ import annotations

import math
import random

import pytest

from pulselake.llm import queries
from pulselake.llm.bit_slices import build_index, quantise, search
from pulselake.sources.scratch import materialize
from tests.compare import assert_matches_sql, assert_same_rows


def brute_force_search(rows: list[tuple], k: int) -> list[tuple]:
    vectors = {}
    for vec_id, embedding in rows:
        if (
            vec_id is not None
            and embedding is not None
            and all(x is not None and math.isfinite(x) for x in embedding)
        ):
            vector = [math.floor(256 * x) for x in embedding]
            vectors[vec_id] = min(vector, vectors.get(vec_id, vector))
    results = []
    for query_id, query in vectors.items():
        scores = {
            other_id: sum(a * b for a, b in zip(query, vectors[other_id]))
            for other_id in vectors
            if other_id != query_id
        }
        top_k_ids = sorted(scores, key=lambda other_id: (-scores[other_id], other_id))[
            :k
        ]
        results += [
            (query_id, rank, other_id, scores[other_id])
            for rank, other_id in enumerate(top_k_ids, 1)
        ]
    return results


def index_and_search(spark, rows: list[tuple], k: int, block_rows: int = 8192):
    embeddings = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")
    vectors = materialize(
        quantise(embeddings.selectExpr("*", "1 AS vector", "2 AS block"))
    )
    return search(build_index(vectors, block_rows), vectors, k, block_queries=50)


def test_query_matches_sql(spark, sample_dir):
    assert_matches_sql(
        queries.top_inner_products(spark, sample_dir),
        queries.TOP_INNER_PRODUCTS_SQL,
        sample_dir,
    )


@pytest.mark.parametrize(
    ("spread", "block_rows"), [(0.005, 70), (1, 8192), (100_000, 20)]
)
def test_handles_ties_multiple_blocks_and_large_values(spark, spread, block_rows):
    rng = random.Random(block_rows)
    rows = [
        (n - 50, [rng.uniform(-spread, spread) for _ in range(5)]) for n in range(200)
    ]
    assert_same_rows(
        index_and_search(spark, rows, 5, block_rows), brute_force_search(rows, 5)
    )


def test_edge_case_rows(spark):
    invalid_rows = [
        (1, None),
        (2, [None, 1.0]),
        (3, [math.nan, 1.0]),
        (4, [-math.inf, 1.0]),
        (None, [1.0, 1.0]),
    ]
    duplicate_id_rows = [
        (5, [1.0, -1.0]),
        (5, [1.0, -1.0]),
        (6, [0.5, 0.5]),
        (6, [-0.5, 0.5]),
    ]
    rows = [
        *invalid_rows,
        *duplicate_id_rows,
        (7, []),
        (8, [0.0, 0.0]),
        (9, [0.3]),
        (10, [0.1, 0.2, 0.3]),
    ]
    assert_same_rows(
        index_and_search(spark, rows, 9, block_rows=2), brute_force_search(rows, 9)
    )


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_returns_no_results_for_fewer_than_two_vectors(spark, rows):
    assert index_and_search(spark, rows, 5).collect() == []
