"""Test SimHash clustering against brute-force pairwise comparison."""

from __future__ import annotations

import random
import re
from itertools import combinations

import numpy as np
import pytest
import xxhash

from pulselake.llm import queries, simhash
from pulselake.llm.components import connected_components
from pulselake.sources.scratch import Scratch
from tests.compare import assert_same_rows
from tests.llm.samples import (
    documents,
    build_edge_case_rows,
    generate_text,
    stored,
    words_of,
)


def compute_reference_fingerprint(text: str | None) -> int:
    words = words_of(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    shingles = (
        [words[start : start + 4] for start in range(max(1, len(words) - 3))]
        if words
        else []
    )
    hashes = np.array(
        [
            xxhash.xxh64(" ".join(shingle).encode(), seed=42).intdigest()
            for shingle in shingles
        ],
        np.uint64,
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes >> bit & 1) > len(hashes)
    )


def find_connected_components(nodes, edges) -> dict[int, frozenset]:
    components = {node: frozenset([node]) for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return components


def find_near_duplicate_pairs(fingerprints, max_distance: int):
    return (
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    )


def brute_force_simhash_clusters(rows: list[tuple]) -> list[tuple]:
    doc_fingerprints = [(row[0], compute_reference_fingerprint(row[1])) for row in rows]
    fingerprints = {fingerprint for _, fingerprint in doc_fingerprints}
    components = find_connected_components(
        fingerprints, find_near_duplicate_pairs(fingerprints, 4)
    )
    min_doc_ids = {}
    for doc_id, fingerprint in sorted(
        (row for row in doc_fingerprints if row[0] is not None), reverse=True
    ):
        min_doc_ids[components[fingerprint]] = doc_id
    return [
        (doc_id, f"{fingerprint:016x}", min_doc_ids.get(components[fingerprint]))
        for doc_id, fingerprint in doc_fingerprints
    ]


def test_query_matches_brute_force(spark, sample_dir):
    expected = brute_force_simhash_clusters(
        stored(sample_dir, "documents", "doc_id", "text")
    )
    assert len({row[2] for row in expected}) < len({row[1] for row in expected})
    assert_same_rows(queries.simhash_groups(spark, sample_dir), expected)


@pytest.mark.parametrize(
    ("distance", "tile_size"), [(4, 1024), (4, 16), (4, 2), (0, 16), (7, 64)]
)
def test_sharding_and_tiling_preserve_connected_components(
    spark, monkeypatch, distance, tile_size
):
    rng = random.Random(distance)
    values = set()
    for i in range(250):
        base_fingerprint = rng.getrandbits(64)
        one_bit_per_byte = sum(
            1 << 8 * byte_index + rng.randrange(8)
            for byte_index in rng.sample(range(8), i % 7 + 1)
        )
        values |= {base_fingerprint, base_fingerprint ^ one_bit_per_byte}
    values |= {base_fingerprint ^ rng.getrandbits(18) << 40 for _ in range(60)}
    values = {value - 2**63 for value in values}
    monkeypatch.setattr(simhash, "TILE_SIZE", tile_size)

    with Scratch(spark) as scratch:
        fingerprints = spark.createDataFrame(
            [(value,) for value in values], "fingerprint bigint"
        )
        edges = simhash.find_near_duplicate_edges(
            fingerprints, distance, scratch
        ).collect()
    assert find_connected_components(values, edges) == find_connected_components(
        values, find_near_duplicate_pairs(values, distance)
    )


def test_connected_components_on_path_and_star_graphs(spark):
    edges = [
        *((n, n + 1) for n in range(150)),
        *((1000, n) for n in range(1001, 1200)),
        (5000, 5001),
        (5001, 5000),
    ]
    with Scratch(spark) as scratch:
        component_ids = dict(
            connected_components(
                spark.createDataFrame(edges, "left bigint, right bigint"), scratch
            ).collect()
        )
    assert (
        find_connected_components(component_ids, component_ids.items())
        == find_connected_components(component_ids, edges)
        and len(set(component_ids.values())) == 3
    )


def test_edge_case_rows(spark):
    clusters = simhash.near_duplicate_groups(
        documents(spark, build_edge_case_rows(), clashing=True)
    )
    actual = clusters.selectExpr(
        "doc_id", "format_string('%016x', fingerprint)", "component_id"
    )
    assert_same_rows(actual, brute_force_simhash_clusters(build_edge_case_rows()))


def test_deduplication_keeps_one_row_per_cluster(spark):
    rows = [*build_edge_case_rows(), (9, f"{generate_text(2, 60_000)} More")]
    deduplicated = simhash.drop_near_duplicates(documents(spark, rows, clashing=True))
    assert_same_rows(
        deduplicated,
        documents(spark, [rows[i] for i in (0, 2, 5, 6, 7, 8, 10, 11)], clashing=True),
    )


def test_empty_table(spark):
    assert simhash.near_duplicate_groups(documents(spark, [])).collect() == []
