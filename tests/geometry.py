"""Reference implementations of the geometric algorithms."""

from __future__ import annotations

import math
from collections import defaultdict
from itertools import pairwise, product

import numpy as np


def flood_fill(cells: set[tuple]) -> dict[tuple, tuple]:
    """Label each cell with the smallest cell in its 8-connected component."""
    labels = {}
    for root in sorted(cells):
        stack = [root]
        while stack:
            cell = stack.pop()
            if cell in cells and cell not in labels:
                labels[cell] = root
                stack += [
                    (cell[0] + dx, cell[1] + dy)
                    for dx, dy in product((-1, 0, 1), repeat=2)
                ]
    return labels


def distance_to_segment(point, a, b) -> float:
    point, a, b = (complex(*xy) for xy in (point, a, b))
    fraction = min(1, max(0, ((point - a) / (b - a)).real)) if a != b else 0
    return abs(point - a - fraction * (b - a))


def douglas_peucker(line: list, tolerance: float) -> list[int]:
    retained_indices = {0, len(line) - 1}
    stack = [(0, len(line) - 1)]
    while stack:
        first, last = stack.pop()
        distances = {
            i: distance_to_segment(line[i], line[first], line[last])
            for i in range(first + 1, last)
        }
        if distances and max(distances.values()) > tolerance:
            split_index = max(distances, key=distances.get)
            retained_indices.add(split_index)
            stack += [(first, split_index), (split_index, last)]
    return sorted(retained_indices)


def assert_within_tolerance(
    line: list, retained_indices: list[int], tolerance: float
) -> None:
    assert (retained_indices[0], retained_indices[-1], len(retained_indices)) == (
        0,
        len(line) - 1,
        len(set(retained_indices)),
    )
    for first, last in pairwise(retained_indices):
        assert all(
            distance_to_segment(point, line[first], line[last]) <= tolerance + 1e-12
            for point in line[first:last]
        )


def compute_neighbour_recall(
    rows: list[tuple], unit_vectors: dict[str, np.ndarray], k: int
) -> float:
    """Validate (id, neighbour id, similarity, rank) rows and return recall@k.

    A row counts as a hit if its similarity is at least that of the exact k-th nearest neighbour.
    """
    neighbours_by_id = defaultdict(list)
    for query_id, neighbour_id, similarity, rank in rows:
        assert neighbour_id != query_id and math.isclose(
            similarity,
            unit_vectors[query_id] @ unit_vectors[neighbour_id],
            abs_tol=1e-12,
        )
        neighbours_by_id[query_id].append((rank, similarity, neighbour_id))
    expected_count = min(k, len(unit_vectors) - 1)
    matrix = np.array(list(unit_vectors.values()))
    hits = 0
    for query_id, vector in unit_vectors.items():
        neighbours = sorted(neighbours_by_id[query_id])
        assert [rank for rank, *_ in neighbours] == list(
            range(1, expected_count + 1)
        ) and len({neighbour_id for *_, neighbour_id in neighbours}) == expected_count
        assert all(
            previous[1] >= current[1] for previous, current in pairwise(neighbours)
        )
        kth_similarity = np.sort(matrix @ vector)[-expected_count - 1]
        hits += sum(
            similarity >= kth_similarity - 1e-9 for _, similarity, _ in neighbours
        )
    return hits / len(rows) if rows else 1
