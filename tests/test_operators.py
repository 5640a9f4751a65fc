"""Test the generic operators against brute-force implementations on random data with one hot key."""

from __future__ import annotations

import random
from collections import defaultdict
from statistics import median

import numpy as np
import pytest
from pyspark.sql import functions as F

from pulselake.functions.time import DAY_MS, HOUR_MS, MINUTE_MS
from pulselake.operators import intervals, ordered, skew
from pulselake.operators.envelope import accumulate_highest_rate
from pulselake.operators.grid import label_connected_components
from pulselake.operators.neighbours import find_nearest_neighbours
from pulselake.operators.polyline import simplify_lines
from tests.compare import assert_same_rows
from tests.geometry import (
    assert_within_tolerance,
    douglas_peucker,
    flood_fill,
    compute_neighbour_recall,
)

KEYS = ["hot", "hot", "hot", "a", "b"]
POINTS_SCHEMA = "subject_id string, ms bigint, value bigint"
INTERVALS_SCHEMA = (
    "subject_id string, row_id bigint, start_time bigint, end_time bigint"
)


def random_boundary_millis(rng: random.Random) -> int:
    return sum(
        rng.randint(-2, 2) * unit_ms for unit_ms in (DAY_MS, HOUR_MS, MINUTE_MS, 1)
    )


@pytest.fixture(scope="module")
def timeline() -> tuple[list[tuple], list[tuple], list[tuple]]:
    """Return points, intervals and the expected rows of their range join."""
    rng = random.Random(0)
    points = [
        (rng.choice(KEYS), random_boundary_millis(rng), rng.randrange(100))
        for _ in range(900)
    ]
    interval_rows = [
        (
            rng.choice(KEYS),
            row_id,
            random_boundary_millis(rng),
            random_boundary_millis(rng),
        )
        for row_id in range(400)
    ]
    interval_rows += [
        ("a", 900, -(10**14), 10**14),
        ("a", 901, 0, 10**12),
        *((key, 902 + i, ms, ms) for i, (key, ms, _) in enumerate(points[:9])),
    ]
    expected_pairs = [
        (*point, *interval[1:])
        for point in points
        for interval in interval_rows
        if point[0] == interval[0] and interval[2] <= point[1] <= interval[3]
    ]
    return (
        [*points, ("hot", None, 1)],
        [*interval_rows, ("hot", 990, None, 5), ("hot", 991, 5, None)],
        expected_pairs,
    )


def test_join_points_to_intervals(spark, timeline):
    points, interval_rows, expected_pairs = timeline
    input_dfs = spark.createDataFrame(points, POINTS_SCHEMA), spark.createDataFrame(
        interval_rows, INTERVALS_SCHEMA
    )
    assert_same_rows(
        intervals.join_points_to_intervals(*input_dfs, "ms"), expected_pairs
    )


@pytest.mark.parametrize("once", [False, True])
@pytest.mark.parametrize(
    "crowded", ["as found", "only for long intervals", "everyone", "too many to name"]
)
def test_aggregate_in_intervals(spark, timeline, monkeypatch, crowded, once):
    if crowded == "everyone":
        monkeypatch.setattr(intervals, "CROWDED_INTERVALS", 0)
    elif crowded == "too many to name":
        monkeypatch.setattr(skew, "NAMED_KEYS", 0)
    elif crowded == "only for long intervals":
        monkeypatch.setattr(intervals, "CROWDED_INTERVALS", 10_000)
    points, interval_rows, _ = timeline
    values_by_group = defaultdict(list)
    for key, ms, value in points:
        groups = [
            row_id % 40
            for interval_key, row_id, start, end in interval_rows
            if interval_key == key
            and None not in (start, ms, end)
            and start <= ms <= end
        ]
        for group in set(groups) if once else groups:
            values_by_group[key, group].append(value)
    result_df = intervals.aggregate_in_intervals(
        spark.createDataFrame(points, POINTS_SCHEMA),
        spark.createDataFrame(interval_rows, INTERVALS_SCHEMA).withColumn(
            "group", F.col("row_id") % 40
        ),
        "ms",
        ["subject_id", "group"],
        once,
        n=(F.sum, F.lit(1)),
        total=(F.sum, F.col("value")),
        least=(F.min, F.col("value")),
    )
    assert_same_rows(
        result_df,
        [
            (*key, len(values), sum(values), min(values))
            for key, values in values_by_group.items()
        ],
    )


def test_measure_interval_skew_counts_bins_only_for_unskewed_subjects(spark):
    bin_ms = intervals.JOIN_SLOT_MS
    interval_rows = [
        ("calm", 1, 3 * bin_ms, 9 * bin_ms),
        ("calm", 2, 5, 5),
        ("calm", 3, 9, 5),
        ("calm", 4, None, 5),
    ]
    interval_rows += [("long", 1, 0, intervals.LONG_MS + 1), ("long", 2, 0, bin_ms)]
    interval_rows += [
        ("deep", row_id, 0, bin_ms) for row_id in range(intervals.CROWDED_INTERVALS + 1)
    ]
    df = spark.createDataFrame(interval_rows, INTERVALS_SCHEMA)
    skewed_keys, unskewed_bin_count = intervals.measure_interval_skew(df)
    assert {row.subject_id for row in skewed_keys.split(df)[0].collect()} == {
        "long",
        "deep",
    }
    assert unskewed_bin_count == 7 + 1
    assert not any(intervals.measure_interval_skew(df.limit(0)))


def test_remove_overlaps_covers_each_timestamp_once(spark):
    rng = random.Random(1)
    interval_rows = [
        (
            rng.choice(KEYS),
            row_id,
            start := rng.randint(-300, 300),
            start + rng.randint(-2, 12),
        )
        for row_id in range(200)
    ]
    disjoint_intervals = intervals.remove_overlaps(
        spark.createDataFrame(interval_rows, INTERVALS_SCHEMA), ["subject_id"]
    ).collect()
    covered = [
        (key, ms)
        for key, start, end in disjoint_intervals
        for ms in range(start, end + 1)
    ]
    assert sorted(covered) == sorted(
        {
            (key, ms)
            for key, _, start, end in interval_rows
            for ms in range(start, end + 1)
        }
    )


def test_lag_and_row_number_continue_across_buckets(spark, timeline):
    rows = sorted({row for row in timeline[0] if row[1] is not None})
    expected, seen = [], defaultdict(list)
    for key, *sort_values in rows:
        expected.append(
            (key, *sort_values, *(seen[key] or [(None, None)])[-1], len(seen[key]) + 1)
        )
        seen[key].append(sort_values)
    lagged_df = ordered.with_previous(
        spark.createDataFrame(rows, POINTS_SCHEMA), ["subject_id"], ["ms", "value"]
    )
    numbered_df = ordered.with_position(lagged_df, ["subject_id"], ["ms", "value"])
    assert_same_rows(
        numbered_df.selectExpr(
            "subject_id", "ms", "value", "previous.ms a", "previous.value b", "position"
        ),
        expected,
    )


def test_as_of_join(spark, timeline):
    versions, interval_rows, _ = timeline
    expected = []
    for key, row_id, start, _ in interval_rows:
        candidates = [
            (ms, value)
            for version_key, ms, value in versions
            if version_key == key and None not in (ms, start) and ms <= start
        ]
        expected.append((row_id, *max(candidates, default=(None, None))))
    joined_df = ordered.as_of_join(
        spark.createDataFrame(interval_rows, INTERVALS_SCHEMA),
        spark.createDataFrame(versions, POINTS_SCHEMA),
        ["subject_id"],
        "start_time",
        ["ms", "value"],
    )
    assert_same_rows(joined_df.select("row_id", "ms", "value"), expected)


def test_exact_median(spark):
    rng = random.Random(2)
    values_by_size = {
        size: [
            rng.choice([0.0, 1.5, rng.gauss(0, 1e-4), rng.gauss(0, 1e9)])
            for _ in range(size)
        ]
        for size in range(1, 40)
    }
    rows = [
        (size, value)
        for size, values in values_by_size.items()
        for value in [*values, None]
    ]
    result_df = ordered.exact_median(
        spark.createDataFrame(rows, "size int, value double"), ["size"], "value"
    )
    assert_same_rows(
        result_df, [(size, median(values)) for size, values in values_by_size.items()]
    )


def test_accumulate_highest_rate_when_hour_spans_many_batches(spark):
    rng = random.Random(3)
    interval_rows = [
        (
            rng.choice(KEYS),
            start := rng.randint(-4000, 4000),
            start + rng.choice([1, 2, 7, 64, 300]),
            rng.random() + 0.01,
        )
        for _ in range(1500)
    ]
    max_rates = defaultdict(dict)
    for key, start, end, rate in sorted(
        interval_rows, key=lambda interval: interval[3]
    ):
        for ms in range(start, end):
            max_rates[key, ms // HOUR_MS][ms] = rate
    df = spark.createDataFrame(
        interval_rows,
        "subject_id string, start_time bigint, end_time bigint, rate double",
    )
    assert_same_rows(
        accumulate_highest_rate(df),
        [(*key, sum(rates.values()), len(rates)) for key, rates in max_rates.items()],
    )


@pytest.mark.parametrize("tile_cells", [1, 7, 100])
def test_connected_components_merge_across_tiles_without_wraparound(spark, tile_cells):
    rng = random.Random(4)
    cells = {(rng.randint(-40, 40), rng.randint(-40, 0)) for _ in range(1200)}
    serpentine_cells = {(x, y) for x in range(-40, 41, 2) for y in range(5, 41)} | {
        (x, 5 if x % 4 == 1 else 40) for x in range(-39, 40, 2)
    }
    expected = [
        (*cell, *component)
        for cell, component in flood_fill(cells | serpentine_cells).items()
    ]
    df = spark.createDataFrame(
        sorted(cells | serpentine_cells), "cell_x bigint, cell_y bigint"
    )
    assert_same_rows(
        label_connected_components(df, extent=40, tile_cells=tile_cells), expected
    )


@pytest.mark.parametrize("stretch_points", [10_000, 150])
def test_simplify_lines(spark, stretch_points):
    rng = np.random.default_rng(5)
    lines = {
        size: np.cumsum(rng.normal(size=(size, 2)), axis=0).tolist()
        for size in (1, 2, 3, 40, 2000)
    }
    lines[4] = [[0.0, 0.0], [9.0, 0.0], [9.0, 0.0], [0.0, 0.0]]
    rows = [
        (name, position, x, y)
        for name, line in lines.items()
        for position, (x, y) in enumerate(line, 1)
    ]
    df = spark.createDataFrame(
        rows[::-1], "name int, position bigint, x double, y double"
    )
    result = simplify_lines(df, ["name"], "x", "y", 2.0, stretch_points).collect()

    assert set(map(tuple, result)) <= set(rows)
    for name, line in lines.items():
        retained_indices = sorted(
            row.position - 1 for row in result if row.name == name
        )
        expected_indices = douglas_peucker(line, 2.0)
        assert_within_tolerance(line, retained_indices, 2.0)
        assert retained_indices == expected_indices


def test_simplify_long_straight_line_keeps_only_endpoints(spark):
    line_df = spark.range(250_000).selectExpr(
        "0 AS name", "id + 1 AS position", "id * 1D AS x", "id * 2D AS y"
    )
    assert sorted(
        row.position
        for row in simplify_lines(line_df, ["name"], "x", "y", 1.0).collect()
    ) == [1, 250_000]


def test_simplify_long_zigzag_keeps_every_vertex(spark):
    zigzag_df = spark.range(60_000).selectExpr(
        "0 AS name", "id + 1 AS position", "id * 10D AS x", "id % 2 * 100D AS y"
    )
    assert simplify_lines(zigzag_df, ["name"], "x", "y", 1.0).count() == 60_000


def evaluate_neighbour_recall(spark, vectors: np.ndarray, **options) -> float:
    unit_vectors = {
        f"v{i}": vector / np.linalg.norm(vector) for i, vector in enumerate(vectors)
    }
    vectors_df = spark.createDataFrame(
        [
            (vector_id, unit_vector.tolist())
            for vector_id, unit_vector in unit_vectors.items()
        ],
        "id string, vector array<double>",
    )
    return compute_neighbour_recall(
        find_nearest_neighbours(vectors_df, 5, **options).collect(), unit_vectors, 5
    )


def test_nearest_neighbours_recall_with_one_third_duplicate_vectors(spark):
    vectors = np.random.default_rng(6).random((3000, 24))
    vectors[:1000], vectors[1000:1003] = vectors[0], vectors[1000]
    assert evaluate_neighbour_recall(spark, vectors) >= 0.95


@pytest.mark.parametrize("count", [1, 2, 6, 400])
def test_exact_nearest_neighbours_with_multi_block_cells(spark, monkeypatch, count):
    monkeypatch.setattr("pulselake.operators.neighbours.BLOCK_VECTORS", 25)
    assert (
        evaluate_neighbour_recall(
            spark, np.random.default_rng(7).random((count, 3)), recall=1
        )
        == 1
    )
