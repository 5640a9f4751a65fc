"""Test the route plans that cannot be expressed in SQL."""

from __future__ import annotations

import math
from collections import defaultdict

from pulselake.analytics.routes import route_distance, route_splits
from pulselake.plans import routes
from pulselake.registry import HEART_RATE_SAMPLES, ROUTE_POINTS
from tests.compare import assert_same_rows, connect_duckdb
from tests.geometry import assert_within_tolerance, douglas_peucker, flood_fill


def test_route_areas(spark, data_dir):
    grid_points_sql = f"SELECT floor(longitude * 200)::INT, floor(latitude * 200)::INT, subject_id FROM {routes.VALID_ROUTE_POINTS}"
    points = connect_duckdb(data_dir).execute(grid_points_sql).fetchall()
    area_by_cell = flood_fill({point[:2] for point in points})
    points_by_area = defaultdict(list)
    for point in points:
        points_by_area[area_by_cell[point[:2]]].append(point)
    expected = [
        (
            *area,
            len({point[:2] for point in area_points}),
            len(area_points),
            len({point[2] for point in area_points}),
        )
        for area, area_points in points_by_area.items()
    ]
    assert_same_rows(routes.route_areas(spark, data_dir), expected)


def test_simplify_routes(spark, data_dir):
    distinct_points_sql = f"""
        SELECT DISTINCT subject_id, parent_key, timestamp_millis, latitude, longitude FROM {routes.VALID_ROUTE_POINTS}
        WHERE parent_key IS NOT NULL AND timestamp_millis IS NOT NULL ORDER BY ALL
    """
    points_by_route = defaultdict(list)
    retained_indices = defaultdict(list)
    for point in connect_duckdb(data_dir).execute(distinct_points_sql).fetchall():
        points_by_route[point[:2]].append(point[2:])
    for row in sorted(routes.simplify_routes(spark, data_dir).collect()):
        assert row[3:] == points_by_route[row[:2]][row.position - 1]
        retained_indices[row[:2]].append(row.position - 1)

    lines = {
        route: [point[1:] for point in points]
        for route, points in points_by_route.items()
    }
    for route, line in lines.items():
        assert_within_tolerance(line, retained_indices[route], 0.0005)
    assert sum(map(len, retained_indices.values())) <= 1.01 * sum(
        len(douglas_peucker(line, 0.0005)) for line in lines.values()
    )


def test_route_splits_along_meridian(spark):
    def make_point(route_id: int, seconds: int, meters: float) -> tuple:
        return (
            "a",
            route_id,
            1000 * seconds,
            5.0,
            math.degrees(meters / 6_371_000),
            None,
        )

    run_points = [
        make_point(1, 0, 0),
        make_point(1, 200, 800),
        make_point(1, 200, 800),
        make_point(1, 301, 1100),
        make_point(1, 301, 2100),
    ]
    points = [
        *run_points,
        make_point(1, 400, 2500),
        make_point(2, 0, 7),
        make_point(2, 9, 7),
        make_point(3, 0, 0),
    ]
    heart_rate_samples = [
        (100, 0),
        (100, 0),
        (130, 267_333),
        (0, 5),
        (150, 267_334),
        (190, 400_000),
    ]
    samples_df = spark.createDataFrame(
        [("a", None, *sample) for sample in heart_rate_samples] + [("b", 1, 60, 5)],
        HEART_RATE_SAMPLES.schema,
    )
    assert_same_rows(
        route_splits(spark.createDataFrame(points, ROUTE_POINTS.schema), samples_df),
        [
            ("a", 1, 1, 1000.0, 802 / 3, 110.0),
            ("a", 1, 2, 1000.0, 101 / 3, 150.0),
            ("a", 1, 3, 500.0, 99.0, None),
        ],
        tolerance=1e-6,
    )


def test_route_distance_buckets_by_latitude_when_timestamps_are_skewed(
    spark, monkeypatch
):
    monkeypatch.setattr("pulselake.operators.ordered.CROWDED_ROWS", 100)
    points_df = spark.range(1001).selectExpr(
        "'a' AS subject_id",
        "1 AS parent_key",
        "IF(id < 990, 5, id * 1000000) AS timestamp_millis",
        "id / 1000 AS latitude",
        "5D AS longitude",
    )
    distances_df = route_distance(points_df)
    assert "FLOOR((latitude" in distances_df._jdf.queryExecution().analyzed().toString()
    assert_same_rows(
        distances_df.select("points", "meters"), [(1001, 6_371_000 * math.radians(1))]
    )
