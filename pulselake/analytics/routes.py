"""GPS route distances, map layers and polyline simplification. A single route may be too large for one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulselake.analytics.workouts import aggregate_interval_heart_rate
from pulselake.functions.geo import (
    great_circle_meters,
    grid_cell,
    has_valid_coordinates,
)
from pulselake.functions.time import SECOND_MS
from pulselake.operators.grid import label_connected_components
from pulselake.operators.ordered import (
    build_time_slices,
    with_position,
    with_running_aggregates,
    with_previous,
)
from pulselake.operators.polyline import simplify_lines
from pulselake.sources.scratch import materialize

ROUTE_KEY = ["subject_id", "parent_key"]
POINT_ORDER = ["timestamp_millis", "latitude", "longitude"]
CELL_KEY = ["cell_x", "cell_y"]
# Decimal sums are exact, so adjacent legs have the same cumulative distance at their shared endpoint.
METERS_DECIMAL_TYPE = "decimal(27, 9)"


def route_points(points: DataFrame) -> DataFrame:
    """Return distinct points with a route key, a timestamp and valid coordinates."""
    is_valid = (
        has_valid_coordinates()
        & F.col("parent_key").isNotNull()
        & F.col("timestamp_millis").isNotNull()
    )
    return points.filter(is_valid).select(*ROUTE_KEY, *POINT_ORDER).distinct()


def _route_time_slices(points: DataFrame) -> Column:
    return build_time_slices(
        points, ROUTE_KEY, "timestamp_millis", F.floor(F.col("latitude") * 10_000)
    )


def _leg_meters() -> Column:
    return great_circle_meters(F.col("previous"), F.struct("latitude", "longitude"))


def route_distance(points: DataFrame) -> DataFrame:
    """Compute the ground distance, duration and mean speed of each route."""
    return (
        with_previous(
            route_points(points), ROUTE_KEY, POINT_ORDER, _route_time_slices(points)
        )
        .groupBy(*ROUTE_KEY)
        .agg(
            F.count("*").alias("points"),
            F.coalesce(F.sum(_leg_meters()), F.lit(0.0)).alias("meters"),
            ((F.max("timestamp_millis") - F.min("timestamp_millis")) / SECOND_MS).alias(
                "seconds"
            ),
        )
        .withColumn("avg_speed", F.try_divide("meters", "seconds"))
    )


def route_splits(
    points: DataFrame, samples: DataFrame, split_meters: int = 1000
) -> DataFrame:
    """Compute ``meters``, ``seconds`` and mean heart rate for each ``split`` of a route, numbered from 1.

    A split ends when its distance is first reached, interpolating linearly between points. The last split covers the
    remaining distance. Heart rate samples are matched on the half-open interval ``[start, end)``.
    """
    slices = _route_time_slices(points)
    leg_end_ms = F.col("timestamp_millis")
    leg_start_ms = F.col("since")
    legs = with_previous(route_points(points), ROUTE_KEY, POINT_ORDER, slices).select(
        *ROUTE_KEY,
        *POINT_ORDER,
        F.col("previous.timestamp_millis").alias("since"),
        _leg_meters().cast(METERS_DECIMAL_TYPE).alias("leg"),
    )
    legs = materialize(legs.filter(leg_start_ms.isNotNull()))
    leg_meters = F.col("leg")
    prior_meters = F.coalesce("before", F.lit(0)).cast(METERS_DECIMAL_TYPE)

    def count_full_splits(meters: Column) -> Column:
        return F.call_function("div", meters, F.lit(split_meters))

    def build_boundary(
        split: Column, start_ms=None, end_ms=None, meters=None
    ) -> Column:
        values = {"opens": start_ms, "closes": end_ms, "meters": meters}
        fields = (
            F.lit(value).cast("double").alias(name) for name, value in values.items()
        )
        return F.struct(split.alias("split"), *fields)

    split_num = F.col("cut")
    first_split = count_full_splits(prior_meters) + 1
    last_split = count_full_splits(prior_meters + leg_meters)
    boundary_ms = leg_start_ms + (split_num * split_meters - prior_meters).cast(
        "double"
    ) / leg_meters.cast("double") * (leg_end_ms - leg_start_ms)
    split_boundaries = (
        with_running_aggregates(
            legs, ROUTE_KEY, POINT_ORDER, slices, before=(F.sum, leg_meters)
        )
        .withColumn(
            "cut",
            F.explode(
                F.when(first_split <= last_split, F.sequence(first_split, last_split))
            ),
        )
        .select(
            *ROUTE_KEY,
            F.inline(
                F.array(
                    build_boundary(split_num, None, boundary_ms, split_meters),
                    build_boundary(split_num + 1, boundary_ms),
                )
            ),
        )
    )
    total_meters = F.col("total")
    num_splits = count_full_splits(total_meters) + (
        total_meters % split_meters > 0
    ).cast("int")
    endpoints = build_boundary(F.lit(1), F.col("from_ms")), build_boundary(
        num_splits, None, F.col("to_ms"), total_meters - (num_splits - 1) * split_meters
    )
    route_boundaries = (
        legs.groupBy(*ROUTE_KEY)
        .agg(
            F.sum(leg_meters).cast(METERS_DECIMAL_TYPE).alias("total"),
            F.min(leg_start_ms).alias("from_ms"),
            F.max(leg_end_ms).alias("to_ms"),
        )
        .select(*ROUTE_KEY, F.inline(F.array(*endpoints)))
    )

    split_key = [*ROUTE_KEY, "split"]
    split_start_ms = F.min("opens")
    split_end_ms = F.max("closes")
    splits = (
        split_boundaries.union(route_boundaries)
        .groupBy(*ROUTE_KEY, F.col("split").cast("int").alias("split"))
        .agg(
            F.max("meters").alias("meters"),
            ((split_end_ms - split_start_ms) / SECOND_MS).alias("seconds"),
            F.ceil(split_start_ms).alias("start_time"),
            (F.ceil(split_end_ms) - 1).alias("end_time"),
        )
    )
    splits = materialize(splits.filter("seconds IS NOT NULL"))
    heart_rates = aggregate_interval_heart_rate(
        samples.filter("beats_per_minute > 0"), splits, split_key
    )
    return splits.join(heart_rates, split_key, "left").select(
        *split_key, "meters", "seconds", "avg_bpm"
    )


def route_heatmap(points: DataFrame, cells_per_degree: int = 100) -> DataFrame:
    """Count points, routes and subjects per grid cell."""
    visits = (
        points.filter(has_valid_coordinates())
        .groupBy(*grid_cell(cells_per_degree), *ROUTE_KEY)
        .agg(F.count("*").alias("points"))
    )
    return visits.groupBy(*CELL_KEY).agg(
        F.sum("points").alias("points"),
        F.count("parent_key").alias("routes"),
        F.count_distinct("subject_id").alias("subjects"),
    )


def route_areas(points: DataFrame, cells_per_degree: int = 200) -> DataFrame:
    """Group the grid cells visited by any route into connected components, each labelled by its minimum cell."""
    visits = materialize(
        points.filter(has_valid_coordinates())
        .groupBy(*grid_cell(cells_per_degree), "subject_id")
        .agg(F.count("*").alias("points"))
    )
    areas = label_connected_components(
        visits.select(*CELL_KEY).distinct(), extent=180 * cells_per_degree
    )
    area_key = ["area_x", "area_y"]
    area_usage = (
        visits.join(areas, CELL_KEY)
        .groupBy(*area_key)
        .agg(
            F.sum("points").alias("points"),
            F.count_distinct("subject_id").alias("subjects"),
        )
    )
    return (
        areas.groupBy(*area_key)
        .agg(F.count("*").alias("cells"))
        .join(area_usage, area_key)
    )


def simplify_routes(points: DataFrame, tolerance_degrees: float = 0.0005) -> DataFrame:
    """Simplify each route for map rendering. Retained points keep their ``position`` in the full route."""
    indexed_points = with_position(
        route_points(points), ROUTE_KEY, POINT_ORDER, _route_time_slices(points)
    )
    indexed_points = indexed_points.select(*ROUTE_KEY, "position", *POINT_ORDER)
    return simplify_lines(
        indexed_points, ROUTE_KEY, "longitude", "latitude", tolerance_degrees
    )
