"""GPS coordinates: validation, grid cells and distances."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_M = 6_371_000


def has_valid_coordinates() -> Column:
    """Check that coordinates are in range and not (0, 0), which receivers report when they have no GPS fix."""
    latitude = F.col("latitude")
    longitude = F.col("longitude")
    return (
        latitude.between(-90, 90)
        & longitude.between(-180, 180)
        & ((latitude != 0) | (longitude != 0))
    )


def grid_cell(cells_per_degree: int) -> list[Column]:
    """Return a point's ``cell_x`` and ``cell_y`` on a regular latitude/longitude grid."""
    return [
        F.floor(F.col("longitude") * cells_per_degree).alias("cell_x"),
        F.floor(F.col("latitude") * cells_per_degree).alias("cell_y"),
    ]


def great_circle_meters(origin: Column, target: Column) -> Column:
    """Return the haversine distance between two ``latitude``/``longitude`` structs, or null if either is null."""

    def haversine(axis: str) -> Column:
        return F.pow(F.sin(F.radians(target[axis] - origin[axis]) / 2), 2)

    cos_lat_product = F.cos(F.radians(origin["latitude"])) * F.cos(
        F.radians(target["latitude"])
    )
    half_chord = F.sqrt(
        haversine("latitude") + cos_lat_product * haversine("longitude")
    )
    return (
        2 * EARTH_RADIUS_M * F.asin(F.when(half_chord > 1, 1.0).otherwise(half_chord))
    )
