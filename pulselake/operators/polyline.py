"""Douglas-Peucker simplification for polylines of any length."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulselake.operators.skew import prepare_skew_join_lookup
from pulselake.sources.scratch import Scratch, materialize

MAX_SECTION_POINTS = 100_000


def simplify_lines(
    points: DataFrame,
    keys: Sequence[str],
    x: str,
    y: str,
    tolerance: float,
    max_points: int = MAX_SECTION_POINTS,
) -> DataFrame:
    """Simplify each line with Douglas-Peucker at ``tolerance``. ``position`` is a point's 1-based index in its line.

    Spark aggregations split a long line at its farthest point until each section has at most ``max_points``, then each
    section is simplified in a single task. Both phases use the same rule, so ``max_points`` does not affect the
    result. Distance ties go to the point nearest the middle, which keeps zigzag lines cheap to process.
    """
    columns = [name for name in points.columns if name not in (*keys, "position")]
    long_lines = (
        points.groupBy(*keys).count().filter(F.col("count") > max_points).select(*keys)
    )
    sectioned = points.withColumn("_start", F.lit(1).cast("long"))
    if not long_lines.isEmpty():
        sectioned, long_lines = materialize(sectioned), materialize(long_lines)
        long_df, short_df = (
            sectioned.join(long_lines, list(keys), how)
            for how in ("left_semi", "left_anti")
        )
        sectioned = short_df.unionByName(
            _split_long_lines(long_df, keys, x, y, tolerance, max_points)
        )
    sections = sectioned.groupBy(*keys, "_start").agg(
        F.sort_array(F.collect_list(F.struct("position", *columns))).alias("points")
    )

    @F.arrow_udf(sections.schema["points"].dataType)
    def simplify_udf(lines: pa.Array) -> pa.Array:
        flat = lines.flatten()
        bounds = lines.offsets.to_numpy() - lines.offsets[0].as_py()
        keep_mask = _douglas_peucker(
            flat.field(x).to_numpy(), flat.field(y).to_numpy(), bounds, tolerance
        )
        prefix_counts = np.concatenate([[0], np.cumsum(keep_mask)])
        return pa.ListArray.from_arrays(
            pa.array(prefix_counts[bounds], pa.int32()), flat.filter(keep_mask)
        )

    simplified = sections.select(*keys, "_start", F.inline(simplify_udf("points")))
    return simplified.filter("position = 1 OR position > _start").select(
        *points.columns
    )


def _split_long_lines(
    points: DataFrame, keys: Sequence[str], x: str, y: str, tolerance: float, limit: int
) -> DataFrame:
    """Assign each point its section's ``_start``. Split points appear twice, ending one section and starting the next."""
    section_keys = [*keys, "_start"]
    position = F.col("position")
    point = F.struct(position, F.col(x).alias("x"), F.col(y).alias("y"))
    first = F.col("_first")
    last = F.col("_last")
    pivot = F.col("_farthest.point")
    mid_offset = F.abs(2 * position - first["position"] - last["position"])
    distance = _distance_column(point, first, last).alias("distance")
    rank = F.struct(distance, -mid_offset, -position, point.alias("point"))

    def to_section(start: Column, end: Column) -> Column:
        bounds = F.struct(
            start["position"].alias("_start"), start.alias("_first"), end.alias("_last")
        )
        return F.when(position.between(start["position"], end["position"]), bounds)

    endpoints_only = F.array(
        F.when(
            position.isin(first["position"], last["position"]), to_section(first, last)
        )
    )
    halves = F.when(
        F.col("_farthest.distance") > tolerance,
        F.array(to_section(first, pivot), to_section(pivot, last)),
    )
    is_complete = F.col("_is_straight") | (last["position"] - first["position"] < limit)

    endpoints = points.groupBy(*section_keys).agg(
        F.min(point).alias("_first"), F.max(point).alias("_last")
    )
    with Scratch(points.sparkSession) as scratch:
        pending, completed = (
            scratch.keep(
                points.join(prepare_skew_join_lookup(endpoints), section_keys)
            ),
            [],
        )
        while not pending.isEmpty():
            farthest = scratch.keep(
                pending.groupBy(*section_keys).agg(F.max(rank).alias("_farthest"))
            )
            split_df = pending.join(farthest, section_keys).select(
                *points.drop("_start").columns,
                halves.isNull().alias("_is_straight"),
                F.inline(F.array_compact(F.coalesce(halves, endpoints_only))),
            )
            split_df = scratch.keep(split_df)
            pending = split_df.filter(~is_complete)
            completed.append(split_df.filter(is_complete).select(*points.columns))
        return materialize(reduce(DataFrame.union, completed))


def _douglas_peucker(
    x: np.ndarray, y: np.ndarray, bounds: np.ndarray, tolerance: float
) -> np.ndarray:
    """Return a mask of the points to keep for a batch of lines. Line ``i`` is the slice ``bounds[i]:bounds[i + 1]``."""
    first, last = bounds[:-1], bounds[1:] - 1
    keep_mask = np.zeros(len(x), dtype=bool)
    keep_mask[first] = keep_mask[last] = True
    while (has_interior := last - first > 1).any():
        first = first[has_interior]
        last = last[has_interior]
        sizes = last - first - 1
        offsets = np.cumsum(sizes) - sizes
        section = np.repeat(np.arange(len(sizes)), sizes)
        interior = np.arange(len(section)) - offsets[section] + first[section] + 1

        distance = _distance_to_segment(x, y, interior, first[section], last[section])
        max_distance = np.maximum.reduceat(distance, offsets)
        mid_offset = np.where(
            distance == max_distance[section],
            np.abs(2 * interior - (first + last)[section]),
            len(x),
        )
        farthest = np.minimum.reduceat(mid_offset * len(x) + interior, offsets) % len(x)

        needs_split = max_distance > tolerance
        pivots = farthest[needs_split]
        keep_mask[pivots] = True
        first = np.concatenate([first[needs_split], pivots])
        last = np.concatenate([pivots, last[needs_split]])
    return keep_mask


def _distance_to_segment(
    x: np.ndarray, y: np.ndarray, point: np.ndarray, a: np.ndarray, b: np.ndarray
) -> np.ndarray:
    ab_x, ab_y = x[b] - x[a], y[b] - y[a]
    dx, dy = x[point] - x[a], y[point] - y[a]
    squared_length = ab_x * ab_x + ab_y * ab_y
    fraction = np.clip(
        (dx * ab_x + dy * ab_y) / np.where(squared_length > 0, squared_length, 1), 0, 1
    )
    dx = dx - fraction * ab_x
    dy = dy - fraction * ab_y
    return np.sqrt(dx * dx + dy * dy)


def _distance_column(point: Column, a: Column, b: Column) -> Column:
    """Compute ``_distance_to_segment`` in Spark, with the same order of operations so that rounding matches."""
    ab_x, ab_y = b["x"] - a["x"], b["y"] - a["y"]
    dx, dy = point["x"] - a["x"], point["y"] - a["y"]
    fraction = F.least(
        F.greatest(
            F.try_divide(dx * ab_x + dy * ab_y, ab_x * ab_x + ab_y * ab_y), F.lit(0)
        ),
        F.lit(1),
    )
    dx = dx - fraction * ab_x
    dy = dy - fraction * ab_y
    return F.sqrt(dx * dx + dy * dy)
