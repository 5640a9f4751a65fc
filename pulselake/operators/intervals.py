"""Range joins between each subject's timestamped points and intervals.

Joining on the subject alone compares all of its points with all of its intervals in one task, so time is always part
of the join key here. Intervals are closed: ``start_time`` and ``end_time`` are both inclusive.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pulselake.functions.time import (
    DAY_MS,
    HOUR_MS,
    MINUTE_MS,
    SECOND_MS,
    WEEK_MS,
    duration_ms,
    time_slot,
)
from pulselake.operators import skew
from pulselake.operators.ordered import (
    Measure,
    build_aggregates,
    with_running_aggregates,
)

JOIN_SLOT_MS = 15 * MINUTE_MS
BROADCAST_SLOTS = 1_000_000
# Longer intervals only come from clock errors or unclosed sessions, and may span decades.
LONG_MS = WEEK_MS
# Width of the coarse buckets used to join long intervals to non-empty slots.
ERA_MS = 4 * WEEK_MS
# A subject is a hot key if more than this many of its intervals overlap the same hour.
CROWDED_INTERVALS = 32
SUMMARY_WIDTHS_MS = (1, SECOND_MS, MINUTE_MS, HOUR_MS, DAY_MS)


class IntervalSkewStats(NamedTuple):
    """The ``subjects`` with long or heavily overlapping intervals, and the total slot count of all other intervals."""

    subjects: skew.HotKeys
    other_slots: int


def _explode_slots(width_ms: int) -> Column:
    return F.explode(
        F.sequence(time_slot("start_time", width_ms), time_slot("end_time", width_ms))
    )


def _slot_count() -> Column:
    """Return the number of rows an interval produces when exploded into slots."""
    return (
        time_slot("end_time", JOIN_SLOT_MS) - time_slot("start_time", JOIN_SLOT_MS) + 1
    )


def _join_by_slot(
    points: DataFrame, slotted_intervals: DataFrame, time: str, slot_count: int
) -> DataFrame:
    # Spark's size estimate ignores the explode, so use the actual row count to decide whether to broadcast.
    strategy = "broadcast" if slot_count <= BROADCAST_SLOTS else "merge"
    return (
        points.withColumn("_slot", time_slot(time, JOIN_SLOT_MS))
        .join(slotted_intervals.hint(strategy), ["subject_id", "_slot"])
        .filter(F.col(time).between(F.col("start_time"), F.col("end_time")))
        .drop("_slot")
    )


def join_points_to_intervals(
    points: DataFrame, intervals: DataFrame, time: str
) -> DataFrame:
    """Join each point to every interval of the same subject that contains it.

    Intervals are exploded into the time slots they span, and points are shuffled once, by subject and slot. If an
    initial pass over ``intervals`` finds long intervals, they are replicated only to slots that contain points.
    """
    slotted = intervals.filter(duration_ms().between(0, LONG_MS)).withColumn(
        "_slot", _explode_slots(JOIN_SLOT_MS)
    )
    is_long = duration_ms() > LONG_MS
    totals = F.zeroifnull(F.sum(_slot_count())), F.count_if(is_long)
    slot_count, long_count = intervals.filter(duration_ms() >= 0).agg(*totals).first()
    if long_count:
        long_df = intervals.filter(is_long)
        hot_points, _ = skew.HotKeys(
            long_df.select("subject_id").dropna().distinct()
        ).split(points)
        slot = time_slot(time, JOIN_SLOT_MS).alias("_slot")
        bucket = time_slot(time, ERA_MS).alias("_era")
        occupied = hot_points.select("subject_id", bucket, slot).distinct()
        is_spanned = F.col("_slot").between(
            time_slot("start_time", JOIN_SLOT_MS), time_slot("end_time", JOIN_SLOT_MS)
        )
        joined = (
            long_df.withColumn("_era", _explode_slots(ERA_MS))
            .hint("merge")
            .join(occupied, ["subject_id", "_era"])
        )
        slotted = slotted.unionByName(joined.filter(is_spanned).drop("_era"))
    return _join_by_slot(points, slotted, time, slot_count)


def remove_overlaps(intervals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Trim each key's intervals so that they cover the same time ranges without overlapping."""
    spans = (
        intervals.filter(duration_ms() >= 0)
        .groupBy(*keys, "start_time")
        .agg(F.max("end_time").alias("end_time"))
    )
    with_coverage = with_running_aggregates(
        spans,
        keys,
        ["start_time"],
        time_slot("start_time", DAY_MS),
        covered_to=(F.max, F.col("end_time")),
    )
    return _trim_overlapping_spans(with_coverage, keys)


def _trim_overlapping_spans(spans: DataFrame, keys: Sequence[str]) -> DataFrame:
    start = F.greatest("start_time", F.col("covered_to") + 1)
    return spans.select(*keys, start.alias("start_time"), "end_time").filter(
        duration_ms() >= 0
    )


def aggregate_in_intervals(
    points: DataFrame,
    intervals: DataFrame,
    time: str,
    keys: Sequence[str],
    once: bool = False,
    crowding: IntervalSkewStats | None = None,
    **measures: Measure,
) -> DataFrame:
    """Aggregate the points inside intervals, grouped by the intervals' ``keys``. Groups without points are omitted.

    A point counts towards every interval that contains it, or only once per group if ``once`` is set.

    An initial pass over ``intervals`` detects hot subjects, unless ``crowding`` supplies precomputed skew statistics.
    Other subjects are joined by time slot, which matches each point a bounded number of times. Hot subjects use
    pre-aggregated rollups of their points instead, so their cost also stays linear. Both paths are exact.
    """
    values = points.filter(F.col(time).isNotNull()).select(
        "subject_id",
        F.col(time).alias("_at"),
        *(value.alias(name) for name, (_, value) in measures.items()),
    )
    spans = intervals.filter(duration_ms() >= 0)

    hot_subjects, slot_count = crowding or measure_interval_skew(intervals)
    matched_dfs = []
    if hot_subjects:
        (hot_values, values), (hot_spans, spans) = hot_subjects.split(
            values
        ), hot_subjects.split(spans)
        hot_spans = remove_overlaps(hot_spans, keys) if once else hot_spans
        matched_dfs.append(_join_time_rollups(hot_values, hot_spans, measures))
    if once:
        # These subjects have a bounded number of intervals per hour, so the time range bounds the window size.
        preceding = (
            Window.partitionBy(*keys)
            .orderBy("start_time")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        spans = _trim_overlapping_spans(
            spans.withColumn("covered_to", F.max("end_time").over(preceding)), keys
        )
    matched_dfs.append(
        _join_by_slot(
            values,
            spans.withColumn("_slot", _explode_slots(JOIN_SLOT_MS)),
            "_at",
            slot_count,
        )
    )
    matched = reduce(
        DataFrame.union, (df.select(*keys, *measures) for df in matched_dfs)
    )
    return matched.groupBy(*keys).agg(*build_aggregates(measures))


def measure_interval_skew(intervals: DataFrame) -> IntervalSkewStats:
    """Compute skew statistics in one pass, reusable across ``aggregate_in_intervals`` calls on the same intervals."""
    is_long = duration_ms() > LONG_MS
    weighted = intervals.filter(duration_ms() >= 0).select(
        "subject_id",
        "start_time",
        _slot_count().alias("slots"),
        F.when(is_long, CROWDED_INTERVALS + 1).otherwise(1).alias("weight"),
        F.when(is_long, F.col("start_time"))
        .otherwise(F.col("end_time"))
        .alias("end_time"),
    )
    slots_if_first_hour = F.when(
        F.col("hour") == time_slot("start_time", HOUR_MS), F.col("slots")
    )
    # Each hot subject gets its own row. All others are grouped under a null subject, which sorts first.
    groups = (
        weighted.withColumn("hour", _explode_slots(HOUR_MS))
        .groupBy("subject_id", "hour")
        .agg(F.sum("weight").alias("weight"), F.sum(slots_if_first_hour).alias("slots"))
        .groupBy("subject_id")
        .agg(F.max("weight").alias("weight"), F.sum("slots").alias("slots"))
        .groupBy(
            F.when(F.col("weight") > CROWDED_INTERVALS, F.col("subject_id")).alias(
                "subject_id"
            )
        )
        .sum("slots")
    )
    slot_counts = dict(groups.orderBy("subject_id").take(skew.NAMED_KEYS + 2))
    other_slots = slot_counts.pop(None, 0)
    return IntervalSkewStats(
        skew.HotKeys(groups.select("subject_id").dropna(), list(slot_counts)),
        other_slots,
    )


def _join_time_rollups(
    values: DataFrame, spans: DataFrame, measures: dict[str, Measure]
) -> DataFrame:
    """Roll up points by millisecond, second, minute, hour and day, and join each span to the buckets that cover it.

    At each level, a span matches the buckets strictly between its two boundary buckets, except those covered by a
    coarser bucket. They fall within the two parent buckets at its ends, which serve as the join key. A span is thus
    compared with at most two seconds of millisecond buckets, two minutes of second buckets, and so on, regardless of
    how many points it contains.
    """
    levels = range(len(SUMMARY_WIDTHS_MS))

    def bucket(level: int, time_col: str) -> Column:
        return (
            time_slot(time_col, SUMMARY_WIDTHS_MS[level])
            if level in levels
            else F.lit(0).cast("long")
        )

    def join_key(level: int, time_col: str) -> list[Column]:
        return [
            F.lit(level).alias("_level"),
            bucket(level + 1, time_col).alias("_wider"),
        ]

    def lookups(level: int) -> list[Column]:
        inset = min(level, 1)
        bounds = (bucket(level, "start_time") + inset).alias("_low"), (
            bucket(level, "end_time") - inset
        ).alias("_high")
        head, tail = (
            F.struct(*join_key(level, time_col), *bounds)
            for time_col in ("start_time", "end_time")
        )
        return [
            head,
            F.when(
                bucket(level + 1, "start_time") != bucket(level + 1, "end_time"), tail
            ),
        ]

    keys = F.array(
        *(
            F.struct(*join_key(level, "_at"), bucket(level, "_at").alias("_cell"))
            for level in levels
        )
    )
    grouped = values.select("subject_id", F.inline(keys), *measures).groupBy(
        "subject_id", "_level", "_wider", "_cell"
    )
    span_lookups = spans.select(
        "*",
        F.inline(F.array(*(lookup for level in levels for lookup in lookups(level)))),
    )
    return (
        grouped.agg(*build_aggregates(measures))
        .join(
            span_lookups.filter("_low <= _high").hint("merge"),
            ["subject_id", "_level", "_wider"],
        )
        .filter("_cell BETWEEN _low AND _high")
    )


def split_at_hours(spans: DataFrame) -> DataFrame:
    """Split spans at hour boundaries and add the ``hour`` index. ``end_time`` is exclusive and must be after the start."""
    hours = F.sequence(
        time_slot("start_time", HOUR_MS), time_slot(F.col("end_time") - 1, HOUR_MS)
    )
    return spans.withColumn("hour", F.explode(hours)).withColumns(
        {
            "start_time": F.greatest("start_time", F.col("hour") * HOUR_MS),
            "end_time": F.least("end_time", (F.col("hour") + 1) * HOUR_MS),
        }
    )
