"""Workouts: summaries, heart-rate zones and strength progress."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pulselake.analytics.joins import RECORD_KEY, samples_in_workouts
from pulselake.functions.time import (
    HOUR_MS,
    MINUTE_MS,
    duration_hours,
    millis_to_day,
    time_slot,
)
from pulselake.operators.intervals import (
    IntervalSkewStats,
    aggregate_in_intervals,
    measure_interval_skew,
)
from pulselake.operators.ordered import with_running_aggregates
from pulselake.sources.scratch import materialize

# Inclusive lower bounds of heart-rate zones 2, 3, 4 and 5.
ZONE_FLOORS_BPM = (100, 120, 140, 160)


def aggregate_interval_heart_rate(
    samples: DataFrame,
    intervals: DataFrame,
    keys: Sequence[str] = tuple(RECORD_KEY),
    crowding: IntervalSkewStats | None = None,
) -> DataFrame:
    """Return ``samples``, ``avg_bpm`` and ``peak_bpm`` for each interval with at least one heart-rate reading."""
    bpm = F.col("beats_per_minute")
    totals = aggregate_in_intervals(
        samples.filter(bpm.isNotNull()),
        intervals,
        "epoch_millis",
        keys,
        crowding=crowding,
        samples=(F.sum, F.lit(1)),
        total_bpm=(F.sum, bpm),
        peak_bpm=(F.max, bpm),
    )
    return totals.select(
        *keys,
        "samples",
        (F.col("total_bpm") / F.col("samples")).alias("avg_bpm"),
        "peak_bpm",
    )


def sum_workout_calories(
    active_calories: DataFrame,
    workouts: DataFrame,
    crowding: IntervalSkewStats | None = None,
) -> DataFrame:
    """Return ``active_kcal`` per workout, summed over the calorie records that start within it."""
    calories_agg = (F.sum, F.col("active_calories_burned"))
    return aggregate_in_intervals(
        active_calories,
        workouts,
        "start_time",
        RECORD_KEY,
        crowding=crowding,
        active_kcal=calories_agg,
    )


def count_children_per_workout(children: DataFrame, output_col: str) -> DataFrame:
    return children.groupBy("subject_id", F.col("parent_key").alias("row_id")).agg(
        F.count("*").alias(output_col)
    )


def workout_summary(
    workouts: DataFrame,
    samples: DataFrame,
    active_calories: DataFrame,
    route_points: DataFrame,
    segments: DataFrame,
) -> DataFrame:
    """Return one row per workout with its duration, heart rate, active calories, and route point and set counts.

    Every input is pre-aggregated to one row per workout, so the joins share one partitioning and cannot be skewed.
    """
    summary = workouts.select(
        *RECORD_KEY, "exercise_type", duration_hours().alias("hours")
    )
    skew_stats = measure_interval_skew(workouts)
    for metrics in (
        aggregate_interval_heart_rate(samples, workouts, crowding=skew_stats),
        sum_workout_calories(active_calories, workouts, skew_stats),
        count_children_per_workout(route_points, "route_points"),
        count_children_per_workout(segments, "segments"),
    ):
        summary = summary.join(metrics, RECORD_KEY, "left")
    return summary.fillna(0, ["samples", "route_points", "segments"])


def heart_rate_zones(
    workouts: DataFrame, samples: DataFrame, floors_bpm: Sequence[int] = ZONE_FLOORS_BPM
) -> DataFrame:
    """Return minutes per workout and zone. Each sample lasts until the next sample or the end of the workout.

    Samples are deduplicated by timestamp, keeping the highest heart rate. Each sample's duration is computed once
    rather than per overlapping workout, so each workout only has to correct the duration of its last sample.
    """
    zones = range(1, len(floors_bpm) + 2)
    sample_time = F.col("epoch_millis")
    zone = F.col("zone")
    sample_zones = materialize(
        samples_in_workouts(
            samples.filter(F.col("beats_per_minute") > 0), workouts, "left_semi"
        )
        .groupBy("subject_id", "epoch_millis")
        .agg(
            sum(
                (
                    (F.max("beats_per_minute") >= floor).cast("int")
                    for floor in floors_bpm
                ),
                F.lit(1),
            ).alias("zone")
        )
    )
    with_next_time = with_running_aggregates(
        sample_zones,
        ["subject_id"],
        [sample_time.desc()],
        -time_slot(sample_time, HOUR_MS),
        next_ms=(F.min, sample_time),
    )
    sample_end = F.coalesce("next_ms", sample_time)
    totals = aggregate_in_intervals(
        with_next_time,
        workouts,
        "epoch_millis",
        [*RECORD_KEY, "end_time"],
        counted_to=(F.max, sample_end),
        # Pack timestamp and zone into one number, so max finds the last sample and the aggregate stays hash-based.
        last_sample=(F.max, sample_time * len(zones) + zone - 1),
        **{
            f"ms_in_{zone_id}": (
                F.sum,
                F.when(zone == zone_id, sample_end - sample_time),
            )
            for zone_id in zones
        },
    )
    is_last_zone = F.pmod("last_sample", F.lit(len(zones))) + 1 == zone
    correction = F.when(
        is_last_zone, F.col("end_time") - F.col("counted_to")
    ).otherwise(0)
    zone_durations = F.array(
        *(
            F.struct(
                F.lit(zone_id).alias("zone"), F.col(f"ms_in_{zone_id}").alias("ms")
            )
            for zone_id in zones
        )
    )
    return (
        totals.select("*", F.inline(zone_durations))
        .filter(F.col("ms").isNotNull())
        .select(
            *RECORD_KEY,
            "zone",
            ((F.col("ms") + correction) / MINUTE_MS).alias("minutes"),
        )
    )


def strength_progress(segments: DataFrame) -> DataFrame:
    """Aggregate sets, repetitions and load per subject, exercise and day. ``is_record`` flags a new maximum weight."""
    grams = F.coalesce("weight_grams", F.lit(0.0))
    repetitions = F.col("repetitions_count")
    daily_totals = (
        segments.filter(
            F.col("segment_type").isNotNull()
            & F.col("segment_start_time").isNotNull()
            & (repetitions > 0)
        )
        .distinct()
        .groupBy(
            "subject_id",
            "segment_type",
            millis_to_day("segment_start_time").alias("day"),
        )
        .agg(
            F.count("*").alias("sets"),
            F.sum(repetitions).alias("repetitions"),
            (F.sum(repetitions * grams) / 1000).alias("volume_kg"),
            (F.max(grams) / 1000).alias("top_kg"),
        )
    )
    prior_days_window = (
        Window.partitionBy("subject_id", "segment_type")
        .orderBy("day")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return daily_totals.withColumn(
        "is_record",
        F.coalesce(
            F.col("top_kg") > F.max("top_kg").over(prior_days_window), F.lit(True)
        ),
    )
