"""Join child rows to their parent records, and heart rate samples to workouts.

Parent tables grow with the data, so no broadcast hints are used. Both sides of a parent join come directly from a
scan, which lets adaptive query execution (AQE) split a skewed parent key across multiple tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from pulselake.functions.sleep import sleep_stage_label
from pulselake.functions.time import duration_hours
from pulselake.operators.intervals import join_points_to_intervals, remove_overlaps
from pulselake.sources.scratch import materialize

RECORD_KEY = ["subject_id", "row_id"]


def join_to_parent(parents: DataFrame, children: DataFrame) -> DataFrame:
    """Inner join on ``subject_id`` and ``row_id = parent_key``, since row ids are not unique across phones."""
    return parents.join(children.withColumnRenamed("parent_key", "row_id"), RECORD_KEY)


def heart_rate_samples(hr_records: DataFrame, samples: DataFrame) -> DataFrame:
    """Join each heart rate sample to its parent record."""
    return join_to_parent(hr_records, samples).select(
        *hr_records.columns, "epoch_millis", "beats_per_minute"
    )


def sleep_session_stages(sessions: DataFrame, stages: DataFrame) -> DataFrame:
    """Join each sleep stage to its session, adding the stage label and duration."""
    time_cols = "stage_start_time", "stage_end_time"
    return join_to_parent(sessions, stages).select(
        *sessions.columns,
        "stage_type",
        sleep_stage_label().alias("stage"),
        *time_cols,
        duration_hours(*time_cols).alias("hours"),
    )


def exercise_routes(workouts: DataFrame, points: DataFrame) -> DataFrame:
    """Join each GPS point to its workout."""
    return join_to_parent(workouts, points)


def exercise_segments(workouts: DataFrame, segments: DataFrame) -> DataFrame:
    """Join each exercise segment (set) to its workout."""
    return join_to_parent(workouts, segments)


def samples_in_workouts(
    samples: DataFrame, workouts: DataFrame, how: str = "inner"
) -> DataFrame:
    """Range join heart rate samples to workouts, with inclusive start and end times.

    ``inner`` returns a sample once per matching workout; ``left_semi`` returns it once, without workout columns.
    """
    if how == "inner":
        return join_points_to_intervals(samples, workouts, "epoch_millis").select(
            *RECORD_KEY, "exercise_type", "epoch_millis", "beats_per_minute"
        )
    if how == "left_semi":
        disjoint_intervals = materialize(remove_overlaps(workouts, ["subject_id"]))
        return join_points_to_intervals(
            samples, disjoint_intervals, "epoch_millis"
        ).select(*samples.columns)
    raise ValueError(f"how must be 'inner' or 'left_semi', not {how!r}")
