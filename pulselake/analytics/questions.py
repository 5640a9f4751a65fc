"""Predefined queries for the eight most common questions, computed for all subjects at once."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pulselake.analytics.calendar import this_month, this_week
from pulselake.analytics.daily import daily_resting_heart_rate, daily_steps
from pulselake.analytics.steps import step_totals
from pulselake.functions.sleep import DEEP
from pulselake.functions.time import Period, total_hours
from pulselake.operators.intervals import aggregate_in_intervals
from pulselake.registry import RESTING_HEART_RATE, STEPS, TOTAL_CALORIES


def _with_day_position(daily_df: DataFrame) -> DataFrame:
    return daily_df.withColumn(
        "position", F.row_number().over(Window.partitionBy("subject_id").orderBy("day"))
    )


def avg_steps_this_week(steps: DataFrame, today: date | None = None) -> DataFrame:
    """Average this week's daily step totals, excluding days without records."""
    totals = step_totals(this_week(steps, STEPS, today))
    return totals.groupBy("subject_id").agg(
        F.avg("steps").alias("avg_steps"), F.count("*").alias("days")
    )


def resting_hr_trend(readings: DataFrame, today: date | None = None) -> DataFrame:
    """Return this month's daily resting heart rate. ``position`` numbers the days chronologically."""
    return _with_day_position(
        daily_resting_heart_rate(this_month(readings, RESTING_HEART_RATE, today))
    )


def deep_sleep_hours(stages: DataFrame, today: date | None = None) -> DataFrame:
    """Sum deep sleep hours for the ``last_week`` and ``this_week`` periods."""
    current = Period.this_week(today)
    previous = Period.last_week(today)
    period = F.when(current.contains("stage_start_time"), "this_week").otherwise(
        "last_week"
    )
    return (
        stages.filter(
            (F.col("stage_type") == DEEP) & F.col("stage_end_time").isNotNull()
        )
        .filter(
            Period(previous.first_day, current.last_day).contains("stage_start_time")
        )
        .groupBy("subject_id", period.alias("period"))
        .agg(total_hours("stage_start_time", "stage_end_time").alias("hours"))
    )


def most_walked_weekday(steps: DataFrame) -> DataFrame:
    """Return the weekday (1 is Sunday) with the highest mean daily steps. Ties go to the lower weekday number."""
    weekday_means = (
        step_totals(steps)
        .groupBy("subject_id", F.dayofweek("day").alias("weekday"))
        .agg(F.avg("steps").alias("avg_steps"))
    )
    rank_window = Window.partitionBy("subject_id").orderBy(
        F.desc("avg_steps"), "weekday"
    )
    return (
        weekday_means.withColumn("place", F.row_number().over(rank_window))
        .filter("place = 1")
        .drop("place")
    )


def steps_last_7_days(steps: DataFrame, today: date | None = None) -> DataFrame:
    """Return daily steps for today and the previous seven days. ``position`` numbers the days chronologically."""
    return _with_day_position(daily_steps(this_week(steps, STEPS, today)))


def avg_sleep_hours(sessions: DataFrame) -> DataFrame:
    """Compute the mean sleep session duration over all history, including time awake."""
    return (
        sessions.filter(F.col("start_time").isNotNull() & F.col("end_time").isNotNull())
        .groupBy("subject_id")
        .agg(
            (total_hours() / F.count("*")).alias("avg_hours"),
            F.count("*").alias("sessions"),
        )
    )


def peak_workout_heart_rate(samples: DataFrame, workouts: DataFrame) -> DataFrame:
    """Return each subject's maximum heart rate across all workouts."""
    bpm = F.col("beats_per_minute")
    valid_samples = samples.filter(bpm.isNotNull())
    return aggregate_in_intervals(
        valid_samples, workouts, "epoch_millis", ["subject_id"], peak_bpm=(F.max, bpm)
    )


def calories_this_week(
    total_calories: DataFrame, today: date | None = None
) -> DataFrame:
    """Sum the calories burned in records that start this week."""
    return (
        this_week(total_calories, TOTAL_CALORIES, today)
        .groupBy("subject_id")
        .agg(F.sum("energy").alias("total_kcal"))
    )
