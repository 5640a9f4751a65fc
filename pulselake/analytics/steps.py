"""Step analytics: rolling averages, streaks and time-based resampling."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pulselake.analytics.daily import daily_steps
from pulselake.functions.time import (
    DAY_MS,
    HOUR_MS,
    MINUTE_MS,
    MONTH_LOOKBACK_DAYS,
    WEEK_LOOKBACK_DAYS,
    Period,
    duration_ms,
    hour_of_day,
    millis_to_day,
    millis_to_timestamp,
)
from pulselake.operators.envelope import accumulate_highest_rate
from pulselake.operators.intervals import split_at_hours

STEP_GOAL = 10_000


def filter_valid_steps(steps: DataFrame) -> DataFrame:
    """Keep records with a non-null ``start_time`` and ``count``."""
    return steps.filter(F.col("start_time").isNotNull() & F.col("count").isNotNull())


def step_totals(steps: DataFrame) -> DataFrame:
    """Return daily step totals, excluding null days and null totals."""
    return daily_steps(filter_valid_steps(steps))


def rolling_steps(steps: DataFrame, today: date | None = None) -> DataFrame:
    """Return steps and rolling weekly and monthly averages for every day of this month, per subject with step data."""
    month = Period.this_month(today)
    lookback = Period.ending(month.last_day, 2 * MONTH_LOOKBACK_DAYS)
    # Collapse days outside the lookback into one null day before the shuffle; it only keeps the subject in the result.
    day = F.when(lookback.contains("start_time"), millis_to_day("start_time"))
    daily_entries = F.collect_list(
        F.when(F.col("day").isNotNull(), F.struct("day", "steps"))
    )
    calendar = (
        filter_valid_steps(steps)
        .groupBy("subject_id", day.alias("day"))
        .agg(F.sum("count").alias("steps"))
        .groupBy("subject_id")
        .agg(F.map_from_entries(daily_entries).alias("totals"))
        .withColumn(
            "day",
            F.explode(F.sequence(F.lit(lookback.first_day), F.lit(lookback.last_day))),
        )
        .select("subject_id", "day", F.try_element_at("totals", "day").alias("steps"))
    )

    def rolling_mean(lookback_days: int) -> Column:
        return F.avg("steps").over(
            Window.partitionBy("subject_id")
            .orderBy("day")
            .rowsBetween(-lookback_days, 0)
        )

    means = {
        "week_avg": rolling_mean(WEEK_LOOKBACK_DAYS),
        "month_avg": rolling_mean(MONTH_LOOKBACK_DAYS),
    }
    return calendar.withColumns(means).filter(F.col("day") >= month.first_day)


def step_streaks(steps: DataFrame, goal: int = STEP_GOAL) -> DataFrame:
    """Return each streak of consecutive days with at least ``goal`` steps."""
    # Gaps and islands: the date minus the row number is constant within a streak, so it identifies the streak.
    streak_id = F.date_sub(
        "day", F.row_number().over(Window.partitionBy("subject_id").orderBy("day"))
    )
    return (
        step_totals(steps)
        .filter(F.col("steps") >= goal)
        .withColumn("run", streak_id)
        .groupBy("subject_id", "run")
        .agg(
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
            F.count("*").alias("days"),
            F.sum("steps").alias("steps"),
        )
        .drop("run")
    )


def _has_valid_duration() -> Column:
    return duration_ms().between(1, DAY_MS)


def hourly_steps(steps: DataFrame) -> DataFrame:
    """Prorate steps across clock hours. A record with an invalid duration counts entirely towards its start hour."""
    intervals = filter_valid_steps(steps).withColumn(
        "end_time",
        F.when(_has_valid_duration(), F.col("end_time")).otherwise(
            F.col("start_time") + 1
        ),
    )
    return (
        split_at_hours(intervals.withColumn("whole_ms", duration_ms()))
        .groupBy(
            "subject_id",
            millis_to_timestamp(F.col("hour") * HOUR_MS).alias("hour_start"),
        )
        .agg(F.sum(duration_ms() / F.col("whole_ms") * F.col("count")).alias("steps"))
    )


def daily_steps_without_overlap(steps: DataFrame) -> DataFrame:
    """Return daily steps, counting only the highest step rate where records overlap (e.g. phone and watch)."""
    intervals = steps.filter((F.col("count") > 0) & _has_valid_duration()).withColumn(
        "rate", F.col("count") / duration_ms()
    )
    return (
        accumulate_highest_rate(intervals)
        .groupBy("subject_id", millis_to_day(F.col("hour") * HOUR_MS).alias("day"))
        .agg(
            F.sum("amount").alias("steps"),
            (F.sum("covered_ms") / MINUTE_MS).alias("active_minutes"),
        )
    )


def walking_profiles(steps: DataFrame) -> DataFrame:
    """Return each subject's ``profile`` (share of steps in each of the 24 UTC hours) and ``peak_hour``."""
    hourly_sum_exprs = [
        f"coalesce(sum(IF(hour = {hour}, count, NULL)), 0)" for hour in range(24)
    ]
    totals = (
        filter_valid_steps(steps)
        .filter(F.col("count") > 0)
        .withColumn("hour", hour_of_day("start_time"))
        .groupBy("subject_id")
        .agg(
            F.array(*map(F.expr, hourly_sum_exprs)).alias("hours"),
            F.sum("count").alias("total"),
        )
    )
    return totals.select(
        "subject_id",
        F.transform("hours", lambda step_count: step_count / F.col("total")).alias(
            "profile"
        ),
        (F.array_position("hours", F.array_max("hours")) - 1)
        .cast("int")
        .alias("peak_hour"),
    )
