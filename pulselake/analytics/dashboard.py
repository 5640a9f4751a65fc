"""Dashboard metrics that combine multiple measures or subjects."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pulselake.analytics.calendar import (
    event_time,
    filter_records_by_period,
    this_month,
)
from pulselake.analytics.daily import daily_rollup, get_measure_column
from pulselake.functions.time import (
    HOUR_MS,
    MONTH_LOOKBACK_DAYS,
    WEEK_MS,
    WEEK_LOOKBACK_DAYS,
    Period,
    duration_ms,
    millis_to_day,
    to_millis,
)
from pulselake.operators.ordered import exact_median
from pulselake.registry import (
    APPLICATIONS,
    DEVICES,
    DISTANCE,
    HEART_RATE_SAMPLES,
    RESTING_HEART_RATE,
    SLEEP_SESSIONS,
    STEPS,
    TOTAL_CALORIES,
    WEIGHT,
    WORKOUTS,
)
from pulselake.sources.scratch import materialize
from pulselake.sources.tables import is_table

VITAL_TABLES = (STEPS, RESTING_HEART_RATE, SLEEP_SESSIONS)
VITALS = ["steps", "resting_bpm", "sleep_hours"]
SUMMARY_TABLES = (*VITAL_TABLES, DISTANCE, TOTAL_CALORIES, HEART_RATE_SAMPLES, WORKOUTS)
# Readings above this threshold were recorded in grams.
MAX_WEIGHT_KG = 1000
# 2^14 HyperLogLog buckets give a standard error of 0.8%.
HLL_LG_CONFIG_K = 14


def _vital_aggregates(records: DataFrame) -> dict:
    return {
        "steps": F.sum(get_measure_column(records, STEPS)),
        "resting_bpm": F.avg(get_measure_column(records, RESTING_HEART_RATE)),
        "sleep_hours": F.sum(F.when(is_table(SLEEP_SESSIONS), duration_ms())) / HOUR_MS,
    }


def _aggregate_by_day(records: DataFrame, tables: tuple, aggregates: dict) -> DataFrame:
    dated_records = records.filter(is_table(*tables)).withColumn(
        "day", millis_to_day(event_time(tables))
    )
    return (
        dated_records.filter(F.col("day").isNotNull())
        .groupBy("subject_id", "day")
        .agg(*(expr.alias(name) for name, expr in aggregates.items()))
    )


def daily_vitals(records: DataFrame) -> DataFrame:
    """Compute steps, mean resting heart rate and sleep hours per subject and day in a single aggregation."""
    return _aggregate_by_day(records, VITAL_TABLES, _vital_aggregates(records))


def filter_valid_weights(weights: DataFrame) -> DataFrame:
    return weights.filter((F.col("weight") > 0) & (F.col("weight") < MAX_WEIGHT_KG))


def daily_health_summary(records: DataFrame, weights: DataFrame) -> DataFrame:
    """Build the dashboard table of all measures per subject and day, forward-filling the latest weight."""
    aggregates = {
        **_vital_aggregates(records),
        "meters": F.sum(get_measure_column(records, DISTANCE)),
        "total_kcal": F.sum(get_measure_column(records, TOTAL_CALORIES)),
        "avg_bpm": F.avg(
            F.when(is_table(HEART_RATE_SAMPLES), F.col("beats_per_minute"))
        ),
        "workouts": F.count_if(is_table(WORKOUTS)),
    }
    daily_metrics = _aggregate_by_day(records, SUMMARY_TABLES, aggregates).withColumn(
        "is_summary", F.lit(True)
    )
    non_null_weights = weights.filter(
        F.col("time").isNotNull() & F.col("weight").isNotNull()
    )
    daily_weights = daily_rollup(
        non_null_weights,
        WEIGHT,
        F.max_by("weight", F.struct("time", "row_id")).alias("weight_kg"),
    )

    fill_window = Window.partitionBy("subject_id").orderBy(
        "day", F.asc_nulls_first("is_summary")
    )
    return (
        daily_metrics.unionByName(daily_weights, allowMissingColumns=True)
        .withColumn(
            "weight_kg", F.last("weight_kg", ignorenulls=True).over(fill_window)
        )
        .filter("is_summary")
        .select(
            "subject_id",
            "day",
            "steps",
            "meters",
            "total_kcal",
            "resting_bpm",
            "avg_bpm",
            "sleep_hours",
            "workouts",
            "weight_kg",
        )
    )


def week_over_week(records: DataFrame, today: date | None = None) -> DataFrame:
    """Compare each subject's mean daily vitals this week with last week's means and the population median."""
    current = Period.this_week(today)
    previous = Period.last_week(today)
    vitals = daily_vitals(
        filter_records_by_period(
            records, VITAL_TABLES, Period(previous.first_day, current.last_day)
        )
    )
    is_current = F.col("day") >= current.first_day
    value = F.col("value")
    weekly_means = materialize(
        vitals.unpivot(["subject_id", "day"], VITALS, "metric", "value")
        .filter(value.isNotNull())
        .groupBy("subject_id", "metric")
        .agg(
            F.avg(F.when(is_current, value)).alias("this_week"),
            F.avg(F.when(~is_current, value)).alias("last_week"),
        )
    )
    # Safe to broadcast: one row for each of the three metrics.
    medians = F.broadcast(exact_median(weekly_means, ["metric"], "this_week"))
    return weekly_means.join(medians, "metric", "left").select(
        *weekly_means.columns,
        F.try_divide("this_week", "last_week").alias("ratio"),
        F.col("median").alias("population_median"),
    )


def weight_trend(weights: DataFrame, today: date | None = None) -> DataFrame:
    """Return this month's latest weight and least-squares slope in kg per week for each subject."""
    elapsed_weeks = (
        F.col("time") - to_millis(Period.this_month(today).first_day)
    ) / WEEK_MS
    return (
        filter_valid_weights(this_month(weights, WEIGHT, today))
        .groupBy("subject_id")
        .agg(
            F.count("*").alias("readings"),
            F.max_by("weight", F.struct("time", "row_id")).alias("latest_kg"),
            F.when(
                F.min("time") < F.max("time"), F.regr_slope("weight", elapsed_weeks)
            ).alias("kg_per_week"),
        )
    )


def active_subjects(activity: DataFrame) -> DataFrame:
    """Estimate daily, trailing-week and trailing-month active subject counts for each day.

    ``activity`` must have ``subject_id`` and ``event_ms``. One HyperLogLog sketch is built per day and merged into
    the rolling windows, which avoids recounting subjects for every window.
    """
    sketches = (
        activity.filter(F.col("event_ms").isNotNull())
        .select(
            millis_to_day("event_ms").alias("day"),
            F.xxhash64("subject_id").alias("subject"),
        )
        .distinct()
        .groupBy("day")
        .agg(F.hll_sketch_agg("subject", HLL_LG_CONFIG_K).alias("sketch"))
    )
    lookback_days = {
        "daily": 0,
        "weekly": WEEK_LOOKBACK_DAYS,
        "monthly": MONTH_LOOKBACK_DAYS,
    }
    estimates = [
        F.hll_sketch_estimate(
            F.hll_union_agg(F.when(F.col("age") <= days, F.col("sketch")), True)
        ).alias(name)
        for name, days in lookback_days.items()
    ]
    return (
        sketches.withColumn(
            "age", F.explode(F.sequence(F.lit(0), F.lit(MONTH_LOOKBACK_DAYS)))
        )
        .groupBy(F.date_add("day", "age").alias("day"))
        .agg(F.min("age").alias("age"), *estimates)
        .filter("age = 0")
        .drop("age")
    )


def device_app_inventory(records: DataFrame) -> DataFrame:
    """Count subjects per app and device from the union of the two lookup tables."""
    return (
        records.filter(is_table(APPLICATIONS, DEVICES))
        .groupBy(
            F.when(is_table(APPLICATIONS), "app").otherwise("device").alias("kind"),
            F.coalesce("package_name", "manufacturer").alias("origin"),
            F.coalesce("app_name", "model").alias("name"),
        )
        .agg(
            F.count_distinct("subject_id").alias("subjects"),
            F.count("*").alias("entries"),
        )
    )
