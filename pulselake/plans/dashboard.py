"""Summary tables for dashboards."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulselake.analytics import dashboard
from pulselake.analytics.calendar import with_event_time
from pulselake.plans import sql_terms as sql
from pulselake.plans.defaults import TODAY
from pulselake.registry import HEART_RATE_SAMPLES, WEIGHT
from pulselake.sources.scratch import new_scratch_path
from pulselake.sources.store import write_parquet
from pulselake.sources.tables import (
    TABLES_BY_FILE,
    is_warehouse,
    read_input,
    read_records,
    read_table,
    union_by_name,
)


def daily_health_summary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild and return the ``daily_health_summary`` table, which holds all measures per subject and day."""
    records = read_records(spark, data_dir, *dashboard.SUMMARY_TABLES)
    summary = dashboard.daily_health_summary(
        records, read_table(spark, data_dir, WEIGHT)
    )
    return write_parquet(
        summary, f"{output_dir or new_scratch_path(spark)}/daily_health_summary"
    )


DAILY_HEALTH_SUMMARY_SQL = f"""
WITH records AS (
    SELECT subject_id, start_time AS ms, count FROM {sql.STEP_ROWS}
    UNION ALL BY NAME SELECT subject_id, start_time AS ms, distance FROM {sql.DISTANCE_ROWS}
    UNION ALL BY NAME SELECT subject_id, start_time AS ms, energy FROM {sql.TOTAL_CALORIE_ROWS}
    UNION ALL BY NAME SELECT subject_id, time AS ms, beats_per_minute AS resting FROM {sql.RESTING_HEART_RATE_ROWS}
    UNION ALL BY NAME SELECT subject_id, epoch_millis AS ms, beats_per_minute FROM heart_rate_record_series_table
    UNION ALL BY NAME SELECT subject_id, start_time AS ms, end_time - start_time AS slept FROM {sql.SLEEP_ROWS}
    UNION ALL BY NAME SELECT subject_id, start_time AS ms, row_id AS workout FROM {sql.WORKOUT_ROWS}
),
days AS (
    SELECT subject_id, {sql.day("ms")} AS day, sum(count)::BIGINT AS steps, sum(distance) AS meters,
           sum(energy) AS total_kcal, avg(resting) AS resting_bpm, avg(beats_per_minute) AS avg_bpm,
           sum(slept) / 3600000 AS sleep_hours, count(workout) AS workouts
    FROM records WHERE ms IS NOT NULL GROUP BY ALL
)
SELECT *, (
    SELECT arg_max(weight, (time, row_id)) FROM {sql.WEIGHT_ROWS} w
    WHERE w.subject_id = d.subject_id AND {sql.day("time")} <= d.day AND weight IS NOT NULL
) AS weight_kg
FROM days d
"""


def week_over_week(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Compare each subject's steps, resting heart rate and sleep this week with last week and the population median."""
    return dashboard.week_over_week(
        read_records(spark, data_dir, *dashboard.VITAL_TABLES), today
    )


WEEK_OVER_WEEK_SQL = f"""
WITH days AS (
    SELECT subject_id, 'steps' AS metric, day, steps::DOUBLE AS value FROM {sql.STEP_TOTALS}
    UNION ALL
    SELECT subject_id, 'resting_bpm', {sql.day("time")}, avg(beats_per_minute) FROM {sql.RESTING_HEART_RATE_ROWS} GROUP BY ALL
    UNION ALL
    SELECT subject_id, 'sleep_hours', {sql.day("start_time")}, sum(end_time - start_time) / 3600000
    FROM {sql.SLEEP_ROWS} GROUP BY ALL
),
weeks AS (
    SELECT subject_id, metric, avg(value) FILTER (day {sql.THIS_WEEK}) AS this_week,
           avg(value) FILTER (day {sql.LAST_WEEK}) AS last_week
    FROM days GROUP BY ALL
)
SELECT *, this_week / nullif(last_week, 0) AS ratio, median(this_week) OVER (PARTITION BY metric) AS population_median
FROM weeks WHERE coalesce(this_week, last_week) IS NOT NULL
"""


def weight_trend(spark: SparkSession, data_dir: str, today: date = TODAY) -> DataFrame:
    """Return each subject's rate of weight change this month, in kg per week."""
    return dashboard.weight_trend(read_table(spark, data_dir, WEIGHT), today)


WEIGHT_TREND_SQL = f"""
SELECT subject_id, count(*) AS readings, arg_max(weight, (time, row_id)) AS latest_kg,
       CASE WHEN count(DISTINCT time) > 1 THEN regr_slope(weight, (time - {sql.NOW_MS}) / 604800000) END AS kg_per_week
FROM {sql.WEIGHT_ROWS} WHERE {sql.day("time")} {sql.THIS_MONTH} AND weight > 0 AND weight < 1000 GROUP BY subject_id
"""


def approx_active_subjects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily, weekly and monthly distinct counts of subjects with an interval record or heart rate sample."""
    if is_warehouse(spark, data_dir):
        intervals = read_records(spark, data_dir, *TABLES_BY_FILE["interval_records"])
    else:
        intervals = read_input(spark, data_dir, "interval_records")
    samples = with_event_time(
        read_table(spark, data_dir, HEART_RATE_SAMPLES), HEART_RATE_SAMPLES
    )
    return dashboard.active_subjects(
        union_by_name([intervals.withColumn("event_ms", F.col("start_time")), samples])
    )
