"""Predefined queries that answer the eight most common questions without a language model."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from pulselake import registry
from pulselake.analytics import questions
from pulselake.plans import sql_terms as sql
from pulselake.plans.defaults import TODAY
from pulselake.sources.tables import read_table, read_tables


def avg_steps_this_week(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Return each subject's average daily step count for this week."""
    return questions.avg_steps_this_week(
        read_table(spark, data_dir, registry.STEPS), today
    )


AVG_STEPS_THIS_WEEK_SQL = f"""
SELECT subject_id, avg(steps) AS avg_steps, count(*) AS days FROM {sql.STEP_TOTALS}
WHERE day {sql.THIS_WEEK} GROUP BY ALL
"""


def resting_hr_trend(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Return each subject's daily average resting heart rate for this month."""
    return questions.resting_hr_trend(
        read_table(spark, data_dir, registry.RESTING_HEART_RATE), today
    )


RESTING_HR_TREND_SQL = f"""
SELECT *, row_number() OVER (PARTITION BY subject_id ORDER BY day)::INT AS position
FROM (
    SELECT subject_id, {sql.day("time")} AS day, avg(beats_per_minute) AS avg_bpm FROM {sql.RESTING_HEART_RATE_ROWS} GROUP BY ALL
)
WHERE day {sql.THIS_MONTH}
"""


def deep_sleep_hours(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Return each subject's hours of deep sleep for last week and this week."""
    return questions.deep_sleep_hours(
        read_table(spark, data_dir, registry.SLEEP_STAGES), today
    )


DEEP_SLEEP_HOURS_SQL = f"""
WITH deep AS (
    SELECT subject_id, stage_end_time - stage_start_time AS ms, CASE
        WHEN {sql.day("stage_start_time")} {sql.THIS_WEEK} THEN 'this_week'
        WHEN {sql.day("stage_start_time")} {sql.LAST_WEEK} THEN 'last_week' END AS period
    FROM sleep_stages_table WHERE stage_type = 5
)
SELECT subject_id, period, sum(ms) / 3600000 AS hours FROM deep WHERE ms IS NOT NULL AND period IS NOT NULL GROUP BY ALL
"""


def most_walked_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the day of the week with the highest average step count for each subject."""
    return questions.most_walked_weekday(read_table(spark, data_dir, registry.STEPS))


MOST_WALKED_WEEKDAY_SQL = f"""
SELECT subject_id, (dayofweek(day) + 1)::INT AS weekday, avg(steps) AS avg_steps
FROM {sql.STEP_TOTALS} GROUP BY subject_id, weekday
QUALIFY row_number() OVER (PARTITION BY subject_id ORDER BY avg_steps DESC, weekday) = 1
"""


def steps_last_7_days(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Return each subject's daily step totals for ``today`` and the preceding seven days."""
    return questions.steps_last_7_days(
        read_table(spark, data_dir, registry.STEPS), today
    )


STEPS_LAST_7_DAYS_SQL = f"""
SELECT *, row_number() OVER (PARTITION BY subject_id ORDER BY day)::INT AS position
FROM (SELECT subject_id, {sql.day("start_time")} AS day, sum(count)::BIGINT AS steps FROM {sql.STEP_ROWS} GROUP BY ALL)
WHERE day {sql.THIS_WEEK}
"""


def avg_sleep_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each subject's average sleep session duration in hours."""
    return questions.avg_sleep_hours(
        read_table(spark, data_dir, registry.SLEEP_SESSIONS)
    )


AVG_SLEEP_HOURS_SQL = f"""
SELECT subject_id, avg(end_time - start_time) / 3600000 AS avg_hours, count(*) AS sessions
FROM {sql.SLEEP_ROWS} WHERE end_time - start_time IS NOT NULL GROUP BY ALL
"""


def peak_workout_heart_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each subject's peak heart rate across all workouts."""
    return questions.peak_workout_heart_rate(
        *read_tables(spark, data_dir, registry.HEART_RATE_SAMPLES, registry.WORKOUTS)
    )


PEAK_WORKOUT_HEART_RATE_SQL = f"""
SELECT subject_id, max(beats_per_minute) AS peak_bpm
FROM heart_rate_record_series_table JOIN {sql.WORKOUT_ROWS} USING (subject_id)
WHERE epoch_millis BETWEEN start_time AND end_time AND beats_per_minute IS NOT NULL GROUP BY ALL
"""


def calories_this_week(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Return each subject's total calories burned this week."""
    return questions.calories_this_week(
        read_table(spark, data_dir, registry.TOTAL_CALORIES), today
    )


CALORIES_THIS_WEEK_SQL = f"""
SELECT subject_id, sum(energy) AS total_kcal FROM {sql.TOTAL_CALORIE_ROWS}
WHERE {sql.day("start_time")} {sql.THIS_WEEK} GROUP BY ALL
"""
