"""Daily rollups of the loaded health tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pulselake import registry
from pulselake.analytics import daily
from pulselake.plans import sql_terms as sql
from pulselake.sources.tables import read_record_files, read_records, read_table


def daily_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total steps per subject and day."""
    return daily.daily_steps(read_table(spark, data_dir, registry.STEPS))


DAILY_STEPS_SQL = f"""
SELECT subject_id, {sql.day("start_time")} AS day, sum(count)::BIGINT AS steps FROM {sql.STEP_ROWS} GROUP BY ALL
"""


def daily_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily aggregates for all eight measure tables, including VO2 max and elevation."""
    return daily.daily_measures(
        read_record_files(spark, data_dir, *registry.MEASURE_TABLES)
    )


DAILY_ROLLUP_SQL = f"""
WITH measures AS (
    SELECT subject_id, table_name, start_time AS ms, CASE table_name
        WHEN 'steps_record_table' THEN count
        WHEN 'distance_record_table' THEN distance
        WHEN 'active_calories_burned_record_table' THEN coalesce(active_calories_burned, energy)
        WHEN 'total_calories_burned_record_table' THEN energy
        ELSE elevation END AS value
    FROM interval_records WHERE table_name IN {sql.INTERVAL_TABLES}
    UNION ALL
    SELECT subject_id, table_name, {sql.INSTANT_TIME}, CASE table_name
        WHEN 'weight_record_table' THEN weight
        WHEN 'resting_heart_rate_record_table' THEN beats_per_minute
        ELSE vo2_max_milliliters_per_minute_per_kilogram END
    FROM instant_records WHERE table_name IN {sql.INSTANT_TABLES}
)
SELECT subject_id, table_name, {sql.day("ms")} AS day, count(*) AS records, count(value) AS readings,
       sum(value) AS total, min(value) AS min_value, avg(value) AS avg_value, max(value) AS max_value
FROM measures GROUP BY ALL
"""


def daily_resting_heart_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average resting heart rate per subject and day."""
    return daily.daily_resting_heart_rate(
        read_table(spark, data_dir, registry.RESTING_HEART_RATE)
    )


DAILY_RESTING_HEART_RATE_SQL = f"""
SELECT subject_id, {sql.day("time")} AS day, avg(beats_per_minute) AS avg_bpm FROM {sql.RESTING_HEART_RATE_ROWS} GROUP BY ALL
"""


def daily_heart_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minimum, average and maximum of the continuous heart rate samples per subject and day."""
    return daily.daily_heart_rate(
        read_table(spark, data_dir, registry.HEART_RATE_SAMPLES)
    )


DAILY_HEART_RATE_SQL = f"""
SELECT subject_id, {sql.day("epoch_millis")} AS day, min(beats_per_minute) AS min_bpm,
       avg(beats_per_minute) AS avg_bpm, max(beats_per_minute) AS max_bpm, count(beats_per_minute) AS samples
FROM heart_rate_record_series_table GROUP BY ALL
"""


def daily_sleep_stages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hours spent in each sleep stage per subject and day."""
    return daily.daily_sleep_stages(read_table(spark, data_dir, registry.SLEEP_STAGES))


DAILY_SLEEP_STAGES_SQL = f"""
SELECT subject_id, {sql.day("stage_start_time")} AS day, {sql.STAGE_LABEL} AS stage,
       sum(stage_end_time - stage_start_time) / 3600000 AS hours
FROM sleep_stages_table GROUP BY ALL
"""


def daily_exercise(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the workout count and total hours per subject, day and exercise type."""
    return daily.daily_exercise(read_table(spark, data_dir, registry.WORKOUTS))


DAILY_EXERCISE_SQL = f"""
SELECT subject_id, {sql.day("start_time")} AS day, exercise_type, count(*) AS sessions,
       sum(end_time - start_time) / 3600000 AS hours
FROM {sql.WORKOUT_ROWS} GROUP BY ALL
"""


def daily_weight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average body weight per subject and day."""
    return daily.daily_weight(read_table(spark, data_dir, registry.WEIGHT))


DAILY_WEIGHT_SQL = f"""
SELECT subject_id, {sql.day("time")} AS day, avg(weight) AS avg_kg FROM {sql.WEIGHT_ROWS} GROUP BY ALL
"""


def daily_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total distance in meters per subject and day."""
    return daily.daily_distance(read_table(spark, data_dir, registry.DISTANCE))


DAILY_DISTANCE_SQL = f"""
SELECT subject_id, {sql.day("start_time")} AS day, sum(distance) AS meters FROM {sql.DISTANCE_ROWS} GROUP BY ALL
"""


def daily_calories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total and active calories as separate columns per subject and day."""
    return daily.daily_calories(
        read_records(spark, data_dir, registry.TOTAL_CALORIES, registry.ACTIVE_CALORIES)
    )


DAILY_CALORIES_SQL = f"""
SELECT subject_id, {sql.day("start_time")} AS day, sum(energy) AS total_kcal, sum(kcal) AS active_kcal
FROM (FROM {sql.TOTAL_CALORIE_ROWS} UNION ALL BY NAME FROM {sql.ACTIVE_CALORIE_ROWS}) GROUP BY ALL
"""
