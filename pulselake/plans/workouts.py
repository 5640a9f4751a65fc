"""Workout reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pulselake.analytics import workouts
from pulselake.plans import sql_terms as sql
from pulselake.registry import (
    ACTIVE_CALORIES,
    HEART_RATE_SAMPLES,
    ROUTE_POINTS,
    SEGMENTS,
    WORKOUTS,
)
from pulselake.sources.tables import read_table, read_tables


def workout_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per workout with its duration, heart rate, active calories, and route point and set counts."""
    tables = read_tables(
        spark,
        data_dir,
        WORKOUTS,
        HEART_RATE_SAMPLES,
        ACTIVE_CALORIES,
        ROUTE_POINTS,
        SEGMENTS,
    )
    return workouts.workout_summary(*tables)


WORKOUT_SUMMARY_SQL = f"""
SELECT subject_id, row_id, exercise_type, (end_time - start_time) / 3600000 AS hours, pulse.*,
       (SELECT sum(kcal) FROM {sql.ACTIVE_CALORIE_ROWS} e
        WHERE e.subject_id = w.subject_id AND e.start_time BETWEEN w.start_time AND w.end_time) AS active_kcal,
       (SELECT count(*) FROM exercise_route_table p
        WHERE p.subject_id = w.subject_id AND parent_key = w.row_id) AS route_points,
       (SELECT count(*) FROM exercise_segments_table s
        WHERE s.subject_id = w.subject_id AND parent_key = w.row_id) AS segments
FROM {sql.WORKOUT_ROWS} w, LATERAL (
    SELECT count(beats_per_minute) AS samples, avg(beats_per_minute) AS avg_bpm, max(beats_per_minute) AS peak_bpm
    FROM heart_rate_record_series_table s
    WHERE s.subject_id = w.subject_id AND epoch_millis BETWEEN w.start_time AND w.end_time
) pulse
"""


def workout_heart_rate_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minutes spent in each heart rate zone per workout."""
    return workouts.heart_rate_zones(
        *read_tables(spark, data_dir, WORKOUTS, HEART_RATE_SAMPLES)
    )


WORKOUT_HEART_RATE_ZONES_SQL = f"""
WITH moments AS (
    SELECT subject_id, row_id, end_time, epoch_millis AS ms, max(beats_per_minute) AS bpm
    FROM {sql.WORKOUT_ROWS} JOIN heart_rate_record_series_table USING (subject_id)
    WHERE epoch_millis BETWEEN start_time AND end_time AND beats_per_minute > 0 GROUP BY ALL
),
timed AS (
    SELECT *, coalesce(lead(ms) OVER (PARTITION BY subject_id, row_id ORDER BY ms), end_time) - ms AS length
    FROM moments
)
SELECT subject_id, row_id,
       CASE WHEN bpm < 100 THEN 1 WHEN bpm < 120 THEN 2 WHEN bpm < 140 THEN 3 WHEN bpm < 160 THEN 4 ELSE 5 END AS zone,
       sum(length) / 60000 AS minutes
FROM timed GROUP BY ALL
"""


def strength_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily lifting volume and personal records per subject and segment type."""
    return workouts.strength_progress(read_table(spark, data_dir, SEGMENTS))


STRENGTH_PROGRESS_SQL = f"""
WITH days AS (
    SELECT subject_id, segment_type, {sql.day("segment_start_time")} AS day, count(*) AS sets,
           sum(repetitions_count)::BIGINT AS repetitions,
           sum(repetitions_count * coalesce(weight_grams, 0) / 1000) AS volume_kg,
           max(coalesce(weight_grams, 0) / 1000) AS top_kg
    FROM (SELECT DISTINCT * FROM exercise_segments_table)
    WHERE segment_type IS NOT NULL AND segment_start_time IS NOT NULL AND repetitions_count > 0 GROUP BY ALL
)
SELECT *, NOT EXISTS (
    FROM days e
    WHERE e.subject_id = d.subject_id AND e.segment_type = d.segment_type AND e.day < d.day AND e.top_kg >= d.top_kg
) AS is_record
FROM days d
"""
