"""Parent-child table joins and a range join of heart rate samples to workouts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pulselake import registry
from pulselake.analytics import joins
from pulselake.plans import sql_terms as sql
from pulselake.sources.tables import read_tables


def heart_rate_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each heart rate sample to its parent heart rate record."""
    return joins.heart_rate_samples(
        *read_tables(
            spark, data_dir, registry.HEART_RATE_RECORDS, registry.HEART_RATE_SAMPLES
        )
    )


HEART_RATE_SAMPLES_SQL = """
SELECT r.subject_id, row_id, start_time, end_time, start_zone_offset, epoch_millis, beats_per_minute
FROM heart_rate_record_table r
JOIN heart_rate_record_series_table s ON s.subject_id = r.subject_id AND parent_key = row_id
"""


def sleep_session_stages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each sleep stage to its session, adding the stage label and duration."""
    return joins.sleep_session_stages(
        *read_tables(spark, data_dir, registry.SLEEP_SESSIONS, registry.SLEEP_STAGES)
    )


SLEEP_SESSION_STAGES_SQL = f"""
SELECT n.subject_id, row_id, start_time, end_time, stage_type, {sql.STAGE_LABEL} AS stage,
       stage_start_time, stage_end_time, (stage_end_time - stage_start_time) / 3600000 AS hours
FROM {sql.SLEEP_ROWS} n JOIN sleep_stages_table s ON s.subject_id = n.subject_id AND parent_key = row_id
"""


def exercise_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each GPS route point to its workout."""
    return joins.exercise_routes(
        *read_tables(spark, data_dir, registry.WORKOUTS, registry.ROUTE_POINTS)
    )


EXERCISE_ROUTES_SQL = f"""
SELECT w.subject_id, row_id, start_time, end_time, exercise_type, timestamp_millis, longitude, latitude, altitude
FROM {sql.WORKOUT_ROWS} w JOIN exercise_route_table p ON p.subject_id = w.subject_id AND parent_key = row_id
"""


def exercise_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each exercise segment (set) to its workout."""
    return joins.exercise_segments(
        *read_tables(spark, data_dir, registry.WORKOUTS, registry.SEGMENTS)
    )


EXERCISE_SEGMENTS_SQL = f"""
SELECT w.subject_id, row_id, start_time, end_time, exercise_type,
       segment_start_time, segment_end_time, segment_type, repetitions_count, weight_grams, set_index
FROM {sql.WORKOUT_ROWS} w JOIN exercise_segments_table s ON s.subject_id = w.subject_id AND parent_key = row_id
"""


def samples_in_workouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each heart rate sample to all of the subject's workouts whose time range contains it."""
    return joins.samples_in_workouts(
        *read_tables(spark, data_dir, registry.HEART_RATE_SAMPLES, registry.WORKOUTS)
    )


SAMPLES_IN_WORKOUTS_SQL = f"""
SELECT subject_id, row_id, exercise_type, epoch_millis, beats_per_minute
FROM heart_rate_record_series_table JOIN {sql.WORKOUT_ROWS} USING (subject_id)
WHERE epoch_millis BETWEEN start_time AND end_time
"""
