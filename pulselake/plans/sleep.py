"""Sleep reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pulselake.analytics import sleep
from pulselake.plans import sql_terms as sql
from pulselake.registry import HEART_RATE_SAMPLES, SLEEP_SESSIONS, SLEEP_STAGES, STEPS
from pulselake.sources.tables import read_table, read_tables


def deep_sleep_stages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each deep-sleep stage with its duration."""
    return sleep.deep_sleep_stages(read_table(spark, data_dir, SLEEP_STAGES))


DEEP_SLEEP_STAGES_SQL = """
SELECT subject_id, parent_key, stage_start_time, stage_end_time, (stage_end_time - stage_start_time) / 3600000 AS hours
FROM sleep_stages_table WHERE stage_type = 5
"""


def nightly_sleep_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per sleep session with its duration, hours per stage and sleep efficiency."""
    return sleep.nightly_sleep_summary(
        *read_tables(spark, data_dir, SLEEP_SESSIONS, SLEEP_STAGES)
    )


NIGHTLY_SLEEP_SUMMARY_SQL = f"""
WITH stages AS (
    SELECT subject_id, parent_key AS row_id, {sql.STAGE_LABEL} AS stage,
           (stage_end_time - stage_start_time) / 3600000 AS length
    FROM (SELECT DISTINCT * FROM sleep_stages_table) WHERE stage_end_time > stage_start_time
),
nights AS (
    SELECT subject_id, row_id, {sql.day("start_time")} AS day, (end_time - start_time) / 3600000 AS hours
    FROM {sql.SLEEP_ROWS}
)
SELECT subject_id, row_id, day, hours,
       coalesce(sum(length) FILTER (stage = 'awake'), 0) AS awake_hours,
       coalesce(sum(length) FILTER (stage = 'light'), 0) AS light_hours,
       coalesce(sum(length) FILTER (stage = 'deep'), 0) AS deep_hours,
       coalesce(sum(length) FILTER (stage = 'REM'), 0) AS rem_hours,
       coalesce(sum(length) FILTER (stage = 'other'), 0) AS other_hours,
       CASE WHEN count(stage) > 0 AND hours > 0 THEN (light_hours + deep_hours + rem_hours) / hours END AS efficiency
FROM nights LEFT JOIN stages USING (subject_id, row_id) GROUP BY subject_id, row_id, day, hours
"""


def sleep_stage_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the transitions between sleep stages for each subject."""
    return sleep.sleep_stage_transitions(read_table(spark, data_dir, SLEEP_STAGES))


SLEEP_STAGE_TRANSITIONS_SQL = f"""
WITH stages AS (
    SELECT DISTINCT subject_id, parent_key, stage_start_time, stage_type, {sql.STAGE_LABEL} AS to_stage
    FROM sleep_stages_table WHERE parent_key IS NOT NULL AND stage_start_time IS NOT NULL
),
pairs AS (
    SELECT *, lag(to_stage) OVER in_session AS from_stage FROM stages
    WINDOW in_session AS (PARTITION BY subject_id, parent_key ORDER BY stage_start_time, stage_type NULLS FIRST)
)
SELECT *, transitions / sum(transitions) OVER (PARTITION BY subject_id, from_stage) AS share
FROM (
    SELECT subject_id, from_stage, to_stage, count(*) AS transitions
    FROM pairs WHERE from_stage IS NOT NULL GROUP BY ALL
)
"""


def heart_rate_by_sleep_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate heart rate by subject and sleep stage."""
    return sleep.heart_rate_by_sleep_stage(
        *read_tables(spark, data_dir, HEART_RATE_SAMPLES, SLEEP_STAGES)
    )


HEART_RATE_BY_SLEEP_STAGE_SQL = f"""
WITH pulses AS (SELECT *, row_number() OVER () AS id FROM heart_rate_record_series_table WHERE beats_per_minute > 0),
staged AS (
    SELECT DISTINCT subject_id, id, beats_per_minute, {sql.STAGE_LABEL} AS stage
    FROM pulses JOIN sleep_stages_table USING (subject_id)
    WHERE stage_start_time <= epoch_millis AND epoch_millis < stage_end_time
)
SELECT subject_id, stage, count(*) AS samples, min(beats_per_minute) AS min_bpm, avg(beats_per_minute) AS avg_bpm
FROM staged GROUP BY ALL
"""


def steps_sleep_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the correlation between daily steps and the following night's sleep duration for each subject."""
    return sleep.steps_sleep_correlation(
        *read_tables(spark, data_dir, STEPS, SLEEP_SESSIONS)
    )


STEPS_SLEEP_CORRELATION_SQL = f"""
WITH nights AS (
    SELECT subject_id, {sql.day("start_time - 43200000")} AS day, sum(end_time - start_time) AS sleep
    FROM {sql.SLEEP_ROWS} WHERE end_time > start_time GROUP BY ALL
)
SELECT subject_id, count(*) AS days,
       CASE WHEN days >= 3 AND min(steps) < max(steps) AND min(sleep) < max(sleep)
            THEN corr(steps, sleep) END AS correlation
FROM {sql.STEP_TOTALS} JOIN nights USING (subject_id, day) GROUP BY subject_id
"""
