"""Freshness, coverage and data quality reports for the loaded tables."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from pulselake.analytics import calendar, quality
from pulselake.ingest.warehouse import Warehouse
from pulselake.plans import sql_terms as sql
from pulselake.plans.defaults import NOW, TODAY
from pulselake.registry import STEPS, TIMED_TABLES
from pulselake.sources.tables import (
    is_warehouse,
    read_input,
    read_record_files,
    read_table,
    union_by_name,
)


def freshness_status(
    spark: SparkSession,
    data_dir: str,
    now: datetime = NOW,
    threshold_hours: int = quality.STALE_AFTER_HOURS,
) -> DataFrame:
    """Classify step data as fresh, stale or empty for each subject with records or exports.

    Raises an error if the steps table is missing, so a failed load is not mistaken for subjects having no step data.
    """
    steps = read_table(spark, data_dir, STEPS)
    if is_warehouse(spark, data_dir):
        subjects = Warehouse(spark, data_dir).ledger().read()
    else:
        subjects = union_by_name(
            read_input(spark, data_dir, name)
            for name in ("interval_records", "export_archives")
        )
    return quality.freshness_status(steps, subjects, now, threshold_hours)


FRESHNESS_STATUS_SQL = f"""
WITH latest AS (
    SELECT subject_id, max(start_time) AS ms, {sql.NOW_MS} - max(start_time) AS age_ms
    FROM (SELECT subject_id FROM interval_records UNION SELECT subject_id FROM export_archives)
    LEFT JOIN {sql.STEP_ROWS} USING (subject_id) GROUP BY subject_id
)
SELECT subject_id,
       CASE WHEN ms IS NULL THEN 'empty' WHEN age_ms < 72 * 3600000 THEN 'fresh' ELSE 'stale' END AS status,
       replace(strftime(epoch_ms(ms), '%Y-%m-%dT%H:%M:%S.%f+00:00'), '.000000', '') AS latest_record,
       floor((age_ms + 180000) / 360000) / 10 AS age_hours, 72 AS threshold_hours
FROM latest
"""


def latest_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the start time of each subject's latest step record."""
    return quality.latest_record(read_table(spark, data_dir, STEPS))


LATEST_RECORD_SQL = f"SELECT subject_id, epoch_ms(max(start_time)) AS latest_record FROM {sql.STEP_ROWS} GROUP BY ALL"

ALL_RECORDS = f"""(
    SELECT subject_id, table_name, row_id AS record_key, start_time AS ms, end_time AS end_ms, NULL::TEXT AS parent,
           [count, distance, active_calories_burned, energy, elevation]::DOUBLE[] AS measures
    FROM interval_records WHERE table_name IN {sql.INTERVAL_TABLES}
    UNION ALL
    SELECT subject_id, table_name, row_id, {sql.INSTANT_TIME}, NULL, NULL,
           [weight, beats_per_minute, vo2_max_milliliters_per_minute_per_kilogram]
    FROM instant_records WHERE table_name IN {sql.INSTANT_TABLES}
    UNION ALL
    SELECT subject_id, table_name, row_id, start_time, end_time, NULL, [exercise_type]
    FROM session_records WHERE table_name IN {sql.SESSION_TABLES}
    UNION ALL
    SELECT subject_id, 'heart_rate_record_table', row_id, start_time, end_time, NULL, [start_zone_offset]
    FROM heart_rate_record_table
    UNION ALL
    SELECT subject_id, 'heart_rate_record_series_table', parent_key, epoch_millis, NULL, 'heart_rate_record_table',
           [parent_key, beats_per_minute]
    FROM heart_rate_record_series_table
    UNION ALL
    SELECT subject_id, 'sleep_stages_table', parent_key, stage_start_time, stage_end_time, 'sleep_session_record_table',
           [parent_key, stage_type]
    FROM sleep_stages_table
    UNION ALL
    SELECT subject_id, 'exercise_route_table', parent_key, timestamp_millis, NULL, 'exercise_session_record_table',
           [parent_key, longitude, latitude, altitude]
    FROM exercise_route_table
    UNION ALL
    SELECT subject_id, 'exercise_segments_table', parent_key, segment_start_time, segment_end_time,
           'exercise_session_record_table', [parent_key, segment_type, repetitions_count, weight_grams, set_index]
    FROM exercise_segments_table
)"""


def event_timeline(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Combine this month's rows from all health tables into a single event timeline."""
    return calendar.event_timeline(
        read_record_files(spark, data_dir, *TIMED_TABLES), today
    )


EVENT_TIMELINE_SQL = f"""
SELECT subject_id, table_name, record_key, epoch_ms(ms) AS event_time, {sql.day("ms")} AS day,
       day {sql.THIS_WEEK} AS this_week
FROM {ALL_RECORDS} WHERE day {sql.THIS_MONTH}
"""


def table_coverage(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Return the event time range and the total and recent row counts per subject and table."""
    return calendar.table_coverage(
        read_record_files(spark, data_dir, *TIMED_TABLES), today
    )


TABLE_COVERAGE_SQL = f"""
SELECT subject_id, table_name, count(*) AS row_count,
       epoch_ms(min(ms)) AS first_record, epoch_ms(max(ms)) AS latest_record,
       count(*) FILTER ({sql.day("ms")} {sql.THIS_WEEK}) AS week_rows,
       count(*) FILTER ({sql.day("ms")} {sql.THIS_MONTH}) AS month_rows
FROM {ALL_RECORDS} GROUP BY ALL
"""


def data_quality_audit(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """Count null or future timestamps, reversed intervals, duplicates and orphan rows per subject and table."""
    return quality.data_quality_audit(
        read_record_files(spark, data_dir, *TIMED_TABLES), now
    )


DATA_QUALITY_AUDIT_SQL = f"""
WITH records AS {ALL_RECORDS}
SELECT r.subject_id, r.table_name, count(*) AS row_count,
       count(*) FILTER (r.ms IS NULL) AS no_time,
       count(*) FILTER (r.ms > {sql.NOW_MS}) AS in_future,
       count(*) FILTER (r.end_ms < r.ms) AS reversed,
       count(*) - count(DISTINCT (r.ms, r.end_ms, r.measures)) AS repeats,
       count(*) FILTER (r.parent IS NOT NULL AND p.record_key IS NULL) AS orphans
FROM records r
LEFT JOIN records p ON p.subject_id = r.subject_id AND p.table_name = r.parent AND p.record_key = r.record_key
GROUP BY ALL
"""
