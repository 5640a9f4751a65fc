"""Streaming plans that process all available input files and return the persisted result.

When rerun with the same ``output_dir``, a plan resumes from its checkpoint and reads only new files.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from pulselake.plans import sql_terms as sql
from pulselake.plans.defaults import NOW
from pulselake.plans.ingest import open_warehouse
from pulselake.registry import HEART_RATE_SAMPLES, STEPS, WORKOUTS
from pulselake.sources.scratch import new_scratch_path
from pulselake.sources.tables import select_table, stream_exports, stream_input
from pulselake.streaming import arrivals, pulse, steps


def stream_ingest_exports(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Update the 19 health tables to each subject's latest snapshot and return a summary of their contents."""
    exports = stream_exports(spark, data_dir)
    return arrivals.ingest_job(
        exports, open_warehouse(spark, output_dir, database)
    ).catch_up()


def stream_daily_steps(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update daily step totals, including late-arriving records."""
    records = select_table(stream_input(spark, data_dir, "interval_records"), STEPS)
    return steps.create_daily_steps_job(
        records, output_dir or new_scratch_path(spark)
    ).catch_up()


STREAM_DAILY_STEPS_SQL = f"""
SELECT subject_id, {sql.day("start_time")} AS day, sum(count)::BIGINT AS steps, count(*) AS records
FROM {sql.STEP_ROWS} WHERE start_time IS NOT NULL GROUP BY ALL
"""


def stream_stale_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    now: datetime = NOW,
) -> DataFrame:
    """Record each gap of 72 hours or more in a subject's step data."""
    records = select_table(stream_input(spark, data_dir, "interval_records"), STEPS)
    return steps.create_stale_alerts_job(
        records, output_dir or new_scratch_path(spark), now
    ).catch_up()


STREAM_STALE_ALERTS_SQL = f"""
WITH moments AS (
    SELECT subject_id, start_time AS ms, lead(start_time) OVER (PARTITION BY subject_id ORDER BY start_time) AS next_ms
    FROM {sql.STEP_ROWS} WHERE start_time <= {sql.NOW_MS}
)
SELECT subject_id, epoch_ms(ms) AS last_record, epoch_ms(next_ms) AS resumed_at,
       (coalesce(next_ms, {sql.NOW_MS}) - ms) / 3600000 AS silent_hours
FROM moments WHERE silent_hours >= 72
"""


def stream_heart_rate_windows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate the heart rate stream and aggregate it into hourly windows."""
    samples = stream_input(spark, data_dir, HEART_RATE_SAMPLES.name)
    return pulse.create_heart_rate_windows_job(
        samples, output_dir or new_scratch_path(spark)
    ).catch_up()


STREAM_HEART_RATE_WINDOWS_SQL = """
SELECT subject_id, date_trunc('hour', epoch_ms(epoch_millis)) AS window_start, count(*) AS samples,
       min(beats_per_minute) AS min_bpm, avg(beats_per_minute) AS avg_bpm, max(beats_per_minute) AS max_bpm
FROM (SELECT DISTINCT subject_id, epoch_millis, beats_per_minute FROM heart_rate_record_series_table)
WHERE epoch_millis IS NOT NULL AND beats_per_minute IS NOT NULL GROUP BY ALL
"""


def stream_wear_sessions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Sessionize each subject's heart rate stream into periods of continuous sensor wear."""
    samples = stream_input(spark, data_dir, HEART_RATE_SAMPLES.name)
    return pulse.create_wear_sessions_job(
        samples, output_dir or new_scratch_path(spark)
    ).catch_up()


STREAM_WEAR_SESSIONS_SQL = """
WITH gaps AS (
    SELECT subject_id, epoch_millis AS ms,
           epoch_millis - lag(epoch_millis) OVER (PARTITION BY subject_id ORDER BY epoch_millis) AS gap
    FROM heart_rate_record_series_table WHERE epoch_millis IS NOT NULL
)
SELECT subject_id, min(ms) AS first_ms, max(ms) AS last_ms, count(*) AS samples
FROM (SELECT *, count(*) FILTER (gap > 1800000) OVER (PARTITION BY subject_id ORDER BY ms) AS stretch FROM gaps)
GROUP BY subject_id, stretch
"""


def stream_workout_heart_rate(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Join the heart rate and workout streams to update each workout's average and peak heart rate."""
    samples = stream_input(spark, data_dir, HEART_RATE_SAMPLES.name)
    workouts = select_table(stream_input(spark, data_dir, "session_records"), WORKOUTS)
    return pulse.create_workout_heart_rate_job(
        samples, workouts, output_dir or new_scratch_path(spark)
    ).catch_up()


STREAM_WORKOUT_HEART_RATE_SQL = f"""
SELECT subject_id, row_id, count(*) AS samples, avg(beats_per_minute) AS avg_bpm, max(beats_per_minute) AS peak_bpm
FROM heart_rate_record_series_table JOIN {sql.WORKOUT_ROWS} USING (subject_id)
WHERE epoch_millis BETWEEN start_time AND end_time AND beats_per_minute IS NOT NULL GROUP BY ALL
"""


def stream_new_uploads(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate the at-least-once notification stream into one row per uploaded archive to process."""
    notifications = stream_input(spark, data_dir, "upload_notifications")
    return arrivals.create_new_uploads_job(
        notifications, output_dir or new_scratch_path(spark)
    ).catch_up()


STREAM_NEW_UPLOADS_SQL = f"""
SELECT bucket, object_name, make_timestamp(min(epoch_us(received_at))) AS first_received_at, count(*) AS deliveries
FROM {sql.DECODED_NOTIFICATIONS} WHERE ends_with(object_name, '.zip') GROUP BY ALL
"""


def stream_change_event_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Forward updates to the receiver and count change events by hour and outcome (accepted or ignore reason)."""
    events = stream_input(spark, data_dir, "change_events")
    return arrivals.change_events_job(
        events, output_dir or new_scratch_path(spark)
    ).catch_up()


STREAM_CHANGE_EVENT_COUNTS_SQL = f"""
SELECT date_trunc('hour', make_timestamp(epoch_us(received_at))) AS window_start,
       coalesce({sql.IGNORE_REASON}, 'accepted') AS outcome,
       count(DISTINCT event_id) AS events, count(DISTINCT subject_id) AS subjects
FROM change_events GROUP BY ALL
"""
