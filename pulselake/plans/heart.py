"""Heart rate reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pulselake.analytics import heart
from pulselake.plans import sql_terms as sql
from pulselake.registry import (
    HEART_RATE_RECORDS,
    HEART_RATE_SAMPLES,
    RESTING_HEART_RATE,
)
from pulselake.sources.tables import read_table, read_tables


def resting_hr_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return resting heart rate readings at least 10 bpm above the subject's average for the preceding 30 days."""
    return heart.resting_hr_spikes(read_table(spark, data_dir, RESTING_HEART_RATE))


RESTING_HR_SPIKES_SQL = f"""
WITH readings AS (
    SELECT subject_id, row_id, {sql.day("time")} AS day, beats_per_minute FROM {sql.RESTING_HEART_RATE_ROWS}
    WHERE beats_per_minute IS NOT NULL
)
SELECT r.subject_id, r.row_id, r.day, r.beats_per_minute,
       avg(b.beats_per_minute) AS baseline_bpm, count(*) AS baseline_readings
FROM readings r JOIN readings b ON b.subject_id = r.subject_id AND b.day BETWEEN r.day - 30 AND r.day - 1
GROUP BY r.subject_id, r.row_id, r.day, r.beats_per_minute
HAVING count(*) >= 7 AND (r.beats_per_minute - 10) * count(*) >= sum(b.beats_per_minute)
"""


def local_hour_heart_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return heart rate statistics per subject and local hour of day."""
    return heart.local_hour_heart_rate(
        *read_tables(spark, data_dir, HEART_RATE_RECORDS, HEART_RATE_SAMPLES)
    )


LOCAL_HOUR_HEART_RATE_SQL = """
SELECT r.subject_id, hour(epoch_ms(epoch_millis + start_zone_offset * 1000))::INT AS local_hour, count(*) AS samples,
       min(beats_per_minute) AS min_bpm, avg(beats_per_minute) AS avg_bpm, max(beats_per_minute) AS max_bpm
FROM heart_rate_record_table r
JOIN heart_rate_record_series_table s ON s.subject_id = r.subject_id AND parent_key = row_id
WHERE beats_per_minute > 0 AND local_hour IS NOT NULL GROUP BY ALL
"""


def approx_heart_rate_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate lower, median and upper heart rate percentiles, per subject and overall."""
    return heart.heart_rate_percentiles(read_table(spark, data_dir, HEART_RATE_SAMPLES))
