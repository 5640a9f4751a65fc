"""Time series and goal streaks built from step records."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from pulselake.analytics import steps
from pulselake.plans import sql_terms as sql
from pulselake.plans.defaults import TODAY
from pulselake.registry import STEPS
from pulselake.sources.tables import read_table


def rolling_steps(spark: SparkSession, data_dir: str, today: date = TODAY) -> DataFrame:
    """Return steps with weekly and monthly rolling averages for every day of the trailing month, without date gaps."""
    return steps.rolling_steps(read_table(spark, data_dir, STEPS), today)


ROLLING_STEPS_SQL = f"""
WITH totals AS {sql.STEP_TOTALS},
calendar AS (
    SELECT subject_id, DATE '2023-12-31' + unnest(range(31))::INT AS day FROM (SELECT DISTINCT subject_id FROM totals)
)
SELECT c.subject_id, c.day, max(t.steps) FILTER (t.day = c.day) AS steps,
       avg(t.steps) FILTER (t.day >= c.day - 7) AS week_avg, avg(t.steps) AS month_avg
FROM calendar c LEFT JOIN totals t ON t.subject_id = c.subject_id AND t.day BETWEEN c.day - 30 AND c.day
GROUP BY ALL
"""


def step_streaks(
    spark: SparkSession, data_dir: str, goal: int = steps.STEP_GOAL
) -> DataFrame:
    """Return each streak of consecutive days on which a subject met the step goal."""
    return steps.step_streaks(read_table(spark, data_dir, STEPS), goal)


STEP_STREAKS_SQL = f"""
SELECT subject_id, min(day) AS first_day, max(day) AS last_day, count(*) AS days, sum(steps)::BIGINT AS steps
FROM (
    SELECT *, day - row_number() OVER (PARTITION BY subject_id ORDER BY day)::INT AS run
    FROM {sql.STEP_TOTALS} WHERE steps >= 10000
)
GROUP BY subject_id, run
"""


def daily_steps_without_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily steps and active minutes, deduplicating overlapping intervals from multiple devices."""
    return steps.daily_steps_without_overlap(read_table(spark, data_dir, STEPS))


DAILY_STEPS_WITHOUT_OVERLAP_SQL = f"""
WITH walks AS (FROM {sql.STEP_ROWS} WHERE count > 0 AND end_time - start_time BETWEEN 1 AND 86400000),
cuts AS (
    SELECT DISTINCT subject_id, unnest([start_time, end_time, floor(end_time / 86400000)::BIGINT * 86400000]) AS ms
    FROM walks
),
pieces AS (SELECT *, lead(ms) OVER (PARTITION BY subject_id ORDER BY ms) - ms AS length FROM cuts),
fastest AS (
    SELECT subject_id, ms, length, max(count / (end_time - start_time)) AS rate
    FROM pieces JOIN walks USING (subject_id) WHERE start_time <= ms AND ms < end_time GROUP BY ALL
)
SELECT subject_id, {sql.day("ms")} AS day, sum(rate * length) AS steps, sum(length) / 60000 AS active_minutes
FROM fastest GROUP BY ALL
"""


def hourly_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return steps per subject and clock hour, prorating each record over its time interval."""
    return steps.hourly_steps(read_table(spark, data_dir, STEPS))


HOURLY_STEPS_SQL = f"""
WITH walks AS (
    SELECT subject_id, count, start_time AS opens,
           CASE WHEN end_time - start_time BETWEEN 1 AND 86400000 THEN end_time ELSE start_time + 1 END AS closes
    FROM {sql.STEP_ROWS} WHERE start_time IS NOT NULL AND count IS NOT NULL
),
pieces AS (
    SELECT *, unnest(range(floor(opens / 3600000)::BIGINT * 3600000, closes, 3600000)) AS hour_ms FROM walks
)
SELECT subject_id, epoch_ms(hour_ms) AS hour_start,
       sum((least(closes, hour_ms + 3600000) - greatest(opens, hour_ms)) / (closes - opens) * count) AS steps
FROM pieces GROUP BY ALL
"""
