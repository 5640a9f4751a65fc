"""Row-level views of a single loaded table, for drilling down from an aggregate to its source records."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from pulselake.analytics import calendar
from pulselake.analytics.calendar import get_time_column
from pulselake.functions import sleep, time
from pulselake.ingest import warehouse
from pulselake.plans import sql_terms as sql
from pulselake.plans.defaults import NOW, TODAY
from pulselake.registry import SLEEP_STAGES, STEPS, resolve_source_table
from pulselake.sources.tables import read_records, read_table

STEP_COLUMNS = "subject_id, row_id, start_time, end_time, count"


def project_columns(
    spark: SparkSession, data_dir: str, table: str = STEPS.name
) -> DataFrame:
    """Return a table's rows projected to its expected columns."""
    return warehouse.project_columns(
        read_records(spark, data_dir, resolve_source_table(table)), table
    )


PROJECT_COLUMNS_SQL = f"SELECT {STEP_COLUMNS} FROM {sql.STEP_ROWS}"


def this_week(
    spark: SparkSession, data_dir: str, table: str = STEPS.name, today: date = TODAY
) -> DataFrame:
    """Filter a table to ``today`` and the preceding seven days."""
    return calendar.this_week(read_table(spark, data_dir, table), table, today)


THIS_WEEK_SQL = f"SELECT {STEP_COLUMNS} FROM {sql.STEP_ROWS} WHERE {sql.day('start_time')} {sql.THIS_WEEK}"


def this_month(
    spark: SparkSession, data_dir: str, table: str = STEPS.name, today: date = TODAY
) -> DataFrame:
    """Filter a table to ``today`` and the preceding 30 days."""
    return calendar.this_month(read_table(spark, data_dir, table), table, today)


THIS_MONTH_SQL = f"SELECT {STEP_COLUMNS} FROM {sql.STEP_ROWS} WHERE {sql.day('start_time')} {sql.THIS_MONTH}"


def with_event_time(
    spark: SparkSession, data_dir: str, table: str = SLEEP_STAGES.name
) -> DataFrame:
    """Add a standard ``event_ms`` column from the table-specific time column."""
    return calendar.with_event_time(read_table(spark, data_dir, table), table)


WITH_EVENT_TIME_SQL = "SELECT *, stage_start_time AS event_ms FROM sleep_stages_table"


def millis_to_timestamp(
    spark: SparkSession, data_dir: str, table: str = STEPS.name
) -> DataFrame:
    """Add an ``event_time`` column with each row's event time as a timestamp."""
    return read_table(spark, data_dir, table).withColumn(
        "event_time", time.millis_to_timestamp(get_time_column(table))
    )


MILLIS_TO_TIMESTAMP_SQL = (
    f"SELECT {STEP_COLUMNS}, epoch_ms(start_time) AS event_time FROM {sql.STEP_ROWS}"
)


def millis_to_day(
    spark: SparkSession, data_dir: str, table: str = STEPS.name
) -> DataFrame:
    """Add a ``day`` column with the UTC date of each row's event time."""
    return read_table(spark, data_dir, table).withColumn(
        "day", time.millis_to_day(get_time_column(table))
    )


MILLIS_TO_DAY_SQL = (
    f"SELECT {STEP_COLUMNS}, {sql.day('start_time')} AS day FROM {sql.STEP_ROWS}"
)


def iso_timestamp(
    spark: SparkSession, data_dir: str, table: str = STEPS.name
) -> DataFrame:
    """Add an ``iso_time`` column with each row's event time as an ISO 8601 string."""
    return read_table(spark, data_dir, table).withColumn(
        "iso_time", time.iso_timestamp(get_time_column(table))
    )


ISO_TIMESTAMP_SQL = f"""
SELECT {STEP_COLUMNS}, replace(strftime(epoch_ms(start_time), '%Y-%m-%dT%H:%M:%S.%f+00:00'), '.000000', '') AS iso_time
FROM {sql.STEP_ROWS}
"""


def age_hours(
    spark: SparkSession, data_dir: str, table: str = STEPS.name, now: datetime = NOW
) -> DataFrame:
    """Add an ``age_hours`` column with each row's age relative to ``now``."""
    age = time.age_hours(get_time_column(table), time.to_millis(now))
    return read_table(spark, data_dir, table).withColumn("age_hours", age)


AGE_HOURS_SQL = f"""
SELECT {STEP_COLUMNS}, floor(({sql.NOW_MS} - start_time + 180000) / 360000) / 10 AS age_hours FROM {sql.STEP_ROWS}
"""


def duration_hours(
    spark: SparkSession, data_dir: str, table: str = SLEEP_STAGES.name
) -> DataFrame:
    """Add an ``hours`` column with the duration of each interval."""
    table_spec = resolve_source_table(table)
    if table_spec.end is None:
        raise ValueError(f"the rows of {table} have no end")
    return read_table(spark, data_dir, table_spec).withColumn(
        "hours", time.duration_hours(table_spec.time, table_spec.end)
    )


DURATION_HOURS_SQL = "SELECT *, (stage_end_time - stage_start_time) / 3600000 AS hours FROM sleep_stages_table"


def sleep_stage_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a ``stage`` column with the label of each sleep stage."""
    return read_table(spark, data_dir, SLEEP_STAGES).withColumn(
        "stage", sleep.sleep_stage_label()
    )


SLEEP_STAGE_LABEL_SQL = f"SELECT *, {sql.STAGE_LABEL} AS stage FROM sleep_stages_table"
