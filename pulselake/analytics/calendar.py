"""Event-time extraction and period filters based on each table's time column."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulselake.functions.time import Period, millis_to_day, millis_to_timestamp
from pulselake.registry import SourceTable, resolve_source_table
from pulselake.sources.tables import (
    RecordFile,
    is_table,
    column_by_table,
    union_by_name,
)


def get_time_column(table: str | SourceTable) -> str:
    table = resolve_source_table(table)
    if table.time is None:
        raise ValueError(f"{table.name} has no time column")
    return table.time


def event_time(tables: Iterable[SourceTable]) -> Column:
    """Return the event time in milliseconds for each row in a union of ``tables``."""
    return column_by_table(tables, lambda table: table.time)


def get_event_times(files: Iterable[RecordFile]) -> DataFrame:
    """Return ``subject_id``, ``table_name`` and ``event_ms`` for every row."""
    return union_by_name(
        file.rows.select(
            "subject_id", "table_name", event_time(file.tables).alias("event_ms")
        )
        for file in files
    )


def with_event_time(df: DataFrame, table: str | SourceTable) -> DataFrame:
    """Add ``event_ms`` as a copy of the table's time column."""
    return df.withColumn("event_ms", F.col(get_time_column(table)))


def this_week(
    df: DataFrame, table: str | SourceTable, today: date | None = None
) -> DataFrame:
    """Filter to rows from today and the previous seven days."""
    return df.filter(Period.this_week(today).contains(get_time_column(table)))


def this_month(
    df: DataFrame, table: str | SourceTable, today: date | None = None
) -> DataFrame:
    """Filter to rows from today and the previous thirty days."""
    return df.filter(Period.this_month(today).contains(get_time_column(table)))


def filter_records_by_period(
    records: DataFrame, tables: Iterable[SourceTable], period: Period
) -> DataFrame:
    """Filter to the records of ``tables`` within ``period``. The predicate is pushed down to the Parquet scan."""
    in_period = F.lit(False)
    for table in tables:
        in_period |= is_table(table) & period.contains(get_time_column(table))
    return records.filter(in_period)


def event_timeline(files: Iterable[RecordFile], today: date | None = None) -> DataFrame:
    """Combine this month's events from all tables into one timeline, flagging those from this week."""
    month = Period.this_month(today)
    events = union_by_name(
        filter_records_by_period(df, tables, month).select(
            "subject_id",
            "table_name",
            column_by_table(tables, lambda table: table.key).alias("record_key"),
            event_time(tables).alias("event_ms"),
        )
        for df, tables in files
    )
    return events.withColumns(
        {
            "event_time": millis_to_timestamp("event_ms"),
            "day": millis_to_day("event_ms"),
            "this_week": Period.this_week(today).contains("event_ms"),
        }
    ).drop("event_ms")


def table_coverage(files: Iterable[RecordFile], today: date | None = None) -> DataFrame:
    """Return the time range and row counts (total, this week and this month) per subject and table."""
    return (
        get_event_times(files)
        .groupBy("subject_id", "table_name")
        .agg(
            F.count("*").alias("row_count"),
            millis_to_timestamp(F.min("event_ms")).alias("first_record"),
            millis_to_timestamp(F.max("event_ms")).alias("latest_record"),
            F.count_if(Period.this_week(today).contains("event_ms")).alias("week_rows"),
            F.count_if(Period.this_month(today).contains("event_ms")).alias(
                "month_rows"
            ),
        )
    )
