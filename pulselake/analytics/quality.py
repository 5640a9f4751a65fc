"""Freshness and data quality checks for loaded data."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulselake.analytics.calendar import event_time
from pulselake.functions.time import (
    HOUR_MS,
    age_hours,
    duration_ms,
    iso_timestamp,
    millis_to_timestamp,
    to_millis,
)
from pulselake.sources.tables import (
    RecordFile,
    is_table,
    column_by_table,
    select_table,
    union_by_name,
)

STALE_AFTER_HOURS = 72
CHECKS = ["row_count", "no_time", "in_future", "reversed", "repeats", "orphans"]


def latest_record(steps: DataFrame) -> DataFrame:
    """Return the start timestamp of each subject's latest step record."""
    return steps.groupBy("subject_id").agg(
        millis_to_timestamp(F.max("start_time")).alias("latest_record")
    )


def freshness_status(
    steps: DataFrame,
    subjects: DataFrame,
    now: datetime | None = None,
    threshold_hours: int = STALE_AFTER_HOURS,
) -> DataFrame:
    """Classify each subject's step data as ``fresh`` (age below the threshold), ``stale`` or ``empty``.

    ``subjects`` lists all expected subjects and may contain duplicates. The status uses the unrounded age.
    """
    now_ms = to_millis(now)
    latest_ms = F.unix_millis("latest_record")
    status = (
        F.when(latest_ms.isNull(), "empty")
        .when(now_ms - latest_ms < threshold_hours * HOUR_MS, "fresh")
        .otherwise("stale")
    )
    return latest_record(
        union_by_name(
            [steps.select("subject_id", "start_time"), subjects.select("subject_id")]
        )
    ).select(
        "subject_id",
        status.alias("status"),
        iso_timestamp(latest_ms).alias("latest_record"),
        age_hours(latest_ms, now_ms).alias("age_hours"),
        F.lit(threshold_hours).alias("threshold_hours"),
    )


def data_quality_audit(
    files: Sequence[RecordFile], now: datetime | None = None
) -> DataFrame:
    """Count null and future timestamps, negative durations, duplicates and orphans per subject and table.

    Duplicates match on every column except ``row_id``. ``files`` must include the parent of each child table.
    """
    group_keys = ["subject_id", "table_name"]
    duplicate_counts = [
        _count_duplicate_rows(file.rows).select(*group_keys, "repeats")
        for file in files
    ]
    violation_counts = _with_orphan_counts(
        _count_violations(files, to_millis(now)), files
    )
    totals = [F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in CHECKS]
    return (
        union_by_name([union_by_name(duplicate_counts), violation_counts])
        .groupBy(*group_keys)
        .agg(*totals)
    )


def _count_violations(files: Sequence[RecordFile], now_ms: int) -> DataFrame:
    """Count violations per parent. Child rows are contiguous, so partial aggregation keeps the shuffle small."""
    intervals = union_by_name(
        df.select(
            "subject_id",
            "table_name",
            column_by_table(tables, lambda table: table.parent and "parent_key").alias(
                "parent_key"
            ),
            event_time(tables).alias("start_time"),
            column_by_table(tables, lambda table: table.end).alias("end_time"),
        )
        for df, tables in files
    )
    return intervals.groupBy("subject_id", "table_name", "parent_key").agg(
        F.count("*").alias("row_count"),
        F.count_if(F.col("start_time").isNull()).alias("no_time"),
        F.count_if(F.col("start_time") > now_ms).alias("in_future"),
        F.count_if(duration_ms() < 0).alias("reversed"),
    )


def _with_orphan_counts(counts: DataFrame, files: Sequence[RecordFile]) -> DataFrame:
    sources_by_name = {
        table.name: (df, table) for df, tables in files for table in tables
    }
    child_tables = [table for _, table in sources_by_name.values() if table.parent]
    if not child_tables:
        return counts.withColumn("orphans", F.lit(0))
    parents = union_by_name(
        select_table(*sources_by_name[child.parent]).select(
            "subject_id", F.lit(child.name).alias("table_name"), "row_id"
        )
        for child in child_tables
    )
    join_keys = ["subject_id", "table_name", "parent_key"]
    joined = counts.join(
        parents.withColumn("parent_key", F.col("row_id")), join_keys, "left"
    )
    return joined.withColumn(
        "orphans",
        F.when(is_table(*child_tables) & F.col("row_id").isNull(), F.col("row_count")),
    )


def _count_duplicate_rows(df: DataFrame) -> DataFrame:
    """Count duplicates. The only check that shuffles every row, so it runs separately and emits only duplicates."""
    value_cols = [name for name in df.columns if name != "row_id"]
    return (
        df.groupBy(*value_cols)
        .agg((F.count("*") - 1).alias("repeats"))
        .filter("repeats > 0")
    )
