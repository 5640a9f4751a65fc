"""Streaming jobs for step records: running daily totals and stale data alerts."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pulselake.analytics.daily import daily_rollup
from pulselake.analytics.quality import STALE_AFTER_HOURS
from pulselake.functions.time import DAY_MS, HOUR_MS, millis_to_timestamp, to_millis
from pulselake.operators.sessions import aggregate_bursts, merge_sessions
from pulselake.registry import STEPS
from pulselake.sources.store import (
    PartitionedTable,
    insert_if_absent,
    scan_parquet,
    write_parquet,
)
from pulselake.streaming.job import StreamJob
from pulselake.streaming.sessions import SessionTable


def create_daily_steps_job(steps: DataFrame, output_dir: str) -> StreamJob:
    """Create a job that upserts changed totals into ``daily_steps``. Spark keeps state per subject and day."""
    daily_table = PartitionedTable.by_time(
        steps.sparkSession,
        f"{output_dir}/daily_steps",
        "subject_id string, day date, steps bigint, records bigint",
        F.unix_date("day").cast("long") * DAY_MS,
    )
    timestamped_steps = steps.filter(F.col("start_time").isNotNull())
    totals = daily_rollup(
        timestamped_steps,
        STEPS,
        F.sum("count").alias("steps"),
        F.count("*").alias("records"),
    )
    return StreamJob(
        totals,
        lambda updates, _: daily_table.upsert(updates, ["subject_id", "day"]),
        daily_table.read,
        output_dir,
        "update",
    )


def create_stale_alerts_job(
    steps: DataFrame,
    output_dir: str,
    now: datetime | None = None,
    threshold_hours: int = STALE_AFTER_HOURS,
) -> StreamJob:
    """Create a job that writes gaps of at least ``threshold_hours``, closed or open at ``now``, to ``stale_alerts``.

    Only the sessions between gaps are stored, a few rows per subject, so a late record can shorten, split or remove
    an alert. Records dated after ``now`` (the current time by default) are stored separately until they are due.
    Open gaps grow even when no data arrives, so a run without any batches still refreshes the alerts.
    """
    spark = steps.sparkSession
    threshold_ms = threshold_hours * HOUR_MS
    max_gap_ms = threshold_ms - 1
    sessions_table = SessionTable(spark, f"{output_dir}/stretches", max_gap_ms)
    future_records_path = f"{output_dir}/future_records"
    latest_alerts: list[DataFrame] = []

    def refresh_alerts(now_ms: int) -> DataFrame:
        future_records = scan_parquet(
            spark, future_records_path, "subject_id string, start_time bigint"
        )
        due_sessions = aggregate_bursts(
            future_records.filter(F.col("start_time") <= now_ms),
            "start_time",
            max_gap_ms,
        )
        sessions = merge_sessions(
            sessions_table.read().unionByName(due_sessions), max_gap_ms
        )
        return write_parquet(
            _find_inactivity_gaps(sessions, now_ms, threshold_ms),
            f"{output_dir}/stale_alerts",
        )

    def apply_batch(batch: DataFrame, batch_id: int) -> None:
        now_ms = to_millis(now)
        sessions_table.add_events(
            batch.filter(F.col("start_time") <= now_ms), "start_time", batch_id
        )
        insert_if_absent(
            batch.filter(F.col("start_time") > now_ms).distinct(),
            future_records_path,
            batch.columns,
        )
        latest_alerts[:] = [refresh_alerts(now_ms)]

    def get_result() -> DataFrame:
        return latest_alerts.pop() if latest_alerts else refresh_alerts(to_millis(now))

    return StreamJob(
        steps.select("subject_id", "start_time"), apply_batch, get_result, output_dir
    )


def _find_inactivity_gaps(
    sessions: DataFrame, now_ms: int, threshold_ms: int
) -> DataFrame:
    resumed_ms = F.lead("first_ms").over(
        Window.partitionBy("subject_id").orderBy("first_ms")
    )
    gap_ms = F.coalesce("resumed_ms", F.lit(now_ms)) - F.col("last_ms")
    return (
        sessions.withColumn("resumed_ms", resumed_ms)
        .filter(gap_ms >= threshold_ms)
        .select(
            "subject_id",
            millis_to_timestamp("last_ms").alias("last_record"),
            millis_to_timestamp("resumed_ms").alias("resumed_at"),
            (gap_ms / HOUR_MS).alias("silent_hours"),
        )
    )
