"""Streaming jobs for heart rate samples, the largest table.

Deduplicating or joining without a watermark would keep every sample in Spark's state store. These jobs store
samples in Parquet, partitioned by time, and recompute only the results affected by each batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulselake.analytics.daily import heart_rate_aggregates
from pulselake.analytics.joins import RECORD_KEY
from pulselake.analytics.workouts import aggregate_interval_heart_rate
from pulselake.functions.time import DAY_MS, MINUTE_MS, duration_ms, hour_start
from pulselake.operators.sessions import aggregate_bursts
from pulselake.operators.skew import prepare_skew_join_lookup
from pulselake.operators.spans import filter_overlapping_spans
from pulselake.sources.scratch import Scratch
from pulselake.sources.store import PartitionedTable
from pulselake.sources.tables import union_by_name
from pulselake.streaming.job import StreamJob
from pulselake.streaming.sessions import SessionTable

SAMPLE_COLUMNS = ["subject_id", "epoch_millis", "beats_per_minute"]
WORKOUT_COLUMNS = [*RECORD_KEY, "start_time", "end_time"]
WORKOUT_SCHEMA = "subject_id string, row_id bigint, start_time bigint, end_time bigint"
MAX_WEAR_GAP_MS = 30 * MINUTE_MS


def _get_samples_table(spark: SparkSession, output_dir: str) -> PartitionedTable:
    schema = "subject_id string, epoch_millis bigint, beats_per_minute bigint"
    return PartitionedTable.by_time(
        spark, f"{output_dir}/samples", schema, F.col("epoch_millis")
    )


def create_heart_rate_windows_job(samples: DataFrame, output_dir: str) -> StreamJob:
    """Create a job that aggregates deduplicated samples by subject and clock hour into ``heart_rate_windows``."""
    samples_table = _get_samples_table(samples.sparkSession, output_dir)
    windows_table = PartitionedTable.by_time(
        samples.sparkSession,
        f"{output_dir}/heart_rate_windows",
        "subject_id string, window_start timestamp, samples bigint, min_bpm bigint, avg_bpm double, max_bpm bigint",
        F.unix_millis("window_start"),
    )
    keys = ["subject_id", "window_start"]
    window_start = hour_start("epoch_millis").alias("window_start")

    def apply_batch(batch: DataFrame, batch_id: int) -> None:
        incoming = batch.select("*", window_start)
        existing = samples_table.read_partitions(
            samples_table.partitions_of(batch)
        ).select("*", window_start)
        window_samples = existing.join(
            prepare_skew_join_lookup(incoming.select(*keys).distinct()),
            keys,
            "left_semi",
        ).unionByName(incoming)
        windows_table.upsert(
            window_samples.distinct()
            .groupBy(*keys)
            .agg(F.count("*").alias("samples"), *heart_rate_aggregates()),
            keys,
        )
        samples_table.add_batch(batch, batch_id)

    return StreamJob(
        samples.select(*SAMPLE_COLUMNS).dropna(),
        apply_batch,
        windows_table.read,
        output_dir,
    )


def create_wear_sessions_job(
    samples: DataFrame, output_dir: str, max_gap_ms: int = MAX_WEAR_GAP_MS
) -> StreamJob:
    """Create a job that groups each subject's samples into ``wear_sessions``, split at gaps over ``max_gap_ms``."""
    sessions_table = SessionTable(
        samples.sparkSession, f"{output_dir}/wear_sessions", max_gap_ms
    )

    def apply_batch(batch: DataFrame, batch_id: int) -> None:
        sessions_table.add_events(batch, "epoch_millis", batch_id)

    return StreamJob(
        samples.select("subject_id", "epoch_millis"),
        apply_batch,
        sessions_table.read,
        output_dir,
    )


def create_workout_heart_rate_job(
    samples: DataFrame, workouts: DataFrame, output_dir: str
) -> StreamJob:
    """Create a job that maintains each workout's average and peak heart rate in ``workout_heart_rate``.

    Workouts and their samples may arrive in either order.
    """
    spark = samples.sparkSession
    samples_table = _get_samples_table(spark, output_dir)
    workouts_table = PartitionedTable.by_span(
        spark, f"{output_dir}/workouts", WORKOUT_SCHEMA, "start_time", "end_time"
    )
    heart_rate_table = PartitionedTable.by_time(
        spark,
        f"{output_dir}/workout_heart_rate",
        f"{WORKOUT_SCHEMA}, samples bigint, avg_bpm double, peak_bpm bigint",
        F.col("end_time"),
    )

    def find_candidate_workouts(new_samples: DataFrame) -> DataFrame:
        """Return stored workouts that may contain a new sample, reading only partitions near the sample times."""
        sample_ranges = aggregate_bursts(new_samples, "epoch_millis", DAY_MS).toDF(
            "subject_id", "from_ms", "to_ms", "samples"
        )
        return filter_overlapping_spans(
            workouts_table.read_near(sample_ranges),
            "start_time",
            "end_time",
            sample_ranges,
        )

    def apply_batch(batch: DataFrame, batch_id: int) -> None:
        new_samples = batch.filter(F.col("row_id").isNull()).select(*SAMPLE_COLUMNS)
        new_workouts = batch.filter(F.col("row_id").isNotNull()).select(
            *WORKOUT_COLUMNS
        )
        samples_table.add_batch(new_samples, batch_id)
        with Scratch(spark) as scratch:
            candidates = (
                new_workouts.union(find_candidate_workouts(new_samples))
                if workouts_table.partitions()
                else new_workouts
            )
            affected_workouts = scratch.keep(candidates.distinct())
            stored_samples = samples_table.read_partitions(
                samples_table.periods_reached(
                    affected_workouts, "start_time", "end_time"
                )
            )
            heart_rate_table.upsert(
                aggregate_interval_heart_rate(
                    stored_samples, affected_workouts, WORKOUT_COLUMNS
                ),
                WORKOUT_COLUMNS,
            )
        workouts_table.add_batch(new_workouts, batch_id)

    combined_stream = union_by_name(
        [
            samples.select(*SAMPLE_COLUMNS).dropna(),
            workouts.filter(duration_ms() >= 0).select(*WORKOUT_COLUMNS).dropna(),
        ]
    )
    return StreamJob(
        combined_stream,
        apply_batch,
        lambda: heart_rate_table.read().drop("start_time", "end_time"),
        output_dir,
    )
