"""Streaming ingestion jobs for export archives, change events and upload notifications."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulselake.functions.time import hour_start
from pulselake.ingest.loader import load_new_archives, summarise_stored_snapshots
from pulselake.ingest.notifications import (
    RAW_BUCKET,
    decode_notifications,
    resolve_delivery_outcomes,
    has_failed,
)
from pulselake.ingest.receiver import filter_change_events, is_update
from pulselake.ingest.snapshots import VERSION, is_archive
from pulselake.ingest.warehouse import Warehouse
from pulselake.operators.skew import prepare_skew_join_lookup
from pulselake.sources.raw_zone import (
    list_empty_archives,
    locate_exports,
    stream_archives,
)
from pulselake.sources.scratch import Scratch
from pulselake.sources.store import PartitionedTable, cached
from pulselake.sources.tables import SCHEMAS
from pulselake.streaming.job import StreamJob

UPLOAD_KEYS = ["bucket", "object_name"]


def ingest_job(exports: DataFrame, warehouse: Warehouse) -> StreamJob:
    """Create a job that loads incoming exports. The warehouse ledger handles late, duplicate and replayed archives."""
    return StreamJob(
        exports,
        lambda batch, _: load_new_archives(batch, warehouse),
        lambda: summarise_stored_snapshots(warehouse),
        warehouse.root,
    )


def raw_zone_job(
    raw_root: str, warehouse: Warehouse, files_per_batch: int | None = None
) -> StreamJob:
    """Create a job that loads new archives from the raw zone. Empty files are quarantined like other corrupt files."""
    spark = warehouse.spark

    def apply_batch(batch: DataFrame, _: int) -> None:
        with Scratch(spark) as scratch:
            load_new_archives(
                scratch.keep(batch.union(list_empty_archives(spark, raw_root))),
                warehouse,
            )

    files = stream_archives(spark, raw_root, files_per_batch)
    return StreamJob(
        files,
        apply_batch,
        lambda: summarise_stored_snapshots(warehouse),
        warehouse.root,
    )


def notified_files_job(
    notifications: DataFrame,
    raw_root: str,
    warehouse: Warehouse,
    bucket: str = RAW_BUCKET,
) -> StreamJob:
    """Create a job that loads the archives referenced by upload notifications from the raw zone for ``bucket``.

    Only referenced files are opened. Malformed notifications and those for missing or corrupt files are written to
    ``quarantine/notifications``. The result lists each referenced archive with its status, its size, and the number
    of stored tables and rows sourced from it.
    """
    spark = warehouse.spark
    schema = "bucket string, object_name string, status string, size_bytes bigint"
    status_table = PartitionedTable.by_hash(
        spark, f"{warehouse.root}/announced", schema, "object_name", warehouse.buckets
    )
    quarantine_table = _get_quarantine_table(
        spark, f"{warehouse.root}/quarantine/notifications"
    )

    def apply_batch(batch: DataFrame, batch_id: int) -> None:
        with Scratch(spark) as scratch:
            deliveries = scratch.keep(batch)
            files = scratch.keep(
                locate_exports(
                    deliveries.filter(is_archive() & (F.col("bucket") == bucket)),
                    raw_root,
                )
            )
            load_new_archives(files, warehouse)
            ledger = warehouse.ledger()
            processed_files = files.join(
                ledger.read_partitions(ledger.partitions_of(files)),
                ["subject_id", *VERSION],
            )
            outcomes = scratch.keep(
                resolve_delivery_outcomes(deliveries, processed_files, bucket)
            )
            quarantine_table.add_batch(outcomes.filter(has_failed()), batch_id)

            statuses = outcomes.filter(is_archive()).select(
                *UPLOAD_KEYS, F.coalesce("reason", "status").alias("status")
            )
            updates = statuses.distinct().join(
                files.withColumn("bucket", F.lit(bucket)), UPLOAD_KEYS, "left"
            )
            status_table.upsert(updates.filter("size_bytes IS NOT NULL"), UPLOAD_KEYS)
            # Insert only, so a loaded file keeps its entry if another notification arrives after the file has expired.
            status_table.insert_new(updates.filter("size_bytes IS NULL"), UPLOAD_KEYS)

    def get_result() -> DataFrame:
        aggregates = F.count("*").cast("int").alias("stored_tables"), F.sum(
            "row_count"
        ).alias("stored_rows")
        stored_counts = (
            summarise_stored_snapshots(warehouse)
            .groupBy(F.lit(bucket).alias("bucket"), "object_name")
            .agg(*aggregates)
        )
        return (
            status_table.read()
            .join(stored_counts, UPLOAD_KEYS, "left")
            .fillna(0, ["stored_tables", "stored_rows"])
        )

    return StreamJob(
        decode_notifications(notifications), apply_batch, get_result, warehouse.root
    )


def change_events_job(events: DataFrame, output_dir: str) -> StreamJob:
    """Create a job that writes deduplicated updates to ``accepted_events`` and hourly ``event_counts`` by outcome.

    A redelivered event keeps its original timestamp, so deduplication only needs to read that time partition.
    """
    spark = events.sparkSession
    keys = ["window_start", "outcome"]
    received_ms = F.unix_millis("received_at")
    events_table = PartitionedTable.by_time(
        spark, f"{output_dir}/events", SCHEMAS["change_events"], received_ms
    )
    accepted_table = PartitionedTable.by_time(
        spark, f"{output_dir}/accepted_events", SCHEMAS["change_events"], received_ms
    )
    counts_table = PartitionedTable.by_time(
        spark,
        f"{output_dir}/event_counts",
        "window_start timestamp, outcome string, events bigint, subjects bigint",
        F.unix_millis("window_start"),
    )

    def classify_events(df: DataFrame) -> DataFrame:
        columns = {
            "window_start": hour_start(received_ms),
            "outcome": F.coalesce("reason", "status"),
        }
        return filter_change_events(df).withColumns(columns)

    def apply_batch(batch: DataFrame, _: int) -> None:
        with cached(batch.distinct()) as batch_events:
            events_table.insert_new(batch_events, ["event_id"])
            accepted_table.insert_new(batch_events.filter(is_update()), ["event_id"])
            affected_keys = prepare_skew_join_lookup(
                classify_events(batch_events).select(*keys).distinct()
            )
            affected_events = classify_events(
                events_table.read_partitions(events_table.partitions_of(batch_events))
            ).join(affected_keys, keys, "left_semi")
            aggregates = F.count("*").alias("events"), F.count_distinct(
                "subject_id"
            ).alias("subjects")
            counts_table.upsert(affected_events.groupBy(*keys).agg(*aggregates), keys)

    return StreamJob(events, apply_batch, counts_table.read, output_dir)


def create_new_uploads_job(notifications: DataFrame, output_dir: str) -> StreamJob:
    """Create a job that maintains the ``uploads`` work list, with one row per referenced archive.

    Malformed notifications are written to ``quarantine``. The work list is the only state. When a batch is replayed,
    rows tagged with its batch ID already include its deliveries and are not incremented again.
    """
    spark = notifications.sparkSession
    schema = "bucket string, object_name string, first_received_at timestamp, deliveries bigint, batch_id bigint"
    uploads_table = PartitionedTable.by_hash(
        spark, f"{output_dir}/uploads", schema, "object_name"
    )
    quarantine_table = _get_quarantine_table(spark, f"{output_dir}/quarantine")

    def apply_batch(batch: DataFrame, batch_id: int) -> None:
        batch_id_col = F.lit(batch_id).cast("long").alias("batch_id")
        with cached(batch) as deliveries:
            quarantine_table.add_batch(deliveries.filter(has_failed()), batch_id)
            incoming = deliveries.filter(is_archive()).select(
                *UPLOAD_KEYS, "received_at", F.lit(1), F.lit(None)
            )
            existing = uploads_table.read_partitions(
                uploads_table.partitions_of(incoming)
            ).join(incoming, UPLOAD_KEYS, "left_semi")
            prior_attempt_count = F.max(
                F.when(F.col("batch_id") == batch_id, F.col("deliveries"))
            )
            totals = (
                existing.union(incoming)
                .groupBy(*UPLOAD_KEYS)
                .agg(
                    F.min("first_received_at").alias("first_received_at"),
                    F.coalesce(prior_attempt_count, F.sum("deliveries")).alias(
                        "deliveries"
                    ),
                    batch_id_col,
                )
            )
            uploads_table.upsert(totals, UPLOAD_KEYS)

    return StreamJob(
        decode_notifications(notifications),
        apply_batch,
        lambda: uploads_table.read().drop("batch_id"),
        output_dir,
    )


def _get_quarantine_table(spark: SparkSession, path: str) -> PartitionedTable:
    schema = f"{SCHEMAS['upload_notifications']}, reason string"
    return PartitionedTable.by_time(spark, path, schema, F.unix_millis("received_at"))
