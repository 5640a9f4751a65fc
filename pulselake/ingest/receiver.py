"""Handle change events from the file host by landing each subject's current export in the raw zone."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulselake.ingest.loader import load_new_archives
from pulselake.ingest.snapshots import VERSION, is_archive, get_latest_records
from pulselake.ingest.warehouse import Warehouse
from pulselake.operators.ordered import as_of_join
from pulselake.sources.raw_zone import land_archives, list_exports
from pulselake.sources.scratch import Scratch, materialize


def is_update() -> Column:
    return F.col("resource_state").eqNullSafe("update")


def filter_change_events(events: DataFrame) -> DataFrame:
    """Mark updates as ``accepted`` and other events as ``ignored``, with ``sync event`` or their state as the reason."""
    state = F.coalesce("resource_state", F.lit(""))
    reason = F.when(state.isin("sync", ""), "sync event").when(
        ~is_update(), F.concat(F.lit("state="), state)
    )
    return events.withColumns(
        {
            "status": F.when(is_update(), "accepted").otherwise("ignored"),
            "reason": reason,
        }
    )


def match_updates(events: DataFrame, exports: DataFrame) -> DataFrame:
    """Count update events per subject and millisecond, and join each count to the latest archive as of that time."""
    update_counts = (
        events.filter(is_update() & F.col("subject_id").isNotNull())
        .groupBy("subject_id", F.unix_millis("received_at").alias("received_ms"))
        .agg(F.count_distinct("event_id").alias("updates"))
    )
    matched = as_of_join(
        update_counts,
        exports.filter(is_archive()),
        ["subject_id"],
        "received_ms",
        VERSION,
    )
    return matched.filter(F.col("object_name").isNotNull())


def land_changed_exports(
    events: DataFrame, exports: DataFrame, raw_root: str
) -> DataFrame:
    """Land each archive matched by an update once, without opening it. Returns the outcome of each distinct event."""
    matched = materialize(match_updates(events, exports))
    changed_exports = exports.join(
        matched.select(*VERSION).distinct(), VERSION, "left_semi"
    )
    landed = materialize(land_archives(changed_exports, raw_root))

    distinct_events = events.select(
        "event_id", "subject_id", "received_at", "resource_state"
    ).distinct()
    # Include status in the join key so only updates match, while all events are still distributed by timestamp.
    files = matched.join(landed, ["subject_id", *VERSION]).withColumn(
        "status", F.lit("accepted")
    )
    outcomes = (
        filter_change_events(distinct_events)
        .withColumn("received_ms", F.unix_millis("received_at"))
        .join(files, ["subject_id", "received_ms", "status"], "left")
    )
    is_export_missing = is_update() & F.col("object_name").isNull()
    return outcomes.select(
        "event_id",
        "subject_id",
        F.when(is_export_missing, "error")
        .when(is_update(), "success")
        .otherwise("ignored")
        .alias("status"),
        F.when(is_export_missing, "no export")
        .otherwise(F.col("reason"))
        .alias("reason"),
        "object_name",
        "modified_ms",
        "size_bytes",
    )


def backfill_raw_zone(exports: DataFrame, raw_root: str) -> DataFrame:
    """Land all archives regardless of change events, keeping only the latest version per subject and millisecond."""
    latest_versions = get_latest_records(
        exports.filter(is_archive()).select("subject_id", *VERSION),
        "subject_id",
        "modified_ms",
    )
    return materialize(
        land_archives(
            exports.join(materialize(latest_versions), VERSION, "left_semi"), raw_root
        )
    )


def sync_exports(
    events: DataFrame, exports: DataFrame, raw_root: str, warehouse: Warehouse
) -> DataFrame:
    """Land the changed exports, then load the raw zone into the warehouse. Returns the outcome of each event."""
    outcomes = land_changed_exports(events, exports, raw_root)
    with Scratch(warehouse.spark) as scratch:
        load_new_archives(
            scratch.keep(list_exports(warehouse.spark, raw_root)), warehouse
        )
    return outcomes


def with_source_names(landed: DataFrame, exports: DataFrame) -> DataFrame:
    """Restore the source ``object_name`` of landed files, which are named by subject and timestamp in the raw zone."""
    join_keys = ["subject_id", "modified_ms"]
    source_names = (
        exports.filter(is_archive())
        .groupBy(*join_keys)
        .agg(F.max("object_name").alias("source_name"))
    )
    renamed = landed.join(source_names, join_keys, "left").withColumn(
        "object_name", F.coalesce("source_name", "object_name")
    )
    return renamed.drop("source_name")
