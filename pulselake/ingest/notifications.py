"""Upload notifications: JSON envelopes whose ``message.data`` is base64-encoded JSON with a bucket and object name.

Delivery is at-least-once and any layer may be malformed. Invalid notifications get a ``reason`` and never fail the job.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pulselake.functions.json import (
    decode_base64_json,
    is_empty_json,
    get_json_variant,
    get_json_string,
    parse_json_strictly,
)
from pulselake.functions.time import DAY_MS, to_millis
from pulselake.ingest.loader import load_new_archives
from pulselake.ingest.snapshots import (
    NOT_A_ZIP,
    check_archives,
    is_archive,
    get_latest_records,
)
from pulselake.ingest.warehouse import Warehouse
from pulselake.operators.skew import prepare_skew_join_lookup
from pulselake.sources.scratch import Scratch, materialize
from pulselake.sources.store import insert_if_absent, write_parquet

RAW_BUCKET = "raw-exports"
# A message is dead-lettered after MAX_ATTEMPTS failed deliveries, then retained for RETENTION_DAYS.
MAX_ATTEMPTS = 5
RETENTION_DAYS = 7


def validate_envelopes(notifications: DataFrame) -> DataFrame:
    """Add the envelope's ``message_id`` and ``data``, plus a rejection ``reason`` if it is invalid.

    For duplicate JSON keys, the last value is used. Spark only supports this through a config, so this function
    enables it for the whole session.
    """
    notifications.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    envelope = F.col("_envelope")
    reason = (
        F.when(get_json_variant(envelope, "$.message.data").isNotNull(), None)
        .when(get_json_variant(envelope, "$.message").isNotNull(), "missing data field")
        .when(is_empty_json(envelope), "no JSON payload")
        .otherwise("invalid message format")
    )
    fields = {
        "message_id": get_json_string(envelope, "$.message.messageId"),
        "data": get_json_string(envelope, "$.message.data"),
    }
    parsed = notifications.withColumn(
        "_envelope", _optimizer_barrier(parse_json_strictly(F.col("body")))
    )
    return parsed.withColumns({**fields, "reason": reason}).drop("_envelope")


def decode_notifications(notifications: DataFrame) -> DataFrame:
    """Add the payload's ``bucket`` and ``object_name``, or on failure a ``status`` (rejected/error) and ``reason``."""
    payload_fields = F.array(
        *(get_json_string(F.col("_payload"), path) for path in ("$.bucket", "$.name"))
    )
    bucket = F.col("_names")[0]
    object_name = F.col("_names")[1]
    is_decoded = bucket.isNotNull() & object_name.isNotNull()
    return (
        validate_envelopes(notifications)
        .withColumn("_payload", _optimizer_barrier(decode_base64_json(F.col("data"))))
        .withColumn("_names", _optimizer_barrier(payload_fields))
        .withColumns(
            {
                "bucket": F.when(is_decoded, bucket),
                "object_name": F.when(is_decoded, object_name),
                "status": F.when(F.col("reason").isNotNull(), "rejected").when(
                    ~is_decoded, "error"
                ),
                "reason": F.coalesce("reason", F.when(~is_decoded, "bad payload")),
            }
        )
        .drop("data", "_payload", "_names")
    )


def _optimizer_barrier(value: Column) -> Column:
    """Explode a one-element array so the optimizer cannot inline an expensive expression into downstream filters."""
    return F.explode_outer(F.array(value))


def filter_notified_exports(
    deliveries: DataFrame, exports: DataFrame, bucket: str
) -> DataFrame:
    """Return the exports referenced by decoded deliveries. Redeliveries do not duplicate rows."""
    object_names = (
        deliveries.filter(F.col("bucket") == bucket).select("object_name").distinct()
    )
    return exports.join(object_names, "object_name", "left_semi")


def resolve_delivery_outcomes(
    deliveries: DataFrame, checked_archives: DataFrame, bucket: str
) -> DataFrame:
    """Resolve the ``status`` and ``reason`` of decoded deliveries from their archives' validation results."""
    archives = get_latest_records(checked_archives, "object_name").select(
        F.lit(bucket).alias("bucket"),
        "object_name",
        "processed_tables",
        F.col("error").isNull().alias("is_sound"),
    )
    is_valid = F.col("is_sound")
    status = (
        F.when(~is_archive(), "ignored").when(is_valid, "success").otherwise("error")
    )
    reason = (
        F.when(~is_archive(), NOT_A_ZIP)
        .when(is_valid.isNull(), "not found")
        .when(~is_valid, "bad archive")
    )
    return (
        deliveries.join(
            prepare_skew_join_lookup(archives), ["bucket", "object_name"], "left"
        )
        .withColumns(
            {
                "status": F.coalesce("status", status),
                "reason": F.coalesce("reason", reason),
            }
        )
        .withColumn("tables_processed", F.array_size("processed_tables"))
        .drop("processed_tables", "is_sound")
    )


def has_failed() -> Column:
    return F.col("status").isin("rejected", "error")


def process_notifications(
    notifications: DataFrame,
    exports: DataFrame,
    warehouse: Warehouse,
    bucket: str = RAW_BUCKET,
) -> DataFrame:
    """Load only the archives referenced by notifications and return the outcome of each delivery.

    Rejected and failed deliveries are written to ``quarantine/deliveries`` in the warehouse with their body and reason.
    """
    with Scratch(warehouse.spark) as scratch:
        deliveries = scratch.keep(decode_notifications(notifications))
        load_new_archives(
            filter_notified_exports(deliveries, exports, bucket), warehouse
        )
        ledger_entries = (
            warehouse.ledger().read().join(exports, "object_name", "left_semi")
        )
        outcomes = materialize(
            resolve_delivery_outcomes(deliveries, ledger_entries, bucket)
        )
    failures = outcomes.filter(has_failed()).select(
        "event_id", "received_at", "body", "status", "reason"
    )
    insert_if_absent(failures, f"{warehouse.root}/quarantine/deliveries", ["event_id"])
    return outcomes.select(
        "event_id", "status", "reason", "object_name", "tables_processed"
    )


def dead_letters(
    notifications: DataFrame,
    exports: DataFrame,
    output_dir: str,
    now: datetime | None = None,
    bucket: str = RAW_BUCKET,
    max_attempts: int = MAX_ATTEMPTS,
    retention_days: int = RETENTION_DAYS,
) -> DataFrame:
    """Return the messages with at least ``max_attempts`` failed deliveries.

    ``dead_at`` and ``body`` come from the attempt that reached the limit. Messages still ``retained`` at ``now`` are
    written to the ``dead_letters`` table in ``output_dir``.
    """
    expires_us = F.unix_micros("dead_at") + retention_days * DAY_MS * 1000
    attempt_window = Window.partitionBy("message_id").orderBy("received_at", "event_id")
    with Scratch(notifications.sparkSession) as scratch:
        deliveries = scratch.keep(decode_notifications(notifications)).filter(
            F.col("message_id").isNotNull()
        )
        checked_archives = check_archives(
            filter_notified_exports(deliveries, exports, bucket)
        )
        failures = scratch.keep(
            resolve_delivery_outcomes(deliveries, checked_archives, bucket).filter(
                has_failed()
            )
        )
        last_attempts = (
            failures.withColumn("attempt", F.row_number().over(attempt_window))
            .filter(F.col("attempt") == max_attempts)
            .select("message_id", F.col("received_at").alias("dead_at"), "body")
        )
        dead_letter_messages = materialize(
            failures.groupBy("message_id")
            .agg(F.count("*").alias("failures"))
            .join(last_attempts, "message_id")
            .withColumn("retained", expires_us > to_millis(now) * 1000)
        )
    write_parquet(
        dead_letter_messages.filter("retained").drop("retained"),
        f"{output_dir}/dead_letters",
    )
    return dead_letter_messages
