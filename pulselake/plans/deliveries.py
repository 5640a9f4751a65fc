"""Jobs and reports for change events and upload notifications."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from pulselake.ingest import notifications, receiver, reports
from pulselake.plans import sql_terms as sql
from pulselake.plans.defaults import NOW
from pulselake.sources.scratch import new_scratch_path
from pulselake.sources.tables import read_exports, read_input


def filter_change_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mark each change event as accepted or ignored, with a reason for ignored events."""
    classified_events = receiver.filter_change_events(
        read_input(spark, data_dir, "change_events")
    )
    return classified_events.select("event_id", "subject_id", "status", "reason")


FILTER_CHANGE_EVENTS_SQL = f"""
SELECT event_id, subject_id, CASE WHEN resource_state = 'update' THEN 'accepted' ELSE 'ignored' END AS status,
       {sql.IGNORE_REASON} AS reason
FROM change_events
"""


def land_changed_exports(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Copy each update event's export to the raw zone at ``output_dir`` and return the status of every event."""
    events = read_input(spark, data_dir, "change_events")
    exports = read_exports(spark, data_dir)
    return receiver.land_changed_exports(
        events, exports, output_dir or new_scratch_path(spark)
    )


LAND_CHANGED_EXPORTS_SQL = f"""
SELECT DISTINCT event_id, subject_id,
       CASE WHEN object_name IS NOT NULL THEN 'success'
            WHEN resource_state = 'update' THEN 'error' ELSE 'ignored' END AS status,
       CASE WHEN status = 'error' THEN 'no export' ELSE {sql.IGNORE_REASON} END AS reason,
       object_name, modified_ms, size_bytes
FROM change_events LEFT JOIN {sql.UPDATE_ARCHIVES} USING (event_id)
"""


def land_archives(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backfill missing archives into the raw zone at ``output_dir``, whether or not they have a change event."""
    return receiver.backfill_raw_zone(
        read_exports(spark, data_dir), output_dir or new_scratch_path(spark)
    )


LAND_ARCHIVES_SQL = """
SELECT object_name, subject_id, modified_ms, octet_length(content) AS size_bytes, true AS copied
FROM export_archives WHERE ends_with(object_name, '.zip')
QUALIFY object_name = max(object_name) OVER (PARTITION BY subject_id, modified_ms)
"""


def validate_envelopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each upload notification's envelope and return the rejection reason, or null if it is valid."""
    validated = notifications.validate_envelopes(
        read_input(spark, data_dir, "upload_notifications")
    )
    return validated.select("event_id", "reason")


VALIDATE_ENVELOPES_SQL = """
SELECT event_id, CASE
    WHEN coalesce(envelope::TEXT, 'null') IN ('null', 'false', '0', '0.0', '""', '[]', '{}') THEN 'no JSON payload'
    WHEN NOT json_exists(envelope, '$.message') THEN 'invalid message format'
    WHEN NOT json_exists(envelope, '$.message.data') THEN 'missing data field'
END AS reason
FROM (SELECT event_id, try(json(body)) AS envelope FROM upload_notifications)
"""


def decode_notification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the bucket and object name from each upload notification, or nulls if it cannot be decoded."""
    decoded = notifications.decode_notifications(
        read_input(spark, data_dir, "upload_notifications")
    )
    return decoded.select("event_id", "bucket", "object_name")


DECODE_NOTIFICATION_SQL = f"""
SELECT event_id, bucket, object_name FROM upload_notifications LEFT JOIN {sql.DECODED_NOTIFICATIONS} USING (event_id)
"""


def dead_letter_notifications(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    now: datetime = NOW,
) -> DataFrame:
    """Return messages that failed five delivery attempts, retaining the last seven days in ``dead_letters``."""
    deliveries = read_input(spark, data_dir, "upload_notifications")
    exports = read_exports(spark, data_dir)
    return notifications.dead_letters(
        deliveries, exports, output_dir or new_scratch_path(spark), now
    )


def export_delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag archives missing a change event or upload notification, and report delivery latency."""
    input_names = ("export_archives", "change_events", "upload_notifications")
    return reports.delivery_audit(
        *(read_input(spark, data_dir, name) for name in input_names)
    )


EXPORT_DELIVERY_AUDIT_SQL = f"""
WITH calls AS (SELECT object_name, count(*) AS n FROM {sql.UPDATE_ARCHIVES} GROUP BY ALL),
notices AS (
    SELECT object_name, count(*) AS n, min(epoch_us(received_at)) // 1000 AS first_ms
    FROM {sql.DECODED_NOTIFICATIONS} WHERE bucket = 'raw-exports' GROUP BY ALL
)
SELECT object_name, subject_id, coalesce(calls.n, 0) AS updates, coalesce(notices.n, 0) AS deliveries,
       first_ms - modified_ms AS delay_ms, updates = 0 OR deliveries = 0 AS missed
FROM export_archives LEFT JOIN calls USING (object_name) LEFT JOIN notices USING (object_name)
WHERE ends_with(object_name, '.zip')
"""
