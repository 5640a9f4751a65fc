"""Test upload notification processing against Python's built-in JSON and base64 decoders."""

from __future__ import annotations

import json
from collections import defaultdict
from contextlib import suppress
from datetime import timedelta

from pulselake.ingest.notifications import decode_notifications
from pulselake.plans.defaults import NOW
from pulselake.plans.deliveries import dead_letter_notifications
from pulselake.plans.ingest import process_upload_notifications
from tests.compare import assert_same_rows
from tests.exports import (
    encode_payload,
    build_envelope,
    parse_notification,
    read_exports,
    read_table_rows,
)
from tests.stored import (
    assert_warehouse_matches_exports,
    snapshot_file_metadata,
    stored_rows,
)


def test_loads_notified_archives_and_quarantines_failed_deliveries(
    spark, data_dir, tmp_path
):
    exports = read_exports(data_dir)
    expected = []
    failed_deliveries = []
    notified_names = set()
    for row in read_table_rows(data_dir, "upload_notifications"):
        status, reason, object_name, archive = parse_notification(row["body"], exports)
        expected.append(
            (
                row["event_id"],
                status,
                reason,
                object_name,
                archive and len(archive.processed_tables),
            )
        )
        if status in ("rejected", "error"):
            failed_deliveries.append((row["event_id"], row["body"], reason))
        elif archive:
            notified_names.add(object_name)

    metadata_snapshots = []
    for _ in range(2):
        assert_same_rows(
            process_upload_notifications(
                spark, data_dir, str(tmp_path), f"notified_{tmp_path.name}"
            ),
            expected,
        )
        assert_same_rows(
            stored_rows(
                tmp_path / "quarantine" / "deliveries", "event_id", "body", "reason"
            ),
            failed_deliveries,
        )
        metadata_snapshots.append(snapshot_file_metadata(tmp_path / "parquet"))
    assert metadata_snapshots[0] == metadata_snapshots[1]
    assert_warehouse_matches_exports(
        tmp_path, [export for export in exports if export.object_name in notified_names]
    )


def test_messages_are_dead_lettered_on_fifth_failure_and_retained_for_seven_days(
    spark, data_dir, tmp_path
):
    failures_by_message = defaultdict(list)
    for row in read_table_rows(data_dir, "upload_notifications"):
        with suppress(ValueError, TypeError, KeyError):
            message_id = json.loads(row["body"])["message"]["messageId"]
            if isinstance(message_id, str) and parse_notification(
                row["body"], read_exports(data_dir)
            )[0] in ("rejected", "error"):
                failures_by_message[message_id].append(
                    (row["received_at"], row["event_id"], row["body"])
                )
    expected = []
    for message_id, attempts in failures_by_message.items():
        if len(attempts) >= 5:
            dead_lettered_at, _, body = sorted(attempts)[4]
            expected.append(
                (
                    message_id,
                    len(attempts),
                    dead_lettered_at,
                    body,
                    dead_lettered_at + timedelta(days=7) > NOW,
                )
            )
    assert {row[-1] for row in expected} == {True, False}

    for _ in range(2):
        assert_same_rows(
            dead_letter_notifications(spark, data_dir, str(tmp_path)), expected
        )
        retained = [
            (message_id, body)
            for message_id, _, _, body, is_retained in expected
            if is_retained
        ]
        assert_same_rows(
            stored_rows(tmp_path / "dead_letters", "message_id", "body"), retained
        )


def test_duplicate_json_keys_use_last_value(spark, default_json_rules):
    body = build_envelope(
        encode_payload(b'{"bucket": "b", "name": "first.zip", "name": "last.zip"}')
    )
    session = spark.newSession()
    assert (
        decode_notifications(session.createDataFrame([(body,)], "body string"))
        .first()
        .object_name
        == "last.zip"
    )
