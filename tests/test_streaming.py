"""Tests that streaming results match batch results despite out-of-order input, restarts and micro-batch replays."""

from __future__ import annotations

import os
import random
import time
from datetime import datetime, timedelta
from pathlib import Path

import pytest

from pulselake.functions.time import DAY_MS, EPOCH, HOUR_MS, MINUTE_MS
from pulselake.ingest.warehouse import Warehouse
from pulselake.plans import streams
from pulselake.registry import HEART_RATE_SAMPLES, STEPS, resolve_source_table
from pulselake.sources.raw_zone import land_archives
from pulselake.sources.tables import select_table, stream_input
from pulselake.streaming.arrivals import notified_files_job, raw_zone_job
from pulselake.streaming.sessions import SessionTable
from pulselake.streaming.steps import create_daily_steps_job
from tests.awkward import write_table
from tests.compare import assert_matches_sql, assert_same_rows
from tests.exports import (
    announcement,
    export,
    create_exports_df,
    parse_notification,
    read_exports,
    read_valid_exports,
    build_steps_archive,
    suppliers,
    read_table_rows,
)
from tests.stored import assert_warehouse_matches_exports, stored_rows

pytestmark = pytest.mark.usefixtures("default_json_rules", "scalable_writes")

NUM_INPUT_BATCHES = 3


def remove_last_checkpoint_commit(output_dir: Path) -> None:
    """Simulate a crash between a batch's writes and its commit, so the batch is replayed on restart."""
    commits_dir = output_dir / "checkpoint" / "commits"
    last_batch_id = max(
        int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
    )
    for name in (f"{last_batch_id}", f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)


def run_batches_with_restarts(spark, plan, data_dir: str, tmp_path: Path, *tables: str):
    """Feed shuffled rows to the plan in batches, stopping after each and replaying the last batch on restart."""
    rows = {name: read_table_rows(data_dir, name) for name in tables}
    for batch in range(NUM_INPUT_BATCHES):
        for name in tables:
            shuffled = random.Random(0).sample(rows[name], len(rows[name]))
            write_table(
                tmp_path / "in" / f"{name}.parquet" / f"{batch}.parquet",
                name,
                shuffled[batch::NUM_INPUT_BATCHES],
            )
        if batch:
            remove_last_checkpoint_commit(tmp_path / "out")
        result = plan(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    return result


@pytest.mark.parametrize(
    ("name", "tables"),
    [
        ("stream_daily_steps", ["interval_records"]),
        ("stream_stale_alerts", ["interval_records"]),
        ("stream_heart_rate_windows", [HEART_RATE_SAMPLES.name]),
        ("stream_wear_sessions", [HEART_RATE_SAMPLES.name]),
        ("stream_workout_heart_rate", [HEART_RATE_SAMPLES.name, "session_records"]),
    ],
)
def test_restarts_do_not_lose_or_duplicate_records(
    spark, awkward_dir, tmp_path, name, tables
):
    result = run_batches_with_restarts(
        spark, getattr(streams, name), awkward_dir, tmp_path, *tables
    )
    assert_matches_sql(result, getattr(streams, f"{name.upper()}_SQL"), awkward_dir)


def test_backlog_can_be_processed_in_small_batches(spark, tmp_path):
    for batch in range(NUM_INPUT_BATCHES):
        rows = [
            {
                "subject_id": "a",
                "table_name": STEPS.name,
                "start_time": batch,
                "count": 10,
            }
        ]
        write_table(
            tmp_path / "in [1]" / "interval_records.parquet" / f"{batch}.parquet",
            "interval_records",
            rows,
        )
    records_df = stream_input(
        spark, str(tmp_path / "in [1]"), "interval_records", files_per_batch=1
    )
    totals_df = create_daily_steps_job(
        select_table(records_df, STEPS), str(tmp_path / "out")
    ).catch_up()
    assert_same_rows(
        totals_df.select("steps", "records"),
        [(10 * NUM_INPUT_BATCHES, NUM_INPUT_BATCHES)],
    )
    assert (
        tmp_path / "out" / "checkpoint" / "commits" / str(NUM_INPUT_BATCHES - 1)
    ).exists()


def test_change_events_are_counted_and_forwarded_exactly_once(
    spark, awkward_dir, tmp_path
):
    result = run_batches_with_restarts(
        spark,
        streams.stream_change_event_counts,
        awkward_dir,
        tmp_path,
        "change_events",
    )
    assert_matches_sql(result, streams.STREAM_CHANGE_EVENT_COUNTS_SQL, awkward_dir)
    update_ids = {
        (row["event_id"],)
        for row in read_table_rows(awkward_dir, "change_events")
        if row["resource_state"] == "update"
    }
    assert_same_rows(
        stored_rows(tmp_path / "out" / "accepted_events", "event_id"), update_ids
    )


def test_uploads_are_listed_and_invalid_payloads_quarantined_exactly_once(
    spark, awkward_dir, tmp_path
):
    result = run_batches_with_restarts(
        spark, streams.stream_new_uploads, awkward_dir, tmp_path, "upload_notifications"
    )
    assert_matches_sql(result, streams.STREAM_NEW_UPLOADS_SQL, awkward_dir)
    notifications = read_table_rows(awkward_dir, "upload_notifications")
    invalid = [
        (row["event_id"], row["body"])
        for row in notifications
        if parse_notification(row["body"], [])[2] is None
    ]
    assert_same_rows(
        stored_rows(tmp_path / "out" / "quarantine", "event_id", "body"), invalid
    )


def test_streaming_ingest_matches_batch_load(spark, awkward_dir, tmp_path):
    def run_ingest(*args):
        return streams.stream_ingest_exports(*args, database="streamed")

    expected = []
    for (subject, name), archive in suppliers(read_valid_exports(awkward_dir)).items():
        table = resolve_source_table(name)
        timestamps = {
            dict(zip(table.columns, row)).get(table.time) for row in archive.rows[name]
        } - {None}
        expected.append(
            (
                subject,
                name,
                archive.object_name,
                len(archive.rows[name]),
                max(timestamps, default=None),
            )
        )

    assert_same_rows(
        run_batches_with_restarts(
            spark, run_ingest, awkward_dir, tmp_path, "export_archives"
        ),
        expected,
    )
    assert_warehouse_matches_exports(tmp_path / "out", read_valid_exports(awkward_dir))
    failed = [
        (file.object_name,)
        for file in read_exports(awkward_dir)
        if file.is_archive and file.rows is None
    ]
    assert_same_rows(
        stored_rows(tmp_path / "out" / "quarantine", "object_name"), failed
    )


def test_running_stream_ingests_files_on_arrival(spark, tmp_path):
    raw_dir = str(tmp_path / "raw")
    warehouse = Warehouse(spark, str(tmp_path / "out"), "watched")
    land_archives(create_exports_df(spark), raw_dir).collect()
    query = raw_zone_job(raw_dir, warehouse).start(every="100 milliseconds")
    try:
        for modified_ms, expected in [(20, 20), (30, 30), (10, 30)]:
            land_archives(
                create_exports_df(
                    spark, export("007", modified_ms, build_steps_archive(modified_ms))
                ),
                raw_dir,
            ).collect()
            query.processAllAvailable()
            assert_same_rows(
                spark.sql("SELECT subject_id, count FROM watched.steps_record_table"),
                [("007", expected)],
            )
    finally:
        query.stop()


def backdate_file(path: Path, days: int) -> None:
    os.utime(path, (time.time() - days * 86_400,) * 2)


def test_backfilled_files_are_read_regardless_of_age(spark, tmp_path):
    for days in (0, 1, 30):
        path = tmp_path / "interval_records.parquet" / f"{days}.parquet"
        write_table(
            path,
            "interval_records",
            [{"subject_id": "a", "table_name": STEPS.name, "start_time": 0}],
        )
        backdate_file(path, days)
        totals_df = streams.stream_daily_steps(
            spark, str(tmp_path), str(tmp_path / "out")
        )
    assert totals_df.first().records == 3


def test_old_archives_are_loaded_and_empty_ones_quarantined(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "out"), None)
    for subject, content, days in (
        ("new", build_steps_archive(1), 0),
        ("old", build_steps_archive(2), 30),
        ("empty", b"", 0),
    ):
        land_archives(
            create_exports_df(spark, export(subject, 1, content)), str(tmp_path / "raw")
        ).collect()
        backdate_file(tmp_path / "raw" / subject / "1.zip", days)
        raw_zone_job(str(tmp_path / "raw"), warehouse).start().awaitTermination()
    assert_same_rows(
        warehouse.table(STEPS).read().select("subject_id", "count"),
        [("new", 1), ("old", 2)],
    )
    assert_same_rows(warehouse.quarantined().select("object_name"), [("empty/1.zip",)])


def test_only_notified_files_inside_raw_zone_are_loaded(spark, tmp_path):
    newer = build_steps_archive(1, 2, 3)
    older = build_steps_archive(9, weight_record_table=("weight", [(70.0,)]))
    files = {
        "a/2.zip": newer,
        "a/1.zip": older,
        "a/3.zip": b"",
        "a/4.zip": build_steps_archive(7),
        "../outside/1.zip": newer,
    }
    for name, content in files.items():
        (tmp_path / "raw" / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "raw" / name).write_bytes(content)
    missing = [
        "../outside/1.zip",
        f"{tmp_path}/outside/1.zip",
        "a/5.zip",
        "a/2.zip/1.zip",
        "a/\0.zip",
        ".zip" * 99,
    ]
    batches = [
        [
            *map(announcement, ["a/2.zip", "a/2.zip", "a/3.zip", "a/2.txt"]),
            "{",
            announcement("a/4.zip", bucket="b"),
        ],
        [
            announcement("a/1.zip").replace("{", '{"data": 0, "data": 1, '),
            *map(announcement, ["a/2.zip", *missing]),
        ],
    ]
    warehouse = Warehouse(spark, str(tmp_path / "out"), None)
    for batch, bodies in enumerate(batches):
        rows = [(100 * batch + i, EPOCH, body) for i, body in enumerate(bodies)]
        write_table(
            tmp_path / "upload_notifications.parquet" / f"{batch}.parquet",
            "upload_notifications",
            rows,
        )
        if batch:
            remove_last_checkpoint_commit(tmp_path / "out")
        notifications_df = stream_input(spark, str(tmp_path), "upload_notifications")
        result = notified_files_job(
            notifications_df, str(tmp_path / "raw"), warehouse
        ).catch_up()

    assert_same_rows(
        result,
        [
            ("raw-exports", "a/2.zip", "success", len(newer), 1, 3),
            ("raw-exports", "a/1.zip", "success", len(older), 1, 1),
            ("raw-exports", "a/3.zip", "bad archive", 0, 0, 0),
            ("b", "a/4.zip", "not found", None, 0, 0),
            *(("raw-exports", name, "not found", None, 0, 0) for name in missing),
        ],
    )
    reasons = ["bad archive", "no JSON payload", *["not found"] * (1 + len(missing))]
    assert_same_rows(
        stored_rows(tmp_path / "out" / "quarantine" / "notifications", "reason"),
        zip(reasons),
    )


def test_late_sample_merges_two_wear_sessions(spark, tmp_path):
    def ingest_samples(*minutes: int):
        rows = [
            {"subject_id": "a", "epoch_millis": minute * MINUTE_MS}
            for minute in minutes
        ]
        write_table(
            tmp_path / f"{HEART_RATE_SAMPLES.name}.parquet" / f"{minutes[0]}.parquet",
            HEART_RATE_SAMPLES.name,
            rows,
        )
        return streams.stream_wear_sessions(spark, str(tmp_path), str(tmp_path / "out"))

    assert_same_rows(
        ingest_samples(0, 0, 60), [("a", 0, 0, 2), ("a", HOUR_MS, HOUR_MS, 1)]
    )
    assert_same_rows(ingest_samples(30), [("a", 0, HOUR_MS, 4)])


def test_session_extended_across_partition_boundary_is_not_duplicated(spark, tmp_path):
    sessions = SessionTable(spark, str(tmp_path), max_gap_ms=10)
    for batch_id, event_ms in [
        (0, -5),
        (0, -5),
        (1, 5),
        (1, 5),
        (2, -15),
        (2, -15),
        (3, 16),
    ]:
        sessions.add_events(
            spark.sql(f"SELECT 'a' AS subject_id, {event_ms}L AS ms"), "ms", batch_id
        )
    assert_same_rows(sessions.read(), [("a", -15, 5, 3), ("a", 16, 16, 1)])


def test_stale_alerts_update_with_late_records_and_current_time(spark, tmp_path):
    def run_alerts(today: int, *record_days: int):
        if record_days:
            rows = [
                {
                    "subject_id": "a",
                    "table_name": STEPS.name,
                    "start_time": day * DAY_MS,
                }
                for day in record_days
            ]
            write_table(
                tmp_path / "interval_records.parquet" / f"{record_days[0]}.parquet",
                "interval_records",
                rows,
            )
        return streams.stream_stale_alerts(
            spark, str(tmp_path), str(tmp_path / "out"), EPOCH + timedelta(today)
        )

    def from_epoch_day(epoch_day: int) -> datetime:
        return datetime(1970, 1, 1 + epoch_day)

    assert_same_rows(
        run_alerts(5, 0, 4, 10), [("a", from_epoch_day(0), from_epoch_day(4), 96.0)]
    )
    assert_same_rows(run_alerts(5, 2), [])
    assert_same_rows(run_alerts(7), [("a", from_epoch_day(4), None, 72.0)])
    assert_same_rows(
        run_alerts(11), [("a", from_epoch_day(4), from_epoch_day(10), 144.0)]
    )
