"""Test queries that read archives directly against a single-process reference reader."""

from __future__ import annotations

import hashlib
import io
import tracemalloc
from collections import defaultdict
from contextlib import closing
from datetime import date, timedelta
from statistics import fmean

import pytest
from pyspark.errors import PythonException

from pulselake.functions.time import DAY_MS
from pulselake.plans import exports as plans
from pulselake.registry import TABLES
from pulselake.sources import sqlite
from tests.compare import assert_same_rows
from tests.exports import (
    build_archive,
    database,
    export,
    create_exports_df,
    read_exports,
    read_valid_exports,
    suppliers,
    zipped,
)


def get_expected_current_rows(data_dir: str, table: str) -> list[tuple]:
    sources = suppliers(read_valid_exports(data_dir))
    return [
        (subject, *row)
        for (subject, name), src in sources.items()
        if name == table
        for row in src.rows[table]
    ]


def test_extract_member(spark, data_dir):
    expected = [
        (
            (
                src.object_name,
                "ok",
                src.member,
                len(src.image),
                hashlib.sha256(src.image).hexdigest(),
            )
            if src.status == "ok"
            else (src.object_name, src.status, None, None, None)
        )
        for src in read_exports(data_dir)
        if src.is_archive
    ]
    assert {row[1] for row in expected} == {"ok", "bad_zip", "no_member"}
    assert_same_rows(plans.extract_member(spark, data_dir), expected)


def test_extract_member_supports_custom_suffix_and_keep_bytes(spark):
    archives = create_exports_df(
        spark, export("a", 1, zipped(("z/b.txt", b"first"), ("a.txt", b"second")))
    )
    [row] = sqlite.extract_member(archives, ".txt", keep_bytes=True).collect()
    assert (row.member, row.db) == ("z/b.txt", b"first")


def test_schemas_and_row_counts(spark, data_dir):
    valid_exports = read_valid_exports(data_dir)
    counts = [
        (src.object_name, name, src.subject_id, len(rows))
        for src in valid_exports
        for name, rows in src.rows.items()
    ]
    assert_same_rows(
        plans.table_row_counts(spark, data_dir), [(*row, row[3] == 0) for row in counts]
    )
    assert_same_rows(plans.select_tables(spark, data_dir), [row[:3] for row in counts])
    assert_same_rows(
        plans.skip_empty_tables(spark, data_dir), [row for row in counts if row[3]]
    )
    assert_same_rows(
        plans.scan_sqlite_schema(spark, data_dir),
        [
            (src.object_name, src.subject_id, table, column)
            for src in valid_exports
            for table, columns in src.columns.items()
            for column in columns
        ],
    )


def test_schema_drift_report(spark, data_dir):
    expected = []
    for src in read_valid_exports(data_dir):
        for table in TABLES:
            source_cols = src.columns.get(table.name, [])
            matched = [name for name in table.columns if name in source_cols]
            missing = [name for name in table.columns if name not in source_cols]
            dropped = sorted(set(source_cols) - set(matched))
            state = (
                "absent"
                if not source_cols
                else "unusable" if not matched else "partial" if missing else "complete"
            )
            expected.append(
                (
                    src.object_name,
                    table.name,
                    state,
                    *map(",".join, (matched, missing, dropped)),
                )
            )
    assert_same_rows(plans.schema_drift_report(spark, data_dir), expected)


@pytest.mark.parametrize("table", [table.name for table in TABLES])
def test_scan_sqlite_table(spark, awkward_dir, table):
    expected = [
        (src.object_name, src.subject_id, *row)
        for src in read_valid_exports(awkward_dir)
        for row in src.rows.get(table, [])
    ]
    assert expected
    assert_same_rows(plans.scan_sqlite_table(spark, awkward_dir, table), expected)


def test_scan_sqlite_table_rejects_non_source_tables(spark, awkward_dir):
    with pytest.raises(ValueError, match="not a source table"):
        plans.scan_sqlite_table(spark, awkward_dir, "sqlite_master")


def test_sqlite_views_are_not_executed(spark):
    infinite_sql = "WITH RECURSIVE n(count) AS (SELECT 1 UNION ALL SELECT count FROM n) SELECT * FROM n"
    archives = create_exports_df(
        spark,
        export(
            "a", 1, build_archive(f"CREATE VIEW steps_record_table AS {infinite_sql}")
        ),
    )
    assert sqlite.scan_sqlite_table(archives, "steps_record_table").count() == 0


def test_database_with_truncated_last_page_is_invalid(spark):
    db_bytes = database(steps_record_table=("count", [(1,), (2,)]))
    archives = create_exports_df(
        spark, export("a", 1, zipped(("cut_export.db", db_bytes[:-1])))
    )
    assert "cut short" in sqlite.inspect_archives(archives).first().error


def test_archive_corrupted_after_validation_fails_job(spark):
    archives = create_exports_df(spark, export("a", 1, b"broken")).selectExpr(
        "*", f"{TABLES[0].bit} AS supplies"
    )
    with pytest.raises(PythonException, match="unreadable ZIP"):
        sqlite.decode_archives(archives, TABLES).collect()


def test_large_database_is_read_with_bounded_memory():
    filler_sql = "CREATE TABLE filler AS SELECT zeroblob(100000000) AS bytes;"
    content = io.BytesIO(
        zipped(
            (
                "big_export.db",
                database(filler_sql, steps_record_table=("count", [(1,), (2,)])),
            )
        )
    )
    tracemalloc.start()
    try:
        with closing(sqlite._Database(content)) as db:
            assert db.row_counts == {"steps_record_table": 2}
        assert tracemalloc.get_traced_memory()[1] < 10_000_000
    finally:
        tracemalloc.stop()


def test_unzip_propagates_disk_full_error():
    def raise_disk_full(_: bytes) -> None:
        raise OSError("no space left")

    with pytest.raises(OSError, match="no space"):
        sqlite._unzip(
            io.BytesIO(zipped(("a_export.db", b"bytes"))), "_export.db", raise_disk_full
        )


def test_device_app_inventory(spark, data_dir):
    subjects_by_item = defaultdict(list)
    for kind, table in (
        ("app", "application_info_table"),
        ("device", "device_info_table"),
    ):
        for subject, _, origin, name, *_ in get_expected_current_rows(data_dir, table):
            subjects_by_item[kind, origin, name].append(subject)
    expected = [
        (*key, len(set(subjects)), len(subjects))
        for key, subjects in subjects_by_item.items()
    ]
    assert_same_rows(plans.device_app_inventory(spark, data_dir), expected)


def test_daily_speed_cadence(spark, data_dir):
    daily_values = defaultdict(lambda: ([], []))
    for metric_index, table in enumerate(
        ("speed_record_table", "steps_cadence_record_table")
    ):
        for subject, _, value, ms in get_expected_current_rows(data_dir, table):
            day = None if ms is None else date(1970, 1, 1) + timedelta(ms // DAY_MS)
            daily_values[subject, day][metric_index].extend(
                [] if value is None else [value]
            )
    expected = [
        (
            *key,
            *(
                agg_fn(values) if values else None
                for values in metrics
                for agg_fn in (fmean, max)
            ),
        )
        for key, metrics in daily_values.items()
    ]
    assert_same_rows(plans.daily_speed_cadence(spark, data_dir), expected)
