"""Test landing archives in the raw zone and reading them back."""

from __future__ import annotations

import os

import pytest

from pulselake.ingest.loader import ingest_exports
from pulselake.ingest.reports import archive_manifest
from pulselake.sources import raw_zone
from pulselake.sources.tables import read_table
from tests.compare import assert_same_rows
from tests.exports import export, create_exports_df, build_steps_archive
from tests.stored import snapshot_file_metadata

SUBJECTS = [
    "007",
    "",
    "@",
    "..",
    "../../out",
    "_hidden",
    ".hidden",
    "a b+c%41",
    "x=1",
    "日記",
    "a:*[b]",
]


def test_subject_ids_round_trip_without_path_traversal(spark, tmp_path):
    root = tmp_path / "deep" / "raw zone"
    exports = [
        export(subject, 5, f"bytes of {subject}".encode()) for subject in SUBJECTS
    ]
    report = raw_zone.land_archives(
        create_exports_df(spark, *exports), str(root)
    ).collect()

    assert all(row.copied for row in report)
    assert [
        (path.parent.parent, path.name) for path in snapshot_file_metadata(tmp_path)
    ] == [(root, "5.zip")] * len(SUBJECTS)
    assert (root / "007" / "5.zip").read_bytes() == b"bytes of 007"
    assert_same_rows(
        raw_zone.scan_archives(spark, str(root)).drop("size_bytes"), exports
    )
    expected_listing = [(*row[:3], len(row[3])) for row in exports]
    assert_same_rows(
        raw_zone.list_exports(spark, str(root)).drop("path"), expected_listing
    )


def test_land_archives_does_not_overwrite_existing_files(spark, tmp_path):
    raw_zone.land_archives(
        create_exports_df(spark, export("a", 1, b"first")), str(tmp_path)
    ).collect()
    metadata_before = snapshot_file_metadata(tmp_path)
    [report] = raw_zone.land_archives(
        create_exports_df(spark, export("a", 1, b"other")), str(tmp_path)
    ).collect()
    assert not report.copied
    assert snapshot_file_metadata(tmp_path) == metadata_before


def test_ingest_reports_status_of_every_non_hidden_file(spark, tmp_path):
    subject_dir = tmp_path / "raw" / "007"
    subject_dir.mkdir(parents=True)
    for name, content in {
        "1.zip": build_steps_archive(1),
        "2.zip": b"",
        "3.ZIP": b"x",
        ".unfinished.part": b"x",
    }.items():
        (subject_dir / name).write_bytes(content)

    report_df = ingest_exports(
        spark, str(subject_dir.parent), str(tmp_path / "out"), database=None
    )
    assert_same_rows(
        report_df.select("object_name", "status"),
        [("007/1.zip", "success"), ("007/2.zip", "error"), ("007/3.ZIP", "ignored")],
    )
    manifest_df = archive_manifest(
        raw_zone.list_exports(spark, str(subject_dir.parent))
    )
    assert_same_rows(
        manifest_df.filter("is_latest").select("file_name", "size_bytes"),
        [("2.zip", 0)],
    )


def test_overwritten_file_is_reloaded(spark, tmp_path):
    archive_path = tmp_path / "raw" / "a" / "export.zip"
    archive_path.parent.mkdir(parents=True)
    for count in (1, 2):
        archive_path.write_bytes(build_steps_archive(count))
        os.utime(archive_path, (count, count))
        ingest_exports(
            spark, str(tmp_path / "raw"), str(tmp_path / "out"), database=None
        )
        assert_same_rows(
            read_table(spark, str(tmp_path / "out"), "steps_record_table").select(
                "count"
            ),
            [(count,)],
        )


def test_list_exports_raises_on_missing_raw_zone(spark, tmp_path):
    with pytest.raises(ValueError, match="does not exist"):
        raw_zone.list_exports(spark, str(tmp_path / "typo"))
