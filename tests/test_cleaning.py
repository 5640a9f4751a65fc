"""Test the cleaning job against a row-by-row reference implementation and a worked example."""

from __future__ import annotations

import re
from pathlib import Path

import pytest
from pyarrow import parquet
from pyspark.sql import DataFrameWriter

from pulselake.functions.time import to_millis
from pulselake.ingest.cleaning import EARLIEST_VALID_TIME, clean_tables
from pulselake.ingest.warehouse import Warehouse
from pulselake.plans.cleaning import clean_health_tables
from pulselake.plans.defaults import NOW
from pulselake.registry import (
    DISTANCE,
    ROUTE_POINTS,
    SLEEP_SESSIONS,
    SLEEP_STAGES,
    WORKOUTS,
)
from pulselake.sources.tables import TABLES_BY_FILE
from tests.compare import assert_same_rows
from tests.exports import read_table_rows
from tests.stored import snapshot_file_metadata, stored_rows

FIRST = to_millis(EARLIEST_VALID_TIME)
LAST = to_millis(NOW)


def compute_reference_outcomes(data_dir: str) -> list[tuple]:
    outcomes, canonical_keys, seen = [], {}, {}
    for file, tables in TABLES_BY_FILE.items():
        for row in sorted(
            read_table_rows(data_dir, file), key=lambda row: row.get("row_id", 0)
        ):
            for table in (
                table for table in tables if table.name == row.get("table_name", file)
            ):
                subject = row["subject_id"]
                time = row[table.time]
                end = row.get(table.end)
                row |= {
                    name: row[alias]
                    for name, alias in table.other_names.items()
                    if row[name] is None
                }
                parent_key = canonical_keys.get(
                    (subject, table.parent, row.get("parent_key"))
                )
                row |= {} if parent_key is None else {"parent_key": parent_key}
                dedup_key = (
                    subject,
                    table.name,
                    *(row[name] for name in table.columns if name != "row_id"),
                )
                if time is None or not FIRST <= time <= LAST:
                    outcome = "no time" if time is None else "wrong clock"
                elif end is not None and end < time:
                    outcome = "reversed"
                elif table.parent and parent_key is None:
                    outcome = "orphan"
                else:
                    outcome = "repeat" if dedup_key in seen else "kept"
                    canonical_keys[subject, table.name, row[table.key]] = (
                        seen.setdefault(dedup_key, row[table.key])
                    )
                outcomes.append((subject, table.name, row[table.key], time, outcome))
    return outcomes


def test_cleaning_matches_reference_and_is_idempotent(spark, sample_dir, tmp_path):
    expected = compute_reference_outcomes(sample_dir)
    metadata_before = snapshot_file_metadata(Path(sample_dir))
    assert len({row[-1] for row in expected}) == 6
    assert_same_rows(clean_health_tables(spark, sample_dir, str(tmp_path)), expected)
    assert_same_rows(
        clean_health_tables(spark, str(tmp_path)),
        [row for row in expected if row[-1] == "kept"],
    )
    assert snapshot_file_metadata(Path(sample_dir)) == metadata_before
    with pytest.raises(ValueError, match="of their own"):
        clean_health_tables(spark, str(tmp_path), f"{tmp_path}/")


def test_remaps_children_of_duplicate_parent_and_rerun_adds_no_rows(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("pulselake.ingest.cleaning.COPIES_PER_ARRAY", 2)
    sessions = [
        ("a", 2, FIRST, None),
        ("a", 1, FIRST, None),
        ("a", 3, LAST + 1, None),
        ("b", 2, LAST, LAST),
    ]
    stages = [
        *[("a", 2, 5, FIRST, LAST)] * 5,
        ("a", 1, 5, FIRST, LAST),
        ("a", 3, 5, FIRST, LAST),
        ("a", 2, 5, None, 0),
    ]
    rows_by_table = {SLEEP_STAGES: stages, SLEEP_SESSIONS: sessions}
    for _ in range(2):
        dfs = {
            table: spark.createDataFrame(rows, table.schema)
            for table, rows in rows_by_table.items()
        }
        clean_tables(dfs, Warehouse(spark, str(tmp_path), None), latest=NOW)

    assert_same_rows(
        stored_rows(tmp_path / "parquet"), [sessions[1], sessions[3], stages[5]]
    )
    assert_same_rows(
        stored_rows(tmp_path / "quarantine"),
        [
            (*sessions[0], "repeat"),
            (*sessions[2], "wrong clock"),
            *[("a", 1, 5, FIRST, LAST, "repeat")] * 5,
            ("a", 3, 5, FIRST, LAST, "orphan"),
            ("a", 1, 5, None, 0, "no time"),
        ],
    )


def clean_rows(spark, output_dir: Path, rows_by_table: dict) -> None:
    dfs = {
        table: spark.createDataFrame(rows, table.schema)
        for table, rows in rows_by_table.items()
    }
    clean_tables(dfs, Warehouse(spark, str(output_dir), None), latest=NOW)


def test_valid_rows_are_shuffled_once(spark, tmp_path, monkeypatch, capsys):
    original_write = DataFrameWriter.parquet

    def explain_and_write(writer, path, *args, **kwargs):
        if "/quarantine/" not in path:
            writer._df.explain("formatted")
        original_write(writer, path, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", explain_and_write)
    workouts = [(f"s{i % 7}", i, FIRST + i, LAST, 1) for i in range(11_000)]
    points = [(f"s{i % 7}", i, FIRST + i, 1.0, 2.0, None) for i in range(11_000)]
    clean_rows(spark, tmp_path, {WORKOUTS: workouts, ROUTE_POINTS: points})

    exchange_inputs = re.findall(r"\) Exchange\nInput .*", capsys.readouterr().out)
    assert [
        sum(name in columns for columns in exchange_inputs)
        for name in ("exercise_type", "longitude")
    ] == [1, 1]
    assert_same_rows(stored_rows(tmp_path / "parquet"), workouts + points)


def test_duplicates_and_timestamp_skew_respect_task_row_limit(
    spark, tmp_path, monkeypatch
):
    original_write = DataFrameWriter.parquet
    file_row_counts = []

    def write_and_count(writer, path, *args, **kwargs):
        original_write(writer, path, *args, **kwargs)
        for file in Path(path).rglob("*.parquet"):
            rows = parquet.ParquetFile(file).read().to_pylist()
            if any(
                row.get("outcome") == "kept" and row.get("row_id", 0) >= 1000
                for row in rows
            ):
                file_row_counts.append(len(rows))

    monkeypatch.setattr(DataFrameWriter, "parquet", write_and_count)
    monkeypatch.setattr("pulselake.ingest.cleaning.ROWS_PER_TASK", 200)
    duplicates = [("a", i, FIRST, None, None) for i in range(1000)]
    same_time_rows = [("a", i, FIRST, None, float(i)) for i in range(1000, 2000)]
    signed_zeros = [("a", 2000, FIRST, None, 0.0), ("a", 2001, FIRST, None, -0.0)]
    clean_rows(spark, tmp_path, {DISTANCE: duplicates + same_time_rows + signed_zeros})

    assert max(file_row_counts) <= 200
    assert_same_rows(
        stored_rows(tmp_path / "parquet"),
        [duplicates[0], *same_time_rows, signed_zeros[0]],
    )
    assert_same_rows(
        stored_rows(tmp_path / "quarantine", "row_id", "outcome"),
        [(i, "repeat") for i in [*range(1, 1000), 2001]],
    )


def test_remaps_children_of_heavily_duplicated_parent(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("pulselake.ingest.cleaning.ROWS_PER_TASK", 20)
    monkeypatch.setattr("pulselake.ingest.cleaning.COPIES_PER_ARRAY", 7)
    sessions = [("a", i, FIRST, None) for i in range(50)]
    stages = [
        *(("a", key, 5, FIRST, LAST) for key in [*range(50), 99, 99, None]),
        ("a", 7, 4, FIRST, LAST),
    ]
    clean_rows(spark, tmp_path, {SLEEP_SESSIONS: sessions, SLEEP_STAGES: stages})

    assert_same_rows(
        stored_rows(tmp_path / "parquet"),
        [sessions[0], stages[0], ("a", 0, 4, FIRST, LAST)],
    )
    assert_same_rows(
        stored_rows(tmp_path / "quarantine"),
        [
            *((*session, "repeat") for session in sessions[1:]),
            *[(*stages[0], "repeat")] * 49,
            *((*stage, "orphan") for stage in stages[50:53]),
        ],
    )
