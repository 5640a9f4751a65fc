"""Test the loader and the jobs built on it against a sequential load of the same archives."""

from __future__ import annotations

from collections import defaultdict
from datetime import date, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from pulselake.functions.time import DAY_MS
from pulselake.ingest import changes, loader, snapshots, staging
from pulselake.ingest.warehouse import Warehouse, project_columns
from pulselake.plans import ingest as plans
from pulselake.plans import monitoring
from pulselake.plans.assistant import run_sql
from pulselake.plans.deliveries import LAND_CHANGED_EXPORTS_SQL
from pulselake.registry import (
    ACTIVE_CALORIES,
    STEPS,
    TABLES,
    WEIGHT,
    resolve_source_table,
)
from pulselake.sources.tables import read_input
from tests.compare import assert_same_rows, connect_duckdb
from tests.exports import (
    export,
    create_exports_df,
    read_exports,
    read_valid_exports,
    build_steps_archive,
    suppliers,
    read_table_rows,
)
from tests.stored import (
    assert_warehouse_matches_exports,
    snapshot_file_metadata,
    stored_rows,
)

WEIGHT_TABLE_DATA = {"weight_record_table": ("row_id, time, weight", [(1, 5, 70.5)])}


def read_step_counts(warehouse: Warehouse) -> list[tuple]:
    return sorted(
        (row.subject_id, row["count"])
        for row in warehouse.table(STEPS).read().collect()
    )


def test_ingest_reports_stores_registers_and_quarantines(spark, data_dir, tmp_path):
    exports = read_exports(data_dir)
    database = f"loaded_{tmp_path.name}"
    report = plans.ingest_exports(spark, data_dir, str(tmp_path), database).collect()

    def get_expected_outcome(archive) -> tuple:
        if archive.rows is not None:
            return "success", ",".join(archive.processed_tables)
        return "error" if archive.is_archive else "ignored", None

    assert_same_rows(
        [row[:4] for row in report],
        [
            (archive.object_name, archive.subject_id, *get_expected_outcome(archive))
            for archive in exports
        ],
    )
    assert {row.message for row in report if row.status != "error"} == {
        None,
        "not a zip file",
    }
    failures = [
        (row.object_name, row.message) for row in report if row.status == "error"
    ]
    assert all(message for _, message in failures)
    assert_same_rows(
        Warehouse(spark, str(tmp_path)).quarantined().select("object_name", "error"),
        failures,
    )
    assert_same_rows(
        plans.quarantine_failures(spark, data_dir).select("object_name", "error"),
        failures,
    )

    assert_warehouse_matches_exports(tmp_path, read_valid_exports(data_dir))
    assert_same_rows(
        spark.table(f"{database}.{STEPS.name}"),
        stored_rows(tmp_path / "parquet" / STEPS.name),
    )
    energy_df = spark.table(f"{database}.active_calories_burned_record_table")
    assert (
        energy_df.count()
        and energy_df.filter("energy IS DISTINCT FROM active_calories_burned").isEmpty()
    )

    metadata_before = snapshot_file_metadata(tmp_path)
    assert_same_rows(
        plans.ingest_exports(spark, data_dir, str(tmp_path), database), report
    )
    assert snapshot_file_metadata(tmp_path) == metadata_before


def test_load_replaces_only_incoming_subjects_and_tables(
    spark, tmp_path, scalable_writes
):
    warehouse = Warehouse(spark, str(tmp_path), "replaced_subjects", buckets=1)
    first_batch = [
        export("007", 10, build_steps_archive(1, 2, 3, **WEIGHT_TABLE_DATA)),
        export("7", 10, build_steps_archive(4, 4)),
    ]
    loader.load_new_archives(create_exports_df(spark, *first_batch), warehouse)
    assert spark.table("replaced_subjects.steps_record_table").count() == 5

    second_batch = [
        export(
            "007",
            20,
            build_steps_archive(9, weight_record_table=("row_id, time, weight", [])),
        ),
        export("007", 30, b"broken"),
        export("7", 5, build_steps_archive(8, **WEIGHT_TABLE_DATA)),
    ]
    loader.load_new_archives(create_exports_df(spark, *second_batch), warehouse)
    assert read_step_counts(warehouse) == [("007", 9), ("7", 4), ("7", 4)]
    assert_same_rows(
        warehouse.table(WEIGHT).read(), [("007", 1, 5, 70.5), ("7", 1, 5, 70.5)]
    )
    assert spark.table("replaced_subjects.steps_record_table").count() == 3


def test_incremental_load_rewrites_only_affected_files(spark, tmp_path):
    def load_subject(subject: str) -> set:
        loader.load_new_archives(
            create_exports_df(spark, export(subject, 1, build_steps_archive(5))),
            warehouse,
        )
        return snapshot_parquet_files()

    def snapshot_parquet_files() -> set:
        return {
            metadata
            for path, metadata in snapshot_file_metadata(tmp_path / "parquet").items()
            if path.suffix == ".parquet"
        }

    warehouse = Warehouse(spark, str(tmp_path), None)
    warehouse.replace_table(
        spark.range(200_000).selectExpr(
            "string(id % 500) subject_id", "-id start_time"
        ),
        STEPS,
    )
    files_before = snapshot_parquet_files()
    assert (
        len(files_before) == 8
        and files_before < load_subject("newcomer")
        and len(files_before - load_subject("7")) == 1
    )
    assert warehouse.table(STEPS).read().count() == 200_000 - 400 + 2
    for path in (tmp_path / "parquet").rglob("*.parquet"):
        start_times = pq.ParquetFile(path).read()["start_time"].to_pylist()
        assert start_times == sorted(start_times)


def test_load_replaces_views_and_validates_database_before_writing(
    spark, awkward_dir, tmp_path
):
    [[count]] = run_sql(
        spark, awkward_dir, "SELECT count(*) FROM steps_record_table", "viewed"
    ).collect()
    assert (
        plans.replace_table(
            spark, awkward_dir, str(tmp_path / "first"), "viewed"
        ).count()
        == count
    )
    with pytest.raises(ValueError, match="another database"):
        plans.ingest_exports(spark, awkward_dir, str(tmp_path / "second"), "viewed")
    assert not (tmp_path / "second").exists()


@pytest.mark.parametrize(
    "columns", ["5D AS energy", "5D AS energy, double(NULL) AS active_calories_burned"]
)
def test_active_calories_falls_back_to_energy_column(spark, columns):
    projected_df = project_columns(
        spark.sql(f"SELECT 'a' AS subject_id, {columns}"), ACTIVE_CALORIES
    )
    assert projected_df.first().asDict() == {
        "subject_id": "a",
        "active_calories_burned": 5.0,
    }


def test_large_load_groups_archives_instead_of_shuffling_rows(
    spark, sample_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(staging, "ROWS_PER_FILE", 40)
    warehouse = Warehouse(spark, str(tmp_path), None, buckets=5)
    exports_df = read_input(spark, sample_dir, "export_archives")
    cutoff_ms = read_exports(sample_dir)[50].modified_ms

    loader.load_new_archives(exports_df.filter(f"modified_ms < {cutoff_ms}"), warehouse)
    files = list((tmp_path / "parquet" / TABLES[0].name).rglob("*.parquet"))
    assert 5 < len(files) < 5 + spark.sparkContext.defaultParallelism
    loader.load_new_archives(exports_df, warehouse)
    assert_warehouse_matches_exports(tmp_path, read_valid_exports(sample_dir))


def test_load_interrupted_between_tables_resumes_on_next_run(spark, tmp_path):
    class FailingWarehouse(Warehouse):
        def replace_table(self, df, table, *args):
            if table is WEIGHT:
                raise InterruptedError
            super().replace_table(df, table, *args)

    warehouse = Warehouse(spark, str(tmp_path), None)
    initial_exports = [
        export("a", 1, build_steps_archive(1, 1)),
        export("b", 1, build_steps_archive(5)),
    ]
    loader.load_new_archives(create_exports_df(spark, *initial_exports), warehouse)

    exports_df = create_exports_df(
        spark,
        *initial_exports,
        export("a", 2, build_steps_archive(2, **WEIGHT_TABLE_DATA)),
    )
    with pytest.raises(InterruptedError):
        loader.load_new_archives(
            exports_df, FailingWarehouse(spark, str(tmp_path), None)
        )
    assert read_step_counts(warehouse) == [("a", 2), ("b", 5)]
    assert warehouse.table(WEIGHT).read().count() == 0
    assert warehouse.ledger().read().count() == 2

    assert_same_rows(
        loader.resume_ingest(exports_df, warehouse),
        [
            ("a", STEPS.name, "a/2.zip", 2, 1, "replaced"),
            ("a", WEIGHT.name, "a/2.zip", 0, 1, "added"),
            ("b", STEPS.name, "b/1.zip", 1, 1, "kept"),
        ],
    )


def test_processed_archives_are_not_reopened(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path), None)
    exports_df = create_exports_df(
        spark, export("a", 1, build_steps_archive(1)), export("b", 1, b"broken")
    )
    loader.load_new_archives(exports_df, warehouse)
    loader.load_new_archives(
        exports_df.selectExpr("* EXCEPT (content)", "'file:/no/such/file' AS path"),
        warehouse,
    )
    assert read_step_counts(warehouse) == [("a", 1)]


def test_older_archives_are_opened_only_for_missing_tables(spark, tmp_path):
    contents = {
        "a/1.zip": None,
        "a/2.zip": build_steps_archive(1),
        "b/1.zip": build_steps_archive(2),
        "b/2.zip": b"broken",
    }
    for name, content in contents.items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        if content:
            (tmp_path / name).write_bytes(content)
    rows = [
        (name, name[0], int(name[2]), f"file:{tmp_path}/{name}") for name in contents
    ]
    exports_df = spark.createDataFrame(
        rows, "object_name string, subject_id string, modified_ms bigint, path string"
    )
    assert_same_rows(
        snapshots.find_latest_sources(exports_df, [STEPS]).select("object_name"),
        [("a/2.zip",), ("b/1.zip",)],
    )


def test_register_rejects_database_owned_by_another_warehouse(spark, tmp_path):
    Warehouse(spark, str(tmp_path / "it's one"), "taken").register([STEPS])
    Warehouse(spark, str(tmp_path / "it's one"), "taken").register([STEPS])
    with pytest.raises(ValueError, match="another database"):
        Warehouse(spark, str(tmp_path / "other"), "taken").register([STEPS])


def test_parquet_conversion_round_trips_values_and_overwrites_existing_data(
    spark, data_dir, tmp_path
):
    Warehouse(spark, str(tmp_path)).replace_table(
        spark.sql("SELECT 'earlier' AS subject_id, 1L AS row_id"), STEPS
    )
    result_df = plans.convert_exports_to_parquet(spark, data_dir, str(tmp_path))
    expected = [
        {
            "subject_id": subject,
            "table_name": table,
            **dict(zip(resolve_source_table(table).columns, row)),
        }
        for (subject, table), archive in suppliers(read_valid_exports(data_dir)).items()
        for row in archive.rows[table]
    ]
    assert set(result_df.columns) == {
        "subject_id",
        "table_name",
        *(name for table in TABLES for name in table.columns),
    }
    assert_same_rows(
        result_df, [tuple(map(row.get, result_df.columns)) for row in expected]
    )
    for table in TABLES:
        for path in Path(tmp_path, "parquet", table.name).rglob("*.parquet"):
            parquet_file = pq.ParquetFile(path)
            assert parquet_file.schema.names == ["subject_id", *table.columns]
            assert parquet_file.metadata.row_group(0).column(0).compression == "ZSTD"


def test_replace_subject_rows_is_idempotent(spark, data_dir, tmp_path):
    latest_archives = {
        subject: archive
        for (subject, table), archive in suppliers(read_valid_exports(data_dir)).items()
        if table == STEPS.name
    }
    expected = [
        (subject, *row, archive.object_name)
        for subject, archive in latest_archives.items()
        for row in archive.rows[STEPS.name]
    ]
    expected += [
        (row["subject_id"], *map(row.get, STEPS.columns), None)
        for row in read_table_rows(data_dir, "interval_records")
        if row["table_name"] == STEPS.name and row["subject_id"] not in latest_archives
    ]
    for _ in range(2):
        assert_same_rows(
            plans.replace_subject_rows(
                spark, data_dir, str(tmp_path), f"merged_{tmp_path.name}"
            ),
            expected,
        )


def test_sync_loads_only_landed_archives(spark, data_dir, tmp_path):
    landed_names = {
        row[4]
        for row in connect_duckdb(data_dir).execute(LAND_CHANGED_EXPORTS_SQL).fetchall()
    }
    loaded_archives = [
        archive
        for archive in read_valid_exports(data_dir)
        if archive.object_name in landed_names
    ]
    step_counts = defaultdict(list)
    for (subject, table), archive in suppliers(loaded_archives).items():
        for _, start, _, count in archive.rows[table] if table == STEPS.name else []:
            day = (
                None if start is None else date(1970, 1, 1) + timedelta(start // DAY_MS)
            )
            step_counts[subject, day, archive.object_name] += (
                [] if count is None else [count]
            )

    result_df = plans.sync_exports_to_daily_steps(
        spark, data_dir, str(tmp_path), f"synced_{tmp_path.name}"
    )
    assert_same_rows(
        result_df,
        [
            (subject_id, day, sum(steps) if steps else None, name)
            for (subject_id, day, name), steps in step_counts.items()
        ],
    )
    assert_warehouse_matches_exports(tmp_path, loaded_archives)
    quarantined_names = [
        row.object_name
        for row in Warehouse(spark, str(tmp_path)).quarantined().collect()
    ]
    assert sorted(quarantined_names) == sorted(
        landed_names - {None} - {archive.object_name for archive in loaded_archives}
    )


def test_merge_snapshot_changes_is_idempotent_and_matches_latest_snapshot(
    spark, data_dir, tmp_path
):
    expected_changes = []
    latest_snapshots = defaultdict(dict)
    for archive in read_valid_exports(data_dir):
        if archive.rows.get(STEPS.name) and "row_id" in archive.columns[STEPS.name]:
            old_rows = latest_snapshots[archive.subject_id]
            new_rows = {row[0]: row[1:] for row in archive.rows[STEPS.name]}
            for row_id, values in (old_rows | new_rows).items():
                if old_rows.get(row_id) != new_rows.get(row_id):
                    change_type = (
                        "insert"
                        if row_id not in old_rows
                        else "update" if row_id in new_rows else "delete"
                    )
                    expected_changes.append(
                        (
                            archive.object_name,
                            row_id,
                            archive.subject_id,
                            change_type,
                            *values,
                        )
                    )
            latest_snapshots[archive.subject_id] = new_rows
    expected_rows = [
        (subject, row_id, *values)
        for subject, rows in latest_snapshots.items()
        for row_id, values in rows.items()
    ]

    for _ in range(2):
        assert_same_rows(
            plans.merge_snapshot_changes(spark, data_dir, str(tmp_path)),
            expected_changes,
        )
        assert_same_rows(stored_rows(tmp_path / "parquet" / STEPS.name), expected_rows)


def test_diff_snapshots_rejects_table_without_row_id(spark):
    with pytest.raises(ValueError, match="no row_id"):
        changes.diff_snapshots(
            create_exports_df(spark), resolve_source_table("speed_record_table")
        )


@pytest.mark.parametrize("folder", ["empty", "warehouse/parquet/weight_record_table"])
def test_freshness_status_raises_on_missing_steps_table(spark, tmp_path, folder):
    (tmp_path / folder).mkdir(parents=True)
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        monitoring.freshness_status(spark, str(tmp_path / Path(folder).parts[0]))
