"""Tests for partitioned table storage and scratch directories."""

from __future__ import annotations

import shutil
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from pulselake.functions.time import WEEK_MS
from pulselake.operators.spans import filter_overlapping_spans
from pulselake.sources.scratch import Scratch, get_scratch_root
from pulselake.sources.store import PartitionedTable, insert_if_absent
from tests.compare import assert_same_rows
from tests.stored import snapshot_file_metadata, stored_rows

SCHEMA = "subject_id string, ms bigint, value bigint"
KEY_COLUMNS = ["subject_id", "ms"]


@pytest.fixture
def table(spark, tmp_path) -> PartitionedTable:
    target = PartitionedTable.by_time(
        spark, str(tmp_path), SCHEMA, F.col("ms"), hours=168
    )
    target.upsert(
        spark.createDataFrame(
            [("a", 0, 1), (None, 0, 1), ("b", 0, 1), ("a", WEEK_MS, 1)], SCHEMA
        ),
        KEY_COLUMNS,
    )
    return target


def test_upsert_rewrites_only_affected_partitions(spark, table, tmp_path):
    unaffected_files = snapshot_file_metadata(tmp_path / "period_of_168h=1")
    table.upsert(
        spark.createDataFrame([("a", 0, 2), (None, 0, 2), ("a", -1, 2)], SCHEMA),
        KEY_COLUMNS,
    )
    assert_same_rows(
        table.read(),
        [("a", 0, 2), (None, 0, 2), ("a", -1, 2), ("b", 0, 1), ("a", WEEK_MS, 1)],
    )
    assert snapshot_file_metadata(tmp_path / "period_of_168h=1") == unaffected_files
    assert not list((tmp_path / "_redo").iterdir())


def test_deleting_last_row_empties_partition(spark, table):
    deleted_df = spark.createDataFrame([("a", WEEK_MS, None)], SCHEMA)
    table.replace(deleted_df.select(*KEY_COLUMNS), deleted_df.limit(0))
    assert_same_rows(table.read(), [("a", 0, 1), (None, 0, 1), ("b", 0, 1)])


def test_interrupted_partition_swap_preserves_other_keys(
    spark, table, tmp_path, monkeypatch
):
    def delete_partition_and_fail(*_):
        shutil.rmtree(tmp_path / "period_of_168h=0")
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(PartitionedTable, "_publish", delete_partition_and_fail)
        table.upsert(spark.createDataFrame([("a", 0, 2)], SCHEMA), KEY_COLUMNS)

    for subject in ("a", None):
        table.upsert(spark.createDataFrame([(subject, 0, 3)], SCHEMA), KEY_COLUMNS)
    assert_same_rows(
        table.read(), [("a", 0, 3), (None, 0, 3), ("b", 0, 1), ("a", WEEK_MS, 1)]
    )


def test_reopened_table_keeps_original_bucket_count(spark, tmp_path):
    for num_buckets in (2, 5):
        df = spark.createDataFrame(
            [(f"{subject:03}", 0, num_buckets) for subject in range(20)], SCHEMA
        )
        PartitionedTable.by_hash(
            spark, str(tmp_path), SCHEMA, buckets=num_buckets
        ).upsert(df, KEY_COLUMNS)
    assert sorted(path.name for path in tmp_path.glob("bucket*")) == [
        "bucket_of_2=0",
        "bucket_of_2=1",
    ]
    assert_same_rows(stored_rows(tmp_path), df)


def test_reopened_table_keeps_granularity_and_finds_overlapping_partitions(
    spark, table
):
    reopened = PartitionedTable.by_time(spark, table.path, SCHEMA, F.col("ms"), hours=1)
    for start, end, expected in [
        (-5, -1, set()),
        (-5, 0, {0}),
        (5, 9 * WEEK_MS, {0, 1}),
        (WEEK_MS, WEEK_MS, {1}),
    ]:
        assert (
            reopened.periods_reached(
                spark.createDataFrame([("a", start, end)], SCHEMA), "ms", "value"
            )
            == expected
        )


def test_upserting_new_keys_does_not_rewrite_existing_files(spark, table, tmp_path):
    before = {
        path: metadata
        for path, metadata in snapshot_file_metadata(tmp_path).items()
        if path.suffix == ".parquet"
    }
    table.upsert(spark.createDataFrame([("c", 0, 2)], SCHEMA), KEY_COLUMNS)
    assert (
        before.items() < snapshot_file_metadata(tmp_path).items()
        and table.read().count() == 5
    )


def test_files_from_aborted_append_are_never_committed(spark, table, tmp_path):
    completed_task_dir = (
        tmp_path / "_temporary" / "0" / "task_202401010000_0001_m_000000"
    )
    shutil.copytree(
        tmp_path / "period_of_168h=1", completed_task_dir / "period_of_168h=2"
    )
    table.upsert(spark.createDataFrame([("c", 0, 2)], SCHEMA), KEY_COLUMNS)
    assert table.read().count() == 5


def test_interrupted_compaction_is_completed_by_next_writer(
    spark, tmp_path, monkeypatch
):
    def open_table() -> PartitionedTable:
        return PartitionedTable.by_hash(spark, str(tmp_path), SCHEMA, buckets=1)

    def fail_publish(*_):
        raise InterruptedError

    rows = [(str(subject), 0, 1) for subject in range(40)]
    open_table().upsert(spark.createDataFrame(rows, SCHEMA), KEY_COLUMNS)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(PartitionedTable, "_publish", fail_publish)
        open_table().compact(4)
    open_table().upsert(
        spark.createDataFrame([("0", 0, 2), ("new", 0, 2)], SCHEMA), KEY_COLUMNS
    )
    open_table().compact()
    assert_same_rows(open_table().read(), [("0", 0, 2), ("new", 0, 2), *rows[1:]])
    assert len(list(tmp_path.glob("bucket_of_4=*/*.parquet"))) == 4


def test_range_lookup_near_epoch_reads_only_nearby_spans(spark, tmp_path):
    table = PartitionedTable.by_span(spark, str(tmp_path), SCHEMA, "ms", "value")
    nearby_spans = [("a", -5, 5), ("a", 7, 3000 * WEEK_MS), ("a", 8, 9), ("b", 0, 9)]
    later_spans = [
        ("a", week * WEEK_MS, week * WEEK_MS + 1) for week in range(2800, 2810)
    ]
    table.upsert(
        spark.createDataFrame(nearby_spans + later_spans, SCHEMA),
        [*KEY_COLUMNS, "value"],
    )
    ranges_df = spark.sql("SELECT 'a' AS subject_id, 5L AS from_ms, 7L AS to_ms")
    assert_same_rows(table.read_near(ranges_df), nearby_spans)
    assert_same_rows(
        filter_overlapping_spans(table.read(), "ms", "value", ranges_df),
        nearby_spans[:2],
    )


def test_insert_if_absent_skips_existing_keys(spark, tmp_path):
    for rows in ([("a", 0, 1)], [("a", 0, 2), ("b", 0, 2)]):
        insert_if_absent(
            spark.createDataFrame(rows, SCHEMA), str(tmp_path / "log"), KEY_COLUMNS
        )
    assert_same_rows(stored_rows(tmp_path), [("a", 0, 1), ("b", 0, 2)])


def test_scratch_uses_checkpoint_dir_and_removes_only_its_own_files(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    before = snapshot_file_metadata(checkpoint_dir)
    with Scratch(spark) as scratch:
        assert scratch.keep(spark.range(3)).count() == 3
        assert snapshot_file_metadata(checkpoint_dir).keys() > before.keys()
    assert snapshot_file_metadata(checkpoint_dir) == before


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_scratch_requires_checkpoint_dir_on_cluster(master):
    fake_spark = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_root(fake_spark)
