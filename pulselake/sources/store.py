"""Plain ZSTD-compressed Parquet tables with idempotent writes.

There is no transaction log. Each table supports one writer at a time. To recover from a failed job, rerun it.
"""

from __future__ import annotations

import math
import re
import secrets
import uuid
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager, nullcontext
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pulselake.functions.time import HOUR_MS, time_slot
from pulselake.operators.skew import prepare_skew_join_lookup
from pulselake.operators.spans import candidate_cells, span_cell
from pulselake.sources.files import (
    list_child_names,
    exists,
    make_folder,
    remove_temp_folder,
)

# Markers in a staged commit: staging is complete; partitions the commit empties; published by a later run.
READY = "_ready"
EMPTIED = "_emptied"
RECOVERED = "_recovered"
WEEK_HOURS = 7 * 24
# Tables with at most this many rows are not worth splitting into buckets.
SINGLE_BUCKET_ROWS = 10_000


def column_names(schema: str) -> list[str]:
    return [column.split()[0] for column in schema.split(",")]


def empty_frame(spark: SparkSession, schema: str) -> DataFrame:
    """Return an empty DataFrame that the optimizer can prune from joins and unions."""
    return (
        spark.range(1)
        .select(F.inline(F.lit(None).cast(f"array<struct<{schema}>>")))
        .limit(0)
    )


def scan_parquet(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a table with its declared schema, or return an empty DataFrame if it does not exist."""
    if not exists(spark, path):
        return empty_frame(spark, schema)
    return spark.read.schema(schema).option("recursiveFileLookup", "true").parquet(path)


def write_parquet(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite the table at ``path`` and read it back."""
    rows.write.parquet(path, mode="overwrite", compression="zstd")
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def insert_if_absent(rows: DataFrame, path: str, key_cols: Sequence[str]) -> None:
    """Append only the rows whose key is not already in the table, making the call idempotent."""
    spark = rows.sparkSession
    if exists(spark, path):
        rows = rows.join(
            spark.read.schema(rows.schema).parquet(path), list(key_cols), "left_anti"
        )
    _append(rows.hint("rebalance"), path)


def _append(rows: DataFrame, path: str, partition_by: str | None = None) -> None:
    """Append ``rows`` using a random application attempt id.

    With the default id of 0, Hadoop would also commit leftover task output from a killed job.
    """
    writer = rows.write.option(
        "mapreduce.job.application.attempt.id", 1 + secrets.randbits(30)
    )
    writer.parquet(path, "append", partition_by, "zstd")


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` within the context. Lineage is preserved, so executor loss only causes recomputation."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def compute_bucket_count(rows: int) -> int:
    """Return a power-of-two bucket count. Bucket count and size both scale with the square root of the row count.

    This balances file count against the cost of rewriting a bucket: 16 for a million rows, 16,384 for a trillion.
    """
    return 2 ** math.ceil(math.log2(max(1, rows / SINGLE_BUCKET_ROWS)) / 2)


def _default_partition_hours(spark: SparkSession) -> int:
    return max(1, WEEK_HOURS * 8 // max(8, spark.sparkContext.defaultParallelism))


def _list_pending_commits(spark: SparkSession, path: str) -> list[str]:
    """List a table's commits that are fully staged but may not have been published."""
    commit_dirs = (
        f"{path}/_redo/{name}" for name in list_child_names(spark, f"{path}/_redo")
    )
    return [
        commit
        for commit in commit_dirs
        if exists(spark, f"{commit}/{READY}")
        and not exists(spark, f"{commit}/{RECOVERED}")
    ]


def _get_stored_partition_size(
    spark: SparkSession, path: str, scheme: str
) -> int | None:
    """Infer the bucket count or period length from directory names, so an existing table keeps its partitioning.

    The largest value is the current one, because a table can only be resized to more buckets.
    """
    names = (
        name
        for directory in (path, *_list_pending_commits(spark, path))
        for name in list_child_names(spark, directory)
    )
    return max(
        (
            int(match[1])
            for name in names
            if (match := re.match(rf"{scheme}_of_(\d+)", name))
        ),
        default=None,
    )


@dataclass(frozen=True, eq=False)
class PartitionedTable:
    """A partitioned Parquet table. New keys are appended; updating a key rewrites its partition."""

    spark: SparkSession
    path: str
    schema: str
    partition_name: str
    partition: Column
    period_ms: int | None = None
    hash_key: str | None = None
    sort_by: str | None = None

    @classmethod
    def by_hash(
        cls,
        spark: SparkSession,
        path: str,
        schema: str,
        key: str = "subject_id",
        buckets: int | None = None,
        sort_by: str | None = None,
    ) -> PartitionedTable:
        """Return a table hash-partitioned by ``key``. One partition per subject would create millions of small files.

        A new table gets ``buckets`` partitions, defaulting to one per four cores when its size is unknown. Files are
        sorted by ``sort_by``, so filters on that column can skip most Parquet pages.
        """
        default_buckets = math.ceil(spark.sparkContext.defaultParallelism / 4)
        table = cls(spark, path, schema, "", F.lit(0), hash_key=key, sort_by=sort_by)
        return table._with_buckets(
            _get_stored_partition_size(spark, path, "bucket")
            or buckets
            or default_buckets
        )

    @classmethod
    def by_time(
        cls,
        spark: SparkSession,
        path: str,
        schema: str,
        time_ms: Column,
        hours: int | None = None,
    ) -> PartitionedTable:
        """Return a table partitioned by ``time_ms``, so new rows do not affect historical partitions.

        A new table uses periods of ``hours``. The default shrinks as the cluster grows, from a week on eight cores to
        an hour on a thousand.
        """
        hours = (
            _get_stored_partition_size(spark, path, "period")
            or hours
            or _default_partition_hours(spark)
        )
        return cls(
            spark,
            path,
            schema,
            f"period_of_{hours}h",
            time_slot(time_ms, hours * HOUR_MS),
            hours * HOUR_MS,
        )

    @classmethod
    def by_span(
        cls, spark: SparkSession, path: str, schema: str, start_ms: str, end_ms: str
    ) -> PartitionedTable:
        """Return a table partitioned by each span's start and approximate duration, for use with ``read_near``."""
        hours = _get_stored_partition_size(
            spark, path, "span"
        ) or _default_partition_hours(spark)
        cell = span_cell(start_ms, end_ms, hours * HOUR_MS)
        return cls(spark, path, schema, f"span_of_{hours}h", cell, hours * HOUR_MS)

    def read(self) -> DataFrame:
        return scan_parquet(self.spark, self.path, self.schema)

    def partitions(self) -> set[int]:
        """Return the existing partition ids. Writers call this first, so it also recovers interrupted commits."""
        for staging_dir in _list_pending_commits(self.spark, self.path):
            self._publish(staging_dir)
            make_folder(self.spark, f"{staging_dir}/{RECOVERED}")
        return self._partitions_in(self.path)

    def partitions_of(self, rows: DataFrame) -> set[int]:
        """Return the existing partitions that ``rows`` map to. Collects at most one id per bucket or period."""
        existing_ids = self.partitions()
        return existing_ids and existing_ids & {
            partition_id
            for (partition_id,) in rows.select(self.partition).distinct().collect()
        }

    def periods_reached(self, rows: DataFrame, start_ms: str, end_ms: str) -> set[int]:
        """Return the existing periods of a time-partitioned table that overlap any row's span."""
        existing_ids = self.partitions()
        start_period = time_slot(start_ms, self.period_ms)
        if not existing_ids:
            return existing_ids
        # Collects at most one row per calendar period.
        ranges = (
            rows.groupBy(start_period)
            .agg(F.max(time_slot(end_ms, self.period_ms)))
            .collect()
        )
        return {
            period
            for period in existing_ids
            if any(low <= period <= high for low, high in ranges)
        }

    def read_near(self, ranges_df: DataFrame) -> DataFrame:
        """Read the partitions of a span-partitioned table that may overlap short ``from_ms`` to ``to_ms`` ranges."""
        existing_ids = self.partitions()
        cells = F.explode(candidate_cells("from_ms", "to_ms", self.period_ms))
        # Collects at most a few ids per calendar period.
        candidate_ids = existing_ids and existing_ids & {
            cell for (cell,) in ranges_df.select(cells).distinct().collect()
        }
        return self.read_partitions(candidate_ids)

    def read_partitions(self, partition_ids: Iterable[int]) -> DataFrame:
        paths = [
            self._folder(self.path, partition_id)
            for partition_id in sorted(partition_ids)
        ]
        if not paths:
            return empty_frame(self.spark, self.schema)
        return (
            self.spark.read.schema(self.schema)
            .option("recursiveFileLookup", "true")
            .parquet(*paths)
        )

    def overwrite(self, rows: DataFrame, grouped: bool = False) -> None:
        """Overwrite the whole table. Set ``grouped`` to skip the shuffle if ``rows`` are clustered by partition."""
        self._write(self._arranged(rows, grouped), self.path, "static")

    def upsert(self, rows: DataFrame, key_cols: Sequence[str]) -> None:
        """Insert ``rows``, replacing all existing rows with the same key."""
        with cached(rows) if self.partitions() else nullcontext():
            self.replace(rows.select(*key_cols), rows)

    def replace(
        self, keys_df: DataFrame, rows: DataFrame, grouped: bool = False
    ) -> None:
        """Delete the existing rows that match ``keys_df`` and insert ``rows``, each of which must match a key.

        Only partitions containing a matching row are rewritten; the remaining new rows are appended. The append runs
        before the rewrite is published, so a failure in between leaves duplicates until the rerun, but loses no data.
        """
        join_condition = [
            F.col(f"stored.{name}").eqNullSafe(F.col(f"changed.{name}"))
            for name in keys_df.columns
        ]
        changed_keys_df = prepare_skew_join_lookup(keys_df.distinct()).alias("changed")

        def join_changed_keys(partition_ids: set[int], how: str) -> DataFrame:
            return (
                self.read_partitions(partition_ids)
                .alias("stored")
                .join(changed_keys_df, join_condition, how)
            )

        candidate_ids = self.partitions_of(keys_df)
        affected_ids = candidate_ids and self.partitions_of(
            join_changed_keys(candidate_ids, "left_semi")
        )
        if not affected_ids:
            self._append(rows, grouped)
            return
        rows = rows.select(*column_names(self.schema))
        is_affected = self.partition.isin(*affected_ids)
        with self._rewriting(
            join_changed_keys(affected_ids, "left_anti").union(
                rows.filter(is_affected)
            ),
            grouped,
        ) as staging_dir:
            self._mark_emptied(
                staging_dir, affected_ids - self._partitions_in(staging_dir)
            )
            if not keys_df.filter(~is_affected).isEmpty():
                self._append(rows.filter(~is_affected), grouped)

    def compact(self, buckets: int | None = None) -> None:
        """Compact a hash-partitioned table into at least ``buckets`` partitions, by default based on its row count."""
        existing_ids, df = self.partitions(), self.read()
        if not existing_ids:
            return
        current_buckets = _get_stored_partition_size(self.spark, self.path, "bucket")
        resized_table = self._with_buckets(
            max(current_buckets, buckets or compute_bucket_count(df.count()))
        )
        with resized_table._rewriting(df) as staging_dir:
            self._mark_emptied(
                staging_dir, existing_ids - self._partitions_in(staging_dir)
            )

    def insert_new(self, rows: DataFrame, key_cols: Sequence[str]) -> None:
        """Append only the rows whose key is not already in their partition."""
        self._append(
            rows.join(
                self.read_partitions(self.partitions_of(rows)),
                list(key_cols),
                "left_anti",
            )
        )

    def add_batch(self, rows: DataFrame, batch_id: int) -> None:
        """Write a micro-batch without rewriting other data. A replayed batch overwrites its previous attempt."""
        self._write(
            self._arranged(rows).withColumn("batch", F.lit(batch_id)), self.path
        )

    def _with_buckets(self, buckets: int) -> PartitionedTable:
        bucket = F.pmod(F.xxhash64(self.hash_key), F.lit(buckets))
        return replace(self, partition_name=f"bucket_of_{buckets}", partition=bucket)

    def _folder(self, root: str, partition_id: int) -> str:
        return f"{root}/{self.partition_name}={partition_id}"

    def _partitions_in(self, root: str) -> set[int]:
        prefix = f"{self.partition_name}="
        return {
            int(name.removeprefix(prefix))
            for name in list_child_names(self.spark, root)
            if name.startswith(prefix)
        }

    def _arranged(self, rows: DataFrame, grouped: bool = False) -> DataFrame:
        """Add the partition column, rebalance unless ``grouped``, and apply the table's sort order.

        Rebalancing produces one file per small partition and splits large partitions across tasks.
        """
        partitioned_df = rows.select(*column_names(self.schema)).withColumn(
            self.partition_name, self.partition
        )
        balanced_df = (
            partitioned_df
            if grouped
            else partitioned_df.hint("rebalance", self.partition_name)
        )
        return self._sorted(balanced_df)

    def _sorted(self, rows: DataFrame) -> DataFrame:
        return (
            rows.sortWithinPartitions(self.partition_name, self.sort_by)
            if self.sort_by
            else rows
        )

    def _append(self, rows: DataFrame, grouped: bool = False) -> None:
        _append(self._arranged(rows, grouped), self.path, self.partition_name)

    @contextmanager
    def _rewriting(self, rows: DataFrame, grouped: bool = False) -> Iterator[str]:
        """Stage ``rows``, yield the staging directory, and overwrite their partitions on exit.

        Spark's partition overwrite is not atomic: it deletes the old partition, then moves the new one in. A failure
        in between would permanently lose the rows of other keys, so the new partitions are fully staged first.
        """
        staging_dir = f"{self.path}/_redo/{uuid.uuid4().hex}"
        self._write(self._arranged(rows, grouped), staging_dir, "static")
        yield staging_dir
        make_folder(self.spark, f"{staging_dir}/{READY}")
        self._publish(staging_dir)
        remove_temp_folder(self.spark, f"{staging_dir}/{READY}")
        remove_temp_folder(self.spark, staging_dir)

    def _mark_emptied(self, staging_dir: str, partition_ids: Iterable[int]) -> None:
        for partition_id in partition_ids:
            make_folder(
                self.spark, self._folder(f"{staging_dir}/{EMPTIED}", partition_id)
            )

    def _publish(self, staging_dir: str) -> None:
        staged_df = scan_parquet(self.spark, staging_dir, self.schema).withColumn(
            self.partition_name, self.partition
        )
        self._write(self._sorted(staged_df), self.path)
        # Dynamic partition overwrite skips partitions with no new rows, so clear those explicitly.
        for name in list_child_names(self.spark, f"{staging_dir}/{EMPTIED}"):
            write_parquet(empty_frame(self.spark, self.schema), f"{self.path}/{name}")

    def _write(
        self, rows: DataFrame, root: str, overwrite_mode: str = "dynamic"
    ) -> None:
        partition_cols = [
            name for name in rows.columns if name not in column_names(self.schema)
        ]
        writer = rows.write.option("partitionOverwriteMode", overwrite_mode)
        writer.parquet(
            root, mode="overwrite", partitionBy=partition_cols, compression="zstd"
        )
