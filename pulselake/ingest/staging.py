"""Decode the selected archives once for all tables, and stage the rows in scratch storage for publishing."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulselake.ingest.snapshots import VERSION, build_read_manifest
from pulselake.ingest.warehouse import Warehouse
from pulselake.registry import TABLES, SourceTable
from pulselake.sources.scratch import Scratch
from pulselake.sources.sqlite import (
    decode_archives,
    select_decoded_rows,
    decoded_table_name,
    repartition_by_path,
)
from pulselake.sources.store import empty_frame

ROWS_PER_TASK = 50_000_000
# A table is large if it has enough rows for every decode task to write a file of this size.
ROWS_PER_FILE = 500_000


class StagedSnapshot:
    """Staged rows decoded from ``sources`` (one archive per subject and table).

    In a large load, archives are partitioned by subject bucket before decoding, with skewed buckets split across
    several tasks. This shuffles only paths or compressed bytes and avoids shuffling the rows of large tables.

    Attributes:
        tables: The non-empty tables.
        row_counts: The row count of each non-empty table.
        grouped: The large tables, whose rows are already grouped by bucket.
    """

    def __init__(
        self,
        exports: DataFrame,
        sources: DataFrame,
        warehouse: Warehouse,
        scratch: Scratch,
    ) -> None:
        self._listed = scratch.keep(build_read_manifest(sources))
        counts = (
            self._listed.select(F.inline("sizes"))
            .groupBy("table_name")
            .sum("row_count")
        )
        # Safe to collect: at most one row for each of the 19 tables.
        sizes = dict(counts.collect())
        num_tasks = max(
            exports.sparkSession.sparkContext.defaultParallelism,
            sum(sizes.values()) // ROWS_PER_TASK,
        )
        self.tables = [table for table in TABLES if table.name in sizes]
        self.row_counts = {table: sizes[table.name] for table in self.tables}
        self.grouped = [
            table
            for table in self.tables
            if sizes[table.name] >= num_tasks * ROWS_PER_FILE
        ]

        manifest = self._listed.drop("sizes")
        join_keys = ["subject_id", *VERSION]
        if self.grouped:
            largest = max(self.grouped, key=self.row_counts.get)
            bucket = warehouse.table(largest, self.row_counts[largest]).partition
            ranges = manifest.repartitionByRange(
                num_tasks, bucket, *VERSION
            ).withColumn("task", F.spark_partition_id())
            archives = (
                exports.join(scratch.keep(ranges), join_keys)
                .repartitionById(num_tasks, "task")
                .drop("task")
            )
            # Write each large table to its own partition so it does not inflate the task count of small-table reads.
            partition = F.coalesce(decoded_table_name(self.grouped), F.lit("small"))
            self._decoded = scratch.keep(
                decode_archives(archives, self.tables).withColumn("part", partition),
                "part",
            )
        elif self.tables:
            self._decoded = scratch.keep(
                decode_archives(
                    repartition_by_path(exports.join(manifest, join_keys)), self.tables
                )
            )

    def rows(self, table: SourceTable) -> DataFrame:
        if table not in self.tables:
            return empty_frame(self._listed.sparkSession, table.schema)
        partition = table.name if table in self.grouped else "small"
        decoded = (
            self._decoded.filter(F.col("part") == partition)
            if self.grouped
            else self._decoded
        )
        return select_decoded_rows(decoded, table, "subject_id")

    def subjects(self, table: SourceTable) -> DataFrame:
        return self._listed.filter(F.col("supplies").bitwiseAND(table.bit) != 0).select(
            "subject_id"
        )
