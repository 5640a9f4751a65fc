"""Incremental loading: diff a subject's consecutive snapshots and merge the row-level changes into a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulselake.functions.time import HOUR_MS, time_slot
from pulselake.ingest.snapshots import (
    VERSION,
    is_archive,
    get_latest_records,
    read_listed_archives,
)
from pulselake.operators.ordered import with_running_aggregates
from pulselake.registry import SourceTable
from pulselake.sources.scratch import Scratch, materialize
from pulselake.sources.sqlite import select_decoded_rows, inspect_archives
from pulselake.sources.store import PartitionedTable, cached

ROW_KEY = ["subject_id", "row_id"]


def diff_snapshots(exports: DataFrame, table: SourceTable) -> DataFrame:
    """Diff each snapshot of a table against the subject's previous snapshot, matching on ``row_id``.

    ``change`` is ``insert``, ``update`` or ``delete``; deletes contain the old values. Only valid archives in which
    the table is non-empty and has a ``row_id`` column are compared. Each row is decoded once and used in two diffs:
    as the new side for its own snapshot and as the old side for the next.
    """
    if table.key != "row_id":
        raise ValueError(f"{table.name} has no row_id to compare snapshots by")
    values = F.struct(*(name for name in table.columns if name != "row_id"))
    decoded = read_listed_archives(
        exports,
        _get_snapshot_versions(exports, table).withColumn("supplies", F.lit(table.bit)),
        [table],
    )
    diff_sides = F.array(
        F.struct(F.struct(*VERSION).alias("version"), F.lit(True).alias("is_new")),
        F.struct(F.col("next").alias("version"), F.lit(False).alias("is_new")),
    )
    row_pairs = (
        select_decoded_rows(
            decoded.select("*", F.inline(diff_sides)),
            table,
            "subject_id",
            "version",
            "is_new",
        )
        .filter(F.col("version").isNotNull())
        .groupBy("subject_id", "version.modified_ms", "version.object_name", "row_id")
        .agg(
            F.max(F.when(F.col("is_new"), values)).alias("new"),
            F.max(F.when(~F.col("is_new"), values)).alias("old"),
        )
    )
    change_type = (
        F.when(F.col("old").isNull(), "insert")
        .when(F.col("new").isNull(), "delete")
        .otherwise("update")
    )
    return (
        row_pairs.filter(~F.col("new").eqNullSafe(F.col("old")))
        .withColumns({"change": change_type, "values": F.coalesce("new", "old")})
        .select(*VERSION, "row_id", "subject_id", "change", "values.*")
    )


def _get_snapshot_versions(exports: DataFrame, table: SourceTable) -> DataFrame:
    """Return the comparable archives, each with the version of the subject's following one in ``next``."""
    is_comparable = F.exists(
        "tables",
        lambda table_info: (table_info["table_name"] == table.name)
        & (table_info["row_count"] > 0)
        & F.array_contains(table_info["columns"], "row_id"),
    )
    with Scratch(exports.sparkSession) as scratch:
        archives = (
            inspect_archives(exports.filter(is_archive()))
            .filter(is_comparable)
            .select("subject_id", *VERSION)
        )
        newest_first = [F.desc(name) for name in VERSION]
        next_version_agg = (F.min, F.struct(*VERSION))
        time_slice = -time_slot("modified_ms", HOUR_MS)
        return materialize(
            with_running_aggregates(
                scratch.keep(archives),
                ["subject_id"],
                newest_first,
                time_slice,
                next=next_version_agg,
            )
        )


def merge_changes(changes: DataFrame, target: PartitionedTable) -> None:
    """Merge the latest change for each subject and ``row_id`` into ``target``. The merge is idempotent."""
    with cached(get_latest_records(changes, *ROW_KEY)) as latest_changes:
        target.replace(
            latest_changes.select(*ROW_KEY),
            latest_changes.filter(F.col("change") != "delete"),
        )
