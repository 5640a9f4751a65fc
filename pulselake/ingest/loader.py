"""Load export archives into the 19 health tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulselake.analytics.calendar import get_event_times
from pulselake.ingest import snapshots
from pulselake.ingest.snapshots import NOT_A_ZIP, VERSION, is_archive
from pulselake.ingest.staging import StagedSnapshot
from pulselake.ingest.warehouse import Warehouse
from pulselake.registry import DEFAULT_DATABASE, TABLES, SourceTable
from pulselake.session import run_concurrently
from pulselake.sources.raw_zone import list_exports
from pulselake.sources.scratch import Scratch, materialize
from pulselake.sources.sqlite import select_decoded_rows
from pulselake.sources.tables import read_warehouse_files


def ingest_exports(
    spark: SparkSession,
    exports: DataFrame | str,
    output_dir: str,
    database: str | None = DEFAULT_DATABASE,
    num_buckets: int | None = None,
) -> DataFrame:
    """Load a DataFrame of export files, or a raw zone directory, into the warehouse at ``output_dir``.

    Returns one row per file: ``ignored`` if it is not an archive, ``error`` with a message, or ``success`` with its
    non-empty tables.
    """
    if not isinstance(exports, DataFrame):
        exports = materialize(list_exports(spark, str(exports)))
    warehouse = Warehouse(spark, output_dir, database, num_buckets)
    load_new_archives(exports, warehouse)

    status = (
        F.when(~is_archive(), "ignored")
        .when(F.col("error").isNull(), "success")
        .otherwise("error")
    )
    return exports.join(
        warehouse.ledger().read(), ["subject_id", *VERSION], "left"
    ).select(
        "object_name",
        "subject_id",
        status.alias("status"),
        F.array_join("processed_tables", ",").alias("processed_tables"),
        F.when(~is_archive(), NOT_A_ZIP).otherwise(F.col("error")).alias("message"),
    )


def load_new_archives(exports: DataFrame, warehouse: Warehouse) -> None:
    """Load the archives that are not yet recorded in the ledger.

    Validates the archives, decodes those with the latest snapshots once, and publishes the tables concurrently.
    The ledger is written last, so a run interrupted between tables leaves its archives unrecorded and the next run
    republishes them idempotently.
    """
    spark = warehouse.spark
    ledger = warehouse.ledger()
    warehouse.check_database()
    with Scratch(spark) as scratch:
        buckets = ledger.partitions_of(exports)
        ledger_entries = ledger.read_partitions(buckets)
        pending = (
            _find_new_archives(exports, ledger_entries, scratch) if buckets else exports
        )
        checked_archives = scratch.keep(snapshots.check_archives(pending))
        archive_count, failure_count = checked_archives.agg(
            F.count("*"), F.count("error")
        ).first()
        if not archive_count:
            warehouse.register()
            return
        loaded_sources = (
            snapshots.list_candidate_sources(
                ledger_entries.join(checked_archives, "subject_id", "left_semi")
            )
            if buckets
            else None
        )
        latest_sources = snapshots.latest_snapshot(
            snapshots.list_candidate_sources(checked_archives),
            loaded_sources,
            ["subject_id", "table_name"],
        )
        staged = StagedSnapshot(exports, latest_sources, warehouse, scratch)

        def publish_table(table: SourceTable) -> None:
            df = staged.rows(table)
            subjects = staged.subjects(table)
            warehouse.replace_table(
                df, table, subjects, table in staged.grouped, staged.row_counts[table]
            )

        run_concurrently(spark, publish_table, staged.tables)
        warehouse.register()
        if failure_count:
            warehouse.quarantine_failures(checked_archives)
        warehouse.record(checked_archives)


def _find_new_archives(
    exports: DataFrame, ledger: DataFrame, scratch: Scratch
) -> DataFrame:
    """Return exports missing from the ledger. Compares only version keys to avoid shuffling recorded archives."""
    return exports.join(
        scratch.keep(exports.select(*VERSION).join(ledger, VERSION, "left_anti")),
        VERSION,
        "left_semi",
    )


def convert_to_parquet(exports: DataFrame, warehouse: Warehouse) -> None:
    """Overwrite all tables with the latest snapshot, without using the ledger."""
    warehouse.check_database()
    with Scratch(warehouse.spark) as scratch:
        staged = StagedSnapshot(
            exports, snapshots.find_latest_sources(exports), warehouse, scratch
        )

        def write_table(table: SourceTable) -> None:
            warehouse.table(table, staged.row_counts.get(table)).overwrite(
                staged.rows(table), table in staged.grouped
            )

        run_concurrently(warehouse.spark, write_table, TABLES)
    warehouse.register()


def reload_table(
    exports: DataFrame, warehouse: Warehouse, table: SourceTable
) -> DataFrame:
    """Reload one table for the subjects whose exports have rows for it, ignoring the ledger.

    Returns the stored table with each row's source ``object_name``, which is null for rows that were not reloaded.
    """
    warehouse.check_database([table])
    latest_sources = materialize(snapshots.find_latest_sources(exports, [table]))
    decoded = snapshots.read_listed_archives(
        exports, latest_sources.withColumn("supplies", F.lit(table.bit)), [table]
    )
    warehouse.replace_table(
        select_decoded_rows(decoded, table, "subject_id"), table, latest_sources
    )
    warehouse.register([table])
    return (
        warehouse.table(table)
        .read()
        .join(latest_sources.select("subject_id", "object_name"), "subject_id", "left")
    )


def summarise_stored_snapshots(warehouse: Warehouse) -> DataFrame:
    """Return the source archive, row count and latest event time for each subject and stored table."""
    table_stats = (
        get_event_times(read_warehouse_files(warehouse.spark, warehouse.root, TABLES))
        .groupBy("subject_id", "table_name")
        .agg(F.count("*").alias("row_count"), F.max("event_ms").alias("latest_ms"))
    )
    return table_stats.join(
        warehouse.suppliers().drop("row_count"), ["subject_id", "table_name"], "left"
    ).select("subject_id", "table_name", "object_name", "row_count", "latest_ms")


def resume_ingest(exports: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Run the scheduled reload: load new archives, complete any interrupted run and report the changes.

    Each subject's table is reported as ``added``, ``replaced`` or ``kept`` relative to the last completed run.
    """
    join_keys = ["subject_id", "table_name"]
    column_renames = {"object_name": "earlier_name", "row_count": "rows_before"}
    previous_sources = materialize(
        warehouse.suppliers().withColumnsRenamed(column_renames)
    )
    load_new_archives(exports, warehouse)
    action = (
        F.when(F.col("rows_before").isNull(), "added")
        .when(F.col("earlier_name").eqNullSafe(F.col("object_name")), "kept")
        .otherwise("replaced")
    )
    return (
        summarise_stored_snapshots(warehouse)
        .join(previous_sources, join_keys, "left")
        .select(
            *join_keys,
            "object_name",
            F.coalesce("rows_before", F.lit(0)).alias("rows_before"),
            F.col("row_count").alias("rows_after"),
            action.alias("action"),
        )
    )
