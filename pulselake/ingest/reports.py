"""Report on the contents and delivery of export files without loading them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulselake.functions.time import millis_to_timestamp
from pulselake.ingest.notifications import RAW_BUCKET, decode_notifications
from pulselake.ingest.receiver import match_updates
from pulselake.ingest.snapshots import VERSION, is_archive, latest_snapshot
from pulselake.registry import TABLES
from pulselake.sources.sqlite import inspect_archives


def archive_manifest(exports: DataFrame) -> DataFrame:
    """List each file's subject, modification time and size. ``is_latest`` marks each subject's latest archive."""
    size_bytes = (
        F.col("size_bytes")
        if "size_bytes" in exports.columns
        else F.length("content").cast("long")
    )
    latest_archives = latest_snapshot(exports.filter(is_archive())).select(
        *VERSION, F.lit(True).alias("is_latest")
    )
    files = exports.select("subject_id", *VERSION, size_bytes.alias("size_bytes"))
    return files.join(latest_archives, VERSION, "left").select(
        "object_name",
        "subject_id",
        F.substring_index("object_name", "/", -1).alias("file_name"),
        millis_to_timestamp("modified_ms").alias("modified_at"),
        "size_bytes",
        is_archive().alias("is_archive"),
        F.col("is_latest").isNotNull().alias("is_latest"),
    )


def _list_archive_tables(exports: DataFrame) -> DataFrame:
    return inspect_archives(exports.filter(is_archive())).select(
        "object_name", "subject_id", F.inline("tables")
    )


def scan_sqlite_schema(exports: DataFrame) -> DataFrame:
    """List the actual columns of each source table in each valid archive, including those not on the allow-list."""
    return _list_archive_tables(exports).select(
        "object_name",
        "subject_id",
        "table_name",
        F.explode("columns").alias("column_name"),
    )


def select_tables(exports: DataFrame) -> DataFrame:
    """List each valid archive's source tables that have at least one allow-listed column, with their ``row_count``."""
    usable_tables = _list_archive_tables(exports).filter(F.col("row_count").isNotNull())
    return usable_tables.select("object_name", "table_name", "subject_id", "row_count")


def table_row_counts(exports: DataFrame) -> DataFrame:
    """Return row counts per usable table and valid archive. Empty tables are marked ``skipped`` and are not loaded."""
    return select_tables(exports).withColumn("skipped", F.col("row_count") == 0)


def skip_empty_tables(counts: DataFrame) -> DataFrame:
    """Filter ``counts`` to the non-empty tables, which are the ones eligible for loading."""
    return counts.filter(F.col("row_count") > 0)


def schema_drift(exports: DataFrame) -> DataFrame:
    """Compare the schema of each valid archive with the allow-list.

    Returns each table's ``state`` and its kept, missing and dropped columns.
    """

    def join_names(names: Column) -> Column:
        return F.coalesce(F.array_join(names, ","), F.lit(""))

    allow_list = F.create_map(
        *(
            F.lit(part)
            for table in TABLES
            for part in (table.name, ",".join(table.columns))
        )
    )
    columns_by_table = F.map_from_arrays("tables.table_name", "tables.columns")
    schemas = (
        inspect_archives(exports.filter(is_archive()))
        .filter(F.col("error").isNull())
        .select(
            "object_name",
            columns_by_table.alias("real"),
            F.explode(allow_list).alias("table_name", "wanted"),
        )
    )
    expected_columns = F.split("wanted", ",")
    actual_columns = F.try_element_at("real", "table_name")
    common_columns = F.array_intersect(expected_columns, actual_columns)
    state = (
        F.when(actual_columns.isNull(), "absent")
        .when(F.size(common_columns) == 0, "unusable")
        .when(F.size(common_columns) == F.size(expected_columns), "complete")
        .otherwise("partial")
    )
    return schemas.select(
        "object_name",
        "table_name",
        state.alias("state"),
        join_names(common_columns).alias("kept_columns"),
        join_names(
            F.coalesce(
                F.array_except(expected_columns, actual_columns), expected_columns
            )
        ).alias("missing_columns"),
        join_names(
            F.array_sort(F.array_except(actual_columns, expected_columns))
        ).alias("dropped_columns"),
    )


def delivery_audit(
    exports: DataFrame,
    events: DataFrame,
    notifications: DataFrame,
    bucket: str = RAW_BUCKET,
) -> DataFrame:
    """Report each archive's change event and notification counts, and the delay until its first notification."""
    updates = (
        match_updates(events, exports)
        .groupBy("object_name")
        .agg(F.sum("updates").alias("updates"))
    )
    deliveries = (
        decode_notifications(notifications)
        .filter(F.col("bucket") == bucket)
        .groupBy("object_name")
        .agg(
            F.count("*").alias("deliveries"),
            F.min(F.unix_millis("received_at")).alias("first_ms"),
        )
    )
    return (
        exports.filter(is_archive())
        .join(updates, "object_name", "left")
        .join(deliveries, "object_name", "left")
        .fillna(0, ["updates", "deliveries"])
        .select(
            "object_name",
            "subject_id",
            "updates",
            "deliveries",
            (F.col("first_ms") - F.col("modified_ms")).alias("delay_ms"),
            (F.least("updates", "deliveries") == 0).alias("missed"),
        )
    )
