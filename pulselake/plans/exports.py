"""Queries that read export archives directly, without loading them into the warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pulselake.analytics import daily, dashboard
from pulselake.ingest import reports, snapshots
from pulselake.registry import APPLICATIONS, CADENCE, DEVICES, HEART_RATE_SAMPLES, SPEED
from pulselake.sources import sqlite
from pulselake.sources.tables import read_exports, read_input


def archive_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """List export files with their subject, modification time and size, flagging each subject's latest snapshot."""
    return reports.archive_manifest(read_input(spark, data_dir, "export_archives"))


ARCHIVE_MANIFEST_SQL = """
SELECT object_name, subject_id, split_part(object_name, '/', -1) AS file_name, epoch_ms(modified_ms) AS modified_at,
       octet_length(content) AS size_bytes, ends_with(object_name, '.zip') AS is_archive,
       is_archive AND row_number() OVER newest_first = 1 AS is_latest
FROM export_archives
WINDOW newest_first AS (
    PARTITION BY subject_id, ends_with(object_name, '.zip') ORDER BY modified_ms DESC, object_name DESC
)
"""


def filter_zip_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mark ZIP files as accepted for loading and all other files as ignored, with a reason."""
    return snapshots.filter_zip_objects(
        read_input(spark, data_dir, "export_archives").select("object_name")
    )


FILTER_ZIP_OBJECTS_SQL = """
SELECT object_name, CASE WHEN ends_with(object_name, '.zip') THEN 'accepted' ELSE 'ignored' END AS status,
       CASE WHEN status = 'ignored' THEN 'not a zip file' END AS reason
FROM export_archives
"""


def latest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest archive for each subject."""
    archives = read_input(spark, data_dir, "export_archives").filter(
        snapshots.is_archive()
    )
    return snapshots.latest_snapshot(archives.select("subject_id", *snapshots.VERSION))


LATEST_SNAPSHOT_SQL = """
SELECT subject_id, modified_ms, object_name FROM export_archives WHERE ends_with(object_name, '.zip')
QUALIFY row_number() OVER (PARTITION BY subject_id ORDER BY modified_ms DESC, object_name DESC) = 1
"""


def extract_member(
    spark: SparkSession, data_dir: str, suffix: str = sqlite.DATABASE_SUFFIX
) -> DataFrame:
    """Return the name, size and SHA-256 checksum of the database file in each archive."""
    archives = read_exports(spark, data_dir).filter(snapshots.is_archive())
    return sqlite.extract_member(archives.select("object_name", "content"), suffix)


def scan_sqlite_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the columns present in each source table of each valid archive."""
    return reports.scan_sqlite_schema(read_exports(spark, data_dir))


def schema_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which tables and columns are kept, missing or dropped for each valid archive."""
    return reports.schema_drift(read_exports(spark, data_dir))


def select_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the source tables in each valid archive that have at least one expected column."""
    return reports.select_tables(read_exports(spark, data_dir)).drop("row_count")


def table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per loadable table in each valid archive, flagging the empty tables that the loader skips."""
    return reports.table_row_counts(read_exports(spark, data_dir))


def skip_empty_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the non-empty tables that would be loaded from each valid archive, with their row counts."""
    return reports.skip_empty_tables(
        reports.select_tables(read_exports(spark, data_dir))
    )


def scan_sqlite_table(
    spark: SparkSession, data_dir: str, table: str = HEART_RATE_SAMPLES.name
) -> DataFrame:
    """Read a source table from all valid archives, including superseded snapshots."""
    return sqlite.scan_sqlite_table(
        read_exports(spark, data_dir).filter(snapshots.is_archive()), table
    )


def device_app_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the subjects using each app and device, based on their current exports."""
    return dashboard.device_app_inventory(
        snapshots.read_current_records(
            read_exports(spark, data_dir), [APPLICATIONS, DEVICES]
        )
    )


def daily_speed_cadence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily speed and step cadence per subject, based on their current exports."""
    return daily.daily_speed_cadence(
        snapshots.read_current_records(read_exports(spark, data_dir), [SPEED, CADENCE])
    )
