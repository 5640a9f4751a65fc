"""Jobs that load exports into a warehouse.

If ``output_dir`` is omitted, a job runs in isolation, using a new scratch directory and its own catalog database.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from pulselake.analytics.daily import daily_steps
from pulselake.ingest import changes, loader, notifications, receiver, snapshots
from pulselake.ingest.warehouse import Warehouse
from pulselake.plans import sql_terms as sql
from pulselake.registry import (
    DEFAULT_DATABASE,
    HEART_RATE_SAMPLES,
    STEPS,
    resolve_source_table,
)
from pulselake.sources.catalog import quote_identifier
from pulselake.sources.scratch import materialize, new_scratch_path
from pulselake.sources.tables import is_table, read_exports, read_input, read_table

# Union of the expected columns of all tables: keys and timestamps first, then measures.
SNAPSHOT_COLUMNS = """
    subject_id table_name row_id parent_key start_time end_time time epoch_millis start_zone_offset beats_per_minute
    count distance active_calories_burned energy elevation exercise_type stage_type stage_start_time stage_end_time
    weight vo2_max_milliliters_per_minute_per_kilogram package_name app_name manufacturer model type rate speed
    timestamp_millis longitude latitude altitude
    segment_start_time segment_end_time segment_type repetitions_count weight_grams set_index
""".split()


def open_warehouse(
    spark: SparkSession, output_dir: str | None = None, database: str | None = None
) -> Warehouse:
    if output_dir:
        return Warehouse(spark, output_dir, database or DEFAULT_DATABASE)
    return Warehouse(
        spark,
        new_scratch_path(spark),
        database or f"{DEFAULT_DATABASE}_{uuid.uuid4().hex[:12]}",
    )


def ingest_exports(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Load all new archives into the 19 health tables and return the status of every export file."""
    warehouse = open_warehouse(spark, output_dir, database)
    return loader.ingest_exports(
        spark, read_exports(spark, data_dir), warehouse.root, warehouse.database
    )


def resume_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Load pending archives, resuming any interrupted run, and report the changes per table."""
    return loader.resume_ingest(
        read_exports(spark, data_dir), open_warehouse(spark, output_dir, database)
    )


def process_upload_notifications(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Load the archives referenced by upload notifications and return the status of every delivery."""
    return notifications.process_notifications(
        read_input(spark, data_dir, "upload_notifications"),
        read_exports(spark, data_dir),
        open_warehouse(spark, output_dir, database),
    )


def sync_exports_to_daily_steps(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Run end to end: land archives referenced by change events in ``raw/``, load them and aggregate daily steps."""
    warehouse = open_warehouse(spark, output_dir, database)
    events = read_input(spark, data_dir, "change_events")
    exports = read_exports(spark, data_dir)
    receiver.sync_exports(events, exports, f"{warehouse.root}/raw", warehouse)
    source_archives = receiver.with_source_names(
        warehouse.suppliers().filter(is_table(STEPS)), exports
    )
    step_totals = daily_steps(warehouse.table(STEPS).read())
    return step_totals.join(
        source_archives.select("subject_id", "object_name"), "subject_id", "left"
    )


def replace_subject_rows(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Replace the existing step rows of subjects that have exports, leaving other subjects unchanged."""
    warehouse = open_warehouse(spark, output_dir, database)
    warehouse.check_database([STEPS])
    if not warehouse.table(STEPS).partitions():
        warehouse.replace_table(read_table(spark, data_dir, STEPS), STEPS)
    return loader.reload_table(read_exports(spark, data_dir), warehouse, STEPS)


def convert_exports_to_parquet(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the current snapshot of all 19 tables as Parquet, then read back and return all rows."""
    warehouse = Warehouse(spark, output_dir or new_scratch_path(spark), database=None)
    loader.convert_to_parquet(read_exports(spark, data_dir), warehouse)
    return warehouse.records().select(*SNAPSHOT_COLUMNS)


def merge_snapshot_changes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    table: str = STEPS.name,
) -> DataFrame:
    """Diff consecutive snapshots, merge the inserts, updates and deletes into a table, and return the changes."""
    changes_df = materialize(
        changes.diff_snapshots(
            read_exports(spark, data_dir), resolve_source_table(table)
        )
    )
    changes.merge_changes(
        changes_df, Warehouse(spark, output_dir or new_scratch_path(spark)).table(table)
    )
    return changes_df.drop("modified_ms")


def quarantine_failures(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate archives without loading them, quarantine failures with their errors, and list quarantined archives."""
    warehouse = open_warehouse(spark, output_dir)
    warehouse.quarantine_failures(
        snapshots.check_archives(read_exports(spark, data_dir))
    )
    return warehouse.quarantined()


def write_parquet(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    table: str = HEART_RATE_SAMPLES.name,
) -> DataFrame:
    """Write a loaded table to the warehouse as ZSTD Parquet, overwriting any existing copy, and read it back."""
    source_df = read_table(spark, data_dir, table)
    target_table = open_warehouse(spark, output_dir).table(table, source_df.count())
    target_table.overwrite(source_df)
    return target_table.read()


STORED_PULSE_SAMPLES_SQL = """
SELECT subject_id, parent_key, beats_per_minute, epoch_millis FROM heart_rate_record_series_table
"""


def replace_table(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    database: str | None = None,
    table: str = STEPS.name,
) -> DataFrame:
    """Copy a loaded table into a warehouse, preserving other subjects' rows, and return the catalog table."""
    warehouse = open_warehouse(spark, output_dir, database)
    warehouse.check_database([resolve_source_table(table)])
    warehouse.replace_table(read_table(spark, data_dir, table), table)
    warehouse.register([resolve_source_table(table)])
    return spark.table(quote_identifier(warehouse.database, table))


STORED_STEPS_SQL = (
    f"SELECT subject_id, row_id, start_time, end_time, count FROM {sql.STEP_ROWS}"
)
