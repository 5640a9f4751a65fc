"""The warehouse directory that the loader writes to."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulselake.ingest.snapshots import (
    VERSION,
    get_latest_records,
    list_candidate_sources,
)
from pulselake.registry import (
    DEFAULT_DATABASE,
    TABLES,
    SourceTable,
    resolve_source_table,
)
from pulselake.session import run_concurrently
from pulselake.sources.catalog import check_database, register_tables
from pulselake.sources.store import (
    PartitionedTable,
    insert_if_absent,
    compute_bucket_count,
    column_names,
    scan_parquet,
)
from pulselake.sources.tables import (
    read_warehouse_files,
    union_by_name,
    resolve_column,
    warehouse_path,
)

QUARANTINE_SCHEMA = (
    "object_name string, subject_id string, modified_ms bigint, error string"
)
LEDGER_SCHEMA = (
    f"{QUARANTINE_SCHEMA}, processed_tables array<string>, row_counts array<bigint>"
)


def project_columns(df: DataFrame, table: str | SourceTable) -> DataFrame:
    """Select ``subject_id`` and the table's columns that exist in ``df`` (case-sensitive), in schema order.

    A missing column falls back to the alternative name that some phones use for it.
    """
    table = resolve_source_table(table)
    renames = {
        alias: name
        for name, alias in table.other_names.items()
        if name not in df.columns
    }
    df = df.toDF(*(renames.get(name, name) for name in df.columns))
    available_columns = [name for name in table.columns if name in df.columns]
    return df.select(
        "subject_id", *(resolve_column(df, table, name) for name in available_columns)
    )


@dataclass(frozen=True)
class Warehouse:
    """The health tables under ``root``, and metadata about their source archives.

    * ``parquet/<table>/`` holds each source table as ZSTD Parquet, in ``buckets`` partitions by subject.
    * ``ledger/`` lists every archive that is fully loaded or has failed.
    * ``quarantine/`` lists the inputs that failed, with the reason.

    Attributes:
        database: The catalog database that exposes the tables to SQL, or ``None`` for Parquet only.
        buckets: The number of partitions for a new table; by default, derived from the size of its first load.
    """

    spark: SparkSession
    root: str
    database: str | None = DEFAULT_DATABASE
    buckets: int | None = None

    def table(
        self, table: str | SourceTable, row_count: int | None = None
    ) -> PartitionedTable:
        """Return a stored table. For a new table, the incoming ``row_count`` sets the default bucket count."""
        table = resolve_source_table(table)
        path = warehouse_path(self.root, table)
        buckets = self.buckets or row_count and compute_bucket_count(row_count)
        return PartitionedTable.by_hash(
            self.spark, path, table.schema, buckets=buckets, sort_by=table.time
        )

    def records(self, tables: Sequence[SourceTable] = TABLES) -> DataFrame:
        """Return the union of the stored rows of ``tables``, tagged with ``table_name``."""
        return union_by_name(
            file.rows for file in read_warehouse_files(self.spark, self.root, tables)
        )

    def replace_table(
        self,
        df: DataFrame,
        table: str | SourceTable,
        subjects: DataFrame | None = None,
        grouped: bool = False,
        row_count: int | None = None,
    ) -> None:
        """Truncate and reload the subjects in ``df``, leaving other subjects unchanged. Missing columns become null.

        Passing ``subjects`` or ``row_count`` avoids an extra scan of ``df``. Set ``grouped`` if the rows are already
        grouped by bucket to avoid a shuffle.
        """
        table = resolve_source_table(table)
        projected = project_columns(df, table)
        values = {
            name: F.col(name) if name in projected.columns else F.lit(None)
            for name in table.columns
        }
        conformed = projected.withColumns(
            {name: values[name].cast(dtype) for name, dtype in table.types.items()}
        )
        if row_count is None and not self.table(table).partitions():
            row_count = df.count()
        keys = (df if subjects is None else subjects).select("subject_id")
        self.table(table, row_count).replace(keys, conformed, grouped)

    def check_database(self, tables: Sequence[SourceTable] = TABLES) -> None:
        """Raise the error that ``register`` would, so a load can fail fast before writing anything."""
        if self.database:
            check_database(self.spark, self.root, self.database, tables)

    def register(self, tables: Sequence[SourceTable] = TABLES) -> None:
        """Create the catalog database and its tables if missing, and refresh them to pick up the current files."""
        if self.database:
            register_tables(self.spark, self.root, self.database, tables)

    def ledger(self) -> PartitionedTable:
        return PartitionedTable.by_hash(
            self.spark, f"{self.root}/ledger", LEDGER_SCHEMA, buckets=self.buckets
        )

    def compact(self) -> None:
        """Compact the small files appended by loads, and increase the bucket count of tables that have grown."""
        tables = [self.ledger(), *map(self.table, TABLES)]
        run_concurrently(self.spark, lambda table: table.compact(self.buckets), tables)
        self.register()

    def suppliers(self) -> DataFrame:
        """Return the source archive and row count for each subject and table, as of the last completed load."""
        return get_latest_records(
            list_candidate_sources(self.ledger().read()), "subject_id", "table_name"
        )

    def record(self, checked_archives: DataFrame) -> None:
        """Upsert archives into the ledger so they are never reprocessed."""
        self.ledger().replace(
            checked_archives.select("subject_id", *VERSION), checked_archives
        )

    def quarantine_failures(self, checked_archives: DataFrame) -> None:
        """Idempotently record each failed archive and its error in the quarantine table. The file is not moved."""
        failed = checked_archives.filter(F.col("error").isNotNull()).select(
            *column_names(QUARANTINE_SCHEMA)
        )
        insert_if_absent(failed, f"{self.root}/quarantine/archives", VERSION)

    def quarantined(self) -> DataFrame:
        return scan_parquet(
            self.spark, f"{self.root}/quarantine/archives", QUARANTINE_SCHEMA
        )
