"""Read tables from a data directory using declared schemas.

Health tables come in two layouts, and every reader here accepts both:

* a warehouse written by the loader, with one table under each ``parquet/<table>/``;
* ``<name>.parquet`` files or directories, three of which union several source tables, identified by ``table_name``.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Callable, Iterable, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pulselake import registry
from pulselake.registry import SourceTable, resolve_source_table
from pulselake.sources.files import UNLIMITED_FILE_AGE_OPTIONS, exists, size_bytes
from pulselake.sources.store import scan_parquet

# Source tables contained in each input file.
TABLES_BY_FILE = {
    "interval_records": (
        registry.STEPS,
        registry.DISTANCE,
        registry.ACTIVE_CALORIES,
        registry.TOTAL_CALORIES,
        registry.ELEVATION,
    ),
    "instant_records": (registry.WEIGHT, registry.RESTING_HEART_RATE, registry.VO2_MAX),
    "session_records": (registry.WORKOUTS, registry.SLEEP_SESSIONS),
    registry.HEART_RATE_RECORDS.name: (registry.HEART_RATE_RECORDS,),
    registry.HEART_RATE_SAMPLES.name: (registry.HEART_RATE_SAMPLES,),
    registry.SLEEP_STAGES.name: (registry.SLEEP_STAGES,),
    registry.ROUTE_POINTS.name: (registry.ROUTE_POINTS,),
    registry.SEGMENTS.name: (registry.SEGMENTS,),
}

# With fewer bytes than this per core, Spark's file splits leave cores idle.
SPLIT_BYTES = 8 << 20


class RecordFile(NamedTuple):
    """The rows of one stored table, tagged with ``table_name``, and the source tables they belong to."""

    rows: DataFrame
    tables: Sequence[SourceTable]


def _file_schema(tables: Sequence[SourceTable]) -> str:
    if len(tables) == 1:
        return tables[0].schema
    types = {column: dtype for table in tables for column, dtype in table.types.items()}
    return ", ".join(
        [
            "subject_id string",
            "table_name string",
            *(f"{name} {dtype}" for name, dtype in types.items()),
        ]
    )


SCHEMAS = {
    "export_archives": "object_name string, subject_id string, modified_ms bigint, content binary",
    "change_events": (
        "event_id bigint, received_at timestamp, subject_id string, channel_id string, resource_state string"
    ),
    "upload_notifications": "event_id bigint, received_at timestamp, body string",
    "chat_questions": (
        "question_id bigint, asked_at timestamp, subject_id string, question string, model_reply string, topic string"
    ),
    **{name: _file_schema(tables) for name, tables in TABLES_BY_FILE.items()},
}


def input_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def warehouse_path(root: str, table: SourceTable) -> str:
    return f"{root}/parquet/{table.name}"


def is_warehouse(spark: SparkSession, data_dir: str) -> bool:
    return exists(spark, f"{data_dir}/parquet")


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table as stored, using its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(input_path(data_dir, name))


def stream_input(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read an input table as a stream of its existing and newly arriving files."""
    reader = spark.readStream.schema(SCHEMAS[name]).options(
        **UNLIMITED_FILE_AGE_OPTIONS
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # File streams require a directory or a glob. Use a glob so that single-file tables also match.
    escaped_dir = re.sub(r"[*?\[\]{}\\]", r"\\\g<0>", str(data_dir))
    return reader.parquet(input_path(escaped_dir, f"{{{name}}}"))


def read_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the export archives, repartitioning if needed to use all cores."""
    return _repartition_exports(
        read_input(spark, data_dir, "export_archives"), data_dir
    )


def stream_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streaming equivalent of ``read_exports``."""
    return _repartition_exports(
        stream_input(spark, data_dir, "export_archives"), data_dir
    )


def _repartition_exports(exports_df: DataFrame, data_dir: str) -> DataFrame:
    """Repartition the archives only if the table is too small for its file splits to keep all cores busy."""
    spark = exports_df.sparkSession
    parallelism = spark.sparkContext.defaultParallelism
    is_small = (
        size_bytes(spark, input_path(data_dir, "export_archives"))
        < parallelism * SPLIT_BYTES
    )
    return (
        exports_df.repartition(parallelism, "object_name") if is_small else exports_df
    )


def is_table(*tables: SourceTable) -> Column:
    """Return a predicate matching records whose ``table_name`` is one of ``tables``."""
    return F.col("table_name").isin([table.name for table in tables])


def column_by_table(
    tables: Iterable[SourceTable], get_column_name: Callable[[SourceTable], str | None]
) -> Column:
    """Select the column that ``get_column_name`` returns for each record's source table, or null if there is none."""
    tables_by_col: dict[str | None, list[SourceTable]] = defaultdict(list)
    for table in tables:
        tables_by_col[get_column_name(table)].append(table)
    exprs = [
        (
            F.col(name)
            if len(tables_by_col) == 1
            else F.when(is_table(*tables_by_col[name]), F.col(name))
        )
        for name in tables_by_col
        if name
    ]
    return F.coalesce(*exprs) if exprs else F.lit(None).cast("long")


def resolve_column(df: DataFrame, table: SourceTable, name: str) -> Column:
    """Return the column ``name``, coalesced with its alternate column if ``df`` has one."""
    alternate_name = table.other_names.get(name)
    return (
        F.coalesce(name, alternate_name).alias(name)
        if alternate_name and alternate_name in df.columns
        else F.col(name)
    )


def select_table(records_df: DataFrame, table: SourceTable) -> DataFrame:
    """Select one source table's rows and columns from unioned records."""
    columns = [resolve_column(records_df, table, name) for name in table.columns]
    return records_df.filter(is_table(table)).select("subject_id", *columns)


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def read_record_files(
    spark: SparkSession, data_dir: str, *tables: SourceTable
) -> list[RecordFile]:
    """Read ``tables`` grouped by stored file, for jobs that are cheaper on narrow rows than on a wide union."""
    if is_warehouse(spark, data_dir):
        return read_warehouse_files(spark, data_dir, tables)
    files = []
    for name, file_tables in TABLES_BY_FILE.items():
        if requested_tables := [table for table in file_tables if table in tables]:
            df = read_input(spark, data_dir, name)
            tagged_df = (
                df.filter(is_table(*requested_tables))
                if len(file_tables) > 1
                else df.withColumn("table_name", F.lit(name))
            )
            files.append(RecordFile(tagged_df, requested_tables))
    if not files:
        raise ValueError(
            f"only a warehouse holds {', '.join(table.name for table in tables)}; load the exports first"
        )
    return files


def read_warehouse_files(
    spark: SparkSession, root: str, tables: Iterable[SourceTable]
) -> list[RecordFile]:
    dfs_by_table = {
        table: scan_parquet(spark, warehouse_path(root, table), table.schema)
        for table in tables
    }
    return [
        RecordFile(df.withColumn("table_name", F.lit(table.name)), [table])
        for table, df in dfs_by_table.items()
    ]


def read_records(spark: SparkSession, data_dir: str, *tables: SourceTable) -> DataFrame:
    """Read and union several source tables. Each file is scanned once, even if it contains more than one of them."""
    return union_by_name(
        file.rows for file in read_record_files(spark, data_dir, *tables)
    )


def read_table(
    spark: SparkSession, data_dir: str, table: str | SourceTable
) -> DataFrame:
    """Read ``subject_id`` and the expected columns of one source table. Raises an error if the table is missing."""
    table = resolve_source_table(table)
    if is_warehouse(spark, data_dir):
        reader = spark.read.schema(table.schema).option("recursiveFileLookup", "true")
        return reader.parquet(warehouse_path(data_dir, table))
    return select_table(read_records(spark, data_dir, table), table)


def read_tables(
    spark: SparkSession, data_dir: str, *tables: SourceTable
) -> list[DataFrame]:
    return [read_table(spark, data_dir, table) for table in tables]
