"""The data cleaning job."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from pulselake.ingest import cleaning
from pulselake.ingest.warehouse import Warehouse
from pulselake.plans.defaults import NOW
from pulselake.sources.files import qualify_path
from pulselake.sources.scratch import new_scratch_path
from pulselake.sources.tables import TABLES_BY_FILE, read_table


def clean_health_tables(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    database: str | None = None,
    earliest: datetime = cleaning.EARLIEST_VALID_TIME,
    now: datetime = NOW,
) -> DataFrame:
    """Copy the loaded tables, dropping invalid and duplicate rows, and return a report that accounts for every row.

    ``output_dir`` becomes a warehouse that all reports can run on. If ``database`` is given, the tables are registered
    in it for SQL access.
    """
    if output_dir and qualify_path(spark, output_dir) == qualify_path(spark, data_dir):
        raise ValueError("the cleaned tables need a folder of their own")
    tables = {
        table: read_table(spark, data_dir, table)
        for group in TABLES_BY_FILE.values()
        for table in group
    }
    return cleaning.clean_tables(
        tables,
        Warehouse(spark, output_dir or new_scratch_path(spark), database),
        earliest,
        now,
    )
