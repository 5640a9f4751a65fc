"""Register the health tables in the Spark SQL catalog. Only metadata is registered; no data is copied."""

from __future__ import annotations

import hashlib
from collections.abc import Iterable
from itertools import chain

from pyspark.sql import SparkSession

from pulselake.registry import DEFAULT_DATABASE, TABLES, SourceTable
from pulselake.session import run_concurrently
from pulselake.sources.files import exists, make_folder, qualify_path
from pulselake.sources.scratch import new_scratch_path
from pulselake.sources.tables import (
    TABLES_BY_FILE,
    SCHEMAS,
    input_path,
    is_warehouse,
    warehouse_path,
)

# Catalog comments that identify the tables and views created by this library.
TABLE_COMMENT = "Loaded from "
VIEW_COMMENT = "A source table of a data folder"


def quote_identifier(*parts: str) -> str:
    return ".".join("`" + part.replace("`", "``") + "`" for part in parts)


def check_database(
    spark: SparkSession,
    root: str,
    database: str,
    tables: Iterable[SourceTable] = TABLES,
) -> None:
    """Raise if the database's tables belong to another warehouse, since queries would keep returning its rows."""
    if spark.catalog.databaseExists(quote_identifier(database)):
        run_concurrently(
            spark,
            lambda table: _origin(spark, qualify_path(spark, root), database, table),
            tables,
        )


def register_tables(
    spark: SparkSession,
    root: str,
    database: str,
    tables: Iterable[SourceTable] = TABLES,
) -> None:
    """Create ``database`` and its external tables over a warehouse's Parquet files if they do not exist.

    A table with an aliased column is exposed through a view with both column names. Views created by
    ``register_views`` are replaced; any other name conflict raises an error, as in ``check_database``.
    """
    root = qualify_path(spark, root)
    _create_database(spark, database, f"{root}/catalog")

    def register_table(table: SourceTable) -> None:
        path = warehouse_path(root, table)
        name = _qualified_table_name(database, table)
        comment = _origin(spark, root, database, table)
        if comment == VIEW_COMMENT:
            spark.sql(f"DROP VIEW {name}")
        if comment in (None, VIEW_COMMENT):
            make_folder(spark, path)
            spark.sql(
                f"CREATE TABLE {name} ({table.schema}) USING parquet OPTIONS (recursiveFileLookup 'true') "
                f"LOCATION {_quote_literal(path)} COMMENT {_quote_literal(TABLE_COMMENT + path)}"
            )
        else:
            spark.catalog.refreshTable(name)
        if table.other_names:
            _create_view(spark, database, table, name, stacked=False)

    run_concurrently(spark, register_table, tables)


def register_views(
    spark: SparkSession,
    data_dir: str,
    database: str = DEFAULT_DATABASE,
    tables: Iterable[SourceTable] = TABLES,
) -> list[SourceTable]:
    """Create views in ``database`` over the source tables in ``data_dir`` and return the available tables.

    Existing views with the same names are replaced. Existing tables are never replaced: Spark raises an error instead.
    """
    tables = list(tables)
    if is_warehouse(spark, data_dir):
        register_tables(spark, data_dir, database, tables)
        return tables
    # Views need no storage, and an in-memory database should not leave a folder in the working directory.
    is_in_memory = spark.conf.get("spark.sql.catalogImplementation") == "in-memory"
    _create_database(spark, database, new_scratch_path(spark) if is_in_memory else None)

    def register_file_views(file: str) -> list[SourceTable]:
        path = qualify_path(spark, input_path(data_dir, file))
        selected_tables = [table for table in TABLES_BY_FILE[file] if table in tables]
        if not selected_tables or not exists(spark, path):
            for table in selected_tables:
                spark.sql(
                    f"DROP VIEW IF EXISTS {quote_identifier(database, table.name)}"
                )
            return []
        # Back the views with an external table so they work in sessions that disallow running SQL directly on files.
        source = quote_identifier(
            database, f"{file}_{hashlib.sha256(path.encode()).hexdigest()[:16]}"
        )
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {source} ({SCHEMAS[file]}) USING parquet LOCATION {_quote_literal(path)}"
        )
        spark.catalog.refreshTable(source)
        for table in selected_tables:
            _create_view(spark, database, table, source, stacked=file != table.name)
        return selected_tables

    return list(chain(*run_concurrently(spark, register_file_views, TABLES_BY_FILE)))


def _qualified_table_name(database: str, table: SourceTable) -> str:
    return quote_identifier(
        database, f"{table.name}_stored" if table.other_names else table.name
    )


def _origin(
    spark: SparkSession, root: str, database: str, table: SourceTable
) -> str | None:
    """Return the table's catalog comment, or None if it is not registered.

    Raises ``ValueError`` if the existing entry is neither this warehouse's table nor a view created by this library.
    """
    name = _qualified_table_name(database, table)
    path = warehouse_path(root, table)
    if not spark.catalog.tableExists(name):
        return None
    comment = spark.catalog.getTable(name).description
    if comment not in (TABLE_COMMENT + path, VIEW_COMMENT):
        raise ValueError(
            f"{name} exists and is not stored in {path}; choose another database"
        )
    return comment


def _quote_literal(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _create_database(spark: SparkSession, database: str, location: str | None) -> None:
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {quote_identifier(database)}"
        + (f" LOCATION {_quote_literal(location)}" if location else "")
    )


def _create_view(
    spark: SparkSession, database: str, table: SourceTable, source: str, stacked: bool
) -> None:
    column_exprs = {
        name: quote_identifier(name) for name in ["subject_id", *table.columns]
    }
    for name, alias in table.other_names.items():
        column_exprs[name] = column_exprs[alias] = (
            f"coalesce({name}, {alias})" if stacked else name
        )
    select_list = ", ".join(
        f"{expr} AS {quote_identifier(name)}" for name, expr in column_exprs.items()
    )
    where_clause = f" WHERE table_name = '{table.name}'" if stacked else ""
    spark.sql(
        f"CREATE OR REPLACE VIEW {quote_identifier(database, table.name)} COMMENT {_quote_literal(VIEW_COMMENT)} "
        f"AS SELECT {select_list} FROM {source}{where_clause}"
    )
