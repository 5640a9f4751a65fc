"""Select the source export for each subject and table.

Every export is a full snapshot, so the latest one takes precedence. This is resolved per table: if a table is empty,
missing or unusable in the latest export, its rows come from an older export.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pulselake.operators.skew import prepare_skew_join_lookup
from pulselake.registry import TABLES, SourceTable
from pulselake.sources.scratch import materialize
from pulselake.sources.sqlite import (
    decode_archives,
    decoded_table_name,
    inspect_archives,
    repartition_by_path,
)
from pulselake.sources.tables import is_table

# Identifies one upload, and orders a subject's uploads from oldest to newest.
VERSION = ["modified_ms", "object_name"]
NOT_A_ZIP = "not a zip file"


def is_archive() -> Column:
    """Return whether the object is an export archive, i.e. its name ends in ``.zip`` (case-sensitive)."""
    return F.col("object_name").endswith(".zip")


def filter_zip_objects(objects: DataFrame) -> DataFrame:
    """Mark each stored object as ``accepted`` for loading or as ``ignored``, with the reason."""
    status = F.when(is_archive(), "accepted").otherwise("ignored")
    return objects.withColumns(
        {"status": status, "reason": F.when(status == "ignored", NOT_A_ZIP)}
    )


def get_latest_records(df: DataFrame, *keys: str) -> DataFrame:
    """Return the latest upload's row for each key. Spark keeps one row per key and task before the shuffle."""
    latest_first = Window.partitionBy(*keys).orderBy(*map(F.desc, VERSION))
    return (
        df.withColumn("_age", F.row_number().over(latest_first))
        .filter("_age = 1")
        .drop("_age")
    )


def latest_snapshot(
    candidates: DataFrame,
    loaded: DataFrame | None = None,
    keys: Sequence[str] = ("subject_id",),
) -> DataFrame:
    """Return each key's latest candidate if it is newer than ``loaded``, so late and duplicate uploads are no-ops."""
    if loaded is None:
        return get_latest_records(candidates, *keys)
    watermarks = get_latest_records(loaded, *keys).select(
        *keys, F.struct(*VERSION).alias("_loaded")
    )
    is_newer = F.col("_loaded").isNull() | (F.struct(*VERSION) > F.col("_loaded"))
    return (
        get_latest_records(candidates, *keys)
        .join(watermarks, list(keys), "left")
        .filter(is_newer)
        .drop("_loaded")
    )


def check_archives(exports: DataFrame) -> DataFrame:
    """Inspect each archive once and return its ``error``, or its ``processed_tables`` and their ``row_counts``.

    A table is processed if it has at least one row and one expected column.
    """
    loadable = F.filter("tables", lambda table: table["row_count"] > 0)
    return inspect_archives(exports.filter(is_archive())).select(
        "object_name",
        "subject_id",
        "modified_ms",
        "error",
        loadable["table_name"].alias("processed_tables"),
        loadable["row_count"].alias("row_counts"),
    )


def list_candidate_sources(checked_archives: DataFrame) -> DataFrame:
    """Explode checked archives into one row per archive and loadable table."""
    tables = F.inline(F.arrays_zip("processed_tables", "row_counts")).alias(
        "table_name", "row_count"
    )
    return checked_archives.select("subject_id", *VERSION, tables)


def build_read_manifest(sources: DataFrame) -> DataFrame:
    """Return one row per archive, so each is opened once, with a table bitmask (``supplies``) and table ``sizes``."""
    table_bits = F.map_from_arrays(
        F.lit([table.name for table in TABLES]), F.lit([table.bit for table in TABLES])
    )
    return sources.groupBy("subject_id", *VERSION).agg(
        F.bit_or(table_bits[F.col("table_name")]).alias("supplies"),
        F.collect_list(F.struct("table_name", "row_count")).alias("sizes"),
    )


def read_listed_archives(
    exports: DataFrame, manifest: DataFrame, tables: Sequence[SourceTable]
) -> DataFrame:
    """Decode the archives in ``manifest``. The join key is unique, so a subject with many exports causes no skew."""
    return decode_archives(
        repartition_by_path(exports.join(manifest, ["subject_id", *VERSION])), tables
    )


def find_latest_sources(
    exports: DataFrame, tables: Sequence[SourceTable] = TABLES
) -> DataFrame:
    """Return the latest valid archive with rows for each subject and table.

    Each subject's latest archive is checked first. Older archives are opened only if a table is still missing, and
    superseded rows are never decoded.
    """
    join_keys = ["subject_id", *VERSION]

    def find_candidates(selected: DataFrame) -> DataFrame:
        return list_candidate_sources(
            check_archives(exports.join(selected, join_keys, "left_semi"))
        ).filter(is_table(*tables))

    archive_keys = exports.filter(is_archive()).select(*join_keys)
    latest = materialize(get_latest_records(archive_keys, "subject_id"))
    latest_sources = materialize(find_candidates(latest))
    complete_subjects = (
        latest_sources.groupBy("subject_id")
        .count()
        .filter(F.col("count") == len(tables))
    )
    older = materialize(
        archive_keys.join(latest, join_keys, "left_anti").join(
            prepare_skew_join_lookup(complete_subjects), "subject_id", "left_anti"
        )
    )
    return get_latest_records(
        latest_sources.union(find_candidates(older)), "subject_id", "table_name"
    )


def read_current_records(
    exports: DataFrame, tables: Sequence[SourceTable]
) -> DataFrame:
    """Decode a few tables in one pass and return the union of their current rows, tagged with ``table_name``."""
    manifest = materialize(
        build_read_manifest(find_latest_sources(exports, tables)).drop("sizes")
    )
    decoded = read_listed_archives(exports, manifest, tables).withColumn(
        "table_name", decoded_table_name(tables)
    )
    # Each decoded row populates only one array, so the chained explodes do not produce a Cartesian product.
    for table in tables:
        decoded = decoded.withColumn(table.name, F.explode_outer(table.name))
    columns = dict.fromkeys(column for table in tables for column in table.columns)
    values = [
        F.coalesce(
            *(F.col(table.name)[column] for table in tables if column in table.types)
        ).alias(column)
        for column in columns
    ]
    return decoded.select("subject_id", "table_name", *values)
