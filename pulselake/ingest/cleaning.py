"""Publish validated, deduplicated copies of the health tables and quarantine every rejected row."""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pulselake.functions.time import to_millis
from pulselake.ingest.warehouse import Warehouse
from pulselake.operators.skew import HotKeys, prepare_skew_join_lookup
from pulselake.registry import SourceTable, resolve_source_table
from pulselake.session import run_concurrently, clone_session
from pulselake.sources.scratch import Scratch
from pulselake.sources.store import compute_bucket_count, scan_parquet, write_parquet
from pulselake.sources.tables import union_by_name

# No phone recorded health data before this date.
EARLIEST_VALID_TIME = datetime(2000, 1, 1, tzinfo=timezone.utc)
COPIES_PER_ARRAY = 10_000
# Target rows per task, regardless of table size, so that each sort fits in memory.
ROWS_PER_TASK = 1_000_000
# Rows sampled per ROWS_PER_TASK to detect skew. A row hash sampled at least a tenth this many times is a hot key.
SAMPLES_PER_TASK = 200
# Prevents Spark from packing several files into one task.
FILE_PER_TASK_SETTINGS = {"spark.sql.files.openCostInBytes": "1g"}


def clean_tables(
    tables: Mapping[SourceTable, DataFrame],
    warehouse: Warehouse,
    earliest: datetime = EARLIEST_VALID_TIME,
    latest: datetime | None = None,
) -> DataFrame:
    """Write each cleaned table to ``warehouse``, and rejected rows with their ``outcome`` to its ``quarantine/rows``.

    Both outputs overwrite those of the previous run. A child table's parent must also be in ``tables``. Timestamps
    after ``latest`` (default: now) are invalid. Returns the result of ``read_row_outcomes``.
    """
    valid_range_ms = (to_millis(earliest), to_millis(latest))
    outcomes_by_table = {}
    warehouse.check_database(list(tables))
    with Scratch(clone_session(warehouse.spark, FILE_PER_TASK_SETTINGS)) as scratch:

        def clean_table(table: SourceTable) -> None:
            source = tables[table]
            row_count = tables[table].count()
            target = warehouse.table(table, row_count)
            invalid_parent_keys = (
                scratch.keep(
                    find_invalid_parent_keys(
                        source, outcomes_by_table[resolve_source_table(table.parent)]
                    )
                )
                if table.parent
                else None
            )
            validated = validate_rows(
                source, table, valid_range_ms, invalid_parent_keys
            )
            outcomes = deduplicate_with_outcomes(
                validated,
                table,
                target.partition,
                row_count,
                _find_hot_keys(source, table, row_count),
            )
            staged_outcomes = outcomes_by_table[table] = scratch.keep(outcomes)
            target.overwrite(staged_outcomes.filter("outcome = 'kept'"), grouped=True)
            rejected = _explode_rejected_rows(staged_outcomes).select(
                "subject_id", *table.columns, "outcome"
            )
            write_parquet(
                rejected.hint("rebalance"), _quarantine_path(warehouse, table)
            )

        run_concurrently(
            warehouse.spark,
            clean_table,
            [table for table in tables if not table.parent],
        )
        run_concurrently(
            warehouse.spark, clean_table, [table for table in tables if table.parent]
        )
    warehouse.register(list(tables))
    return read_row_outcomes(warehouse, tables)


def find_invalid_parent_keys(children: DataFrame, parents: DataFrame) -> DataFrame:
    """Return the invalid parent keys in ``children``, with the replacement key in ``home`` (null if there is none).

    ``parents`` is the parent table's output from ``deduplicate_with_outcomes``. Valid keys are omitted so that child
    rows can be joined without a shuffle, as long as the invalid keys are few enough to broadcast.
    """
    key_mapping = parents.groupBy(
        "subject_id", F.col("row_id").alias("parent_key")
    ).agg(F.min("original").alias("home"))
    referenced_keys = children.select("subject_id", "parent_key").distinct()
    return referenced_keys.join(
        key_mapping, ["subject_id", "parent_key"], "left"
    ).filter("home IS DISTINCT FROM parent_key")


def validate_rows(
    df: DataFrame,
    table: SourceTable,
    valid_range_ms: tuple[int, int],
    invalid_parent_keys: DataFrame | None,
) -> DataFrame:
    """Add a ``fault`` column with the first failed check: ``no time``, ``wrong clock``, ``reversed`` or ``orphan``.

    Child tables require the output of ``find_invalid_parent_keys``, which is used to remap the children of a
    duplicate record to the retained record.
    """
    event_time = F.col(table.time)
    failure_reason = F.when(event_time.isNull(), "no time").when(
        ~event_time.between(*valid_range_ms), "wrong clock"
    )
    if table.end:
        failure_reason = failure_reason.when(F.col(table.end) < event_time, "reversed")
    if invalid_parent_keys is not None:
        df = df.join(
            invalid_parent_keys.withColumn("is_stray", F.lit(True)),
            ["subject_id", "parent_key"],
            "left",
        )
        df = df.withColumn("parent_key", F.coalesce("home", "parent_key"))
        failure_reason = failure_reason.when(
            F.expr(
                "subject_id IS NULL OR parent_key IS NULL OR (is_stray AND home IS NULL)"
            ),
            "orphan",
        )
    return df.select("subject_id", *table.columns, failure_reason.alias("fault"))


def deduplicate_with_outcomes(
    df: DataFrame,
    table: SourceTable,
    bucket: Column,
    row_count: int,
    hot_keys: HotKeys | None,
) -> DataFrame:
    """Flag duplicates in the output of ``validate_rows``, adding a ``copies`` count and the first copy's ``outcome``.

    The outcome is the row's ``fault`` if set, otherwise ``repeat`` or ``kept``. Among records that differ only in
    ``row_id``, the lowest ID is kept and the others reference it in ``original``. A single shuffle co-locates
    duplicates and groups the table by ``bucket`` for writing, splitting large buckets by time. Rows matching
    ``hot_keys`` are deduplicated separately by aggregation. ``row_count`` is the number of input rows.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(
        math.ceil(row_count / ROWS_PER_TASK),
        min(parallelism, compute_bucket_count(row_count)),
    )
    if not hot_keys:
        return _deduplicate_by_sorting(df, table, bucket, num_partitions)
    skewed, non_skewed = (
        part.drop("digest")
        for part in hot_keys.split(df.withColumn("digest", _row_hash(table)))
    )
    return _deduplicate_by_sorting(
        non_skewed, table, bucket, num_partitions
    ).unionByName(_deduplicate_by_aggregation(skewed, table))


def read_row_outcomes(warehouse: Warehouse, tables: Iterable[SourceTable]) -> DataFrame:
    """Read the outcome of every row from the cleaned tables and the quarantine."""

    def read_table_outcomes(table: SourceTable) -> DataFrame:
        valid = warehouse.table(table).read().withColumn("outcome", F.lit("kept"))
        rejected = scan_parquet(
            warehouse.spark,
            _quarantine_path(warehouse, table),
            f"{table.schema}, outcome string",
        )
        return valid.union(rejected).select(
            "subject_id",
            F.lit(table.name).alias("table_name"),
            F.col(table.key).alias("record_key"),
            F.col(table.time).alias("event_ms"),
            "outcome",
        )

    return union_by_name(map(read_table_outcomes, tables))


def _quarantine_path(warehouse: Warehouse, table: SourceTable) -> str:
    return f"{warehouse.root}/quarantine/rows/{table.name}"


def _dedup_columns(table: SourceTable) -> list[str]:
    return ["subject_id", *(name for name in table.columns if name != "row_id")]


def _row_hash(table: SourceTable) -> Column:
    """Return a hash shared by duplicate rows, even before parent keys are remapped. Used only for partitioning."""
    return F.xxhash64(*(name for name in _dedup_columns(table) if name != table.key))


def _find_hot_keys(df: DataFrame, table: SourceTable, row_count: int) -> HotKeys | None:
    """Sample for row hashes frequent enough to overload a task. Missing one only affects performance."""
    if row_count <= ROWS_PER_TASK:
        return None
    sample = df.sample(min(1.0, SAMPLES_PER_TASK / ROWS_PER_TASK), seed=0)
    counts = sample.groupBy(_row_hash(table).alias("digest")).count()
    return HotKeys(
        counts.filter(F.col("count") >= SAMPLES_PER_TASK / 10).select("digest")
    )


def _deduplicate_by_sorting(
    df: DataFrame, table: SourceTable, bucket: Column, num_partitions: int
) -> DataFrame:
    partition_keys = [bucket, F.col(table.time), _row_hash(table)]
    # The partition keys are derived from the dedup columns. Including them in the window avoids a second shuffle.
    dedup_window = Window.partitionBy(
        *partition_keys, *(name for name in _dedup_columns(table) if name != table.time)
    )
    running_window = dedup_window.orderBy(F.asc_nulls_last(table.key)).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    outcome = F.coalesce(
        "fault",
        F.when(F.row_number().over(running_window) == 1, "kept").otherwise("repeat"),
    )
    outcome_columns = {"copies": F.lit(1), "outcome": outcome}
    if table.key == "row_id":
        outcome_columns["original"] = F.when(
            F.col("fault").isNull(), F.min("row_id").over(running_window)
        )
    return (
        df.repartitionByRange(num_partitions, *partition_keys)
        .withColumns(outcome_columns)
        .drop("fault")
    )


def _deduplicate_by_aggregation(df: DataFrame, table: SourceTable) -> DataFrame:
    """Deduplicate skewed rows. Needs several shuffles, but never sends a whole duplicate group to one task."""
    distinct_rows = df.groupBy(*df.columns).agg(F.count("*").alias("copies"))
    if table.key != "row_id":
        return distinct_rows.withColumn(
            "outcome", F.coalesce("fault", F.lit("kept"))
        ).drop("fault")

    # Use a struct as the join key, since struct fields are compared null-safely.
    records = distinct_rows.withColumn("values", F.struct(*_dedup_columns(table)))
    canonical_ids = (
        records.filter("fault IS NULL")
        .groupBy("values")
        .agg(F.min("row_id").alias("original"))
    )
    outcome = F.coalesce(
        "fault",
        F.when(F.col("row_id").eqNullSafe(F.col("original")), "kept").otherwise(
            "repeat"
        ),
    )
    return (
        records.join(prepare_skew_join_lookup(canonical_ids), "values", "left")
        .withColumn("outcome", outcome)
        .drop("values", "fault")
    )


def _explode_rejected_rows(outcomes: DataFrame) -> DataFrame:
    """Return one row per rejected copy. Explodes twice to bound array size, as a row may have billions of copies."""
    is_kept = F.col("outcome") == "kept"
    updated_columns = {
        "copies": F.col("copies") - is_kept.cast("int"),
        "outcome": F.when(is_kept, "repeat").otherwise(F.col("outcome")),
    }
    return (
        outcomes.withColumns(updated_columns)
        .filter("copies > 0")
        .withColumn(
            "left", F.explode(F.sequence("copies", F.lit(1), F.lit(-COPIES_PER_ARRAY)))
        )
        .withColumn(
            "copy",
            F.explode(F.sequence(F.lit(1), F.least("left", F.lit(COPIES_PER_ARRAY)))),
        )
    )
