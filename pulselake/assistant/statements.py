"""Deduplicate generated SQL statements and run each once for all subjects that requested it."""

from __future__ import annotations

from itertools import islice

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from pulselake.assistant.results import ROW_LIMIT, result_sample
from pulselake.assistant.sql import (
    ReadOnlySql,
    SqlValidationError,
    describe_statement_error,
)
from pulselake.operators.skew import prepare_skew_join_lookup
from pulselake.session import run_concurrently
from pulselake.sources.scratch import Scratch
from pulselake.sources.store import scan_parquet

STATEMENTS_AT_ONCE = 256
# Approximate maximum number of subjects per statement run, which bounds the broadcast size.
ASKERS_PER_RUN = 1_000_000
OUTCOME_SCHEMA = "statement string, subject_id string, row_count bigint, sample_json string, failure string"
REFUSAL_SCHEMA = "statement string, refusal string"
TOKEN = r"""(?:'[^']*+'|"[^"]*+"|`[^`]*+`|[^\s,()])++|[,()]"""


def run_statements(
    queries: DataFrame, database: str, scratch: Scratch, row_limit: int = ROW_LIMIT
) -> DataFrame:
    """Run each row's ``sql`` and add ``row_count`` and ``sample_json`` for its subject, or an ``error`` on failure.

    Statements that differ only in whitespace run once. On a data error, the subjects are bisected and retried, so each
    gets the same result as if run alone. Cluster or storage failures fail the whole job instead.
    Only statements are collected to the driver, in bounded batches.
    """
    spark = queries.sparkSession
    runner = ReadOnlySql(spark, database)
    queries = queries.withColumn(
        "statement", F.sha2(normalise_sql_whitespace(F.col("sql")), 256)
    )
    non_null_queries = queries.filter(F.col("sql").isNotNull())
    statement_subjects = non_null_queries.select("statement", "subject_id").distinct()
    run_counts = statement_subjects.groupBy("statement").agg(
        F.ceil(F.count("*") / ASKERS_PER_RUN).alias("runs")
    )
    askers = scratch.keep(
        statement_subjects.join(prepare_skew_join_lookup(run_counts), "statement")
    )
    outcomes_dir = scratch.new_path()
    rejections_dir = scratch.new_path()

    def write_run_outcomes(result: DataFrame, run: Row) -> None:
        run_askers = askers.filter(
            (F.col("statement") == run.statement)
            & (_subject_run_id(F.lit(run.runs)) == run.run)
        )
        path = f"{outcomes_dir}/{run.statement}-{run.run}-of-{run.runs}"
        try:
            samples = sample_per_asker(
                result, run_askers, run.first, run.last, row_limit
            )
            samples.withColumn("statement", F.lit(run.statement)).write.parquet(path)
        except (PySparkException, Py4JJavaError) as error:
            error_message = describe_statement_error(error)
            if run.first == run.last:
                run_askers.withColumn("failure", F.lit(error_message)).write.parquet(
                    f"{path}-failed"
                )
                return
            for sub_run in _get_run_bounds(
                run_askers.withColumn("runs", F.lit(2 * run.runs))
            ).collect():
                write_run_outcomes(result, sub_run)

    def execute_run(run: Row) -> Column | None:
        try:
            write_run_outcomes(runner.query(run.sql), run)
        except SqlValidationError as error:
            return F.struct(
                F.lit(run.statement).alias("statement"),
                F.lit(str(error)).alias("refusal"),
            )
        return None

    statement_texts = non_null_queries.groupBy("statement").agg(
        F.min("sql").alias("sql")
    )
    pending_runs = (
        _get_run_bounds(askers).join(statement_texts, "statement").toLocalIterator()
    )
    while batch := list(islice(pending_runs, STATEMENTS_AT_ONCE)):
        if rejections := [
            rejection
            for rejection in run_concurrently(spark, execute_run, batch)
            if rejection is not None
        ]:
            spark.range(1, numPartitions=1).select(
                F.inline(F.array(*rejections))
            ).write.parquet(rejections_dir, "append")

    return (
        queries.join(
            prepare_skew_join_lookup(
                scan_parquet(spark, rejections_dir, REFUSAL_SCHEMA).distinct()
            ),
            "statement",
            "left",
        )
        .join(
            scan_parquet(spark, outcomes_dir, OUTCOME_SCHEMA),
            ["statement", "subject_id"],
            "left",
        )
        .fillna({"row_count": 0, "sample_json": "[]"})
        .withColumn("error", F.coalesce("error", "refusal", "failure"))
        .drop("statement", "refusal", "failure")
    )


def normalise_sql_whitespace(sql: Column) -> Column:
    """Join SQL tokens with single spaces. SQL with comments or escapes is unsafe to normalise and is left unchanged."""
    normalised = F.array_join(F.regexp_extract_all(sql, F.lit(TOKEN), 0), " ")
    return F.when(sql.rlike(r"--|/\*|\\|\$"), sql).otherwise(
        F.rtrim(normalised, F.lit("; "))
    )


def sample_per_asker(
    result: DataFrame, askers: DataFrame, first: str, last: str, row_limit: int
) -> DataFrame:
    """Return the row count and first rows for each subject in ``askers``, whose IDs range from ``first`` to ``last``.

    Spark pushes the range filter and semi join below the statement's sorts and aggregates where semantics allow.
    """
    column_names = result.columns
    subject_id_indices = [
        i for i, name in enumerate(column_names) if name.lower() == "subject_id"
    ]
    if not subject_id_indices:
        raise SqlValidationError("the query returns no subject_id")
    # Reference columns by position, since names may be duplicated. The monotonic ID preserves the query's row order.
    value_cols = [
        F.col(f"c{i}").alias(name)
        for i, name in enumerate(column_names)
        if i not in subject_id_indices
    ]
    subject_id = F.col(f"c{subject_id_indices[0]}").cast("string")
    rows = (
        result.toDF(*(f"c{i}" for i in range(len(column_names))))
        .filter(subject_id.between(first, last))
        .join(
            F.broadcast(askers.select("subject_id")),
            subject_id == F.col("subject_id"),
            "left_semi",
        )
        .select(subject_id.alias("subject_id"), F.struct(*value_cols).alias("row"))
        .withColumn("order", F.monotonically_increasing_id())
    )
    return result_sample(rows, ["order"], F.col("row"), row_limit)


def _subject_run_id(num_runs: Column) -> Column:
    return F.pmod(F.xxhash64("subject_id"), num_runs)


def _get_run_bounds(askers: DataFrame) -> DataFrame:
    groups = askers.groupBy(
        "statement", "runs", _subject_run_id(F.col("runs")).alias("run")
    )
    return groups.agg(
        F.min("subject_id").alias("first"), F.max("subject_id").alias("last")
    )
