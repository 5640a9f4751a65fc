"""Limit and sample query results per subject for answer generation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pulselake.functions.json import rows_to_json

# Each subject's result is limited to ROW_LIMIT rows, of which the first SAMPLE_ROWS are sent to the answer model.
ROW_LIMIT = 100
SAMPLE_ROWS = 50


def default_limit(
    results: DataFrame, order_by: Sequence[Column | str], limit: int = ROW_LIMIT
) -> DataFrame:
    """Keep each subject's first ``limit`` rows, numbered in ``place``. Tasks apply the limit before the shuffle."""
    row_number = F.row_number().over(
        Window.partitionBy("subject_id").orderBy(*order_by)
    )
    return results.withColumn("place", row_number).filter(F.col("place") <= limit)


def result_sample(
    results: DataFrame,
    order_by: Sequence[Column | str],
    row: Column,
    limit: int = ROW_LIMIT,
    sample_size: int = SAMPLE_ROWS,
) -> DataFrame:
    """Return each subject's ``row_count``, capped at ``limit``, and first ``sample_size`` ``row`` structs as JSON."""
    sample = F.collect_list(
        F.when(F.col("place") <= sample_size, F.struct("place", row.alias("row")))
    )
    sorted_sample = F.array_sort(sample, lambda a, b: a["place"] - b["place"])
    return (
        default_limit(results, order_by, limit)
        .groupBy("subject_id")
        .agg(
            F.count("*").alias("row_count"),
            rows_to_json(sorted_sample["row"]).alias("sample_json"),
        )
    )
