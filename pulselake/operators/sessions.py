"""Gap-based sessionization of each subject's events, in two steps so that late-arriving events can be merged in."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pulselake.functions.time import time_slot


def aggregate_bursts(points: DataFrame, time_col: str, max_gap_ms: int) -> DataFrame:
    """Aggregate points to ``first_ms``, ``last_ms`` and ``samples`` in slots too narrow to contain a session gap."""
    return (
        points.filter(F.col(time_col).isNotNull())
        .groupBy("subject_id", time_slot(time_col, max_gap_ms).alias("_slot"))
        .agg(
            F.min(time_col).alias("first_ms"),
            F.max(time_col).alias("last_ms"),
            F.count("*").alias("samples"),
        )
        .drop("_slot")
    )


def merge_sessions(
    spans: DataFrame, max_gap_ms: int, samples_agg: Column | None = None
) -> DataFrame:
    """Merge bursts or existing sessions that are at most ``max_gap_ms`` apart.

    A subject has at most one burst and one session per time slot, so the time range bounds the window size.
    ``samples_agg`` is the aggregate that counts a session's events; it defaults to the sum of ``samples``.
    """
    samples_agg = F.sum("samples") if samples_agg is None else samples_agg
    window = Window.partitionBy("subject_id").orderBy("first_ms", "last_ms")
    previous_max_end = F.max("last_ms").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_session = F.when(
        F.col("first_ms") - previous_max_end > max_gap_ms, 1
    ).otherwise(0)
    return (
        spans.withColumn("_opens", is_new_session)
        .withColumn("_session", F.sum("_opens").over(window))
        .groupBy("subject_id", "_session")
        .agg(
            F.min("first_ms").alias("first_ms"),
            F.max("last_ms").alias("last_ms"),
            samples_agg.alias("samples"),
        )
        .drop("_session")
    )
