"""Sleep analytics: stages, nightly summaries, and their relationship to heart rate and steps."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pulselake.analytics.joins import RECORD_KEY
from pulselake.analytics.steps import step_totals
from pulselake.functions.sleep import DEEP, OTHER_STAGE, STAGE_LABELS, sleep_stage_label
from pulselake.functions.time import HOUR_MS, duration_hours, duration_ms, millis_to_day
from pulselake.operators.intervals import aggregate_in_intervals
from pulselake.operators.ordered import with_previous

STAGE_SPAN = ("stage_start_time", "stage_end_time")
MIN_CORRELATION_DAYS = 3


def millis_to_sleep_date(millis_col: str) -> Column:
    """Convert epoch milliseconds to a sleep date, which runs from noon to noon UTC."""
    return millis_to_day(F.col(millis_col) - 12 * HOUR_MS)


def as_closed_intervals(stages: DataFrame) -> DataFrame:
    """Add inclusive ``start_time`` and ``end_time`` for interval joins. ``end_time`` is the stage end minus 1 ms."""
    return stages.withColumns(
        {
            "start_time": F.col("stage_start_time"),
            "end_time": F.col("stage_end_time") - 1,
        }
    )


def deep_sleep_stages(stages: DataFrame) -> DataFrame:
    """Return each deep sleep stage with its duration in hours."""
    deep_stages = stages.filter(F.col("stage_type") == DEEP)
    return deep_stages.select(
        "subject_id",
        "parent_key",
        *STAGE_SPAN,
        duration_hours(*STAGE_SPAN).alias("hours"),
    )


def nightly_sleep_summary(sessions: DataFrame, stages: DataFrame) -> DataFrame:
    """Return one row per session with its duration, hours per stage and ``efficiency`` (fraction of time asleep).

    Stages are deduplicated on all columns, and those without a positive duration are excluded.
    """
    labels = {label.lower(): label for label in [*STAGE_LABELS.values(), OTHER_STAGE]}
    stage_ms = duration_ms(*STAGE_SPAN)
    stage_totals = (
        stages.filter(stage_ms > 0)
        .distinct()
        .withColumn("stage", sleep_stage_label())
        .groupBy("subject_id", F.col("parent_key").alias("row_id"))
        .agg(
            *(
                F.sum(F.when(F.col("stage") == label, stage_ms).otherwise(0)).alias(
                    name
                )
                for name, label in labels.items()
            )
        )
    )
    asleep_ms = F.col("light") + F.col("deep") + F.col("rem")
    return sessions.join(stage_totals, RECORD_KEY, "left").select(
        *RECORD_KEY,
        millis_to_day("start_time").alias("day"),
        duration_hours().alias("hours"),
        *(
            (F.coalesce(name, F.lit(0)) / HOUR_MS).alias(f"{name}_hours")
            for name in labels
        ),
        F.when(duration_ms() > 0, asleep_ms / duration_ms()).alias("efficiency"),
    )


def sleep_stage_transitions(stages: DataFrame) -> DataFrame:
    """Count stage transitions within sessions, with each one's ``share`` of all transitions from the same stage."""
    session_key = ["subject_id", "parent_key"]
    order_cols = ["stage_start_time", "stage_type"]
    valid_stages = stages.filter(
        F.col("parent_key").isNotNull() & F.col("stage_start_time").isNotNull()
    )
    counts = (
        with_previous(
            valid_stages.select(*session_key, *order_cols).distinct(),
            session_key,
            order_cols,
        )
        .filter(F.col("previous").isNotNull())
        .groupBy(
            "subject_id",
            sleep_stage_label("previous.stage_type").alias("from_stage"),
            sleep_stage_label().alias("to_stage"),
        )
        .agg(F.count("*").alias("transitions"))
    )
    outgoing_total = F.sum("transitions").over(
        Window.partitionBy("subject_id", "from_stage")
    )
    return counts.withColumn("share", F.col("transitions") / outgoing_total)


def heart_rate_by_sleep_stage(samples: DataFrame, stages: DataFrame) -> DataFrame:
    """Compute min and mean heart rate per stage label. A sample counts once per label, even if stages overlap."""
    labelled_stages = as_closed_intervals(stages).withColumn(
        "stage", sleep_stage_label()
    )
    bpm = F.col("beats_per_minute")
    totals = aggregate_in_intervals(
        samples.filter(bpm > 0),
        labelled_stages,
        "epoch_millis",
        ["subject_id", "stage"],
        once=True,
        samples=(F.sum, F.lit(1)),
        min_bpm=(F.min, bpm),
        total_bpm=(F.sum, bpm),
    )
    return totals.withColumn("avg_bpm", F.col("total_bpm") / F.col("samples")).drop(
        "total_bpm"
    )


def steps_sleep_correlation(steps: DataFrame, sessions: DataFrame) -> DataFrame:
    """Compute the Pearson correlation of daily steps with the following night's sleep, if enough days have both."""
    nightly_sleep = (
        sessions.filter(duration_ms() > 0)
        .groupBy("subject_id", millis_to_sleep_date("start_time").alias("day"))
        .agg(F.sum(duration_ms()).alias("sleep"))
    )
    has_variance = (F.min("steps") < F.max("steps")) & (F.min("sleep") < F.max("sleep"))
    # Spark's corr raises an error in ANSI mode when either column has zero variance.
    pearson = F.try_divide(
        F.covar_pop("steps", "sleep"), F.stddev_pop("steps") * F.stddev_pop("sleep")
    )
    return (
        step_totals(steps)
        .join(nightly_sleep, ["subject_id", "day"])
        .groupBy("subject_id")
        .agg(
            F.count("*").alias("days"),
            F.when(
                (F.count("*") >= MIN_CORRELATION_DAYS) & has_variance, pearson
            ).alias("correlation"),
        )
    )
