"""Daily rollups. Each uses one scan and one two-phase aggregation; null timestamps are grouped under a null day."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulselake import registry
from pulselake.analytics.calendar import event_time, get_time_column
from pulselake.functions.sleep import sleep_stage_label
from pulselake.functions.time import millis_to_day, total_hours
from pulselake.registry import SourceTable
from pulselake.sources.tables import RecordFile, is_table, union_by_name, resolve_column


def daily_rollup(
    df: DataFrame,
    table: str | SourceTable,
    *aggs: Column,
    by: Sequence[Column | str] = (),
) -> DataFrame:
    """Aggregate by subject, ``day`` (derived from the table's time column) and any additional ``by`` columns."""
    return df.groupBy(
        "subject_id", millis_to_day(get_time_column(table)).alias("day"), *by
    ).agg(*aggs)


def get_measure_column(records: DataFrame, table: SourceTable) -> Column:
    """Return the measure column of ``table`` in unioned records, or null for rows from other tables."""
    return F.when(is_table(table), resolve_column(records, table, table.measure))


def daily_measures(files: Iterable[RecordFile]) -> DataFrame:
    """Compute count, sum, min, mean and max per subject, table and day for tables with a measure column."""
    measures = union_by_name(
        df.select(
            "subject_id",
            "table_name",
            millis_to_day(event_time(tables)).alias("day"),
            F.coalesce(
                *(get_measure_column(df, table).cast("double") for table in tables)
            ).alias("value"),
        )
        for df, tables in files
    )
    return measures.groupBy("subject_id", "table_name", "day").agg(
        F.count("*").alias("records"),
        F.count("value").alias("readings"),
        F.sum("value").alias("total"),
        F.min("value").alias("min_value"),
        F.avg("value").alias("avg_value"),
        F.max("value").alias("max_value"),
    )


def daily_steps(steps: DataFrame) -> DataFrame:
    """Sum steps per day. The total is null if all of the day's counts are null."""
    return daily_rollup(steps, registry.STEPS, F.sum("count").alias("steps"))


def daily_resting_heart_rate(readings: DataFrame) -> DataFrame:
    """Compute the mean resting heart rate per day."""
    return daily_rollup(
        readings,
        registry.RESTING_HEART_RATE,
        F.avg("beats_per_minute").alias("avg_bpm"),
    )


def heart_rate_aggregates() -> list[Column]:
    """Return aggregate expressions for min, mean and max heart rate."""
    bpm = F.col("beats_per_minute")
    return [
        F.min(bpm).alias("min_bpm"),
        F.avg(bpm).alias("avg_bpm"),
        F.max(bpm).alias("max_bpm"),
    ]


def daily_heart_rate(samples: DataFrame) -> DataFrame:
    """Compute daily min, mean and max continuous heart rate. The mean is per sample, not time-weighted."""
    return daily_rollup(
        samples,
        registry.HEART_RATE_SAMPLES,
        *heart_rate_aggregates(),
        F.count("beats_per_minute").alias("samples"),
    )


def daily_sleep_stages(stages: DataFrame) -> DataFrame:
    """Sum hours by stage label and stage start date. One night may be split across two days."""
    hours = total_hours("stage_start_time", "stage_end_time").alias("hours")
    return daily_rollup(
        stages, registry.SLEEP_STAGES, hours, by=[sleep_stage_label().alias("stage")]
    )


def daily_exercise(workouts: DataFrame) -> DataFrame:
    """Compute the workout count and total hours per day and exercise type."""
    aggs = F.count("*").alias("sessions"), total_hours().alias("hours")
    return daily_rollup(workouts, registry.WORKOUTS, *aggs, by=["exercise_type"])


def daily_weight(weights: DataFrame) -> DataFrame:
    """Compute the mean body weight per day. Values are not converted, even if they appear to be in grams."""
    return daily_rollup(weights, registry.WEIGHT, F.avg("weight").alias("avg_kg"))


def daily_distance(distances: DataFrame) -> DataFrame:
    """Sum the distance in metres per day."""
    return daily_rollup(distances, registry.DISTANCE, F.sum("distance").alias("meters"))


def daily_calories(records: DataFrame) -> DataFrame:
    """Sum total and active calories per day. The total already includes active calories, so they are kept separate."""
    total_table = registry.TOTAL_CALORIES
    active_table = registry.ACTIVE_CALORIES
    return daily_rollup(
        records.filter(is_table(total_table, active_table)),
        total_table,
        F.sum(get_measure_column(records, total_table)).alias("total_kcal"),
        F.sum(get_measure_column(records, active_table)).alias("active_kcal"),
    )


def daily_speed_cadence(records: DataFrame) -> DataFrame:
    """Compute daily mean and max speed and step cadence from the union of both sample tables."""
    return daily_rollup(
        records.filter(is_table(registry.SPEED, registry.CADENCE)),
        registry.SPEED,
        F.avg("speed").alias("avg_speed"),
        F.max("speed").alias("max_speed"),
        F.avg("rate").alias("avg_cadence"),
        F.max("rate").alias("max_cadence"),
    )
