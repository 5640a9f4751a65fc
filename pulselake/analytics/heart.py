"""Heart rate analytics: spike detection, hourly profiles and percentiles."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pulselake.analytics.daily import heart_rate_aggregates
from pulselake.analytics.joins import heart_rate_samples
from pulselake.functions.time import SECOND_MS, hour_of_day, millis_to_day
from pulselake.operators.ordered import rank_distinct_values


def resting_hr_spikes(
    readings: DataFrame,
    baseline_days: int = 30,
    min_readings: int = 7,
    margin_bpm: int = 10,
) -> DataFrame:
    """Return readings at least ``margin_bpm`` above the subject's mean over the ``baseline_days`` before that day."""
    bpm = F.col("beats_per_minute")
    dated_readings = readings.filter(
        F.col("time").isNotNull() & bpm.isNotNull()
    ).withColumn("day", millis_to_day("time"))
    baseline_window = (
        Window.partitionBy("subject_id")
        .orderBy(F.unix_date("day"))
        .rangeBetween(-baseline_days, -1)
    )
    baselines = (
        dated_readings.groupBy("subject_id", "day")
        .agg(
            F.sum(bpm).alias("total"),
            F.count("*").alias("readings"),
            F.max(bpm).alias("highest"),
        )
        .withColumn("baseline_readings", F.sum("readings").over(baseline_window))
        .withColumn(
            "baseline_bpm",
            F.sum("total").over(baseline_window) / F.col("baseline_readings"),
        )
        .filter(
            (F.col("baseline_readings") >= min_readings)
            & (F.col("highest") - margin_bpm >= F.col("baseline_bpm"))
        )
    )
    return (
        dated_readings.join(baselines, ["subject_id", "day"])
        .filter(bpm - margin_bpm >= F.col("baseline_bpm"))
        .select("subject_id", "row_id", "day", bpm, "baseline_bpm", "baseline_readings")
    )


def local_hour_heart_rate(hr_records: DataFrame, samples: DataFrame) -> DataFrame:
    """Aggregate heart rate by subject and local hour, using the zone offset of each sample's parent record."""
    samples_with_offset = heart_rate_samples(
        hr_records.filter(F.col("start_zone_offset").isNotNull()),
        samples.filter(
            F.col("epoch_millis").isNotNull() & (F.col("beats_per_minute") > 0)
        ),
    )
    local_hour = hour_of_day(
        F.col("epoch_millis") + F.col("start_zone_offset") * SECOND_MS
    )
    return samples_with_offset.groupBy(
        "subject_id", local_hour.alias("local_hour")
    ).agg(F.count("*").alias("samples"), *heart_rate_aggregates())


def heart_rate_percentiles(
    samples: DataFrame, percents: Sequence[int] = (5, 50, 95)
) -> DataFrame:
    """Compute heart rate percentiles per subject, plus an overall row with a null ``subject_id``.

    Heart rates are integers, so a histogram is exact, as well as smaller and faster than a ``percentile_approx`` sketch.
    Uses the nearest-rank method: the lowest value with at least the given percentage of samples at or below it.
    """
    bpm = F.col("beats_per_minute")
    histograms = (
        samples.filter(bpm.isNotNull())
        .groupBy("subject_id", bpm)
        .agg(F.count("*").alias("copies"))
        .withColumn("subject_id", F.explode(F.array("subject_id", F.lit(None))))
        .groupBy("subject_id", bpm)
        .agg(F.sum("copies").alias("copies"))
    )
    scaled_cum_count = 100 * (F.col("smaller") + F.col("copies"))
    percentiles = [
        F.min(F.when(scaled_cum_count >= percent * F.col("total"), bpm)).alias(
            f"p{percent:02}"
        )
        for percent in percents
    ]
    ranked = rank_distinct_values(histograms, ["subject_id"], "beats_per_minute")
    return ranked.groupBy("subject_id").agg(
        F.sum("copies").alias("samples"), *percentiles
    )
