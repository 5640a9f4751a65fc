"""Impute missing exercise types and calories for workouts."""

from __future__ import annotations

import sys
from datetime import date

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulselake.analytics.dashboard import filter_valid_weights
from pulselake.analytics.joins import RECORD_KEY
from pulselake.analytics.routes import route_distance
from pulselake.analytics.workouts import (
    count_children_per_workout,
    sum_workout_calories,
    aggregate_interval_heart_rate,
)
from pulselake.functions.time import HOUR_MS, duration_hours, duration_ms, to_millis
from pulselake.learning.supervised import (
    classify,
    feature_vector,
    order_deterministically,
    is_valid_heart_rate,
)
from pulselake.operators.intervals import measure_interval_skew
from pulselake.operators.ordered import as_of_join
from pulselake.operators.skew import prepare_skew_join_lookup
from pulselake.sources.scratch import materialize

# Longer workouts are assumed to have been left running, so their calories do not reflect exercise.
MAX_WORKOUT_MS = 6 * HOUR_MS
TYPICAL_WEIGHT_KG = 75.0
CALM_BELOW_BPM = 85
RANDOM_FOREST_PARAMS = {
    "numTrees": 12,
    "maxDepth": 7,
    "minInstancesPerNode": 3,
    "featureSubsetStrategy": "0.7",
    "seed": 0,
}


def classify_exercise_type(
    workouts: DataFrame,
    samples: DataFrame,
    route_points: DataFrame,
    segments: DataFrame,
    cutoff: date,
) -> DataFrame:
    """Return a ``predicted_type`` for each workout starting at or after ``cutoff``.

    Uses a random forest on duration, heart rate, route and set count. Heart rate is relative to the subject's resting
    baseline, since the response to the same effort varies between subjects.
    """
    workouts = workouts.filter(duration_ms() > 0)
    samples = samples.filter(is_valid_heart_rate())
    bpm = F.col("beats_per_minute")
    baselines = (
        samples.filter(bpm < CALM_BELOW_BPM)
        .groupBy("subject_id")
        .agg(F.avg(bpm).alias("calm_bpm"))
    )
    avg_above_baseline = F.col("avg_bpm") - F.col("calm_bpm")
    peak_above_avg = F.col("peak_bpm") - F.col("avg_bpm")
    examples = (
        workouts.join(prepare_skew_join_lookup(baselines), "subject_id", "left")
        .join(aggregate_interval_heart_rate(samples, workouts), RECORD_KEY, "left")
        .join(
            route_distance(route_points).withColumnRenamed("parent_key", "row_id"),
            RECORD_KEY,
            "left",
        )
        .join(count_children_per_workout(segments, "sets"), RECORD_KEY, "left")
        .select(
            *RECORD_KEY,
            "exercise_type",
            (F.col("start_time") < to_millis(cutoff)).alias("is_past"),
            feature_vector(
                duration_hours(),
                avg_above_baseline,
                peak_above_avg,
                "meters",
                "avg_speed",
                "sets",
            ),
        )
    )
    predictions = classify(
        materialize(examples),
        "exercise_type",
        "predicted_type",
        RandomForestClassifier(**RANDOM_FOREST_PARAMS),
    )
    return predictions.select(*RECORD_KEY, "exercise_type", "predicted_type")


def estimate_workout_calories(
    workouts: DataFrame,
    active_calories: DataFrame,
    samples: DataFrame,
    weights: DataFrame,
    cutoff: date,
) -> DataFrame:
    """Return ``predicted_kcal`` and the recorded ``active_kcal`` for each workout starting at or after ``cutoff``.

    Calories are proportional to duration and body weight, so a random forest predicts only the intensity (kcal per kg
    per hour) from exercise type and heart rate. The target is log-transformed to limit the effect of duplicate records.
    """
    workouts = workouts.filter(duration_ms().between(1, MAX_WORKOUT_MS))
    starts = workouts.select("subject_id", "start_time").distinct()
    start_weights = as_of_join(
        starts,
        filter_valid_weights(weights),
        ["subject_id"],
        "start_time",
        ["time", "weight"],
    )
    skew = measure_interval_skew(workouts)
    examples = materialize(
        workouts.join(start_weights, starts.columns)
        .join(
            aggregate_interval_heart_rate(
                samples.filter(is_valid_heart_rate()), workouts, crowding=skew
            ),
            RECORD_KEY,
            "left",
        )
        .join(sum_workout_calories(active_calories, workouts, skew), RECORD_KEY, "left")
        .select(
            *RECORD_KEY,
            "active_kcal",
            (duration_hours() * F.coalesce("weight", F.lit(TYPICAL_WEIGHT_KG))).alias(
                "kg_hours"
            ),
            (F.col("start_time") < to_millis(cutoff)).alias("is_past"),
            feature_vector(
                "exercise_type", "avg_bpm", "peak_bpm", "weight", duration_hours()
            ),
        )
    )
    train_df = examples.filter(
        F.col("is_past") & F.col("active_kcal").between(0, sys.float_info.max)
    )
    inference_df = examples.filter(~F.col("is_past"))
    if train_df.isEmpty():
        predictions = inference_df.withColumn("prediction", F.lit(0.0))
    else:
        labelled = train_df.withColumn(
            "label", F.log1p(F.col("active_kcal") / F.col("kg_hours"))
        )
        predictions = (
            RandomForestRegressor(**RANDOM_FOREST_PARAMS)
            .fit(order_deterministically(labelled))
            .transform(inference_df)
        )
    return predictions.select(
        *RECORD_KEY,
        "active_kcal",
        (F.expm1("prediction") * F.col("kg_hours")).alias("predicted_kcal"),
    )
