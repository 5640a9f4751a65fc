"""Classify sleep stages whose codes are unknown."""

from __future__ import annotations

from datetime import date

from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulselake.analytics.sleep import STAGE_SPAN, as_closed_intervals
from pulselake.functions.sleep import LIGHT, STAGE_LABELS
from pulselake.functions.time import duration_hours, to_millis
from pulselake.learning.supervised import classify, feature_vector, is_valid_heart_rate
from pulselake.operators.intervals import aggregate_in_intervals
from pulselake.sources.scratch import materialize


def classify_sleep_stage(
    stages: DataFrame, samples: DataFrame, cutoff: date
) -> DataFrame:
    """Return a ``predicted_type`` for each stage interval that starts at or after ``cutoff`` and has heart rate data.

    Heart rate varies more between subjects than between stages, so the decision tree uses its deviation from the
    subject's mean sleeping heart rate, plus the interval's duration. Defaults to light sleep without training data.
    """
    interval_key = ["subject_id", *STAGE_SPAN]
    bpm = F.col("beats_per_minute")
    known_code = F.when(
        F.col("stage_type").isin(list(STAGE_LABELS)), F.col("stage_type")
    )
    intervals = materialize(
        aggregate_in_intervals(
            samples.filter(bpm > 0),
            as_closed_intervals(
                stages.groupBy(*interval_key).agg(F.min(known_code).alias("stage_type"))
            ),
            "epoch_millis",
            [*interval_key, "stage_type"],
            readings=(F.sum, is_valid_heart_rate().cast("int")),
            total_bpm=(F.sum, F.when(is_valid_heart_rate(), bpm)),
        ).withColumn("avg_bpm", F.try_divide("total_bpm", "readings"))
    )
    baselines = materialize(
        intervals.groupBy("subject_id").agg(F.avg("avg_bpm").alias("usual_bpm"))
    )
    examples = intervals.join(baselines, "subject_id").select(
        *interval_key,
        "stage_type",
        (F.col("stage_start_time") < to_millis(cutoff)).alias("is_past"),
        feature_vector(
            F.col("avg_bpm") - F.col("usual_bpm"),
            duration_hours(*STAGE_SPAN),
            missing=0.0,
        ),
    )
    tree = DecisionTreeClassifier(maxDepth=6, maxBins=64, minInstancesPerNode=5, seed=0)
    predictions = classify(examples, "stage_type", "predicted_type", tree)
    return predictions.select(*interval_key, "stage_type", "predicted_type").fillna(
        LIGHT, "predicted_type"
    )
