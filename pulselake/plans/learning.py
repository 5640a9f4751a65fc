"""Model training and inference jobs. ``cutoff`` splits the data by time into training and prediction sets."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from pulselake.learning import habits, rhythms, sleep, topics, workouts
from pulselake.plans.defaults import FORECAST_START, TOPIC_CUTOFF, TRAINING_CUTOFF
from pulselake.registry import (
    ACTIVE_CALORIES,
    HEART_RATE_SAMPLES,
    RESTING_HEART_RATE,
    ROUTE_POINTS,
    SEGMENTS,
    SLEEP_SESSIONS,
    SLEEP_STAGES,
    STEPS,
    WEIGHT,
    WORKOUTS,
)
from pulselake.sources.tables import read_input, read_records, read_table, read_tables


def similar_subjects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each subject's five approximate nearest neighbors by intraday step distribution."""
    return rhythms.similar_subjects(read_table(spark, data_dir, STEPS))


def cluster_activity_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group subjects into five clusters by intraday step distribution."""
    return rhythms.cluster_activity_profiles(read_table(spark, data_dir, STEPS))


def classify_exercise_type(
    spark: SparkSession, data_dir: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Predict the exercise type of each workout from ``cutoff`` onward."""
    tables = read_tables(
        spark, data_dir, WORKOUTS, HEART_RATE_SAMPLES, ROUTE_POINTS, SEGMENTS
    )
    return workouts.classify_exercise_type(*tables, cutoff)


def classify_sleep_stage(
    spark: SparkSession, data_dir: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Predict the stage of each sleep interval that has heart rate samples, from ``cutoff`` onward."""
    return sleep.classify_sleep_stage(
        *read_tables(spark, data_dir, SLEEP_STAGES, HEART_RATE_SAMPLES), cutoff
    )


def forecast_daily_steps(
    spark: SparkSession, data_dir: str, cutoff: date = FORECAST_START
) -> DataFrame:
    """Forecast each subject's daily steps for the seven days starting at ``cutoff``."""
    return habits.forecast_daily_steps(read_table(spark, data_dir, STEPS), cutoff)


def estimate_workout_calories(
    spark: SparkSession, data_dir: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Estimate the active calories burned in each workout from ``cutoff`` onward."""
    tables = read_tables(
        spark, data_dir, WORKOUTS, ACTIVE_CALORIES, HEART_RATE_SAMPLES, WEIGHT
    )
    return workouts.estimate_workout_calories(*tables, cutoff)


def classify_question_topic(
    spark: SparkSession, data_dir: str, cutoff: datetime = TOPIC_CUTOFF
) -> DataFrame:
    """Predict the topic of each chat question from ``cutoff`` onward."""
    return topics.classify_question_topic(
        read_input(spark, data_dir, "chat_questions"), cutoff
    )


def score_unusual_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily anomaly scores against each subject's baseline steps, resting heart rate and sleep."""
    records = read_records(spark, data_dir, STEPS, RESTING_HEART_RATE)
    return habits.score_unusual_days(
        records, read_table(spark, data_dir, SLEEP_SESSIONS)
    )
