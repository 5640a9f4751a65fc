"""Evaluate models against simple baselines on held-out rows and check for label leakage."""

from __future__ import annotations

from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from pulselake import registry
from pulselake.functions.time import DAY_MS, HOUR_MS, to_millis
from pulselake.learning import habits, rhythms, sleep, topics, workouts
from pulselake.plans import defaults, learning
from pulselake.plans import sql_terms as sql
from pulselake.sources.tables import is_table, read_input, read_table, read_tables
from tests.compare import assert_matches_sql, assert_same_rows, connect_duckdb
from tests.geometry import compute_neighbour_recall

CUTOFF_MS = to_millis(defaults.TRAINING_CUTOFF)
WORKOUT_ENERGY_SQL = f"""(
    SELECT *, (
        SELECT sum(kcal) FROM {sql.ACTIVE_CALORIE_ROWS} e
        WHERE e.subject_id = w.subject_id AND e.start_time BETWEEN w.start_time AND w.end_time
    ) AS active_kcal
    FROM {sql.WORKOUT_ROWS} w WHERE end_time - start_time BETWEEN 1 AND 6 * 3600000
)"""
# The rows that each model has to predict, with their true labels.
PREDICTED_ROWS_SQL = {
    "classify_exercise_type": f"""
        SELECT subject_id, row_id, exercise_type FROM {sql.WORKOUT_ROWS}
        WHERE end_time > start_time AND start_time >= {CUTOFF_MS}
    """,
    "classify_sleep_stage": f"""
        SELECT subject_id, stage_start_time, stage_end_time,
               min(stage_type) FILTER (stage_type IN (1, 4, 5, 6)) AS stage_type
        FROM sleep_stages_table JOIN heart_rate_record_series_table USING (subject_id)
        WHERE beats_per_minute > 0 AND epoch_millis >= stage_start_time AND epoch_millis < stage_end_time
          AND stage_start_time >= {CUTOFF_MS}
        GROUP BY ALL
    """,
    "classify_question_topic": f"""
        SELECT question_id, topic FROM chat_questions
        WHERE {sql.strip_whitespace("question")} <> '' AND asked_at >= TIMESTAMPTZ '2024-01-30 16:00:00+00'
    """,
    "estimate_workout_calories": f"""
        SELECT subject_id, row_id, active_kcal FROM {WORKOUT_ENERGY_SQL} WHERE start_time >= {CUTOFF_MS}
    """,
    "forecast_daily_steps": f"""
        SELECT subject_id, day, steps AS actual_steps FROM (
            SELECT DISTINCT subject_id, DATE '2024-01-24' + unnest(range(7))::INT AS day
            FROM {sql.STEP_TOTALS} t WHERE t.day < DATE '2024-01-24'
        ) LEFT JOIN {sql.STEP_TOTALS} USING (subject_id, day)
    """,
}


@pytest.fixture(scope="module")
def predictions(spark):
    """Return a cached prediction function that runs each model once per data directory."""
    cache = {}

    def predict(name: str, data_dir: str):
        if (name, data_dir) not in cache:
            cache[name, data_dir] = getattr(learning, name)(spark, data_dir)
        return cache[name, data_dir]

    return predict


@pytest.mark.parametrize("name", PREDICTED_ROWS_SQL)
def test_every_held_out_row_gets_a_prediction(predictions, data_dir, name):
    result = predictions(name, data_dir)
    assert_matches_sql(
        result.drop(result.columns[-1]), PREDICTED_ROWS_SQL[name], data_dir
    )
    values = [row[-1] for row in result.collect()]
    assert values and None not in values
    assert all(0 <= value < np.inf for value in values if isinstance(value, float))


@pytest.mark.parametrize(
    "name",
    ["classify_exercise_type", "classify_sleep_stage", "classify_question_topic"],
)
def test_classifiers_meet_accuracy_threshold(predictions, sample_dir, name):
    labelled_rows = [
        row for row in predictions(name, sample_dir).collect() if row[-2] is not None
    ]
    assert len(labelled_rows) >= 100
    assert np.mean([row[-2] == row[-1] for row in labelled_rows]) >= 0.85


def test_forecast_beats_subject_mean_baseline(predictions, sample_dir):
    mean_sql = f"SELECT subject_id, avg(steps) FROM {sql.STEP_TOTALS} WHERE day < DATE '2024-01-24' GROUP BY ALL"
    baseline = dict(connect_duckdb(sample_dir).execute(mean_sql).fetchall())
    rows = predictions("forecast_daily_steps", sample_dir).dropna().collect()
    error = sum(abs(row.actual_steps - row.predicted_steps) for row in rows)
    assert error <= 0.9 * sum(
        abs(row.actual_steps - baseline[row.subject_id]) for row in rows
    )


def test_energy_estimate_beats_constant_rate_baseline(predictions, sample_dir):
    constant_rate_sql = f"""
        SELECT (subject_id, row_id), (end_time - start_time) * (
            SELECT sum(active_kcal) / sum(end_time - start_time) FROM {WORKOUT_ENERGY_SQL}
            WHERE start_time < {CUTOFF_MS} AND active_kcal IS NOT NULL
        ) FROM {sql.WORKOUT_ROWS}
    """
    baseline = dict(connect_duckdb(sample_dir).execute(constant_rate_sql).fetchall())
    rows = predictions("estimate_workout_calories", sample_dir).dropna().collect()
    error = sum(abs(row.active_kcal - row.predicted_kcal) for row in rows)
    assert error <= 0.5 * sum(abs(row.active_kcal - baseline[row[:2]]) for row in rows)


def test_held_out_labels_do_not_leak_into_predictions(spark, predictions, sample_dir):
    def corrupt_labels(
        table,
        column: str,
        value,
        cutoff: date = defaults.TRAINING_CUTOFF,
        margin_ms: int = 0,
    ):
        is_held_out = F.col(table.time) >= to_millis(cutoff) + margin_ms
        return read_table(spark, sample_dir, table).withColumn(
            column, F.when(is_held_out, value).otherwise(F.col(column))
        )

    sessions, samples, points, segments, weights = read_tables(
        spark,
        sample_dir,
        registry.WORKOUTS,
        registry.HEART_RATE_SAMPLES,
        registry.ROUTE_POINTS,
        registry.SEGMENTS,
        registry.WEIGHT,
    )
    cutoff = defaults.TRAINING_CUTOFF
    corrupted_topic = F.when(
        F.col("asked_at") >= defaults.TOPIC_CUTOFF, "other"
    ).otherwise(F.col("topic"))
    results = {
        "classify_exercise_type": workouts.classify_exercise_type(
            corrupt_labels(registry.WORKOUTS, "exercise_type", 999),
            samples,
            points,
            segments,
            cutoff,
        ),
        "classify_sleep_stage": sleep.classify_sleep_stage(
            corrupt_labels(registry.SLEEP_STAGES, "stage_type", 1), samples, cutoff
        ),
        "classify_question_topic": topics.classify_question_topic(
            read_input(spark, sample_dir, "chat_questions").withColumn(
                "topic", corrupted_topic
            ),
            defaults.TOPIC_CUTOFF,
        ),
        "estimate_workout_calories": workouts.estimate_workout_calories(
            sessions,
            corrupt_labels(
                registry.ACTIVE_CALORIES,
                "active_calories_burned",
                1.0,
                margin_ms=6 * HOUR_MS,
            ),
            samples,
            weights,
            cutoff,
        ),
        "forecast_daily_steps": habits.forecast_daily_steps(
            corrupt_labels(registry.STEPS, "count", 1, defaults.FORECAST_START),
            defaults.FORECAST_START,
        ),
    }
    for name, result in results.items():
        label_col = result.columns[-2]
        assert_same_rows(
            result.drop(label_col), predictions(name, sample_dir).drop(label_col)
        )


@pytest.mark.parametrize(("taught", "expected"), [(None, None), ("steps", "steps")])
def test_topics_with_fewer_than_two_classes(spark, taught, expected):
    questions = spark.createDataFrame(
        [
            (1, defaults.TOPIC_CUTOFF.replace(hour=1), "How far?", taught),
            (2, defaults.TOPIC_CUTOFF, "?", "sleep"),
        ],
        "question_id bigint, asked_at timestamp, question string, topic string",
    )
    assert_same_rows(
        topics.classify_question_topic(questions, defaults.TOPIC_CUTOFF),
        [(2, "sleep", expected)],
    )


def compute_hourly_totals(data_dir: str) -> dict[str, np.ndarray]:
    steps_sql = f"""
        SELECT subject_id, hour(epoch_ms(start_time)), count FROM {sql.STEP_ROWS}
        WHERE count > 0 AND start_time IS NOT NULL
    """
    totals = {}
    for subject, hour, count in connect_duckdb(data_dir).execute(steps_sql).fetchall():
        totals.setdefault(subject, np.zeros(24))[hour] += count
    return totals


def test_similar_subjects(spark, data_dir):
    vectors = {
        subject: totals / np.linalg.norm(totals)
        for subject, totals in compute_hourly_totals(data_dir).items()
    }
    assert (
        compute_neighbour_recall(
            learning.similar_subjects(spark, data_dir).collect(), vectors, 5
        )
        >= 0.95
    )


def test_activity_clusters_converge(spark, data_dir):
    profiles = {
        subject: totals / totals.sum()
        for subject, totals in compute_hourly_totals(data_dir).items()
    }
    rows = learning.cluster_activity_profiles(spark, data_dir).collect()
    assert sorted(row.subject_id for row in rows) == sorted(profiles)
    cluster_ids = range(min(5, len({tuple(profile) for profile in profiles.values()})))
    assert {row.cluster for row in rows} == set(cluster_ids)

    centroids = np.array(
        [
            np.mean(
                [profiles[row.subject_id] for row in rows if row.cluster == i], axis=0
            )
            for i in cluster_ids
        ]
    )
    num_converged = 0
    for row in rows:
        distances = np.linalg.norm(centroids - profiles[row.subject_id], axis=1)
        assert row.distance == pytest.approx(distances[row.cluster], abs=1e-9)
        assert row.peak_hour == profiles[row.subject_id].argmax()
        num_converged += row.distance <= distances.min() + 1e-9
    assert num_converged >= 0.98 * len(rows)


@pytest.mark.parametrize("kinds", [1, 5, 6])
def test_equal_profiles_share_a_cluster(spark, kinds):
    hours = [0] * 200 + list(range(kinds))
    steps = spark.createDataFrame(
        [(str(i), hour * HOUR_MS, i + 1) for i, hour in enumerate(hours)],
        "subject_id string, start_time bigint, count bigint",
    )
    assignments = {
        (row.peak_hour, row.cluster)
        for row in rhythms.cluster_activity_profiles(steps).collect()
    }
    assert len(assignments) == kinds and len(
        {cluster for _, cluster in assignments}
    ) == min(5, kinds)


def test_unusual_days_include_univariate_and_multivariate_outliers(spark):
    rng = np.random.default_rng(0)
    effort = rng.normal(size=200)
    daily_metrics = {
        day: (
            10_000 + 2000 * z,
            60 + 4 * z + rng.normal(0, 0.5),
            7 + rng.normal(0, 0.5),
        )
        for day, z in enumerate(effort)
    }
    daily_metrics |= {300: (10_000, 95, 7), 301: (14_000, 52, 7), 302: (14_000, 68, 7)}
    rows = [
        ("new", registry.STEPS.name, 0, None, None, 5, None),
        ("a", registry.STEPS.name, 303 * DAY_MS, None, None, 10_000, None),
    ]
    for day, (steps, resting_bpm, hours) in daily_metrics.items():
        start = day * DAY_MS
        rows.append(("a", registry.STEPS.name, start, None, None, int(steps), None))
        rows.append(
            (
                "a",
                registry.RESTING_HEART_RATE.name,
                None,
                None,
                start,
                None,
                round(resting_bpm),
            )
        )
        # Bedtime falls on either side of midnight; this must not count as two nights of sleep on one day.
        bedtime = start + int(rng.normal() * HOUR_MS)
        rows.append(
            (
                "a",
                registry.SLEEP_SESSIONS.name,
                bedtime,
                bedtime + int(hours * HOUR_MS),
                None,
                None,
                None,
            )
        )
    for day, hours in (310, 7), (320, 1):
        midpoint = day * DAY_MS + 14 * HOUR_MS
        half_span = hours * HOUR_MS // 2
        rows.append(
            (
                "a",
                registry.SLEEP_SESSIONS.name,
                midpoint - half_span,
                midpoint + half_span,
                None,
                None,
                None,
            )
        )
    schema = (
        "subject_id string, table_name string, start_time long, end_time long, time long, count long, "
        "beats_per_minute long"
    )
    records = spark.createDataFrame(rows, schema)
    scored_days = {
        (row.subject_id, (row.day - date(1970, 1, 1)).days): row
        for row in habits.score_unusual_days(
            records, records.filter(is_table(registry.SLEEP_SESSIONS))
        ).collect()
    }
    assert {
        day
        for (subject, day), row in scored_days.items()
        if row.is_unusual and subject == "a"
    } == {300, 301, 310}
    assert scored_days["a", 310].main_measure == "sleep_shift_hours"
    assert scored_days["a", 320].score == 0
    assert scored_days["a", 300].main_measure == "resting_bpm"
    assert scored_days["a", 303].score < 0.5
    assert scored_days["new", 0].score > 4


def test_unusual_day_scores_are_finite(spark, data_dir):
    scores = [
        row.score for row in learning.score_unusual_days(spark, data_dir).collect()
    ]
    assert scores and all(0 <= score < np.inf for score in scores)
