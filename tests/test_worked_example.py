"""Tests against hand-calculated results for Tuesday 30 January 2024.

A second subject with the same row IDs must not affect the results.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta

import pytest

from pulselake import registry
from pulselake.analytics import daily, joins, quality, questions
from pulselake.functions.time import age_hours, to_millis
from tests.compare import assert_same_rows

TODAY = date(2024, 1, 30)


def at(timestamp: str) -> int:
    return to_millis(
        datetime.fromisoformat(
            timestamp if timestamp.startswith("2023") else f"2024-{timestamp}"
        )
    )


ROWS = {
    registry.STEPS: [
        (1, at("01-22 23:59:59.999"), at("01-23 00:10"), 900),
        (2, at("01-23 00:00"), at("01-23 00:10"), 1000),
        (3, at("01-23 18:00"), at("01-23 18:10"), 3000),
        (4, at("01-29 23:55"), at("01-30 00:05"), 500),
        (5, at("01-30 08:00"), at("01-30 08:10"), 1500),
    ],
    registry.RESTING_HEART_RATE: [
        (1, at("2023-12-30 07:00"), 70),
        (2, at("2023-12-31 07:00"), 62),
        (3, at("01-15 07:00"), 58),
        (4, at("01-15 20:00"), 61),
    ],
    registry.SLEEP_SESSIONS: [
        (1, at("01-20 23:00"), at("01-21 07:00")),
        (2, at("01-28 23:30"), at("01-29 06:00")),
    ],
    registry.SLEEP_STAGES: [
        (1, 4, at("01-20 23:00"), at("01-21 01:00")),
        (1, 5, at("01-21 01:00"), at("01-21 02:30")),
        (2, 5, at("01-29 00:00"), at("01-29 00:45")),
        (2, 2, at("01-29 00:45"), at("01-29 01:00")),
    ],
    registry.WORKOUTS: [
        (1, at("01-25 10:00"), at("01-25 11:00"), 8),
        (2, at("01-25 10:30"), at("01-25 10:45"), 8),
    ],
    registry.HEART_RATE_SAMPLES: [
        (1, 190, at("01-25 09:59:59.999")),
        (1, 120, at("01-25 10:00")),
        (1, 150, at("01-25 10:40")),
        (1, 165, at("01-25 11:00")),
        (1, 195, at("01-25 11:00:00.001")),
    ],
    registry.TOTAL_CALORIES: [
        (1, at("01-22 12:00"), None, 2100.0),
        (2, at("01-23 12:00"), None, 2000.5),
        (3, at("01-30 12:00"), None, 1800.25),
    ],
}


@pytest.fixture(scope="module")
def tables(spark) -> dict:
    return {
        table: spark.createDataFrame(
            [(subject, *row) for subject in ("me", "twin") for row in rows],
            table.schema,
        )
        for table, rows in ROWS.items()
    }


def assert_rows_per_subject(result, *expected: tuple) -> None:
    assert_same_rows(
        result, [(subject, *row) for subject in ("me", "twin") for row in expected]
    )


def test_steps(tables):
    steps_df = tables[registry.STEPS]
    daily_totals = [
        (date(2024, 1, day), total)
        for day, total in [(22, 900), (23, 4000), (29, 500), (30, 1500)]
    ]
    assert_rows_per_subject(daily.daily_steps(steps_df), *daily_totals)
    assert_rows_per_subject(
        questions.steps_last_7_days(steps_df, TODAY),
        *((*row, i) for i, row in enumerate(daily_totals) if i),
    )
    assert_rows_per_subject(questions.avg_steps_this_week(steps_df, TODAY), (2000.0, 3))
    assert_rows_per_subject(questions.most_walked_weekday(steps_df), (3, 2750.0))


def test_sleep(tables):
    assert_rows_per_subject(
        questions.deep_sleep_hours(tables[registry.SLEEP_STAGES], TODAY),
        ("last_week", 1.5),
        ("this_week", 0.75),
    )
    assert_rows_per_subject(
        questions.avg_sleep_hours(tables[registry.SLEEP_SESSIONS]), (7.25, 2)
    )


def test_heart_rate(tables):
    trend_df = questions.resting_hr_trend(tables[registry.RESTING_HEART_RATE], TODAY)
    assert_rows_per_subject(
        trend_df, (date(2023, 12, 31), 62.0, 1), (date(2024, 1, 15), 59.5, 2)
    )
    samples_df = tables[registry.HEART_RATE_SAMPLES]
    workouts_df = tables[registry.WORKOUTS]
    joined_df = joins.samples_in_workouts(samples_df, workouts_df).select(
        "subject_id", "row_id", "beats_per_minute"
    )
    assert_rows_per_subject(joined_df, (1, 120), (1, 150), (2, 150), (1, 165))
    matched_df = joins.samples_in_workouts(samples_df, workouts_df, "left_semi").select(
        "subject_id", "beats_per_minute"
    )
    assert_rows_per_subject(matched_df, (120,), (150,), (165,))
    assert_rows_per_subject(
        questions.peak_workout_heart_rate(samples_df, workouts_df), (165,)
    )


def test_calories(tables):
    assert_rows_per_subject(
        questions.calories_this_week(tables[registry.TOTAL_CALORIES], TODAY), (3800.75,)
    )


@pytest.mark.parametrize(("early_ms", "status"), [(0, "stale"), (1, "fresh")])
def test_freshness_status_uses_unrounded_age(spark, tables, early_ms, status):
    now = datetime(2024, 2, 2, 8) - timedelta(milliseconds=early_ms)
    result = quality.freshness_status(
        tables[registry.STEPS], spark.sql("SELECT 'idle' AS subject_id"), now
    )
    assert_rows_per_subject(
        result.filter("subject_id <> 'idle'"),
        (status, "2024-01-30T08:00:00+00:00", 72.0, 72),
    )
    assert_same_rows(
        result.filter("subject_id = 'idle'"), [("idle", "empty", None, None, 72)]
    )


def test_age_hours_rounds_ties_toward_positive_infinity(spark):
    timestamps_df = spark.createDataFrame(
        [(-180_000,), (-179_999,), (180_000,), (180_001,), (540_000,)], "ms bigint"
    )
    assert [row[0] for row in timestamps_df.select(age_hours("ms", 0)).collect()] == [
        0.1,
        0.0,
        0.0,
        -0.1,
        -0.1,
    ]
