"""Test reports on a small synthetic dataset against hand-computed results.

Subject "a" has null timestamps and measures, duplicates, reversed intervals and rows on both sides of midnight.
Subject "b" reuses row IDs from "a", which must never join across subjects.
"""

from __future__ import annotations

import math
from datetime import date, datetime, timedelta

import pytest

from pulselake import registry
from pulselake.functions.time import DAY_MS, EPOCH, HOUR_MS, to_millis
from pulselake.plans import all_plans
from pulselake.sources.tables import TABLES_BY_FILE
from tests.awkward import write_data_dir
from tests.compare import assert_same_rows
from tests.exports import announcement, export

# The last day of the previous reporting week and the first day of the current one.
MON, TUE = date(2024, 1, 22), date(2024, 1, 23)
METERS_PER_DEGREE = 6_371_000 * math.pi / 180


def at(hours: float) -> int:
    """Return epoch milliseconds for an offset in hours from midnight between Monday and Tuesday."""
    return to_millis(TUE) + round(hours * HOUR_MS)


ROWS = {
    registry.STEPS: [
        ("a", 1, at(-0.5), at(1.5), 400),
        ("a", 2, at(0), at(0), 300),
        ("a", 3, at(0), at(0), 300),
        ("a", 4, None, None, 7),
        ("b", 1, at(3), at(2), 100),
    ],
    registry.DISTANCE: [
        ("a", 1, at(0) - 1, at(1), 250.0),
        ("a", 2, at(0), at(1), None),
        ("a", 3, None, None, 5.0),
    ],
    registry.TOTAL_CALORIES: [
        ("a", 1, at(-1), at(9), 900.0),
        ("a", 2, at(10), at(11), 500.0),
    ],
    registry.ACTIVE_CALORIES: [
        ("a", 1, at(11), at(12), 120.0),
        ("a", 2, at(11) + 1, at(12), 30.0),
    ],
    registry.WEIGHT: [
        ("a", 1, at(-30), 70.0),
        ("a", 2, at(7), 71.0),
        ("a", 3, at(7), 72.0),
        ("a", 4, at(8), None),
    ],
    registry.RESTING_HEART_RATE: [
        ("a", 1, at(6), 50),
        ("a", 2, at(7), 53),
        ("a", 3, at(0) + 9 * DAY_MS + 1, None),
    ],
    registry.WORKOUTS: [
        ("a", 1, at(10), at(11), 8),
        ("a", 3, at(12), at(11.5), 8),
        ("a", 4, at(13), None, None),
    ],
    registry.SLEEP_SESSIONS: [("a", 2, at(-2), at(6)), ("b", 1, at(1), at(1))],
    registry.SLEEP_STAGES: [
        ("a", 2, 5, at(-1), at(1)),
        ("a", 2, 5, at(-1), at(1)),
        ("a", 2, None, at(1), at(2)),
        ("a", 2, 6, at(3), at(2)),
        ("a", 1, 4, None, at(4)),
    ],
    registry.HEART_RATE_RECORDS: [
        ("a", 1, at(10), at(10.5), 3600),
        ("b", 2, at(10), at(11), None),
    ],
    registry.HEART_RATE_SAMPLES: [
        ("a", 1, 100, at(10)),
        ("a", 1, 100, at(10)),
        ("a", 2, 160, at(11)),
        ("a", None, 200, at(11) + 1),
        ("a", 1, None, None),
    ],
    registry.ROUTE_POINTS: [
        ("a", 1, at(11), 5.0, 1.0, None),
        ("a", 1, at(10), 5.0, 0.0, 3.0),
        ("a", 1, at(10.5), 0.0, 0.0, None),
        ("a", 2, at(10), 5.0, 5.0, None),
    ],
    registry.SEGMENTS: [
        ("a", 1, at(9), None, 3, 12, None, 0),
        ("b", 1, at(9), at(10), 3, 12, 500.0, 0),
    ],
}
WORKOUT = ("a", 1, at(10), at(11), 8)
SLEEP_SESSION = ("a", 2, at(-2), at(6))
HEART_RATE_RECORD = ("a", 1, at(10), at(10.5), 3600)

# Maps each plan name to a filter condition and the expected rows after filtering.
EXPECTED = {
    "heart_rate_samples": (
        "true",
        [
            (*HEART_RATE_RECORD, at(10), 100),
            (*HEART_RATE_RECORD, at(10), 100),
            (*HEART_RATE_RECORD, None, None),
        ],
    ),
    "sleep_session_stages": (
        "true",
        [
            *[(*SLEEP_SESSION, 5, "deep", at(-1), at(1), 2.0)] * 2,
            (*SLEEP_SESSION, None, "other", at(1), at(2), 1.0),
            (*SLEEP_SESSION, 6, "REM", at(3), at(2), -1.0),
        ],
    ),
    "exercise_routes": (
        "true",
        [(*WORKOUT, *point[2:]) for point in ROWS[registry.ROUTE_POINTS][:3]],
    ),
    "exercise_segments": ("true", [(*WORKOUT, at(9), None, 3, 12, None, 0)]),
    "daily_rollup": (
        "table_name IN ('steps_record_table', 'distance_record_table') AND subject_id = 'a'",
        [
            ("a", "steps_record_table", MON, 1, 1, 400.0, 400.0, 400.0, 400.0),
            ("a", "steps_record_table", TUE, 2, 2, 600.0, 300.0, 300.0, 300.0),
            ("a", "steps_record_table", None, 1, 1, 7.0, 7.0, 7.0, 7.0),
            ("a", "distance_record_table", MON, 1, 1, 250.0, 250.0, 250.0, 250.0),
            ("a", "distance_record_table", TUE, 1, 0, None, None, None, None),
            ("a", "distance_record_table", None, 1, 1, 5.0, 5.0, 5.0, 5.0),
        ],
    ),
    "daily_resting_heart_rate": (
        "true",
        [("a", TUE, 51.5), ("a", date(2024, 2, 1), None)],
    ),
    "daily_heart_rate": (
        "true",
        [("a", TUE, 100, 140.0, 200, 4), ("a", None, None, None, None, 0)],
    ),
    "daily_sleep_stages": (
        "true",
        [
            ("a", MON, "deep", 4.0),
            ("a", TUE, "other", 1.0),
            ("a", TUE, "REM", -1.0),
            ("a", None, "light", None),
        ],
    ),
    "daily_exercise": ("true", [("a", TUE, 8, 2, 0.5), ("a", TUE, None, 1, None)]),
    "daily_weight": ("true", [("a", date(2024, 1, 21), 70.0), ("a", TUE, 71.5)]),
    "daily_distance": ("true", [("a", MON, 250.0), ("a", TUE, None), ("a", None, 5.0)]),
    "daily_calories": ("true", [("a", MON, 900.0, None), ("a", TUE, 500.0, 150.0)]),
    "daily_health_summary": (
        "true",
        [
            ("a", MON, 400, 250.0, 900.0, None, None, 8.0, 0, 70.0),
            ("a", TUE, 600, None, 500.0, 51.5, 140.0, None, 3, 72.0),
            ("a", date(2024, 2, 1), None, None, None, None, None, None, 0, 72.0),
            ("b", TUE, 100, None, None, None, None, 0.0, 0, None),
        ],
    ),
    "week_over_week": (
        "true",
        [
            ("a", "steps", 600.0, 400.0, 1.5, 350.0),
            ("b", "steps", 100.0, None, None, 350.0),
            ("a", "resting_bpm", 51.5, None, None, 51.5),
            ("a", "sleep_hours", None, 8.0, None, 0.0),
            ("b", "sleep_hours", 0.0, None, None, 0.0),
        ],
    ),
    "data_quality_audit": (
        "subject_id = 'a' AND table_name RLIKE 'steps|resting|stages|series|route'",
        [
            ("a", registry.STEPS.name, 4, 1, 0, 0, 1, 0),
            ("a", registry.RESTING_HEART_RATE.name, 3, 0, 1, 0, 0, 0),
            ("a", registry.SLEEP_STAGES.name, 5, 1, 0, 1, 1, 1),
            ("a", registry.HEART_RATE_SAMPLES.name, 5, 1, 0, 0, 1, 2),
            ("a", registry.ROUTE_POINTS.name, 4, 0, 0, 0, 0, 1),
        ],
    ),
    "nightly_sleep_summary": (
        "true",
        [
            ("a", 2, MON, 8.0, 0.0, 0.0, 2.0, 0.0, 1.0, 0.25),
            ("b", 1, TUE, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, None),
        ],
    ),
    "workout_summary": (
        "true",
        [
            ("a", 1, 8, 1.0, 3, 120.0, 160, 120.0, 3, 1),
            ("a", 3, 8, -0.5, 0, None, None, None, 0, 0),
            ("a", 4, None, None, 0, None, None, None, 0, 0),
        ],
    ),
    "rolling_steps": (
        "subject_id = 'a' AND dayofmonth(day) IN (21, 22, 29, 30)",
        [
            ("a", date(2024, 1, 21), None, None, None),
            ("a", MON, 400, 400.0, 400.0),
            ("a", date(2024, 1, 29), None, 500.0, 500.0),
            ("a", date(2024, 1, 30), None, 600.0, 500.0),
        ],
    ),
    "hourly_steps": (
        "true",
        [
            ("a", datetime(2024, 1, 22, 23), 100.0),
            ("a", datetime(2024, 1, 23, 0), 800.0),
            ("a", datetime(2024, 1, 23, 1), 100.0),
            ("b", datetime(2024, 1, 23, 3), 100.0),
        ],
    ),
    "route_distance": (
        "true",
        [
            ("a", 1, 2, METERS_PER_DEGREE, 3600.0, METERS_PER_DEGREE / 3600),
            ("a", 2, 1, 0.0, 0.0, None),
        ],
    ),
    "export_delivery_audit": (
        "true",
        [("a/10.zip", "a", 1, 2, -5, False), ("a/20.zip", "a", 1, 0, None, True)],
    ),
}


@pytest.fixture(scope="module")
def folder(tmp_path_factory) -> str:
    def to_datetime(ms: int) -> datetime:
        return EPOCH + timedelta(milliseconds=ms)

    change_events = [
        (1, 9, "update"),
        (2, 19, "update"),
        (2, 19, "update"),
        (3, 20, "update"),
        (4, 21, "sync"),
    ]
    notifications = [
        (30, announcement("a/10.zip")),
        (5, announcement("a/10.zip")),
        (25, announcement("a/20.zip", bucket="b")),
    ]
    rows_by_file = {
        "export_archives": [
            export("a", 10, b""),
            export("a", 20, b""),
            export("a", 15, b"", ".ZIP"),
        ],
        "change_events": [
            (event_id, to_datetime(ms), "a", None, state)
            for event_id, ms, state in change_events
        ],
        "upload_notifications": [
            (event_id, to_datetime(ms), body)
            for event_id, (ms, body) in enumerate(notifications)
        ],
    }
    for file_name, tables in TABLES_BY_FILE.items():
        rows_by_file[file_name] = [
            dict(zip(["subject_id", *table.columns], row), table_name=table.name)
            for table in tables
            for row in ROWS.get(table, [])
        ]
    return write_data_dir(tmp_path_factory.mktemp("by_hand"), rows_by_file)


@pytest.mark.parametrize("name", EXPECTED)
def test_report_matches_expected_rows(spark, folder, name):
    condition, expected_rows = EXPECTED[name]
    assert_same_rows(all_plans()[name](spark, folder).filter(condition), expected_rows)
