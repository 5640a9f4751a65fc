"""Tests for physical plan properties that determine whether a query scales to large datasets."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from pulselake.analytics import joins
from pulselake.assistant import statements
from pulselake.assistant.sql import TASK_BYTES, TASK_SIZE_SETTINGS, run_sql
from pulselake.operators.skew import prepare_skew_join_lookup
from pulselake.plans import all_plans
from pulselake.sources.tables import SCHEMAS, input_path
from tests.compare import assert_same_rows

PLANS = all_plans()
# Simulate large inputs: disable automatic broadcast joins and lower the AQE partition size thresholds to a few KB.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.shuffle.partitions": "64",
}
PEAK_HEART_RATE_SQL = """
SELECT s.subject_id, max(beats_per_minute) AS peak
FROM heart_rate_record_series_table s JOIN exercise_session_record_table w
ON w.subject_id = s.subject_id AND epoch_millis BETWEEN start_time AND end_time GROUP BY 1
"""


@pytest.fixture
def explain(capsys):
    def get_physical_plan(df, mode: str = "formatted") -> str:
        df.explain(mode)
        return capsys.readouterr().out

    return get_physical_plan


@pytest.fixture
def as_if_large(spark):
    original_conf = {key: spark.conf.get(key) for key in LARGE_DATA_CONF}
    for key, value in LARGE_DATA_CONF.items():
        spark.conf.set(key, value)
    yield
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.mark.parametrize(
    "name",
    [
        "avg_steps_this_week",
        "calories_this_week",
        "deep_sleep_hours",
        "event_timeline",
        "resting_hr_trend",
        "steps_last_7_days",
        "this_month",
        "this_week",
        "weight_trend",
    ],
)
def test_time_filters_are_pushed_down_to_every_scan(spark, sample_dir, explain, name):
    pushed = re.findall(r"PushedFilters: (.*)", explain(PLANS[name](spark, sample_dir)))
    assert pushed and all(
        "GreaterThanOrEqual" in filters and "LessThanOrEqual" in filters
        for filters in pushed
    )


def test_daily_steps_prunes_columns_and_shuffles_partial_sums(
    spark, sample_dir, explain
):
    plan = explain(PLANS["daily_steps"](spark, sample_dir))
    assert (
        "ReadSchema: struct<subject_id:string,table_name:string,start_time:bigint,count:bigint>"
        in plan
    )
    assert plan.count("Arguments: hashpartitioning") == 1 and "partial_sum" in plan


@pytest.mark.parametrize(
    "name",
    [
        "daily_rollup",
        "event_timeline",
        "heart_rate_by_sleep_stage",
        "peak_workout_heart_rate",
        "rolling_steps",
        "samples_in_workouts",
        "table_coverage",
    ],
)
def test_no_file_is_scanned_twice(spark, sample_dir, explain, name):
    scan_locations = re.findall(
        r"Location: (.*)", explain(PLANS[name](spark, sample_dir))
    )
    assert scan_locations and len(scan_locations) == len(set(scan_locations))


@pytest.mark.parametrize(
    "name", ["export_delivery_audit", "freshness_status", "latest_snapshot"]
)
def test_metadata_queries_do_not_read_archive_content(spark, sample_dir, explain, name):
    assert "content:binary" not in explain(PLANS[name](spark, sample_dir))


@pytest.mark.parametrize("name", ["latest_snapshot", "result_sample"])
def test_per_subject_limits_apply_before_shuffle(spark, sample_dir, explain, name):
    assert re.search(
        r"WindowGroupLimit .*Partial", explain(PLANS[name](spark, sample_dir), "simple")
    )


@pytest.mark.parametrize(
    "name", ["route_distance", "simplify_routes", "sleep_stage_transitions"]
)
def test_parent_key_windows_are_partitioned_by_time_slice(
    spark, sample_dir, explain, name
):
    windows = re.findall(
        r"windowspecdefinition\((.*?)specifiedwindowframe",
        explain(PLANS[name](spark, sample_dir)),
    )
    parent_windows = [window for window in windows if "parent_key" in window]
    assert parent_windows and all("_slice" in window for window in parent_windows)


@pytest.mark.parametrize("name", ["peak_workout_heart_rate", "samples_in_workouts"])
def test_intervals_are_broadcast_only_within_slot_limit(
    spark, sample_dir, explain, monkeypatch, name
):
    broadcast_df = PLANS[name](spark, sample_dir)
    assert "BroadcastHashJoin" in explain(broadcast_df)
    monkeypatch.setattr("pulselake.operators.intervals.BROADCAST_SLOTS", 1000)
    shuffled_df = PLANS[name](spark, sample_dir)
    assert "Broadcast" not in explain(shuffled_df)
    assert_same_rows(shuffled_df, broadcast_df)


@pytest.fixture
def skewed_children(spark):
    """Return child rows, a third of which share one parent key."""
    return spark.range(90_000, numPartitions=12).selectExpr(
        "string(id % 3) AS subject_id",
        "IF(id % 3 = 0, 0, id) AS parent_key",
        "sha1(string(id)) AS payload",
    )


def test_join_to_parent_splits_skewed_partition(
    spark, as_if_large, explain, skewed_children
):
    parents_df = spark.range(1000).selectExpr(
        "string(id % 3) AS subject_id", "id AS row_id"
    )
    joined_df = joins.join_to_parent(parents_df, skewed_children).agg(
        F.count("payload"), F.max("payload")
    )
    assert joined_df.collect()[0][0] == 30_000 + 666
    assert "skew=true" in explain(joined_df)


def test_hot_key_is_split_when_joined_with_its_own_aggregate(
    as_if_large, explain, skewed_children
):
    counts_df = prepare_skew_join_lookup(skewed_children.groupBy("parent_key").count())
    joined_df = skewed_children.join(counts_df, "parent_key").agg(
        F.max("count"), F.max("payload")
    )
    assert joined_df.collect()[0][0] == 30_000
    assert "skew=true" in explain(joined_df)


@pytest.fixture
def busy_subject_dir(spark, tmp_path) -> str:
    """Write inputs where subject 0 has half the heart rate samples. Questions and model responses are synthetic."""
    samples_df = spark.range(90_000, numPartitions=12).selectExpr(
        "string(IF(id % 2 = 0, 0, id % 1000)) AS subject_id",
        "id AS beats_per_minute",
        "id AS epoch_millis",
    )
    workouts_df = spark.range(1000).selectExpr(
        "string(id) AS subject_id",
        "'exercise_session_record_table' AS table_name",
        "0L AS start_time",
        "80000L AS end_time",
    )
    questions = [
        (i, None, str(i), "How high did my pulse go?", PEAK_HEART_RATE_SQL, None)
        for i in range(2)
    ]
    samples_df.write.parquet(input_path(tmp_path, "heart_rate_record_series_table"))
    workouts_df.write.parquet(input_path(tmp_path, "session_records"))
    spark.createDataFrame(questions, SCHEMAS["chat_questions"]).write.parquet(
        input_path(tmp_path, "chat_questions")
    )
    return str(tmp_path)


def test_run_sql_uses_skew_join_when_grouping_by_join_key(
    spark, as_if_large, explain, busy_subject_dir
):
    peaks_df = PLANS["run_sql"](spark, busy_subject_dir, PEAK_HEART_RATE_SQL, "busy")
    assert dict(peaks_df.collect()) == {
        "0": 80_000,
        **{str(i): 79_000 + i for i in range(1, 1000, 2)},
    }
    assert "skew=true" in explain(peaks_df)
    assert spark.conf.get("spark.sql.adaptive.forceOptimizeSkewedJoin") == "false"


def test_run_sql_uses_small_tasks_without_changing_caller_session(spark):
    query_session = run_sql(spark, "SELECT 1", "default").sparkSession
    for key in TASK_SIZE_SETTINGS:
        assert query_session.conf.get(key) == str(TASK_BYTES) != spark.conf.get(key)


@pytest.mark.parametrize("name", ["answer_questions", "generate_answer"])
def test_answers_use_skew_join_for_skewed_subject(
    spark, as_if_large, explain, busy_subject_dir, monkeypatch, name
):
    original_sample = statements.sample_per_asker
    final_plans = []

    def sample_and_capture_plan(*args):
        sample_df = original_sample(*args)
        sample_df.collect()
        final_plans.append(explain(sample_df))
        return sample_df

    monkeypatch.setattr(statements, "sample_per_asker", sample_and_capture_plan)
    answers = [
        row.answer.partition(".")[0]
        for row in sorted(PLANS[name](spark, busy_subject_dir).collect())
    ]
    assert answers == ["Your peak is 80,000", "Your peak is 79,001"]
    assert ["skew=true" in plan for plan in final_plans] == [True]
