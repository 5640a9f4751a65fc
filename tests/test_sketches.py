"""Tests that approximate aggregations stay within their stated error bounds."""

from __future__ import annotations

import numpy as np
import pytest

from pulselake.analytics.dashboard import active_subjects
from pulselake.plans.dashboard import approx_active_subjects
from pulselake.plans.heart import approx_heart_rate_percentiles
from tests.compare import connect_duckdb


def test_percentile_rank_error_is_within_one_percent(spark, data_dir):
    bpm_sql = """
        SELECT subject_id, list(beats_per_minute) FROM heart_rate_record_series_table
        WHERE beats_per_minute IS NOT NULL GROUP BY ROLLUP (subject_id)
    """
    bpm = {
        subject: np.array(values)
        for subject, values in connect_duckdb(data_dir).execute(bpm_sql).fetchall()
    }
    rows = approx_heart_rate_percentiles(spark, data_dir).collect()
    assert {row.subject_id: row.samples for row in rows} == {
        subject: len(values) for subject, values in bpm.items()
    }
    for subject, _, *estimates in rows:
        for quantile, estimate in zip((0.05, 0.5, 0.95), estimates):
            assert estimate in bpm[subject]
            assert (
                (bpm[subject] < estimate).mean() - 0.01
                <= quantile
                <= (bpm[subject] <= estimate).mean() + 0.01
            )


def test_active_subject_counts_are_within_five_percent(spark, data_dir):
    exact_sql = """
        WITH active AS (
            SELECT subject_id, epoch_ms(start_time)::DATE AS day FROM interval_records
            UNION SELECT subject_id, epoch_ms(epoch_millis)::DATE FROM heart_rate_record_series_table
        )
        SELECT d.day, count(DISTINCT subject_id) FILTER (a.day = d.day),
               count(DISTINCT subject_id) FILTER (a.day >= d.day - 7), count(DISTINCT subject_id)
        FROM (SELECT DISTINCT day FROM active) d JOIN active a ON a.day BETWEEN d.day - 30 AND d.day
        GROUP BY ALL ORDER BY ALL
    """
    rows = sorted(approx_active_subjects(spark, data_dir).collect())
    for row, (day, *exact_counts) in zip(
        rows, connect_duckdb(data_dir).execute(exact_sql).fetchall(), strict=True
    ):
        assert row.day == day and min(row[1:]) >= 1
        assert list(row[1:]) == pytest.approx(exact_counts, rel=0.05, abs=2)


def test_active_subject_counts_stay_accurate_at_high_cardinality(spark):
    activity_df = spark.range(400_000).selectExpr(
        "string(id) AS subject_id", "id % 10 * 86400000 AS event_ms"
    )
    last_day = max(active_subjects(activity_df).collect())
    assert last_day[1:] == pytest.approx((40_000, 320_000, 400_000), rel=0.05)
