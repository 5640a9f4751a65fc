"""Per-subject behaviour models. They are fitted with aggregations, so millions of them train in one job."""

from __future__ import annotations

import math
from datetime import date, timedelta
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pulselake.analytics.dashboard import VITALS, daily_vitals
from pulselake.analytics.steps import step_totals
from pulselake.functions.time import (
    DAY_MS,
    HOUR_MS,
    duration_ms,
    millis_to_day,
    to_millis,
)
from pulselake.operators.skew import prepare_skew_join_lookup
from pulselake.registry import RESTING_HEART_RATE, STEPS
from pulselake.sources.scratch import materialize
from pulselake.sources.tables import is_table

# Prior weight of a subject's overall median, as a number of observations of one weekday.
WEEKDAY_PRIOR_DAYS = 2
# Correlations are shrunk towards zero by a prior equivalent to this many uncorrelated days.
CORRELATION_PRIOR_DAYS = 10
# A subject with fewer days of a metric than this falls back to population statistics.
MIN_HISTORY_DAYS = 7
# A session is a nap if it is shorter than NAP_HOURS and over NAP_SHIFT_HOURS from the usual sleep midpoint.
NAP_HOURS, NAP_SHIFT_HOURS = 3, 6
# Lower bound on each metric's spread, so small deviations do not trigger alerts for low-variance subjects.
MIN_SPREAD = {
    "steps": 500.0,
    "resting_bpm": 1.0,
    "sleep_hours": 0.25,
    "sleep_shift_hours": 1.0,
}
# Scales the median absolute deviation of normally distributed values to their standard deviation.
MAD_TO_SIGMA = 1.4826
ALERT_SCORE = 5.0


def forecast_daily_steps(
    steps: DataFrame, first_day: date, horizon_days: int = 7
) -> DataFrame:
    """Return ``predicted_steps`` and ``actual_steps`` for ``horizon_days`` from ``first_day``, trained on earlier days.

    The forecast is the subject's median for that weekday, shrunk towards their overall median when the weekday has few
    observations. Medians minimise the absolute error and are robust to outliers.
    """
    last_day = first_day + timedelta(days=horizon_days - 1)
    day = F.col("day")
    is_past = F.col("day") < first_day
    by_weekday = [
        F.when(is_past & (F.weekday(day) == weekday), F.col("steps"))
        for weekday in range(7)
    ]
    models = (
        step_totals(steps.filter(F.col("start_time") < to_millis(last_day) + DAY_MS))
        .groupBy("subject_id")
        .agg(
            F.median(F.when(is_past, F.col("steps"))).alias("level"),
            F.array(*map(F.median, by_weekday)).alias("habits"),
            F.array(*map(F.count, by_weekday)).alias("examples"),
            F.map_from_entries(
                F.collect_list(F.when(~is_past, F.struct("day", "steps")))
            ).alias("actuals"),
        )
        .filter(F.col("level").isNotNull())
    )
    weekday_median = F.coalesce(F.get("habits", F.weekday(day)), F.lit(0.0))
    num_days = F.get("examples", F.weekday(day))
    forecast = (num_days * weekday_median + WEEKDAY_PRIOR_DAYS * F.col("level")) / (
        num_days + WEEKDAY_PRIOR_DAYS
    )
    return models.withColumn(
        "day", F.explode(F.sequence(F.lit(first_day), F.lit(last_day)))
    ).select(
        "subject_id",
        "day",
        F.try_element_at("actuals", day).alias("actual_steps"),
        F.greatest(forecast, F.lit(0.0)).alias("predicted_steps"),
    )


def score_unusual_days(
    records: DataFrame, sleep_sessions: DataFrame, threshold: float = ALERT_SCORE
) -> DataFrame:
    """Compute a daily anomaly score from steps, resting heart rate and main sleep, against the subject's baseline.

    Each metric is standardised by the subject's median and median absolute deviation, which are robust to the anomalies
    themselves. ``score`` is the Mahalanobis distance under the subject's own correlations, so it also detects rare
    combinations. Shifted sleep timing increases it. A metric with under a week of history is standardised by population
    statistics instead. ``main_measure`` is the metric with the largest absolute z-score, and ``is_unusual`` flags a
    score of at least ``threshold``. Every day gets a score; a day with only a nap scores 0.
    """
    by_subject = Window.partitionBy("subject_id")
    z = {name: F.col(f"z_{name}") for name in MIN_SPREAD}
    non_sleep_metrics = daily_vitals(
        records.filter(is_table(STEPS, RESTING_HEART_RATE))
    ).drop("sleep_hours")
    daily = materialize(
        non_sleep_metrics.join(
            _get_main_sleep_sessions(sleep_sessions), ["subject_id", "day"], "full"
        )
    )
    quartiles = daily.agg(
        *(F.percentile_approx(name, [0.25, 0.5, 0.75]).alias(name) for name in z)
    ).first()
    quartiles = {name: quartiles[name] or [0, 0, 0] for name in z}

    def get_subject_stat(name: str, stat: Column, fallback: float) -> Column:
        return F.when(
            F.count(name).over(by_subject) >= MIN_HISTORY_DAYS, stat.over(by_subject)
        ).otherwise(fallback)

    def subtract_median(name: str) -> Column:
        return F.col(name) - get_subject_stat(name, F.median(name), quartiles[name][1])

    def standardise(name: str) -> Column:
        q1, _, q3 = quartiles[name]
        spread = MAD_TO_SIGMA * get_subject_stat(
            name, F.median(F.abs(z[name])), (q3 - q1) / 2
        )
        return z[name] / F.greatest(spread, F.lit(MIN_SPREAD[name]))

    def estimate_correlation(left: str, right: str) -> Column:
        """Correlate z-scores clipped to [-3, 3]. Nulls count as zero, which keeps the matrix positive definite."""
        a, b = (
            F.greatest(
                F.least(F.coalesce(z[name], F.lit(0.0)), F.lit(3.0)), F.lit(-3.0)
            )
            for name in (left, right)
        )
        sum_sq_a, sum_sq_b = (
            F.sum(value * value).over(by_subject) + CORRELATION_PRIOR_DAYS
            for value in (a, b)
        )
        scale = F.sqrt(sum_sq_a * sum_sq_b)
        return F.when(
            z[left].isNotNull() & z[right].isNotNull(),
            F.sum(a * b).over(by_subject) / scale,
        ).otherwise(0.0)

    correlations = {
        f"r_{left}_{right}": estimate_correlation(left, right)
        for left, right in combinations(VITALS, 2)
    }
    fitted = (
        daily.withColumns({f"z_{name}": subtract_median(name) for name in z})
        .withColumns({f"z_{name}": standardise(name) for name in z})
        .withColumns(correlations)
    )
    *z_vitals, z_shift = (F.coalesce(value, F.lit(0.0)) for value in z.values())
    score = F.hypot(
        _mahalanobis(z_vitals, [F.col(name) for name in correlations]), z_shift
    )
    max_deviation = F.greatest(
        *(
            F.when(value.isNotNull(), F.struct(F.abs(value), F.lit(name).alias("name")))
            for name, value in z.items()
        )
    )
    return fitted.select(
        "subject_id",
        "day",
        *z,
        score.alias("score"),
        max_deviation["name"].alias("main_measure"),
        (score >= threshold).alias("is_unusual"),
    )


def _get_main_sleep_sessions(sessions: DataFrame) -> DataFrame:
    """Return the duration of each night's longest session and its offset from the subject's usual midpoint, in hours.

    Nights are aligned to the circular mean of the subject's sleep midpoints. Plain daily totals would raise false
    alerts on bedtimes near midnight UTC, nights recorded by two devices, sessions left running, and naps.
    """
    valid_sessions = sessions.filter(duration_ms().between(1, DAY_MS))
    midpoint_days = (F.col("start_time") + duration_ms() / 2) / DAY_MS
    sin_cos_sums = [
        F.sum(duration_ms() * trig_fn(midpoint_days * math.tau))
        for trig_fn in (F.sin, F.cos)
    ]
    baselines = valid_sessions.groupBy("subject_id").agg(
        F.pmod(F.atan2(*sin_cos_sums) / math.tau, F.lit(1)).alias("usual_middle")
    )
    aligned_days = midpoint_days - F.col("usual_middle")
    hours = duration_ms() / HOUR_MS
    shift_hours = 24 * (aligned_days - F.rint(aligned_days))
    is_nap = (hours < NAP_HOURS) & (F.abs(shift_hours) > NAP_SHIFT_HOURS)
    sleep_metrics = F.struct(
        hours.alias("sleep_hours"), shift_hours.alias("sleep_shift_hours")
    )
    return (
        valid_sessions.join(prepare_skew_join_lookup(baselines), "subject_id")
        .groupBy(
            "subject_id",
            millis_to_day(F.rint(aligned_days).cast("long") * DAY_MS).alias("day"),
        )
        .agg(F.max(F.when(~is_nap, sleep_metrics)).alias("main"))
        .select("subject_id", "day", "main.*")
    )


def _mahalanobis(z_scores: list[Column], correlations: list[Column]) -> Column:
    """Return the Mahalanobis distance of three z-scores, using the closed-form inverse of their correlation matrix."""
    (x, y, z), (xy, xz, yz) = z_scores, correlations
    determinant = 1 + 2 * xy * xz * yz - xy * xy - xz * xz - yz * yz
    squared_terms = (
        (1 - yz * yz) * x * x + (1 - xz * xz) * y * y + (1 - xy * xy) * z * z
    )
    cross_terms = (
        (xz * yz - xy) * x * y + (xy * yz - xz) * x * z + (xy * xz - yz) * y * z
    )
    return F.sqrt((squared_terms + 2 * cross_terms) / determinant)
