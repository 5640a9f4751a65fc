"""Route reports and map layers built from GPS points."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pulselake.analytics import routes
from pulselake.registry import HEART_RATE_SAMPLES, ROUTE_POINTS
from pulselake.sources.tables import read_table, read_tables

VALID_ROUTE_POINTS = """(
    FROM exercise_route_table
    WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180 AND NOT (latitude = 0 AND longitude = 0)
)"""
ROUTE_LEGS_CTE = f"""points AS (
    SELECT DISTINCT subject_id, parent_key, timestamp_millis AS ms, latitude, longitude FROM {VALID_ROUTE_POINTS}
    WHERE parent_key IS NOT NULL AND timestamp_millis IS NOT NULL
),
angles AS (
    SELECT *, lag(ms) OVER route AS since, sin(radians(latitude - lag(latitude) OVER route) / 2) ** 2
        + cos(radians(latitude)) * cos(radians(lag(latitude) OVER route))
        * sin(radians(longitude - lag(longitude) OVER route) / 2) ** 2 AS haversine
    FROM points WINDOW route AS (PARTITION BY subject_id, parent_key ORDER BY ms, latitude, longitude)
),
legs AS (SELECT *, 2 * 6371000 * asin(sqrt(least(coalesce(haversine, 0), 1))) AS meters FROM angles)"""


def route_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distance, duration and average speed of each route."""
    return routes.route_distance(read_table(spark, data_dir, ROUTE_POINTS))


ROUTE_DISTANCE_SQL = f"""
WITH {ROUTE_LEGS_CTE}
SELECT subject_id, parent_key, count(*) AS points, sum(legs.meters) AS meters,
       (max(ms) - min(ms)) / 1000 AS seconds, sum(legs.meters) / nullif(seconds, 0) AS avg_speed
FROM legs GROUP BY subject_id, parent_key
"""


def kilometre_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the split time and average heart rate for each kilometre of each route."""
    return routes.route_splits(
        *read_tables(spark, data_dir, ROUTE_POINTS, HEART_RATE_SAMPLES)
    )


KILOMETRE_SPLITS_SQL = f"""
WITH {ROUTE_LEGS_CTE},
walked AS (
    SELECT *, sum(meters) OVER (route ORDER BY ms, latitude, longitude) AS reached, sum(meters) OVER route AS total
    FROM legs WINDOW route AS (PARTITION BY subject_id, parent_key)
),
marks AS (
    SELECT subject_id, parent_key, 1000 * km AS distance, ms - (reached - 1000 * km) / meters * (ms - since) AS moment
    FROM walked, range(floor((reached - meters) / 1000)::BIGINT + 1, floor(reached / 1000)::BIGINT + 1) AS cuts(km)
    WHERE km > 0 AND 1000 * km < total
    UNION ALL SELECT subject_id, parent_key, 0, min(ms) FROM walked WHERE total > 0 GROUP BY ALL
    UNION ALL SELECT subject_id, parent_key, max(total), max(ms) FROM walked WHERE total > 0 GROUP BY ALL
),
splits AS (
    SELECT subject_id, parent_key, row_number() OVER route::INTEGER AS split, moment AS opens,
           lead(distance) OVER route - distance AS meters, lead(moment) OVER route AS closes
    FROM marks WINDOW route AS (PARTITION BY subject_id, parent_key ORDER BY distance) QUALIFY closes IS NOT NULL
)
SELECT s.subject_id, s.parent_key, split, meters, (closes - opens) / 1000 AS seconds, avg(beats_per_minute) AS avg_bpm
FROM splits s LEFT JOIN (FROM heart_rate_record_series_table WHERE beats_per_minute > 0) p
  ON p.subject_id = s.subject_id AND epoch_millis >= opens AND epoch_millis < closes
GROUP BY ALL
"""


def route_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the points, routes and subjects in each cell of a 0.01 degree grid."""
    return routes.route_heatmap(read_table(spark, data_dir, ROUTE_POINTS))


ROUTE_HEATMAP_SQL = f"""
SELECT floor(longitude * 100)::BIGINT AS cell_x, floor(latitude * 100)::BIGINT AS cell_y, count(*) AS points,
       count(DISTINCT (subject_id, parent_key)) FILTER (parent_key IS NOT NULL) AS routes,
       count(DISTINCT subject_id) AS subjects
FROM {VALID_ROUTE_POINTS} GROUP BY ALL
"""


def route_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find exercise areas as connected components of the 0.005 degree grid cells visited by any route."""
    return routes.route_areas(read_table(spark, data_dir, ROUTE_POINTS))


def simplify_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simplify each route's polyline with a tolerance of 0.0005 degrees."""
    return routes.simplify_routes(read_table(spark, data_dir, ROUTE_POINTS))
