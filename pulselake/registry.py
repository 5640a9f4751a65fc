"""Registry of the 19 source tables in a phone export, shared by ingestion, analytics and the SQL prompt."""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import cached_property

DEFAULT_DATABASE = "health_analytics"


@dataclass(frozen=True, eq=False)
class SourceTable:
    """Metadata for a table in the phone's database, limited to the ingested columns.

    Attributes:
        name: The table name, both on the phone and in the warehouse.
        ddl: The columns to ingest, in order, with their Spark types.
        about: A description of the table's rows and units.
        time: The event time column, in Unix milliseconds.
        end: The interval end time column, if any.
        measure: The column aggregated in daily rollups.
        parent: The table whose ``row_id`` is referenced by this table's ``parent_key``.
        other_names: A mapping from canonical column names to the aliases that some phones use instead.
    """

    name: str
    ddl: str
    about: str
    time: str | None = None
    end: str | None = None
    measure: str | None = None
    parent: str | None = None
    other_names: dict[str, str] = field(default_factory=dict)

    @cached_property
    def types(self) -> dict[str, str]:
        return dict(column.split() for column in self.ddl.split(","))

    @property
    def columns(self) -> list[str]:
        return list(self.types)

    @property
    def schema(self) -> str:
        """The storage schema. Includes ``subject_id`` because row IDs are not unique across phones."""
        return f"subject_id string, {self.ddl}"

    @property
    def key(self) -> str:
        return "row_id" if "row_id" in self.types else "parent_key"

    @cached_property
    def bit(self) -> int:
        """The bit flag that identifies this table in a bitmask of tables."""
        return 1 << [table.name for table in TABLES].index(self.name)


# Table and column names match the phone export.
HEART_RATE_SAMPLES = SourceTable(
    "heart_rate_record_series_table",
    "parent_key bigint, beats_per_minute bigint, epoch_millis bigint",
    "continuous pulse samples",
    time="epoch_millis",
    parent="heart_rate_record_table",
)
HEART_RATE_RECORDS = SourceTable(
    "heart_rate_record_table",
    "row_id bigint, start_time bigint, end_time bigint, start_zone_offset bigint",
    "one row per burst of pulse samples; start_zone_offset is in seconds east of UTC",
    time="start_time",
    end="end_time",
)
STEPS = SourceTable(
    "steps_record_table",
    "row_id bigint, start_time bigint, end_time bigint, count bigint",
    "walks; count is the number of steps",
    time="start_time",
    end="end_time",
    measure="count",
)
DISTANCE = SourceTable(
    "distance_record_table",
    "row_id bigint, start_time bigint, end_time bigint, distance double",
    "distance covered, in metres",
    time="start_time",
    end="end_time",
    measure="distance",
)
ACTIVE_CALORIES = SourceTable(
    "active_calories_burned_record_table",
    "row_id bigint, start_time bigint, end_time bigint, active_calories_burned double",
    "energy burned by activity, in kcal; already part of the total",
    time="start_time",
    end="end_time",
    measure="active_calories_burned",
    other_names={"active_calories_burned": "energy"},
)
WORKOUTS = SourceTable(
    "exercise_session_record_table",
    "row_id bigint, start_time bigint, end_time bigint, exercise_type bigint",
    "workouts; exercise_type is a numeric code",
    time="start_time",
    end="end_time",
)
SLEEP_SESSIONS = SourceTable(
    "sleep_session_record_table",
    "row_id bigint, start_time bigint, end_time bigint",
    "nights and naps, time awake included",
    time="start_time",
    end="end_time",
)
SLEEP_STAGES = SourceTable(
    "sleep_stages_table",
    "parent_key bigint, stage_type bigint, stage_start_time bigint, stage_end_time bigint",
    "the stages of a sleep session",
    time="stage_start_time",
    end="stage_end_time",
    parent="sleep_session_record_table",
)
WEIGHT = SourceTable(
    "weight_record_table",
    "row_id bigint, time bigint, weight double",
    "body weight, in kg",
    time="time",
    measure="weight",
)
RESTING_HEART_RATE = SourceTable(
    "resting_heart_rate_record_table",
    "row_id bigint, time bigint, beats_per_minute bigint",
    "resting heart rate readings",
    time="time",
    measure="beats_per_minute",
)
VO2_MAX = SourceTable(
    "vo2_max_record_table",
    "row_id bigint, start_time bigint, vo2_max_milliliters_per_minute_per_kilogram double",
    "VO2 max estimates",
    time="start_time",
    measure="vo2_max_milliliters_per_minute_per_kilogram",
)
APPLICATIONS = SourceTable(
    "application_info_table",
    "row_id bigint, package_name string, app_name string",
    "apps that wrote records",
)
DEVICES = SourceTable(
    "device_info_table",
    "row_id bigint, manufacturer string, model string, type bigint",
    "devices that took measurements",
)
CADENCE = SourceTable(
    "steps_cadence_record_table",
    "parent_key bigint, rate double, epoch_millis bigint",
    "cadence samples; rate is in steps a minute",
    time="epoch_millis",
)
SPEED = SourceTable(
    "speed_record_table",
    "parent_key bigint, speed double, epoch_millis bigint",
    "speed samples, in metres a second",
    time="epoch_millis",
)
TOTAL_CALORIES = SourceTable(
    "total_calories_burned_record_table",
    "row_id bigint, start_time bigint, end_time bigint, energy double",
    "all energy burned, in kcal",
    time="start_time",
    end="end_time",
    measure="energy",
)
ROUTE_POINTS = SourceTable(
    "exercise_route_table",
    "parent_key bigint, timestamp_millis bigint, longitude double, latitude double, altitude double",
    "GPS points of a workout, in degrees; altitude is in metres",
    time="timestamp_millis",
    parent="exercise_session_record_table",
)
ELEVATION = SourceTable(
    "elevation_gained_record_table",
    "row_id bigint, start_time bigint, end_time bigint, elevation double",
    "height climbed, in metres",
    time="start_time",
    end="end_time",
    measure="elevation",
)
SEGMENTS = SourceTable(
    "exercise_segments_table",
    "parent_key bigint, segment_start_time bigint, segment_end_time bigint, segment_type bigint, "
    "repetitions_count bigint, weight_grams double, set_index bigint",
    "the sets of a workout; segment_type is a numeric code",
    time="segment_start_time",
    end="segment_end_time",
    parent="exercise_session_record_table",
)

# Allowlist of source tables, in the order used by load reports.
TABLES = (
    HEART_RATE_SAMPLES,
    HEART_RATE_RECORDS,
    STEPS,
    DISTANCE,
    ACTIVE_CALORIES,
    WORKOUTS,
    SLEEP_SESSIONS,
    SLEEP_STAGES,
    WEIGHT,
    RESTING_HEART_RATE,
    VO2_MAX,
    APPLICATIONS,
    DEVICES,
    CADENCE,
    SPEED,
    TOTAL_CALORIES,
    ROUTE_POINTS,
    ELEVATION,
    SEGMENTS,
)
TIMED_TABLES = tuple(table for table in TABLES if table.time)
MEASURE_TABLES = tuple(table for table in TABLES if table.measure)


def resolve_source_table(table: str | SourceTable) -> SourceTable:
    """Look up a source table by name. A ``SourceTable`` instance is returned unchanged."""
    if isinstance(table, SourceTable):
        return table
    for candidate in TABLES:
        if candidate.name == table:
            return candidate
    raise ValueError(
        f"{table!r} is not a source table; choose from {', '.join(known.name for known in TABLES)}"
    )
