"""Shared SQL fragments for the DuckDB reference queries that define the plans' expected results."""

STEP_ROWS = "(SELECT * FROM interval_records WHERE table_name = 'steps_record_table')"
DISTANCE_ROWS = (
    "(SELECT * FROM interval_records WHERE table_name = 'distance_record_table')"
)
TOTAL_CALORIE_ROWS = "(SELECT * FROM interval_records WHERE table_name = 'total_calories_burned_record_table')"
ACTIVE_CALORIE_ROWS = """(
    SELECT subject_id, start_time, coalesce(active_calories_burned, energy) AS kcal
    FROM interval_records WHERE table_name = 'active_calories_burned_record_table'
)"""
WEIGHT_ROWS = "(SELECT * FROM instant_records WHERE table_name = 'weight_record_table')"
RESTING_HEART_RATE_ROWS = "(SELECT * FROM instant_records WHERE table_name = 'resting_heart_rate_record_table')"
WORKOUT_ROWS = (
    "(SELECT * FROM session_records WHERE table_name = 'exercise_session_record_table')"
)
SLEEP_ROWS = (
    "(SELECT * FROM session_records WHERE table_name = 'sleep_session_record_table')"
)

INTERVAL_TABLES = """(
    'steps_record_table', 'distance_record_table', 'active_calories_burned_record_table',
    'total_calories_burned_record_table', 'elevation_gained_record_table'
)"""
INSTANT_TABLES = (
    "('weight_record_table', 'resting_heart_rate_record_table', 'vo2_max_record_table')"
)
SESSION_TABLES = "('exercise_session_record_table', 'sleep_session_record_table')"
INSTANT_TIME = (
    "CASE WHEN table_name = 'vo2_max_record_table' THEN start_time ELSE time END"
)

THIS_WEEK = "BETWEEN DATE '2024-01-23' AND DATE '2024-01-30'"
LAST_WEEK = "BETWEEN DATE '2024-01-16' AND DATE '2024-01-22'"
THIS_MONTH = "BETWEEN DATE '2023-12-31' AND DATE '2024-01-30'"
NOW_MS = "epoch_ms(TIMESTAMP '2024-02-01 00:00:00')"

STAGE_LABEL = """CASE stage_type
    WHEN 1 THEN 'awake' WHEN 4 THEN 'light' WHEN 5 THEN 'deep' WHEN 6 THEN 'REM' ELSE 'other'
END"""
WHITESPACE_PATTERN = r"[\t-\r\x{85}\pZ]"

STEP_TOTALS = f"""(
    SELECT subject_id, epoch_ms(start_time)::DATE AS day, sum(count)::BIGINT AS steps
    FROM {STEP_ROWS} WHERE start_time IS NOT NULL AND count IS NOT NULL GROUP BY ALL
)"""

IGNORE_REASON = """CASE
    WHEN coalesce(resource_state, '') IN ('', 'sync') THEN 'sync event'
    WHEN resource_state <> 'update' THEN 'state=' || resource_state
END"""

UPDATE_ARCHIVES = """(
    SELECT e.event_id, a.object_name, a.modified_ms, octet_length(a.content) AS size_bytes
    FROM change_events e JOIN export_archives a
      ON a.subject_id = e.subject_id AND a.modified_ms * 1000 <= epoch_us(e.received_at)
    WHERE e.resource_state = 'update' AND ends_with(a.object_name, '.zip')
    QUALIFY row_number() OVER (PARTITION BY e.event_id ORDER BY a.modified_ms DESC, a.object_name DESC) = 1
)"""

DECODED_NOTIFICATIONS = """(
    WITH payloads AS MATERIALIZED (
        SELECT event_id, received_at, try(decode(from_base64(body::JSON ->> '$.message.data'))::JSON) AS payload
        FROM upload_notifications
    )
    SELECT event_id, received_at, payload ->> '$.bucket' AS bucket, payload ->> '$.name' AS object_name
    FROM payloads WHERE json_type(payload, '$.bucket') = 'VARCHAR' AND json_type(payload, '$.name') = 'VARCHAR'
)"""


def day(epoch_ms_expr: str) -> str:
    return f"epoch_ms({epoch_ms_expr})::DATE"


def strip_whitespace(expr: str) -> str:
    return f"regexp_replace({expr}, '^{WHITESPACE_PATTERN}+|{WHITESPACE_PATTERN}+$', '', 'g')"
