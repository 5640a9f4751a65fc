"""Generate a small edge-case dataset covering day boundaries, ties, nulls, duplicates, orphans and corrupt files.

The questions, model replies and malformed notifications are synthetic test data.
"""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from pulselake.functions.time import DAY_MS, EPOCH, HOUR_MS, MINUTE_MS, to_millis
from pulselake.registry import TABLES
from pulselake.sources.tables import TABLES_BY_FILE, SCHEMAS
from tests.exports import (
    STEP_COLUMNS,
    announcement,
    build_archive,
    database,
    encode_payload,
    build_envelope,
    export,
    build_steps_archive,
    zipped,
)

ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "binary": pa.binary(),
    "timestamp": pa.timestamp("us", "UTC"),
}
SUBJECTS = ["busy", "busy", "busy", "007", "7", "", "Ünï code", "_../up+%41"]
BOUNDARY_DAYS = [
    date(2023, 12, 31),
    *(date(2024, 1, day) for day in (16, 18, 23, 24, 25, 31)),
    date(2024, 2, 1),
]
UPLOADED_AT_MS = to_millis(date(2024, 1, 25))


def write_table(path: Path, name: str, rows: list[dict | tuple]) -> None:
    schema = pa.schema(
        [
            (column, ARROW_TYPES[dtype])
            for column, dtype in map(str.split, SCHEMAS[name].split(","))
        ]
    )
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def write_data_dir(data_dir: Path, rows_by_table: dict[str, list]) -> str:
    """Write every table to ``data_dir`` and return its path. Tables missing from ``rows_by_table`` are empty."""
    for name in SCHEMAS:
        write_table(data_dir / f"{name}.parquet", name, rows_by_table.get(name, []))
    return str(data_dir)


def tables(seed: int = 1) -> dict[str, list]:
    rng = random.Random(seed)
    exports = _generate_exports(rng)
    return {
        **{
            name: _generate_loaded_rows(rng, source_tables)
            for name, source_tables in TABLES_BY_FILE.items()
        },
        "export_archives": exports,
        "change_events": _generate_change_events(rng, exports),
        "upload_notifications": _generate_notifications(rng, exports),
        "chat_questions": _generate_questions(rng),
    }


def _millis_to_datetime(ms: float) -> datetime:
    return EPOCH + timedelta(microseconds=round(ms * 1000))


def _random_boundary_millis(rng: random.Random) -> int:
    draw = rng.random()
    if draw < 0.03:
        return rng.choice(
            [-DAY_MS - 1, -1, 0, 5, to_millis(date(2031, 3, 9)) + 150 * MINUTE_MS]
        )
    if draw < 0.35:
        return to_millis(date(2023, 11, 28)) + rng.randrange(66 * DAY_MS)
    offset = rng.choice([0, 0, 3, 15, 30, 45, 60, 61, 90, 720, -72 * 60]) * MINUTE_MS
    return to_millis(rng.choice(BOUNDARY_DAYS)) + offset + rng.choice([-1, 0, 0, 0, 1])


def _generate_source_row(rng: random.Random, table, row_id: int) -> dict:
    start = _random_boundary_millis(rng)
    durations = [
        -MINUTE_MS,
        0,
        1,
        999,
        15 * MINUTE_MS,
        30 * MINUTE_MS,
        HOUR_MS,
        rng.randrange(9 * HOUR_MS),
    ]
    durations += [
        rng.choice([6 * HOUR_MS, DAY_MS, DAY_MS + 1, 9 * DAY_MS, 20_000 * DAY_MS])
    ]
    values_by_column = {
        "row_id": [row_id],
        "parent_key": [1, 1, 1, 2, 3, rng.randrange(60), 9999],
        table.time: [start],
        table.end: [start + duration for duration in durations],
        "beats_per_minute": [
            0,
            50,
            60,
            60,
            70,
            99,
            100,
            119,
            120,
            140,
            159,
            160,
            255,
            -3,
        ],
        "count": [0, -5, 1, 700, 5000, 5000, 10_000, 3_000_000_000],
        "start_zone_offset": [0, 3600, -34_200, 20_700],
        "stage_type": [0, 1, 2, 4, 5, 5, 6],
        "weight": [0.0, -1.0, 70.5, 71.25, 999.5, 1000.0, 70_500.0],
        "weight_grams": [0.0, 2500.0, 40_000.0],
        "latitude": [0.0, 0.0, 90.0, -90.0, 90.5, -0.004, 0.29, 48 + rng.random() / 50],
        "longitude": [
            0.0,
            0.0,
            180.0,
            -180.0,
            -181.0,
            -0.001,
            0.57,
            11 + rng.random() / 50,
        ],
    }
    values_by_type = {
        "bigint": [-1, 0, 1, 2, 12],
        "double": [0.0, 0.25, 12.5, 300.0],
        "string": ["", "App", "app ", "\xe9", "e\N{COMBINING ACUTE ACCENT}"],
    }
    row = {
        name: rng.choice(values_by_column.get(name, values_by_type[dtype]))
        for name, dtype in table.types.items()
    }
    return {
        name: None if name != "row_id" and rng.random() < 0.07 else value
        for name, value in row.items()
    }


def _generate_loaded_rows(rng: random.Random, source_tables) -> list[dict]:
    rows = []
    for table in source_tables:
        for subject in dict.fromkeys(SUBJECTS):
            for row_id in range(
                rng.choice([0, 1, 25, 40]) if subject != "busy" else 300
            ):
                row = {
                    "subject_id": subject,
                    "table_name": table.name,
                    **_generate_source_row(rng, table, row_id),
                }
                if table.other_names and rng.random() < 0.3:
                    row["energy"] = row.pop("active_calories_burned")
                rows.append(row)
                if rng.random() < 0.1:
                    rows.append({**row, "row_id": 1000 + row_id})
    if len(source_tables) > 1:
        rows.append(
            {**rows[0], "subject_id": "stranger", "table_name": "unlisted_table"}
        )
    rng.shuffle(rows)
    return rows


def _generate_exports(rng: random.Random) -> list[tuple]:
    def generate_tables() -> dict:
        return {
            table.name: (
                ", ".join(table.columns),
                [
                    tuple(_generate_source_row(rng, table, row_id).values())
                    for row_id in range(rng.choice([0, 2, 5]))
                ],
            )
            for table in TABLES
            if rng.random() < 0.7
        }

    valid_db = database(
        steps_record_table=(
            STEP_COLUMNS,
            [(row_id, row_id, row_id, 1) for row_id in range(1500)],
        )
    )
    valid_zip = zipped(("phone_export.db", valid_db))
    contents = [
        b"",
        b"not a zip",
        valid_zip[: len(valid_zip) // 2],
        valid_zip[:200] + bytes([valid_zip[200] ^ 0xFF]) + valid_zip[201:],
        valid_zip,
        valid_zip,
        zipped(("PHONE_EXPORT.DB", valid_db)),
        zipped(
            ("phone_export.db", b"not a database, just text" * 10),
            ("second_export.db", valid_db),
        ),
        zipped(("phone_export.db", valid_db[: len(valid_db) // 2])),
        zipped(("phone_export.db", b"")),
        zipped(
            ("notes.txt", b"x"),
            ("../../sauvegardé/old_export.db", database(**generate_tables())),
            ("a_export.db", valid_db),
        ),
        build_archive("PRAGMA journal_mode = WAL", **generate_tables()),
        build_archive("PRAGMA encoding = 'UTF-16be'", **generate_tables()),
        build_archive(other_table=("a", [(1,)])),
        build_archive(
            STEPS_Record_Table=(
                "extra, Count, start_time, row_id, Älter",
                [("x", 9, 5, 1, 0), ("y", 9, None, 2, 0)],
            )
        ),
        build_archive(
            steps_record_table=("start_time, count", [(5, 1), (5, 1), (None, None)])
        ),
        build_archive(
            steps_record_table=("legacy_count", [("text",)]),
            weight_record_table=("weight", [(70,), (2**60 + 1,)]),
        ),
        build_archive(active_calories_burned_record_table=("energy", [(12.5,)])),
        build_archive(
            active_calories_burned_record_table=(
                "energy, active_calories_burned",
                [("text", None), (1.0, 2.0)],
            )
        ),
        build_steps_archive(1, 2, weight_record_table=("row_id, time", [(1, "noon")])),
        build_steps_archive(1.5),
        build_archive(device_info_table=("model", [(b"blob",)])),
        build_archive(
            "CREATE TABLE device_info_table (model); INSERT INTO device_info_table VALUES (CAST(x'ff' AS TEXT))"
        ),
        build_steps_archive(),
        *(build_archive(**generate_tables()) for _ in range(10)),
    ]
    exports = [
        export(rng.choice(SUBJECTS), UPLOADED_AT_MS + i * 97 * MINUTE_MS, content)
        for i, content in enumerate(contents)
    ]
    return [
        *exports,
        *(
            export("editor", UPLOADED_AT_MS + i, build_steps_archive(*counts))
            for i, counts in enumerate([(1, 2), (1, None, 3), (1,), (1,)])
        ),
        export("tied", UPLOADED_AT_MS, build_steps_archive(1)),
        export("tied", UPLOADED_AT_MS, build_steps_archive(2), "_copy.zip"),
        ("no folder.zip", "renamed", UPLOADED_AT_MS, build_steps_archive(3)),
        export("only broken", UPLOADED_AT_MS, b"broken"),
        export("busy", UPLOADED_AT_MS + 9 * DAY_MS, valid_zip, ".ZIP"),
        export("no archive", UPLOADED_AT_MS, valid_zip, ".zip.tmp"),
    ]


def _generate_change_events(rng: random.Random, exports: list[tuple]) -> list[tuple]:
    states = ["update"] * 8 + ["sync", "", None, " ", "UPDATE", "update ", "trash"]
    events = []
    for event_id in range(200):
        _, subject, modified_ms, _ = rng.choice(exports)
        received_at = _millis_to_datetime(
            modified_ms + rng.choice([-DAY_MS, -0.001, 0, 0, 0.999, HOUR_MS])
        )
        events.append(
            (
                event_id,
                received_at,
                rng.choice([subject] * 8 + [None, "unknown"]),
                "watch",
                rng.choice(states),
            )
        )
    return events + rng.choices(events, k=30)


def _generate_notifications(rng: random.Random, exports: list[tuple]) -> list[tuple]:
    valid_body = announcement(exports[4][0], "good")
    payloads = [
        [],
        {},
        {"name": "a.zip"},
        {"bucket": "raw-exports", "name": 5},
        {"bucket": None, "name": "a.zip"},
    ]
    payloads += [
        b"\xff\xfe",
        b"text",
        b'{"bucket": "b", "name": "a.zip"} junk',
        {"Bucket": "b", "name": "a.zip"},
    ]
    bodies = [
        None,
        "",
        " ",
        "null",
        "false",
        "0",
        "0.0",
        '""',
        "[ ]",
        "{ }",
        "true",
        "1",
        '"message"',
        '["message"]',
    ]
    bodies += [
        '{"Message": 1}',
        '{"message": null}',
        '{"message": "data"}',
        '{"message": ["data"]}',
        '{"message": {}}',
    ]
    bodies += [
        valid_body[:-5],
        valid_body + " junk",
        valid_body + ', "more"',
        valid_body.replace('"', "'"),
        f"\n {valid_body} \n",
        valid_body,
        valid_body,
    ]
    bodies += [
        build_envelope(data, f"data {data}")
        for data in (None, 5, "", "a", "e30", "!!!!", {"bucket": "b"})
    ]
    bodies += [
        build_envelope(encode_payload(payload), f"payload {i}")
        for i, payload in enumerate(payloads)
    ]
    bodies += [
        build_envelope("a", 17),
        announcement("gone.zip", "gone"),
        announcement("résumé 日記.pdf", "pdf"),
    ]
    bodies += [
        valid_body.replace('{"data"', '{"attributes": {"k": "1", "k": "2"}, "data"')
    ]
    bodies += [announcement(exports[4][0], "elsewhere", "old-exports")]
    bodies += [announcement(name, name) for name, *_ in exports if rng.random() < 0.7]
    week_ago_ms = to_millis(date(2024, 1, 25))
    deliveries = [body for body in bodies for _ in range(rng.choice([1, 4, 5, 7]))]
    return [
        (
            event_id,
            _millis_to_datetime(week_ago_ms + rng.choice([-DAY_MS, 0, 0, 0, 0, 0.001])),
            body,
        )
        for event_id, body in enumerate(rng.sample(deliveries, len(deliveries)))
    ]


def _generate_questions(rng: random.Random) -> list[tuple]:
    questions = [
        None,
        "",
        " \n\t",
        "\N{IDEOGRAPHIC SPACE}\xa0",
        "Steps?",
        " STEPS?\n",
        "how  far\tdid I go",
        "Ünï ÉTÉ 🙂",
        "x",
    ]
    questions += [f"question {number}" for number in range(60)]
    steps_sql = "SELECT subject_id, count FROM health_analytics.steps_record_table"
    replies = [
        None,
        "",
        "No idea.",
        steps_sql,
        f"  {steps_sql};\n",
        f"```sql\n{steps_sql}\n```",
        f"So:\n```SQL {steps_sql}``` or ```x```",
    ]
    replies += [
        f"```\n{steps_sql}",
        f"``` sql\n{steps_sql}```",
        f"{steps_sql}\n```",
        f"````{steps_sql}",
        "SELECT 1",
        "DROP TABLE steps_record_table",
    ]
    replies += [
        "SELECT subject_id, sum(energy) FROM active_calories_burned_record_table GROUP BY 1"
    ]
    noon_ms = to_millis(date(2024, 1, 30)) + 12 * HOUR_MS
    return [
        (
            question_id,
            _millis_to_datetime(noon_ms + rng.randrange(9) * HOUR_MS),
            rng.choice([*SUBJECTS, None, "unknown"]),
            rng.choice(questions[: rng.choice([9, None])]),
            rng.choice(replies),
            rng.choice(["steps", "sleep", None]),
        )
        for question_id in range(300)
    ]
