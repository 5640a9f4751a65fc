"""Build synthetic export archives and notifications, and parse them with simple reference implementations."""

from __future__ import annotations

import base64
import io
import json
import sqlite3
import tempfile
import zipfile
from contextlib import closing
from dataclasses import dataclass
from functools import cache
from pathlib import Path

import pyarrow.parquet as pq

from pulselake.registry import TABLES
from pulselake.sources.tables import SCHEMAS

STEP_COLUMNS = "row_id, start_time, end_time, count"
PYTHON_TYPES = {"bigint": (int,), "double": (int, float), "string": (str,)}


def database(script: str = "", **tables: tuple[str, list[tuple]]) -> bytes:
    """Build a SQLite database and return its bytes. Each table is given as a ``(columns, rows)`` pair."""
    with tempfile.TemporaryDirectory() as temp_dir:
        path = Path(temp_dir, "made_up.db")
        with closing(sqlite3.connect(path)) as connection:
            connection.executescript(f"PRAGMA synchronous = OFF; {script}")
            for name, (columns, rows) in tables.items():
                connection.execute(f"CREATE TABLE {name} ({columns})")
                connection.executemany(
                    f"INSERT INTO {name} VALUES ({', '.join('?' * len(columns.split(',')))})",
                    rows,
                )
            connection.commit()
        return path.read_bytes()


def zipped(*members: tuple[str, bytes]) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, content in members:
            archive.writestr(name, content)
    return buffer.getvalue()


def build_archive(script: str = "", **tables: tuple[str, list[tuple]]) -> bytes:
    return zipped(("phone_export.db", database(script, **tables)))


def build_steps_archive(*counts: int, **other_tables: tuple[str, list[tuple]]) -> bytes:
    rows = [
        (row_id, 1000 * row_id, 1000 * row_id + 500, count)
        for row_id, count in enumerate(counts, 1)
    ]
    return build_archive(steps_record_table=(STEP_COLUMNS, rows), **other_tables)


def export(
    subject: str, modified_ms: int, content: bytes, suffix: str = ".zip"
) -> tuple:
    return f"{subject}/{modified_ms}{suffix}", subject, modified_ms, content


def create_exports_df(spark, *exports: tuple):
    return spark.createDataFrame(list(exports), SCHEMAS["export_archives"])


def build_envelope(data: object, message_id: object = "1") -> str:
    return json.dumps({"message": {"data": data, "messageId": message_id}})


def encode_payload(payload: object) -> str:
    return base64.b64encode(
        payload if isinstance(payload, bytes) else json.dumps(payload).encode()
    ).decode()


def announcement(
    name: str, message_id: object = "1", bucket: str = "raw-exports"
) -> str:
    return build_envelope(encode_payload({"bucket": bucket, "name": name}), message_id)


@dataclass
class Export:
    """An export file parsed by the reference reader. ``rows`` and ``columns`` are ``None`` unless it is valid."""

    object_name: str
    subject_id: str
    modified_ms: int
    content: bytes
    status: str = "bad_zip"
    member: str | None = None
    image: bytes | None = None
    columns: dict[str, list[str]] | None = None
    rows: dict[str, list[tuple]] | None = None

    @property
    def is_archive(self) -> bool:
        return self.object_name.endswith(".zip")

    @property
    def processed_tables(self) -> list[str]:
        return [name for name, rows in (self.rows or {}).items() if rows]


def read_table_rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


@cache
def read_exports(data_dir: str) -> list[Export]:
    """Return all export files, oldest first."""
    exports = [Export(**row) for row in read_table_rows(data_dir, "export_archives")]
    for export_file in exports:
        if export_file.is_archive:
            _load_export_database(export_file)
    return sorted(
        exports,
        key=lambda export_file: (export_file.modified_ms, export_file.object_name),
    )


def read_valid_exports(data_dir: str) -> list[Export]:
    return [
        export_file
        for export_file in read_exports(data_dir)
        if export_file.rows is not None
    ]


def suppliers(exports: list[Export]) -> dict[tuple[str, str], Export]:
    """Map each (subject, table) pair to the last export with rows for it, as in a sequential load."""
    return {
        (export_file.subject_id, table): export_file
        for export_file in exports
        for table in export_file.processed_tables
    }


def _load_export_database(export_file: Export) -> None:
    try:
        with zipfile.ZipFile(io.BytesIO(export_file.content)) as archive:
            names = [name for name in archive.namelist() if name.endswith("_export.db")]
            if not names:
                export_file.status = "no_member"
                return
            export_file.image, export_file.member, export_file.status = (
                archive.read(names[0]),
                names[0],
                "ok",
            )
    except Exception:
        return
    with tempfile.TemporaryDirectory() as temp_dir:
        Path(temp_dir, "read.db").write_bytes(export_file.image)
        with closing(sqlite3.connect(Path(temp_dir, "read.db"))) as connection:
            try:
                export_file.columns, export_file.rows = _read_tables(connection)
            except (sqlite3.Error, TypeError):
                return


def _read_tables(connection: sqlite3.Connection) -> tuple[dict, dict]:
    columns, rows = {}, {}
    for table in TABLES:
        source_columns = [
            info[1] for info in connection.execute(f"PRAGMA table_xinfo({table.name})")
        ]
        if not source_columns:
            continue
        columns[table.name] = source_columns
        column_mapping = {
            name: name if name in source_columns else table.other_names.get(name)
            for name in table.columns
        }
        if set(column_mapping.values()) & set(source_columns):
            records = [
                dict(zip(source_columns, row))
                for row in connection.execute(f"SELECT * FROM {table.name}")
            ]
            rows[table.name] = [
                tuple(
                    _coerce_value(record.get(column_mapping[name]), dtype)
                    for name, dtype in table.types.items()
                )
                for record in records
            ]
    return columns, rows


def _coerce_value(value: object, dtype: str) -> object:
    if value is not None and not isinstance(value, PYTHON_TYPES[dtype]):
        raise TypeError(value)
    return float(value) if value is not None and dtype == "double" else value


def parse_notification(
    body: str | None, exports: list[Export]
) -> tuple[str, str | None, str | None, Export | None]:
    """Return a notification's status, reason, object name and referenced archive (if valid)."""
    try:
        parsed = json.loads(body or "null")
    except ValueError:
        parsed = None
    match parsed:
        case {"message": {"data": data}}:
            pass
        case {"message": _}:
            return "rejected", "missing data field", None, None
        case _:
            return (
                "rejected",
                "invalid message format" if parsed else "no JSON payload",
                None,
                None,
            )
    try:
        payload = json.loads(base64.b64decode(data, validate=True).decode())
    except (TypeError, ValueError):
        payload = None
    exports_by_name = {export_file.object_name: export_file for export_file in exports}
    match payload:
        case {"bucket": str(), "name": str(name)} if not name.endswith(".zip"):
            return "ignored", "not a zip file", name, None
        case {"bucket": "raw-exports", "name": str(name)} if name in exports_by_name:
            is_valid = exports_by_name[name].rows is not None
            return (
                ("success", None, name, exports_by_name[name])
                if is_valid
                else ("error", "bad archive", name, None)
            )
        case {"bucket": str(), "name": str(name)}:
            return "error", "not found", name, None
    return "error", "bad payload", None, None
