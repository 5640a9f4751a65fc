"""Helpers for inspecting job output without Spark."""

from __future__ import annotations

from pathlib import Path

import pyarrow.parquet as pq

from pulselake.registry import TABLES
from tests.compare import assert_same_rows
from tests.exports import Export, suppliers


def stored_rows(directory: Path, *columns: str) -> list[tuple]:
    tables = [
        pq.ParquetFile(path).read(list(columns) or None)
        for path in directory.rglob("*.parquet")
    ]
    return [tuple(row.values()) for table in tables for row in table.to_pylist()]


def snapshot_file_metadata(directory: Path) -> dict[Path, tuple[int, int]]:
    return {
        path: (path.stat().st_ino, path.stat().st_mtime_ns)
        for path in directory.rglob("*")
        if path.is_file()
    }


def assert_warehouse_matches_exports(root: Path, loaded_exports: list[Export]) -> None:
    sources = suppliers(loaded_exports)
    for table in TABLES:
        expected = [
            (subject, *row)
            for (subject, name), src in sources.items()
            if name == table.name
            for row in src.rows[name]
        ]
        assert_same_rows(stored_rows(root / "parquet" / table.name), expected)
