"""Read export archives on the executors. Each archive is a ZIP file containing one SQLite database.

The format is not splittable, so the unit of work is the archive. The database is extracted in chunks to a task-local
temporary file that the task cleans up, so it can be of any size. Each function takes a DataFrame with either the
archive's bytes in ``content`` or its location in ``path``, and passes all other columns through.
"""

from __future__ import annotations

import hashlib
import io
import sqlite3
import tempfile
import zipfile
from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack, closing, contextmanager
from pathlib import Path
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pulselake.registry import TABLES, SourceTable, resolve_source_table
from pulselake.sources.files import TaskFileResolver

DATABASE_SUFFIX = "_export.db"
CHUNK_BYTES = 1 << 20
# SQLite storage classes compatible with each Spark type.
STORAGE_CLASSES = {
    "bigint": "'integer'",
    "double": "'real', 'integer'",
    "string": "'text'",
}
CHUNK_ROWS = 512
RESULTS_PER_BATCH = 256


class ArchiveError(Exception):
    """Non-retryable error caused by an invalid or corrupt archive."""


class MissingDatabase(ArchiveError):
    """The ZIP has no member matching the expected database name."""


def repartition_by_path(archives: DataFrame) -> DataFrame:
    """Evenly repartition archives referenced by path.

    Path rows are so small that Spark would otherwise pack them into a few tasks.
    """
    if "content" in archives.columns:
        return archives
    return archives.repartition(archives.sparkSession.sparkContext.defaultParallelism)


def extract_member(
    archives: DataFrame, suffix: str = DATABASE_SUFFIX, keep_bytes: bool = False
) -> DataFrame:
    """Find each archive's first member whose name ends in ``suffix`` and compute its size and SHA-256 checksum.

    ``status`` is ``ok``, ``no_member`` or ``bad_zip``. With ``keep_bytes``, ``db`` holds the extracted bytes.
    """

    def extract(content: BinaryIO, _: dict) -> Iterator[dict]:
        digest, chunks = hashlib.sha256(), []
        try:
            member, size = _unzip(
                content, suffix, digest.update, *([chunks.append] if keep_bytes else [])
            )
        except ArchiveError as error:
            yield {
                "status": (
                    "no_member" if isinstance(error, MissingDatabase) else "bad_zip"
                )
            }
        else:
            result = {
                "status": "ok",
                "member": member,
                "db_bytes": size,
                "db_sha256": digest.hexdigest(),
            }
            yield {**result, "db": b"".join(chunks)} if keep_bytes else result

    result_schema = "status string, member string, db_bytes bigint, db_sha256 string"
    if keep_bytes:
        return _map_archives(
            repartition_by_path(archives),
            extract,
            f"{result_schema}, db binary",
            batch_size=1,
        )
    return _map_archives(repartition_by_path(archives), extract, result_schema)


def inspect_archives(archives: DataFrame) -> DataFrame:
    """Validate each archive in SQLite, without loading its rows into Spark.

    Adds ``error``, which is null for valid archives, and ``tables``, which lists a valid archive's source tables with
    their actual ``columns`` and ``row_count``. The count is null if a table has none of the expected columns.
    """

    def inspect(content: BinaryIO, _: dict) -> Iterator[dict]:
        try:
            with closing(_Database(content)) as database:
                tables = [
                    (name, columns, database.row_counts.get(name))
                    for name, columns in database.columns.items()
                ]
                yield {"tables": tables}
        except ArchiveError as error:
            yield {"error": str(error)}

    result_schema = "error string, tables array<struct<table_name: string, columns: array<string>, row_count: bigint>>"
    return _map_archives(repartition_by_path(archives), inspect, result_schema)


def decode_archives(archives: DataFrame, tables: Sequence[SourceTable]) -> DataFrame:
    """Read ``tables`` from every valid archive, opening each archive only once.

    The result has one array column per table. Each row populates one of these columns with a chunk of that table's
    rows, so Parquet column pruning lets readers scan only the table they need (see ``select_decoded_rows``).

    Previously validated archives may include ``supplies``, a bitmask of the ``SourceTable.bit`` of each table to read.
    They are not revalidated. If one has since become corrupt, the job fails instead of silently dropping its rows.
    """

    def decode(content: BinaryIO, archive: dict) -> Iterator[dict]:
        if "supplies" in archive:
            database = _Database(
                content,
                [table for table in tables if archive["supplies"] & table.bit],
                check=False,
            )
        else:
            try:
                database = _Database(content)
            except ArchiveError:
                return
        with closing(database):
            for table in filter(database.sources, tables):
                yield from ({table.name: chunk} for chunk in database.chunks(table))

    result_schema = ", ".join(
        f"{table.name} array<struct<{table.ddl}>>" for table in tables
    )
    return _map_archives(archives, decode, result_schema)


def select_decoded_rows(
    decoded_df: DataFrame, table: SourceTable, *columns: str
) -> DataFrame:
    """Explode one table's rows from the output of ``decode_archives``, preceded by the given archive ``columns``."""
    return decoded_df.select(*columns, F.inline(table.name))


def decoded_table_name(tables: Sequence[SourceTable]) -> Column:
    """Return the name of the table populated in a ``decode_archives`` row, or null if it is not in ``tables``."""
    return F.coalesce(
        *(F.when(F.col(table.name).isNotNull(), table.name) for table in tables)
    )


def scan_sqlite_table(archives: DataFrame, table: str | SourceTable) -> DataFrame:
    """Read one source table from every valid archive. Expected columns missing from an archive are null."""
    table = resolve_source_table(table)
    return select_decoded_rows(
        decode_archives(repartition_by_path(archives), [table]),
        table,
        "object_name",
        "subject_id",
    )


def _map_archives(
    archives: DataFrame,
    read_archive: Callable[[BinaryIO, dict], Iterator[dict]],
    result_schema: str,
    batch_size: int = RESULTS_PER_BATCH,
) -> DataFrame:
    has_content = "content" in archives.columns
    schema = StructType(
        [
            *archives.drop("content", "path", "supplies").schema,
            *StructType.fromDDL(result_schema),
        ]
    )
    arrow_schema = to_arrow_schema(schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        resolver, results = TaskFileResolver(), []
        for batch in batches:
            for archive in batch.to_pylist():
                # A fetch error does not mean the archive is invalid, so let the task fail and Spark retry it.
                with (
                    io.BytesIO(archive.pop("content"))
                    if has_content
                    else resolver.fetch(archive["path"])
                ) as content:
                    for result in read_archive(content, archive):
                        results.append(archive | result)
                        if len(results) == batch_size:
                            yield pa.RecordBatch.from_pylist(results, arrow_schema)
                            results = []
        yield pa.RecordBatch.from_pylist(results, arrow_schema)

    return archives.mapInArrow(process_batches, schema)


def _unzip(
    content: BinaryIO, suffix: str, *sinks: Callable[[bytes], object]
) -> tuple[str, int]:
    """Stream the database to ``sinks`` in chunks and return its name and size. Sink errors propagate unchanged."""
    with _translate_zip_errors():
        archive = zipfile.ZipFile(content)
        member = next(
            (entry for entry in archive.infolist() if entry.filename.endswith(suffix)),
            None,
        )
        if member is None:
            raise MissingDatabase(f"no member's name ends in {suffix}")
        stream, size = archive.open(member), 0
    with archive, stream:
        while True:
            with _translate_zip_errors():
                chunk = stream.read(CHUNK_BYTES)
            if not chunk:
                return member.filename, size
            size += len(chunk)
            for sink in sinks:
                sink(chunk)


@contextmanager
def _translate_zip_errors() -> Iterator[None]:
    try:
        yield
    except (ArchiveError, MemoryError):
        raise
    except Exception as error:
        # Corruption raises different exception types depending on the compression method and header field.
        raise ArchiveError(f"unreadable ZIP: {error}") from error


class _Database:
    """Reader for selected tables in an archive's database. ``check`` validates the types of all expected columns."""

    def __init__(
        self,
        content: BinaryIO,
        tables: Sequence[SourceTable] = TABLES,
        check: bool = True,
    ) -> None:
        with ExitStack() as resources:
            db_file = resources.enter_context(tempfile.NamedTemporaryFile(suffix=".db"))
            _, size = _unzip(content, DATABASE_SUFFIX, db_file.write)
            db_file.flush()
            # Immutable mode needs no locks or write-ahead log (WAL) sidecar files.
            connection = sqlite3.connect(
                f"{Path(db_file.name).as_uri()}?mode=ro&immutable=1", uri=True
            )
            self._connection = resources.enter_context(closing(connection))
            try:
                # Reject truncated files: SQLite would zero-pad a partial last page and read rows from it.
                if (
                    size
                    < self._first_row("PRAGMA page_count")[0]
                    * self._first_row("PRAGMA page_size")[0]
                ):
                    raise ArchiveError("the file is cut short")
                self.columns = self._stored_columns(tables)
                tables_to_validate = filter(self.sources, tables) if check else ()
                self.row_counts = {
                    table.name: self._checked_row_count(table)
                    for table in tables_to_validate
                }
            except (sqlite3.Error, UnicodeError, ArchiveError) as error:
                raise ArchiveError(f"unusable database: {error}") from error
            self._resources = resources.pop_all()

    def close(self) -> None:
        self._resources.close()

    def sources(self, table: SourceTable) -> dict[str, str]:
        """Map each expected column to its quoted SQLite column name, if present. Matching is case-sensitive."""
        actual_columns = self.columns.get(table.name, ())
        column_mapping = {
            name: name if name in actual_columns else table.other_names.get(name)
            for name in table.types
        }
        return {
            name: f'"{source_col}"'
            for name, source_col in column_mapping.items()
            if source_col in actual_columns
        }

    def chunks(self, table: SourceTable) -> Iterator[list[tuple]]:
        source_columns = self.sources(table)
        select_exprs = [
            (
                f"CAST({source_columns.get(name, 'NULL')} AS REAL)"
                if dtype == "double"
                else source_columns.get(name, "NULL")
            )
            for name, dtype in table.types.items()
        ]
        cursor = self._connection.execute(
            f"SELECT {', '.join(select_exprs)} FROM {table.name} NOT INDEXED"
        )
        while chunk := cursor.fetchmany(CHUNK_ROWS):
            yield chunk

    def _first_row(self, sql: str) -> tuple:
        return self._connection.execute(sql).fetchone()

    def _stored_columns(self, tables: Sequence[SourceTable]) -> dict[str, list[str]]:
        execute = self._connection.execute
        # Exclude views, which would execute untrusted SQL from the archive.
        existing_tables = {
            name
            for (name,) in execute(
                "SELECT lower(name) FROM sqlite_master WHERE type = 'table'"
            )
        }
        return {
            table.name: [
                name
                for name, *_ in execute(
                    f"SELECT * FROM {table.name} NOT INDEXED LIMIT 0"
                ).description
            ]
            for table in tables
            if table.name in existing_tables
        }

    def _checked_row_count(self, table: SourceTable) -> int:
        source_columns = self.sources(table)
        types = table.types
        mismatch_cases = " ".join(
            f"WHEN typeof({source_col}) NOT IN ({STORAGE_CLASSES[types[name]]}) AND {source_col} NOT NULL THEN '{name}'"
            for name, source_col in source_columns.items()
        )
        row_count, invalid_col = self._first_row(
            f"SELECT count(*), max(CASE {mismatch_cases} END) FROM {table.name} NOT INDEXED"
        )
        if invalid_col:
            raise ArchiveError(
                f"{table.name}.{invalid_col} holds a value that is not a {types[invalid_col]}"
            )
        if "string" in types.values():
            # Encoding errors are only raised when the text is fetched.
            return sum(map(len, self.chunks(table)))
        return row_count
