"""The raw zone: a directory of immutable export files, laid out as ``<subject_id>/<modified_ms>.zip``."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterable, Iterator
from itertools import islice
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileInfo, FileSelector, FileType
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulselake.sources.files import (
    UNLIMITED_FILE_AGE_OPTIONS,
    TaskFileResolver,
    exists,
    make_folder,
    qualify_path,
)

BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
ARCHIVE_READ_OPTIONS = {"recursiveFileLookup": "true", "pathGlobFilter": "*.zip"}
LANDED_SCHEMA = "object_name string, subject_id string, modified_ms bigint, size_bytes bigint, copied boolean"
LISTING_SCHEMA = "path string, changed_ms bigint, length bigint, is_file boolean"
ENTRIES_PER_BATCH = 10_000
# File system name length limits. Looking up a longer name raises an error on some file systems.
MAX_PART_BYTES, MAX_NAME_BYTES = 255, 1024
# Percent-encoding never yields a bare "@", so it is a safe placeholder for the empty subject id.
EMPTY_SUBJECT_FOLDER = "@"


def subject_folder(subject_id: str) -> str:
    """Encode a subject id as a directory name that prevents path traversal and that Spark does not treat as hidden."""
    encoded = re.sub(
        r"\A[._]", lambda match: f"%{ord(match[0]):02X}", quote(subject_id, safe="")
    )
    return encoded or EMPTY_SUBJECT_FOLDER


def land_archives(archives: DataFrame, raw_root: str) -> DataFrame:
    """Copy archives unchanged into the raw zone and return a per-archive report.

    The copy is lazy: it runs on the executors when the report is evaluated. Each file is written under a hidden
    temporary name and renamed when complete. Existing files are skipped (``copied`` is false), which also makes task
    retries idempotent.
    """
    spark = archives.sparkSession
    make_folder(spark, raw_root)
    root = qualify_path(spark, raw_root)

    def copy_archive(
        resolver: TaskFileResolver,
        subject_id: str,
        modified_ms: int,
        content: pa.Buffer,
    ) -> bool:
        file_system, subject_dir = resolver.resolve(
            f"{root}/{subject_folder(subject_id)}"
        )
        target_path = f"{subject_dir}/{modified_ms}.zip"
        if file_system.get_file_info(target_path).type != FileType.NotFound:
            return False
        file_system.create_dir(subject_dir)
        temp_path = f"{subject_dir}/.{uuid.uuid4().hex}.part"
        with file_system.open_output_stream(temp_path, compression=None) as file:
            file.write(content)
        file_system.move(temp_path, target_path)
        return True

    def copy_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        resolver = TaskFileResolver()
        for batch in batches:
            rows = zip(
                batch["subject_id"].to_pylist(),
                batch["modified_ms"].to_pylist(),
                batch["content"],
            )
            copied = [
                copy_archive(resolver, subject, modified, content.as_buffer())
                for subject, modified, content in rows
            ]
            yield batch.drop_columns("content").append_column(
                "copied", pa.array(copied, pa.bool_())
            )

    size = F.length("content").cast("long").alias("size_bytes")
    files_df = archives.select(
        "object_name", "subject_id", "modified_ms", size, "content"
    )
    return files_df.mapInArrow(copy_batches, LANDED_SCHEMA)


def scan_archives(spark: SparkSession, raw_root: str) -> DataFrame:
    """Read all archives in the raw zone with their ``content``, including zero-byte files."""
    files_df = (
        spark.read.format("binaryFile").options(**ARCHIVE_READ_OPTIONS).load(raw_root)
    )
    zero_byte_df = (
        list_empty_archives(spark, raw_root)
        .drop("path")
        .withColumn("content", F.lit(b""))
    )
    return _parse_archive_metadata(
        files_df.withColumn("changed_ms", F.unix_millis("modificationTime")), "content"
    ).union(zero_byte_df)


def stream_archives(
    spark: SparkSession, raw_root: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the ``path`` of each archive as it arrives, regardless of file age.

    A zero-byte file triggers a micro-batch but produces no row.
    """
    reader = (
        spark.readStream.format("binaryFile")
        .schema(BINARY_FILE_SCHEMA)
        .options(**ARCHIVE_READ_OPTIONS, **UNLIMITED_FILE_AGE_OPTIONS)
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return _parse_archive_metadata(
        reader.load(raw_root).withColumn(
            "changed_ms", F.unix_millis("modificationTime")
        ),
        "path",
    )


def list_empty_archives(spark: SparkSession, raw_root: str) -> DataFrame:
    """List the zero-byte archives, which Spark's file sources skip."""
    return list_exports(spark, raw_root).filter(
        "size_bytes = 0 AND endswith(object_name, '.zip')"
    )


def list_exports(spark: SparkSession, raw_root: str) -> DataFrame:
    """List the files in each subject directory, including zero-byte files, with ``path`` instead of ``content``.

    The listing runs on the executors. Jobs can cheaply filter, join and repartition these metadata rows, then read
    only the remaining files.
    """
    if not exists(spark, raw_root):
        raise ValueError(f"the raw zone {raw_root} does not exist")

    def list_directories(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        resolver = TaskFileResolver()

        def list_visible_entries(directory: str) -> Iterator[tuple[str, FileInfo]]:
            file_system, path = resolver.resolve(directory)
            entries = file_system.get_file_info(FileSelector(path))
            return (
                (f"{directory}/{entry.base_name}", entry)
                for entry in entries
                if not entry.base_name.startswith(".")
            )

        directories = (
            directory for batch in batches for directory in batch["path"].to_pylist()
        )
        return _batch_listing_entries(
            entry
            for directory in directories
            for entry in list_visible_entries(directory)
        )

    root_df = spark.range(1, numPartitions=1).select(
        F.lit(qualify_path(spark, raw_root)).alias("path")
    )
    subject_dirs_df = root_df.mapInArrow(list_directories, LISTING_SCHEMA).filter(
        "NOT is_file"
    )
    files_df = subject_dirs_df.repartition(
        spark.sparkContext.defaultParallelism
    ).mapInArrow(list_directories, LISTING_SCHEMA)
    return _parse_archive_metadata(files_df.filter("is_file"), "path")


def locate_exports(names_df: DataFrame, raw_root: str) -> DataFrame:
    """Look up files by ``object_name`` without a directory listing.

    Returns the same columns as ``list_exports``, omitting missing files. Names are untrusted input, so any that could
    allow path traversal are never looked up. Files at the root of the raw zone get an empty subject id.
    """
    spark = names_df.sparkSession
    if not exists(spark, raw_root):
        raise ValueError(f"the raw zone {raw_root} does not exist")
    root = qualify_path(spark, raw_root)

    def stat_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, root_dir = TaskFileResolver().resolve(root)
        safe_names = (
            name
            for batch in batches
            for name in batch["object_name"].to_pylist()
            if _is_safe_name(name)
        )
        return _batch_listing_entries(
            (f"{root}/{name}", file_system.get_file_info(f"{root_dir}/{name}"))
            for name in safe_names
        )

    repartitioned_df = (
        names_df.select("object_name")
        .dropna()
        .repartition(spark.sparkContext.defaultParallelism, "object_name")
    )
    files_df = _parse_archive_metadata(
        repartitioned_df.distinct()
        .mapInArrow(stat_files, LISTING_SCHEMA)
        .filter("is_file"),
        "path",
    )
    object_name = F.substr("path", F.lit(len(root) + 2))
    subject_id = F.when(object_name.contains("/"), F.col("subject_id")).otherwise("")
    return files_df.withColumns({"object_name": object_name, "subject_id": subject_id})


def _is_safe_name(name: str) -> bool:
    parts = re.split(rb"[/\\]", encoded := name.encode())
    has_valid_parts = all(
        part not in (b"", b".", b"..") and len(part) <= MAX_PART_BYTES for part in parts
    )
    return has_valid_parts and b"\0" not in encoded and len(encoded) <= MAX_NAME_BYTES


def _batch_listing_entries(
    entries: Iterable[tuple[str, FileInfo]],
) -> Iterator[pa.RecordBatch]:
    rows = (
        {
            "path": path,
            "changed_ms": (info.mtime_ns or 0) // 10**6,
            "length": info.size or 0,
            "is_file": info.is_file,
        }
        for path, info in entries
    )
    while batch_rows := list(islice(rows, ENTRIES_PER_BATCH)):
        yield pa.RecordBatch.from_pylist(batch_rows)


def _parse_archive_metadata(files_df: DataFrame, payload_col: str) -> DataFrame:
    """Parse the subject id and version from each path.

    Falls back to the file's modification time if the file name is not a timestamp.
    """
    parts = F.split("path", "/")
    dir_name = F.element_at(parts, -2)
    file_name = F.element_at(parts, -1)
    decoded = F.coalesce(
        F.try_url_decode(F.replace(dir_name, F.lit("+"), F.lit("%2B"))), dir_name
    )
    subject_id = F.when(dir_name == EMPTY_SUBJECT_FOLDER, "").otherwise(decoded)
    return files_df.select(
        F.concat(subject_id, F.lit("/"), file_name).alias("object_name"),
        subject_id.alias("subject_id"),
        F.coalesce(
            F.substring_index(file_name, ".", 1).try_cast("long"), "changed_ms"
        ).alias("modified_ms"),
        F.col("length").alias("size_bytes"),
        payload_col,
    )
