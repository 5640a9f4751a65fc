"""Audit the replicas of a WARC collection with Merkle trees and locate corruption.

The leaves of a file's tree are its records. Each internal node hashes, in order, everything that starts within a fixed
offset range, so all replicas' trees have the same structure regardless of corruption. The audit compares the roots
first, then descends level by level, checking only the children of mismatched nodes.
"""

from __future__ import annotations

import hashlib
import io
from collections.abc import Iterable, Iterator, Mapping
from itertools import groupby, islice

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pulselake.llm.corpus import task_count
from pulselake.llm.warc import Extent, scan_extents
from pulselake.sources.files import TaskFileResolver, qualify_path
from pulselake.sources.scratch import Scratch, materialize
from pulselake.sources.tables import union_by_name

# A leaf's node id is its byte offset. ``parent`` is a node id in the level above.
NODE_SCHEMA = (
    "file string, replica string, level int, node bigint, parent bigint, "
    "start bigint, end bigint, digest binary, readable boolean, target_uri string"
)
FINDING_COLUMNS = [
    "file",
    "replica",
    "status",
    "start",
    "end",
    "target_uri",
    "restore_from",
]
NODES_PER_BATCH = 8192
READ_BUFFER_BYTES = 4 << 20


def list_replicas(spark: SparkSession, folders: Mapping[str, str]) -> DataFrame:
    """List the non-empty WARC files in each replica's folder as ``replica``, relative ``file`` and ``path``."""

    def list_files(replica: str, folder: str) -> DataFrame:
        reader = spark.read.format("binaryFile").options(
            recursiveFileLookup="true", pathGlobFilter="*.{warc,warc.gz}"
        )
        relative_path = F.substr("path", F.lit(len(qualify_path(spark, folder)) + 2))
        return reader.load(folder).select(
            F.lit(replica).alias("replica"), relative_path.alias("file"), "path"
        )

    return union_by_name(map(list_files, folders, folders.values())).repartition(
        task_count(spark)
    )


def build_merkle_trees(
    files_df: DataFrame, range_bytes: int = 1 << 16, fanout: int = 32, height: int = 4
) -> DataFrame:
    """Build a Merkle tree per ``file`` and ``replica``, reading the ``content`` column if present, else ``path``.

    Level 1 nodes span ``range_bytes``, each higher node combines ``fanout`` ranges, and level ``height`` is the root.
    Each site can hash its own replica and persist the small result; a persisted tree can also act as a replica in a
    later audit. Rows with a null file name, replica or byte source are dropped. An empty file has only a root node.
    """
    source_col = "content" if "content" in files_df.columns else "path"
    schema = StructType.fromDDL(NODE_SCHEMA)
    arrow_schema = to_arrow_schema(schema)
    range_sizes = [range_bytes * fanout**level for level in range(height - 1)]

    def iter_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        resolver = TaskFileResolver()
        for batch in batches:
            for name, replica, source in zip(*batch.columns):
                if source_col == "content":
                    stream = pa.BufferReader(source.as_buffer())
                else:
                    file_system, path = resolver.resolve(source.as_py())
                    stream = io.BufferedReader(
                        file_system.open_input_file(path), READ_BUFFER_BYTES
                    )
                with stream as file:
                    yield from (
                        (name.as_py(), replica.as_py(), *node)
                        for node in _build_subtree(scan_extents(file), range_sizes)
                    )

    def build_node_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        nodes = iter_nodes(batches)
        while chunk := list(islice(nodes, NODES_PER_BATCH)):
            yield pa.record_batch(list(map(list, zip(*chunk))), schema=arrow_schema)

    return (
        files_df.select("file", "replica", source_col)
        .dropna()
        .mapInArrow(build_node_batches, schema)
    )


def audit_merkle_trees(trees_df: DataFrame) -> DataFrame:
    """Compare trees built with the same parameters and report findings for every file and replica.

    Each finding has a ``status``, a byte range ``[start, end)`` and, for a record, its ``target_uri``:

    * ``intact``: this copy has no issues. The range covers the whole file;
    * ``missing_file``: the file is absent from this replica but exists in ``restore_from``;
    * ``corrupt``: the bytes cannot be parsed as a record, whether or not other replicas have the same corruption;
    * ``missing``: a record is absent from this copy but exists at this range in ``restore_from``;
    * ``altered``: more replicas have a different readable record at this offset, or ``disputed`` on a tie;
    * ``moved``: the record is valid, but most replicas (or, on a tie, the undamaged one) have it at another offset.

    Duplicate rows do not affect the result. Different files with the same name and replica are compared to each other.
    """
    with Scratch(trees_df.sparkSession) as scratch:
        trees_df = scratch.keep(trees_df, "level")
        height, replicas = trees_df.agg(
            F.max("level"), F.collect_set("replica")
        ).first()
        roots_df = trees_df.where(F.col("level") == (height or 0))
        copies_df = roots_df.groupBy("file", "replica").agg(
            F.max("end").alias("end"), F.every("readable").alias("sound")
        )
        best_replica = F.min(F.struct(~F.col("sound"), -F.col("end"), "replica"))[
            "replica"
        ]
        replica_set = F.collect_set("replica").alias("holders")
        file_replicas_df = scratch.keep(
            copies_df.groupBy("file").agg(replica_set, best_replica.alias("best"))
        )

        findings_df = scratch.keep(
            _classify_mismatches(
                find_mismatched_leaves(trees_df, file_replicas_df, height or 0, scratch)
            )
        )
        intact_df = copies_df.join(
            findings_df, ["file", "replica"], "left_anti"
        ).select(
            "file",
            "replica",
            F.lit("intact").alias("status"),
            F.lit(0).alias("start"),
            "end",
        )
        missing_replica = F.explode(
            F.array_except(F.lit(replicas).cast("array<string>"), "holders")
        ).alias("replica")
        restore_from = F.col("best").alias("restore_from")
        missing_files_df = file_replicas_df.select(
            "file", missing_replica, F.lit("missing_file").alias("status"), restore_from
        )
        return materialize(union_by_name([findings_df, intact_df, missing_files_df]))


def find_mismatched_leaves(
    trees_df: DataFrame, file_replicas_df: DataFrame, height: int, scratch: Scratch
) -> DataFrame:
    """Return the leaves of mismatched branches. A node matches if it is readable and equal in all ``holders``."""
    candidates_df = file_replicas_df.withColumn("parent", F.lit(0).cast("long"))
    for level in range(height, 0, -1):
        children_df = trees_df.where(F.col("level") == level).join(
            candidates_df, ["file", "parent"]
        )
        in_all_replicas = F.size(F.collect_set("replica")) == F.size("holders")
        is_match = (
            in_all_replicas & (F.min("digest") == F.max("digest")) & F.every("readable")
        )
        compared_df = children_df.groupBy(
            *file_replicas_df.columns, F.col("node").alias("parent")
        ).agg(is_match.alias("matches"))
        candidates_df = scratch.keep(compared_df.where("NOT matches").drop("matches"))
    return (
        trees_df.where("level = 0").join(candidates_df, ["file", "parent"]).distinct()
    )


def _classify_mismatches(leaves_df: DataFrame) -> DataFrame:
    """Classify the leaves of mismatched branches into findings, identifying records by digest."""
    corrupt_df = leaves_df.where("NOT readable").withColumns(
        {"status": F.lit("corrupt"), "restore_from": F.lit(None)}
    )
    # A file may contain duplicate records. Number the occurrences so that a lost one is not reported as moved.
    occurrence = F.row_number().over(
        Window.partitionBy("file", "digest", "replica").orderBy("start")
    )
    record_window = Window.partitionBy("file", "digest", "nth")
    offset_window = Window.partitionBy("file", "start")
    consensus_window = record_window.orderBy(
        F.desc("votes"), F.col("replica") != F.col("best"), "replica"
    )
    records_df = (
        leaves_df.where("readable")
        .withColumn("nth", occurrence)
        .withColumn(
            "votes", F.count("*").over(Window.partitionBy("file", "digest", "start"))
        )
        .withColumn("owners", F.collect_set("replica").over(record_window))
        .withColumn(
            "home", F.first(F.struct("replica", "start")).over(consensus_window)
        )
        .withColumn(
            "support", F.when(F.col("start") == F.col("home.start"), F.size("owners"))
        )
        .withColumn("leads", F.col("support") == F.max("support").over(offset_window))
        .withColumn(
            "is_tied",
            F.size(
                F.collect_set(F.when(F.col("leads"), F.col("digest"))).over(
                    offset_window
                )
            )
            > 1,
        )
    )
    status = (
        F.when(F.isnull("support"), "moved")
        .when(~F.col("leads"), "altered")
        .when(F.col("is_tied"), "disputed")
    )
    classified_df = records_df.withColumns(
        {"status": status, "restore_from": F.lit(None).cast("string")}
    )
    missing_df = (
        classified_df.where("status IS NULL AND replica = home.replica")
        .withColumns({"status": F.lit("missing"), "restore_from": F.col("replica")})
        .withColumn("replica", F.explode(F.array_except("holders", "owners")))
    )
    finding_dfs = corrupt_df, classified_df.where("status IS NOT NULL"), missing_df
    return union_by_name(df.select(FINDING_COLUMNS) for df in finding_dfs)


def _build_subtree(
    extents: Iterable[Extent],
    range_sizes: list[int],
    node_id: int = 0,
    parent_id: int = 0,
) -> Iterator[tuple]:
    """Yield a subtree's nodes in post-order, holding only one running hash per level in memory."""
    level = len(range_sizes) + 1
    hasher = hashlib.sha256()
    start = None
    end = 0
    readable = True
    if range_sizes:
        groups = groupby(extents, lambda extent: extent.start // range_sizes[-1])
        descendants = (
            node
            for child_id, group in groups
            for node in _build_subtree(group, range_sizes[:-1], child_id, node_id)
        )
    else:
        descendants = ((0, extent.start, node_id, *extent) for extent in extents)
    for node in descendants:
        yield node
        if node[0] == level - 1:
            child = Extent(*node[3:])
            hasher.update(child.start.to_bytes(8) + child.digest)
            start = child.start if start is None else start
            end = child.end
            readable = readable and child.readable
    yield level, node_id, parent_id, start or 0, end, hasher.digest(), readable, None
