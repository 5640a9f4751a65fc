"""Substring deduplication on a compacted De Bruijn graph.

Every window of ``k`` words is an edge from its first ``k - 1`` words to its last ``k - 1``, and a document is a walk.
A duplicated passage is a path of repeated edges. The job

1. uses window minimizers to filter out text that cannot be duplicated. Equal windows have equal minimizers, so there
   are no false negatives;
2. counts the edges of the remaining segments, traversing identical segments only once, and joins each repeated edge
   to its unique successor to compact the edges into non-branching paths;
3. maps each path back to its source words and compares their digests to verify which walks are duplicates.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pulselake.llm.corpus import (
    MAX_LONG,
    row_key,
    text_bytes,
    hash_windows,
    document_struct,
)
from pulselake.llm.word_ranges import WordOffsets, iter_word_slices
from pulselake.operators.skew import prepare_skew_join_lookup
from pulselake.sources.scratch import Scratch, materialize

# Each task numbers its words from partition id * 2**40, which gives every word a globally unique address.
ADDRESS_BITS = 40
DIGEST_BYTES = 16
# Leaves the high bits of a long free for the row index within a slice.
MINIMIZER_BITS = 48
MINIMIZER_MASK = (1 << MINIMIZER_BITS) - 1
STEP_SCHEMA = "stretch bigint, copies bigint, place int, edge bigint, next bigint"
REMOVAL_SCHEMA = "n_words bigint, n_removed bigint, removed array<struct<start: int, end: int>>, text string"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def remove_repeated_spans(docs: DataFrame, window_words: int = 13) -> DataFrame:
    """Remove every window of ``window_words`` words that also occurs in a document with a smaller id.

    Returns each row as ``document``, with its ``n_words``, ``n_removed``, the ``removed`` word ranges (zero-based, end
    exclusive) and the remaining ``text``, with whitespace preserved. Windows are matched against the original input.
    Repeats within a document or between rows with the same id are ignored. See ``corpus`` for malformed row handling.
    """
    if window_words < 1:
        raise ValueError("window_words must be positive")
    with Scratch(docs.sparkSession) as scratch, _eager_shuffle_cleanup(
        docs.sparkSession
    ):
        segments = scratch.keep(_find_candidate_segments(docs, window_words, scratch))
        segment_counts = segments.groupBy("wording").agg(
            F.min("stretch").alias("stretch"), F.count("*").alias("copies")
        )
        distinct_segments = scratch.keep(
            segments.select("stretch", "words").join(segment_counts, "stretch")
        )
        steps = distinct_segments.mapInArrow(
            partial(_generate_walk_steps, window_words), STEP_SCHEMA
        )
        paths = scratch.keep(compact_paths(scratch.keep(find_repeated_edges(steps))))
        walks = scratch.keep(
            _resolve_walk_spans(steps, paths, distinct_segments, window_words)
        )
        spans = materialize(
            _find_duplicate_spans(
                scratch.keep(segments.drop("words").join(walks, "wording"))
            )
        )

    remove_spans_udf = F.arrow_udf(_remove_spans, REMOVAL_SCHEMA)
    docs_with_spans = (
        docs.select(document_struct(), row_key())
        .join(spans, "key", "left")
        .select("document", "document.text", "spans")
    )
    return docs_with_spans.select(
        "document", remove_spans_udf(text_bytes(), "spans").alias("cut")
    ).select("document", "cut.*")


def find_repeated_edges(steps: DataFrame) -> DataFrame:
    """Return edges traversed more than once, with their first position and, if it is unique, their ``next`` edge.

    Otherwise ``next`` is the bitwise complement of the edge's own hash. Unlike null, this sentinel avoids join skew.
    """
    next_edge = F.when(F.min("next") == F.max("next"), F.min("next")).otherwise(
        F.bitwise_not("edge")
    )
    first_position = F.struct(
        F.min("stretch").alias("stretch"),
        F.min(F.col("stretch") + F.col("place")).alias("address"),
    )
    edges = steps.groupBy("edge").agg(
        F.sum("copies").alias("walks"),
        first_position.alias("at"),
        next_edge.alias("next"),
    )
    return edges.filter("walks > 1")


def compact_paths(edges: DataFrame) -> DataFrame:
    """Return the maximal non-branching paths, each as its first ``edge`` and its ``length`` in edges.

    A node is non-branching if its incoming and outgoing edges are traversed by exactly the same walks.
    A path's edges therefore have consecutive first addresses, and each path's end sorts directly after its start.
    """
    incoming = edges.select(
        F.col("next").alias("edge"), "walks", F.col("at").alias("last")
    )
    outgoing = edges.select("edge", "walks", F.col("at").alias("first"))
    endpoints = (
        incoming.join(outgoing, ["edge", "walks"], "full")
        .filter("first IS NULL OR last IS NULL")
        .select(
            "edge",
            F.isnull("first").alias("closes"),
            F.coalesce("first", "last").alias("at"),
        )
    )
    window_spec = Window.partitionBy("at.stretch").orderBy("at.address", "closes")
    length = F.lead("at.address").over(window_spec) - F.col("at.address") + 1
    return (
        endpoints.withColumn("length", length)
        .filter("NOT closes")
        .select("edge", "length")
    )


@contextmanager
def _eager_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable eager shuffle file cleanup, which is safe because each step's output is materialized."""
    previous_value = spark.conf.get(SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_SETTING, previous_value)


def _find_candidate_segments(
    docs: DataFrame, width: int, scratch: Scratch
) -> DataFrame:
    """Return segments of consecutive windows whose minimizers also occur in another row.

    Each segment has its row's ``key``, its ``offset`` in that row, its ``words``, their digest as ``wording``, and the
    address of its first word as ``stretch``.
    """

    @F.arrow_udf("array<bigint>")
    def minimizers_udf(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [_distinct_minimizers(words, width) for _, words in iter_word_slices(texts)]
        )

    row_minimizers = scratch.keep(
        docs.select(
            F.xxhash64(row_key()).alias("row"),
            minimizers_udf(text_bytes()).alias("minimizers"),
        )
    )
    occurrences = row_minimizers.select(
        "row", F.explode("minimizers").alias("minimizer")
    )
    shared_minimizers = scratch.keep(
        occurrences.groupBy("minimizer").count().filter("count > 1").select("minimizer")
    )
    grouped_candidates = occurrences.join(
        shared_minimizers, "minimizer", "left_semi"
    ).groupBy("row")
    shared_by_row = scratch.keep(
        grouped_candidates.agg(F.collect_set("minimizer").alias("shared"))
    )
    texts = docs.select(row_key(), text_bytes().alias("text")).withColumn(
        "row", F.xxhash64("key")
    )
    schema = "key struct<doc_id: bigint, version: bigint>, stretch bigint, offset int, words binary"
    segments = texts.join(shared_by_row, "row").mapInArrow(
        partial(_extract_segments, width), schema
    )
    return segments.withColumn(
        "wording", F.substring(F.unhex(F.sha2("words", 256)), 1, DIGEST_BYTES)
    )


def _minimizers(
    words: WordOffsets, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each window's row index, word offset and minimizer (the smallest hash of its half-width n-grams)."""
    ngram_size = max(1, width // 2)
    hashes = hash_windows(words.hashes(), ngram_size)
    n_windows = max(0, len(words.starts) - width + 1)
    min_hashes = reduce(
        np.minimum,
        (hashes[shift : shift + n_windows] for shift in range(width - ngram_size + 1)),
    )
    rows, offsets = words.windows(width)
    return rows, offsets, min_hashes[words.first[rows] + offsets] & MINIMIZER_MASK


def _distinct_minimizers(words: WordOffsets, width: int) -> pa.Array:
    rows, _, minimizers = _minimizers(words, width)
    packed_keys = rows << MINIMIZER_BITS | minimizers
    packed_keys = np.sort(packed_keys[_run_starts(packed_keys)])
    packed_keys = packed_keys[_run_starts(packed_keys)]
    return _group_values_by_row(
        words, packed_keys >> MINIMIZER_BITS, pa.array(packed_keys & MINIMIZER_MASK)
    )


def _extract_segments(
    width: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    base_address = TaskContext.get().partitionId() << ADDRESS_BITS
    for batch, words in _tokenize_batches(batches, "text"):
        rows, offsets, minimizers = _minimizers(words, width)
        # A shared minimizer is shared for every row that contains it, so one batch-wide lookup is enough.
        candidate_indices = pc.indices_nonzero(
            pc.is_in(minimizers, batch["shared"].flatten())
        ).to_numpy()
        rows = rows[candidate_indices]
        offsets = offsets[candidate_indices]
        word_indices = words.first[rows] + offsets
        # Gaps and islands: this expression is constant only across consecutive windows in the same row.
        segment_starts = _run_starts(word_indices + rows - np.arange(len(word_indices)))
        if len(segment_starts):
            segment_ends = np.append(segment_starts[1:], len(word_indices)) - 1
            byte_ranges = zip(
                words.starts[word_indices[segment_starts]].tolist(),
                words.ends[word_indices[segment_ends] + width - 1].tolist(),
            )
            texts = pa.array(
                [
                    b" ".join(words.data[start:end].split())
                    for start, end in byte_ranges
                ],
                pa.binary(),
            )
            columns = [
                batch["key"].take(rows[segment_starts]),
                base_address + segment_starts,
                offsets[segment_starts].astype(np.int32),
                texts,
            ]
            yield pa.record_batch(columns, names=["key", "stretch", "offset", "words"])
        base_address += len(word_indices)


def _generate_walk_steps(
    width: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Emit one row per window of each segment, with its offset (``place``), ``edge`` hash and ``next`` edge hash."""
    for batch, words in _tokenize_batches(batches, "words"):
        rows, offsets = words.windows(width)
        edges = hash_windows(words.hashes(), width)[words.first[rows] + offsets]
        next_edges = np.where(np.roll(offsets, -1) == 0, ~edges, np.roll(edges, -1))
        columns = [
            batch["stretch"].take(rows),
            batch["copies"].take(rows),
            offsets.astype(np.int32),
            edges,
            next_edges,
        ]
        yield pa.record_batch(
            columns, names=["stretch", "copies", "place", "edge", "next"]
        )


def _resolve_walk_spans(
    steps: DataFrame, paths: DataFrame, segments: DataFrame, width: int
) -> DataFrame:
    """Map each walk over a path to a word range in its segment, with a digest of the source words in that range."""
    walks = (
        steps.join(paths, "edge")
        .groupBy("stretch")
        .agg(F.collect_list(F.struct("place", "length")).alias("walks"))
    )
    segment_walks = segments.join(walks, "stretch").select("wording", "words", "walks")
    return segment_walks.mapInArrow(
        partial(_hash_walk_spans, width),
        "wording binary, start int, end int, digest binary",
    )


def _hash_walk_spans(
    width: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch, words in _tokenize_batches(batches, "words"):
        rows = pc.list_parent_indices(batch["walks"]).to_numpy()
        walks = batch["walks"].flatten()
        starts = walks.field("place").to_numpy()
        ends = starts + walks.field("length").to_numpy() + width - 1
        row_offsets = words.first[rows]
        byte_ranges = zip(
            words.starts[row_offsets + starts].tolist(),
            words.ends[row_offsets + ends - 1].tolist(),
        )
        digests = [
            hashlib.sha256(words.data[start:end]).digest()[:DIGEST_BYTES]
            for start, end in byte_ranges
        ]
        columns = [
            batch["wording"].take(rows),
            starts,
            ends.astype(np.int32),
            pa.array(digests, pa.binary()),
        ]
        yield pa.record_batch(columns, names=["wording", "start", "end", "digest"])


def _find_duplicate_spans(walks: DataFrame) -> DataFrame:
    """Return, for each ``key``, the ``spans`` that also occur in a document with a smaller id."""
    ranked = walks.withColumn("rank", F.coalesce("key.doc_id", F.lit(MAX_LONG)))
    first_occurrences = ranked.groupBy("digest").agg(F.min("rank").alias("owner"))
    duplicates = ranked.join(
        prepare_skew_join_lookup(first_occurrences), "digest"
    ).filter("rank > owner")
    span = F.array(F.col("offset") + F.col("start"), F.col("offset") + F.col("end"))
    return duplicates.groupBy("key").agg(F.collect_set(span).alias("spans"))


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    return pa.concat_arrays(
        [
            _remove_spans_from_slice(words, spans[rows])
            for rows, words in iter_word_slices(texts)
        ]
    )


def _remove_spans_from_slice(words: WordOffsets, spans: pa.Array) -> pa.Array:
    """Remove ``spans`` from the texts, including each removed word's trailing whitespace."""
    rows, starts, ends = _merged(words, spans)
    row_offsets = words.first[rows]
    text_starts = words.text_starts[rows]
    # The entry after a text's last word points past the end of that text.
    word_starts = np.append(words.starts, len(words.data))
    byte_starts = word_starts[row_offsets + starts] - text_starts
    byte_ends = word_starts[row_offsets + ends] - text_starts
    retained_bounds: dict[int, list[int]] = {}
    for row, start, end in zip(rows.tolist(), byte_starts.tolist(), byte_ends.tolist()):
        retained_bounds.setdefault(row, [0]).extend((start, end))
    texts = list(words.texts)
    for row, bounds in retained_bounds.items():
        texts[row] = b"".join(
            texts[row][start:end]
            for start, end in zip(bounds[::2], [*bounds[1::2], None])
        )

    n_removed = np.bincount(rows, ends - starts, len(texts)).astype(np.int64)
    removed = pa.StructArray.from_arrays(
        [starts.astype(np.int32), ends.astype(np.int32)], ["start", "end"]
    )
    columns = [
        np.diff(words.first),
        n_removed,
        _group_values_by_row(words, rows, removed),
        pa.array(texts, pa.string()),
    ]
    return pa.StructArray.from_arrays(
        columns, ["n_words", "n_removed", "removed", "text"]
    )


def _merged(
    words: WordOffsets, spans: pa.Array
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent ``spans`` and return their row indices, starts and ends in sorted order."""
    rows = np.repeat(
        np.arange(len(spans)), pc.list_value_length(spans).fill_null(0).to_numpy()
    )
    # Convert to slice-wide offsets, with a gap after each row so that spans from different rows never merge.
    base_offsets = words.first[rows] + rows
    starts, ends = spans.flatten().flatten().to_numpy().reshape(-1, 2).T + base_offsets
    starts, ends = np.sort(starts), np.sort(ends)
    is_range_start = starts > np.append(-1, ends)[:-1]
    return (
        rows[is_range_start],
        (starts - base_offsets)[is_range_start],
        (ends - base_offsets)[np.roll(is_range_start, -1)],
    )


def _tokenize_batches(
    batches: Iterator[pa.RecordBatch], column: str
) -> Iterator[tuple[pa.RecordBatch, WordOffsets]]:
    return (
        (batch[rows], words)
        for batch in batches
        for rows, words in iter_word_slices(batch[column])
    )


def _run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_run_start)


def _group_values_by_row(
    words: WordOffsets, rows: np.ndarray, values: pa.Array
) -> pa.Array:
    """Group ``values`` into one list per text. ``rows`` holds each value's row index and must be sorted ascending."""
    return pa.ListArray.from_arrays(
        np.searchsorted(rows, np.arange(len(words.texts) + 1)).astype(np.int32), values
    )
