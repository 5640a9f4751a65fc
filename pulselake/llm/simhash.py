"""Detect near-duplicate documents with SimHash, using a byte-position inverted index and count filtering.

Fingerprints within Hamming distance ``d`` match in at least ``8 - d`` of their 8 bytes. The search therefore indexes
each distinct fingerprint by its (position, byte) terms, counts the posting lists each pair shares, keeps the candidate
pairs that reach that threshold, and verifies their distance.

The index is sharded by a pair's first shared terms, so all matches for a pair are counted in one task and candidate
pairs are never shuffled. The shard key uses more terms as the fingerprint count grows, keeping posting lists short.

A large cluster of near-duplicates skews its shards, and matches in so many bytes that the count filter would pass
nearly every pair. Such shards are split into tiles across many tasks, which skip the filter and verify distances
directly. No edges are lost.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations, pairwise, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pulselake.llm.components import connected_components
from pulselake.llm.corpus import (
    make_row_udf,
    row_key,
    task_count,
    text_bytes,
    unwrap_documents,
    document_struct,
)
from pulselake.operators.skew import prepare_skew_join_lookup
from pulselake.sources.scratch import Scratch, materialize

SHINGLE_SEED = 42
POSITIONS = 8
# Approximate maximum number of fingerprints indexed together. Larger shards are split into overlapping tiles.
TILE_SIZE = 1024
# A shard with more blocks (half tiles) than this is dense. Only near-duplicates produce shards that large.
DENSE_BLOCKS = 4


def fingerprint(shingle_words: int = 4) -> Column:
    """Return the 64-bit SimHash of the text: a bit is set if it is set in the XXH64 of over half of the shingles.

    Only A-Z are lowercased. A text with too few words forms a single shingle, and one with no words has fingerprint 0.
    """
    return make_row_udf(partial(_compute_simhash, shingle_words), "bigint")(
        text_bytes()
    )


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id``, the minimum id in its connected component.

    Fingerprints are connected if they differ in at most ``max_distance`` bits. All texts with no words share a group.
    ``component_id`` is null only if every id in the group is null. See ``corpus`` for how edge-case rows are handled.
    """
    members = _assign_groups(docs, shingle_words, max_distance)
    return members.select(
        "key.doc_id", "fingerprint", F.col("leader.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Deduplicate each group to exactly one row with the group's minimum id, preserving all columns."""
    duplicate_keys = materialize(
        _assign_groups(docs, shingle_words, max_distance)
        .groupBy("key", (F.col("key") == F.col("leader")).alias("leads"))
        .count()
        .filter("NOT leads OR count > 1")
    )
    rows = docs.select(document_struct(), row_key()).join(duplicate_keys, "key", "left")
    unique_leaders = rows.filter("leads IS NULL").select("document")
    if duplicate_keys.filter("leads").isEmpty():
        return unwrap_documents(unique_leaders)
    # Spark applies this window limit before the shuffle too, so heavily duplicated rows do not skew a single task.
    row_num = F.row_number().over(
        Window.partitionBy("key").orderBy(F.xxhash64(F.col("document").cast("string")))
    )
    deduplicated_leaders = (
        rows.filter("leads").withColumn("place", row_num).filter("place = 1")
    )
    return unwrap_documents(
        unique_leaders.union(deduplicated_leaders.select("document"))
    )


def find_near_duplicate_edges(
    fingerprints: DataFrame, max_distance: int, scratch: Scratch
) -> DataFrame:
    """Return edges (``left``, ``right``) between distinct ``fingerprint`` values.

    The edges form the same connected components as the full set of pairs within ``max_distance``.
    """
    if not 0 <= max_distance < POSITIONS:
        raise ValueError(
            f"max_distance must be from 0 to {POSITIONS - 1}, or close pairs need not share a byte"
        )
    total = fingerprints.count()
    min_matches = POSITIONS - max_distance
    depth = next(
        (depth for depth in range(min_matches) if total <= TILE_SIZE * 256**depth),
        min_matches - 1,
    )
    # At most max_distance positions differ, so the first `depth` matching positions must fall in this range.
    prefixes = combinations(range(max_distance + depth), depth)
    masks = F.array(
        *(
            F.lit(sum(0xFF << 8 * position for position in prefix)).cast("long")
            for prefix in prefixes
        )
    )
    entries = fingerprints.select(
        "fingerprint", F.explode(masks).alias("mask")
    ).withColumn("shard", F.col("fingerprint").bitwiseAND(F.col("mask")))

    shard_sizes = entries.groupBy("mask", "shard").agg(
        F.ceil(2 * F.count("*") / TILE_SIZE).alias("blocks")
    )
    num_blocks = F.coalesce("blocks", F.lit(2))
    block_id = F.pmod(F.xxhash64("fingerprint"), num_blocks)
    tiles = (
        entries.join(
            scratch.keep(shard_sizes.filter("blocks > 2")), ["mask", "shard"], "left"
        )
        .withColumn(
            "partner",
            F.explode(F.array_remove(F.sequence(F.lit(0), num_blocks - 1), block_id)),
        )
        .withColumn(
            "tile",
            F.least(block_id, "partner") * num_blocks + F.greatest(block_id, "partner"),
        )
        .repartition(task_count(fingerprints.sparkSession), "mask", "shard", "tile")
        .groupBy("mask", "shard", "tile")
        .agg(
            F.collect_list("fingerprint").alias("fingerprints"),
            F.every(num_blocks > DENSE_BLOCKS).alias("is_dense"),
        )
        .filter(F.size("fingerprints") > 1)
    )
    return tiles.mapInArrow(
        partial(_find_near_duplicate_edges, max_distance), "left bigint, right bigint"
    )


def _assign_groups(docs: DataFrame, shingle_words: int, max_distance: int) -> DataFrame:
    """Return each row's ``key`` and ``fingerprint``, with the key of its group's representative as ``leader``."""
    with Scratch(docs.sparkSession) as scratch:
        rows = scratch.keep(
            docs.select(row_key(), fingerprint(shingle_words).alias("fingerprint"))
        )
        edges = find_near_duplicate_edges(
            scratch.keep(rows.select("fingerprint").distinct()), max_distance, scratch
        )
        components = scratch.keep(
            connected_components(edges, scratch).withColumnRenamed(
                "node", "fingerprint"
            )
        )
        grouped = rows.join(components, "fingerprint", "left")
        grouped = materialize(
            grouped.withColumn("component", F.coalesce("component", "fingerprint"))
        )
    min_key = F.min(F.struct(F.isnull("key.doc_id"), "key"))["key"]
    return grouped.join(
        prepare_skew_join_lookup(
            grouped.groupBy("component").agg(min_key.alias("leader"))
        ),
        "component",
    )


def _compute_simhash(shingle_words: int, text: bytes) -> int:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(SHINGLE_SEED)), np.uint64
    )
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.uint32)
    )
    return int(np.packbits(bit_counts > len(hashes) // 2).view(np.int64)[0])


def _find_near_duplicate_edges(
    max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for tile in batch["fingerprints"].filter(batch["is_dense"]):
            values = tile.values.to_numpy().view(np.uint64)
            yield _build_spanning_edges(
                values,
                *np.nonzero(np.bitwise_count(values[:, None] ^ values) <= max_distance),
            )

        # Index sparse tiles in chunks whose combined worst-case pair count is about that of one full tile.
        sparse = batch.filter(pc.invert(batch["is_dense"]))
        chunk_ids = (
            np.cumsum(
                sparse["fingerprints"].value_lengths().to_numpy().astype(np.int64) ** 2
            )
            // TILE_SIZE**2
        )
        for start, end in pairwise(
            [*np.flatnonzero(np.diff(chunk_ids, prepend=-1)), len(sparse)]
        ):
            tiles = sparse["fingerprints"][start:end]
            tile = tiles.value_parent_indices().to_numpy()
            values = tiles.flatten().to_numpy().view(np.uint64)
            masks = sparse["mask"][start:end].to_numpy()[tile]
            yield _build_spanning_edges(
                values, *_find_close_pairs(values, tile, masks, max_distance)
            )


def _find_close_pairs(
    values: np.ndarray, tile_ids: np.ndarray, masks: np.ndarray, max_distance: int
) -> tuple[np.ndarray, ...]:
    """Return the index pairs within ``max_distance`` in each tile. Match counts include the shard key's terms."""
    encoded_pairs = []
    for position in range(POSITIONS):
        indices = np.flatnonzero(masks >> 8 * position == 0)
        terms = tile_ids[indices] * 256 + (
            values[indices] >> 8 * position & 0xFF
        ).astype(np.int64)
        left, right = _generate_candidate_pairs(terms)
        encoded_pairs.append(indices[left] * len(values) + indices[right])
    pairs, match_counts = np.unique(np.concatenate(encoded_pairs), return_counts=True)
    left, right = np.divmod(pairs, len(values))
    is_candidate = (
        match_counts + np.bitwise_count(masks[left]) // 8 >= POSITIONS - max_distance
    )
    left = left[is_candidate]
    right = right[is_candidate]
    is_close = np.bitwise_count(values[left] ^ values[right]) <= max_distance
    return left[is_close], right[is_close]


def _generate_candidate_pairs(terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return all pairs of indices with the same term, smaller index first."""
    order = np.argsort(terms, kind="stable")
    indices = np.arange(len(terms))
    pair_counts = (
        np.searchsorted(terms[order], terms[order], side="right") - indices - 1
    )
    left = np.repeat(indices, pair_counts)
    offsets = (
        np.arange(len(left))
        - np.repeat(np.cumsum(pair_counts) - pair_counts, pair_counts)
        + 1
    )
    return order[left], order[left + offsets]


def _build_spanning_edges(
    values: np.ndarray, left: np.ndarray, right: np.ndarray
) -> pa.RecordBatch:
    """Run union-find on the index pairs and link each value to its root, reducing the edges the task emits."""
    roots = np.arange(len(values))
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(roots, roots[roots]):
            roots = roots[roots]
        is_unmerged = roots[left] != roots[right]
        left = roots[left[is_unmerged]]
        right = roots[right[is_unmerged]]
    signed = values.view(np.int64)
    is_child = roots != np.arange(len(values))
    return pa.record_batch({"left": signed[is_child], "right": signed[roots[is_child]]})
