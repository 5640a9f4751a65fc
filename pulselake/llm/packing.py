"""Bin-pack document pieces into as few training sequences as possible, without splitting them further.

Pieces are hash-partitioned into shards of bounded size. Within each shard, the Martello and Toth (1990) reduction fixes
as a bin every set of up to three pieces that dominates all other ways to fill the bin of its largest piece. This never
increases the number of sequences needed. The remaining pieces are then packed with best-fit decreasing.
"""

from __future__ import annotations

import math
from bisect import bisect_left, insort
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulselake.sources.scratch import materialize


def pack_pieces(
    pieces_df: DataFrame, capacity: int = 4096, shard_pieces: int = 50_000
) -> DataFrame:
    """Assign each row a ``sequence_id`` and an ``offset`` within that sequence.

    Sequences have no gaps. Every row is packed, including duplicates. Existing ``sequence_id`` and ``offset`` columns
    are replaced, and all others are preserved. Raises ``ValueError`` unless every ``length`` is between 1 and
    ``capacity``. Sharding adds about half a sequence of overhead per ``shard_pieces`` pieces.
    """
    indexed_df = pieces_df.drop("sequence_id", "offset").select(
        F.monotonically_increasing_id().alias("number"), F.struct("*").alias("piece")
    )
    # Materialize so that the generated row ids are stable across downstream tasks and retries.
    indexed_df = materialize(indexed_df)
    lengths_df = indexed_df.select(
        "number", F.coalesce(F.col("piece.length"), F.lit(0)).alias("length")
    )
    n_pieces, n_invalid = lengths_df.agg(
        F.count("*"), F.count_if(~F.col("length").between(1, capacity))
    ).first()
    if n_invalid:
        raise ValueError(
            f"{n_invalid} pieces do not have a length from 1 to {capacity}"
        )
    n_shards = max(1, math.ceil(n_pieces / shard_pieces))

    def pack_shard(shard: pa.Table) -> pa.Table:
        row_ids_by_length = defaultdict(list)
        for row_id, length in sorted(
            zip(shard["number"].to_pylist(), shard["length"].to_pylist()), reverse=True
        ):
            row_ids_by_length[length].append(row_id)
        assignments = []
        shard_id = shard["shard"][0].as_py()
        for bin_index, bin_lengths in enumerate(
            pack_lengths(shard["length"].to_numpy(), capacity)
        ):
            offset = 0
            for length in bin_lengths:
                assignments.append(
                    (
                        row_ids_by_length[length].pop(),
                        shard_id + bin_index * n_shards,
                        offset,
                    )
                )
                offset += length
        return pa.table(
            list(map(list, zip(*assignments))),
            names=["number", "sequence_id", "offset"],
        )

    sharded_df = lengths_df.withColumn(
        "shard", F.pmod(F.xxhash64("number"), F.lit(n_shards)).cast("int")
    )
    by_shard = sharded_df.repartitionById(n_shards, "shard").groupBy("shard")
    assignments_df = by_shard.applyInArrow(
        pack_shard, "number bigint, sequence_id bigint, offset bigint"
    )
    return indexed_df.join(assignments_df, "number").select(
        "piece.*", "sequence_id", "offset"
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per sequence with its concatenated ``ids`` and its pieces' ``doc_ids`` and ``offsets``."""
    pieces = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return packed_df.groupBy("sequence_id").agg(
        F.aggregate(pieces["ids"], F.lit(b""), lambda acc, x: F.concat(acc, x)).alias(
            "ids"
        ),
        pieces["doc_id"].alias("doc_ids"),
        pieces["offset"].alias("offsets"),
    )


def pack_lengths(lengths: np.ndarray, capacity: int) -> list[list[int]]:
    """Pack the lengths of one shard into bins."""
    fixed_bins, remaining_counts = reduce_instance(
        np.bincount(lengths, minlength=capacity + 1)
    )
    return fixed_bins + best_fit_decreasing(remaining_counts)


def reduce_instance(counts: np.ndarray) -> tuple[list[list[int]], np.ndarray]:
    """Return the bins fixed by dominance and the remaining counts. ``counts`` is indexed by length, 0 to capacity."""
    counts, fixed_bins, capacity = counts.copy(), [], len(counts) - 1
    while True:
        previous_bin_count = len(fixed_bins)
        for length in np.flatnonzero(counts)[::-1].tolist():
            while counts[length]:
                counts[length] -= 1
                completion = _find_dominant_completion(counts[: capacity - length + 1])
                if completion is None:
                    counts[length] += 1
                    break
                for item_length in completion:
                    counts[item_length] -= 1
                fixed_bins.append([length, *completion])
        if len(fixed_bins) == previous_bin_count:
            return fixed_bins, counts


def _find_dominant_completion(counts: np.ndarray) -> list[int] | None:
    """Return up to two lengths that dominate every other completion of a bin, or None if none are found.

    ``counts`` holds the number of unassigned items of each length from 0 to the bin's residual capacity.
    """
    residual_capacity = len(counts) - 1
    if counts[residual_capacity]:
        return [residual_capacity]
    available_lengths = np.flatnonzero(counts)
    items = np.repeat(available_lengths, np.minimum(counts[available_lengths], 3))
    if len(items) < 2 or items[:2].sum() > residual_capacity:
        return items[-1:].tolist()
    if len(items) > 2 and items[:3].sum() <= residual_capacity:
        return None

    # At most two items fit. Pair each item with the longest preceding item that still fits.
    pair_indices = (
        np.minimum(
            np.searchsorted(items, residual_capacity - items, side="right"),
            np.arange(len(items)),
        )
        - 1
    )
    longer = items[pair_indices >= 0]
    shorter = items[pair_indices[pair_indices >= 0]]
    longest = int(items[-1])
    exceeds_longest = longer + shorter > longest
    if not exceeds_longest.any():
        return [longest]
    if pair_indices[-1] >= 0 and shorter[exceeds_longest].max() <= shorter[-1]:
        return [longest, int(shorter[-1])]
    return None


def best_fit_decreasing(counts: np.ndarray) -> list[list[int]]:
    """Assign each item, longest first, to the fullest bin with enough residual capacity."""
    capacity = len(counts) - 1
    bins: list[list[int]] = []
    open_bins: list[tuple[int, int]] = []
    for length in np.repeat(np.arange(capacity + 1), counts)[::-1].tolist():
        position = bisect_left(open_bins, (length, 0))
        residual_capacity, bin_index = (
            open_bins.pop(position)
            if position < len(open_bins)
            else (capacity, len(bins))
        )
        if bin_index == len(bins):
            bins.append([])
        bins[bin_index].append(length)
        if residual_capacity > length:
            insort(open_bins, (residual_capacity - length, bin_index))
    return bins
