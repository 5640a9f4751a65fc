"""Exact top-k search by inner product on a bit-sliced index (Rinfret, O'Neil and O'Neil, 2001).

For each block of rows, the index stores one bitmap per bit of each quantised component. A query sums the bitmaps
selected by its weights with bitwise adders, 64 rows per machine word, producing the bit slices of all scores. The top
rows are then selected starting from the most significant slice, without decoding any other row's score.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pulselake.llm.corpus import MAX_LONG, task_count
from pulselake.sources.scratch import Scratch, materialize

# Small enough for the bitmaps summed at one bit position to fit in the CPU cache.
QUERY_BATCH_SIZE = 4


def quantise(embeddings: DataFrame, scale: float = 256) -> DataFrame:
    """Return each ``vec_id`` with a ``vector`` of ``floor(scale * x)`` for the components ``x`` of its ``embedding``.

    Rows with a null id or embedding, or with a null or non-finite component, are dropped. Rows are deduplicated by id,
    keeping the lexicographically smallest vector. Other columns are ignored.
    """
    embedding = F.col("embedding").cast("array<double>")
    is_valid = F.col("vec_id").isNotNull() & F.forall(
        embedding, lambda x: F.abs(x) < math.inf
    )
    vector = F.transform(embedding, lambda x: F.floor(x * scale))
    valid_vectors = embeddings.filter(is_valid).select(
        F.col("vec_id").cast("long"), vector.alias("vector")
    )
    return valid_vectors.groupBy("vec_id").agg(F.min("vector").alias("vector"))


def build_index(vectors: DataFrame, block_size: int = 8192) -> DataFrame:
    """Build a persistable bit-sliced index of quantised ``vectors``: one row per block of about ``block_size`` rows."""

    def slice_block(block: pa.Table) -> pa.Table:
        block = block.sort_by("vec_id")
        matrix = _to_matrix(block["vector"].combine_chunks())
        min_value = int(matrix.min())
        values = np.zeros((matrix.shape[1], 64 * math.ceil(len(block) / 64)), np.uint64)
        values[:, : len(block)] = (matrix - min_value).view(np.uint64).T
        bits = range(max(1, int(values.max()).bit_length()))
        slices = [
            np.packbits(
                (values >> bit & 1).astype(bool), axis=1, bitorder="little"
            ).tobytes()
            for bit in bits
        ]
        ids = block["vec_id"].to_numpy()
        return pa.table(
            {
                "block": block["block"][:1],
                "vec_ids": [ids],
                "lowest": [min_value],
                "slices": [slices],
            }
        )

    schema = "block int, vec_ids array<bigint>, lowest bigint, slices array<binary>"
    return (
        _assign_blocks(vectors, block_size)
        .groupBy("block")
        .applyInArrow(slice_block, schema)
    )


def search(
    index: DataFrame, queries: DataFrame, k: int = 5, block_queries: int = 512
) -> DataFrame:
    """Return the top ``k`` inner products for each quantised query as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Self-matches (same id) are excluded, and ties are broken by ascending ``vec_id``. Vectors of different lengths are
    zero-padded. Scores are clamped to the signed 64-bit range. Each task searches one index block with one query block
    at a time, and outputs only ``k`` rows per query.
    """
    spark = index.sparkSession
    with Scratch(spark) as scratch:
        index = scratch.keep(index)
        query_batches = _assign_blocks(queries, block_queries).groupBy(
            F.col("block").alias("batch")
        )
        query_batches = scratch.keep(
            query_batches.agg(
                F.collect_list(F.struct("vec_id", "vector")).alias("queries")
            )
        )
        block_ids, batch_ids = (
            F.explode(F.sequence(F.lit(0), F.lit(df.agg(F.max(name)).first()[0] or 0)))
            for df, name in ((index, "block"), (query_batches, "batch"))
        )
        tile_key = ["block", "batch"]
        index_tiles = index.withColumn("batch", batch_ids).repartition(
            task_count(spark), *tile_key
        )
        query_tiles = query_batches.withColumn("block", block_ids).repartition(
            task_count(spark), *tile_key
        )
        matches = index_tiles.hint("merge").join(query_tiles, tile_key)
        matches = matches.mapInArrow(
            partial(_search_tiles, k), "query_id bigint, vec_id bigint, score bigint"
        )
        rank = F.row_number().over(
            Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        )
        return materialize(
            matches.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
                F.col("rank") <= k
            )
        )


def weighted_sum(slices: np.ndarray, weights: np.ndarray) -> list[np.ndarray]:
    """Return the bit slices of every row's weighted sum for each query in ``weights``, least significant first.

    ``slices[bit]`` holds the bitmaps of all components, then their complements (selected by negative weights), then an
    all-zero bitmap. Complementing offsets all sums of a query by the same constant.
    """
    num_dims = weights.shape[1]
    selected = np.arange(num_dims) + num_dims * (weights < 0)
    magnitudes = np.abs(weights).view(np.uint64)
    terms = []
    for shift in range(max(1, int(magnitudes.max()).bit_length())):
        is_set = (magnitudes >> shift & 1).astype(bool)
        terms.append(
            np.sort(np.where(is_set, selected, 2 * num_dims))[
                :, : max(1, is_set.sum(axis=1).max())
            ].T
        )

    sums, carries = [], []
    while True:
        bit = len(sums)
        addends = [
            slices[bit - shift][idx]
            for shift, idx in enumerate(terms)
            if 0 <= bit - shift < len(slices)
        ]
        if not addends and not carries:
            return sums
        sum_slice, carries = _carry_save_add(np.concatenate(addends + carries))
        sums.append(sum_slice)


def top_k_indices(
    sums: list[np.ndarray], eligible: np.ndarray, k: int
) -> list[np.ndarray]:
    """Return the indices of the ``k`` eligible rows with the highest sums for each query."""
    above, boundary = np.zeros_like(eligible), eligible
    for bitmap in reversed(sums):
        candidates = above | boundary & bitmap
        within_k = np.bitwise_count(candidates).sum(axis=1, keepdims=True) <= k
        above, boundary = np.where(within_k, candidates, above), boundary & np.where(
            within_k, ~bitmap, bitmap
        )
    # Rows still on the boundary are equal in every slice, so break the tie by lowest index.
    return [
        np.concatenate([_set_bit_indices(top), _set_bit_indices(tied)])[:k]
        for top, tied in zip(above, boundary)
    ]


def _carry_save_add(bitmaps: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """Add bitmaps of equal significance in place, three at a time, and return the sum bitmap and the carries."""
    carries = []
    while num_triples := len(bitmaps) // 3:
        remaining = len(bitmaps) - 2 * num_triples
        acc = bitmaps[remaining - num_triples : remaining]
        b = bitmaps[remaining:-num_triples]
        c = bitmaps[-num_triples:]
        carry = acc & b
        acc ^= b
        carry |= np.bitwise_and(acc, c, out=b)
        acc ^= c
        carries.append(carry)
        bitmaps = bitmaps[:remaining]
    if len(bitmaps) == 2:
        return bitmaps[0] ^ bitmaps[1], [*carries, bitmaps[:1] & bitmaps[1:]]
    return bitmaps[0].copy(), carries


def _search_tiles(
    k: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for ids, min_value, slices, queries in zip(
            *batch.select(["vec_ids", "lowest", "slices", "queries"]).columns
        ):
            matches = list(
                _search_tile(
                    ids.values.to_numpy(),
                    min_value.as_py(),
                    slices.as_py(),
                    queries.values,
                    k,
                )
            )
            yield pa.record_batch(
                list(np.array(matches, np.int64).reshape(-1, 3).T),
                ["query_id", "vec_id", "score"],
            )


def _search_tile(
    ids: np.ndarray,
    min_value: int,
    buffers: list[bytes],
    queries: pa.StructArray,
    k: int,
) -> Iterator[tuple]:
    num_words = math.ceil(len(ids) / 64)
    bitmaps = np.stack(
        [np.frombuffer(buffer, "<u8").reshape(-1, num_words) for buffer in buffers]
    )
    slices = np.concatenate([bitmaps, ~bitmaps, np.zeros_like(bitmaps[:, :1])], axis=1)
    max_value = min_value + 2 ** len(buffers) - 1
    all_ids = queries.field("vec_id").to_numpy()
    all_weights = _to_matrix(queries.field("vector"), bitmaps.shape[1])

    for start in range(0, len(queries), QUERY_BATCH_SIZE):
        query_ids = all_ids[start : start + QUERY_BATCH_SIZE]
        weights = all_weights[start : start + QUERY_BATCH_SIZE]
        is_eligible = np.zeros((len(query_ids), 64 * num_words), bool)
        is_eligible[:, : len(ids)] = ids != query_ids[:, None]
        sums = weighted_sum(slices, weights)
        top_k = top_k_indices(
            sums, np.packbits(is_eligible, axis=1, bitorder="little").view("<u8"), k
        )
        for query_id, query_weights, query_sums, indices in zip(
            query_ids, weights.tolist(), np.stack(sums, axis=1), top_k
        ):
            offset = sum(
                weight * (max_value if weight < 0 else min_value)
                for weight in query_weights
            )
            for idx in indices.tolist():
                bits = (query_sums[:, idx // 64] >> idx % 64 & 1).astype(bool)
                score = offset + int.from_bytes(
                    np.packbits(bits, bitorder="little").tobytes(), "little"
                )
                yield query_id, ids[idx], max(-MAX_LONG - 1, min(MAX_LONG, score))


def _assign_blocks(vectors: DataFrame, block_size: int) -> DataFrame:
    num_blocks = max(1, math.ceil(vectors.count() / block_size))
    return vectors.select(
        "vec_id",
        "vector",
        F.pmod(F.xxhash64("vec_id"), F.lit(num_blocks)).cast("int").alias("block"),
    )


def _to_matrix(vectors: pa.ListArray, width: int | None = None) -> np.ndarray:
    """Convert vectors to matrix rows, zero-padded or truncated to ``width`` (by default, the maximum length)."""
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), max(width or 1, lengths.max())), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix[:, :width]


def _set_bit_indices(bitmap: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.unpackbits(bitmap.view(np.uint8), bitorder="little"))
