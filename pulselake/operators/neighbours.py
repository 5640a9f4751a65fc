"""Cosine nearest-neighbour search using an inverted-file (IVF) index with a probe count calibrated on a sample."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pulselake.sources.scratch import materialize

MIN_CELL_VECTORS = 64
# Number of vectors scored against all centroids at once.
VECTORS_PER_BLOCK = 512
# Approximate number of vectors per comparison block, regardless of cell size.
BLOCK_VECTORS = 2_048
SENTINEL_DISTANCE = 1e6


def find_nearest_neighbours(
    items: DataFrame,
    k: int,
    recall: float = 0.98,
    max_cells: int = 16_384,
    sample_size: int = 512,
) -> DataFrame:
    """Return each ``id``'s ``k`` nearest neighbours by unit ``vector``, as ``peer``, ``similarity`` and ``place``.

    K-means clusters all vectors into at most ``max_cells`` cells, and each vector probes only its nearest cells. An
    exact search for ``sample_size`` vectors estimates the probe count needed to reach the target ``recall``; a recall
    of 1 probes every cell. ``max_cells`` and ``sample_size`` bound the data collected and broadcast. Similarities are
    exact. Duplicate vectors are searched only once.
    """
    # Duplicate vectors tie, so any k + 1 IDs per vector are enough to give every item k neighbours.
    capped_items = _first(items, "vector", [F.col("id")], k + 1)
    points = materialize(
        capped_items.groupBy("vector").agg(
            F.sort_array(F.collect_list("id")).alias("ids")
        )
    )
    centroids = _fit_centroids(points, max_cells)

    indexed = materialize(
        points.withColumn("cell", _find_nearest_cells(points, centroids, 1)[0])
    )
    cell_sizes = dict(indexed.groupBy("cell").count().collect())
    # Avoid probing empty cells, and probe enough cells that even the smallest ones yield k neighbours in total.
    centroids[[cell for cell in range(len(centroids)) if cell not in cell_sizes]] = (
        SENTINEL_DISTANCE
    )
    min_probes = 1 + int(np.searchsorted(np.cumsum(sorted(cell_sizes.values())), k + 1))
    probe_count = (
        len(centroids)
        if recall >= 1
        else _estimate_probe_count(indexed, centroids, k, recall, sample_size)
    )
    probe_count = min(len(centroids), max(probe_count, min_probes))

    probes = materialize(
        points.withColumn("cells", _find_nearest_cells(points, centroids, probe_count))
    )
    queries = probes.select("vector", "ids", F.explode("cells").alias("cell"))
    matches = _compare_blocks(queries, indexed, k + 1).select(
        "seeker", "similarity", F.explode("peers").alias("peer")
    )
    rank_order = [F.desc("similarity"), F.col("peer")]
    top_matches = _first(matches, "seeker", rank_order, k + 1).join(
        points, F.col("seeker") == F.col("ids")[0]
    )

    candidates = items.join(
        top_matches.select("vector", "peer", "similarity"), "vector"
    ).filter("id != peer")
    return _first(candidates, "id", rank_order, k).select(
        "id", "peer", "similarity", "place"
    )


def _first(df: DataFrame, key: str, order_by: list[Column], limit: int) -> DataFrame:
    """Return the top ``limit`` rows per key. Spark applies the window group limit both before and after the shuffle."""
    return df.withColumn(
        "place", F.row_number().over(Window.partitionBy(key).orderBy(*order_by))
    ).filter(F.col("place") <= limit)


def _to_matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


def _top_k_indices(scores: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of the ``k`` highest scores in each row, unsorted."""
    k = min(k, scores.shape[1])
    return np.argpartition(scores, -k, axis=1)[:, -k:]


def _score_centroids(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Score centroids so that a higher score means a smaller Euclidean distance."""
    return vectors @ centroids.T - (centroids * centroids).sum(axis=1) / 2


def _fit_centroids(points: DataFrame, max_cells: int) -> np.ndarray:
    point_count = points.count()
    cell_count = min(
        max_cells, math.isqrt(point_count), point_count // MIN_CELL_VECTORS
    )
    if cell_count < 2:
        return np.array([row.vector for row in points.take(1)] or [[0.0]])
    k_means = KMeans(k=cell_count, initMode="random", maxIter=5, seed=0)
    return np.array(
        k_means.fit(
            points.select(array_to_vector("vector").alias("features"))
        ).clusterCenters()
    )


def _find_nearest_cells(points: DataFrame, centroids: np.ndarray, k: int) -> Column:
    centroids_bc = points.sparkSession.sparkContext.broadcast(centroids)

    @F.arrow_udf("array<int>")
    def nearest_cells_udf(vectors: pa.Array) -> pa.Array:
        blocks = np.array_split(
            _to_matrix(vectors), math.ceil(len(vectors) / VECTORS_PER_BLOCK)
        )
        cells = np.concatenate(
            [
                _top_k_indices(_score_centroids(block, centroids_bc.value), k)
                for block in blocks
            ]
        )
        offsets = np.arange(len(cells) + 1) * k
        return pa.ListArray.from_arrays(
            pa.array(offsets, pa.int32()), pa.array(cells.ravel(), pa.int32())
        )

    return nearest_cells_udf("vector")


def _estimate_probe_count(
    indexed: DataFrame, centroids: np.ndarray, k: int, recall: float, sample_size: int
) -> int:
    """Estimate how many of a vector's nearest cells must be probed to reach the target ``recall``."""
    if len(centroids) == 1:
        return 1
    sample = np.array(
        [row.vector for row in indexed.orderBy(F.xxhash64("ids")).take(sample_size)]
    )

    def search_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = sample @ _to_matrix(batch["vector"]).T
            top_indices = _top_k_indices(scores, k + 1)
            yield pa.record_batch(
                {
                    "seeker": np.repeat(np.arange(len(sample)), top_indices.shape[1]),
                    "similarity": np.take_along_axis(
                        scores, top_indices, axis=1
                    ).ravel(),
                    "cell": batch["cell"].take(top_indices.ravel()),
                }
            )

    matches = indexed.select("vector", "cell").mapInArrow(
        search_batches, "seeker bigint, similarity double, cell int"
    )
    # The top-ranked match is the query vector itself.
    true_neighbours = _first(matches, "seeker", [F.desc("similarity")], k + 1).filter(
        "place > 1"
    )
    query_indices, cells = np.array(
        true_neighbours.select("seeker", "cell").collect()
    ).T
    ranks = np.argsort(np.argsort(-_score_centroids(sample, centroids), axis=1), axis=1)
    return 1 + int(np.quantile(ranks[query_indices, cells], recall, method="higher"))


def _pack_blocks(vectors: DataFrame, output_col: str) -> DataFrame:
    """Pack each cell's vectors into blocks. Larger cells get more blocks, which keeps the block size bounded."""
    # Small enough to broadcast: one row per cell.
    block_counts = F.broadcast(
        vectors.groupBy("cell").agg(
            F.ceil(F.count("*") / BLOCK_VECTORS).alias("blocks")
        )
    )
    return (
        vectors.join(block_counts, "cell")
        .groupBy(
            "cell", F.pmod(F.xxhash64("ids"), "blocks").alias(f"{output_col}_block")
        )
        .agg(F.collect_list(F.struct("ids", "vector")).alias(output_col))
    )


def _compare_blocks(queries: DataFrame, indexed: DataFrame, k: int) -> DataFrame:
    """Return each query vector's top ``k`` matches in every block of the cells it probes."""

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for query_block, index_block in zip(batch["seekers"], batch["residents"]):
                left = query_block.values
                right = index_block.values
                scores = (
                    _to_matrix(left.field("vector"))
                    @ _to_matrix(right.field("vector")).T
                )
                top_indices = _top_k_indices(scores, k)
                query_ids = pc.list_element(left.field("ids"), 0)
                yield pa.record_batch(
                    {
                        "seeker": query_ids.take(
                            np.repeat(np.arange(len(left)), top_indices.shape[1])
                        ),
                        "similarity": np.take_along_axis(
                            scores, top_indices, axis=1
                        ).ravel(),
                        "peers": right.field("ids").take(top_indices.ravel()),
                    }
                )

    parallelism = queries.sparkSession.sparkContext.defaultParallelism
    pairs = _pack_blocks(queries, "seekers").join(
        _pack_blocks(indexed, "residents"), "cell"
    )
    balanced = pairs.repartition(
        parallelism, "cell", "seekers_block", "residents_block"
    ).select("seekers", "residents")
    id_type = queries.schema["ids"].dataType.elementType.simpleString()
    return balanced.mapInArrow(
        score_batches, f"seeker {id_type}, similarity double, peers array<{id_type}>"
    )
