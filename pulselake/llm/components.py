"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulselake.sources.scratch import Scratch


def connected_components(graph_df: DataFrame, scratch: Scratch) -> DataFrame:
    """Label each ``node`` of a ``left``/``right`` edge list with its ``component``, given as a representative node.

    Each iteration merges every node into its first-ranked neighbour under a new pseudo-random ordering. This shrinks
    any graph, even a long chain, by a constant fraction. Iterations use only aggregations and joins, so the adjacency
    list of a high-degree node is never collected.
    """
    mappings: list[DataFrame] = []
    edges_df = scratch.keep(_normalise_edges(graph_df))
    while not edges_df.isEmpty():
        neighbours_df = edges_df.selectExpr(
            "stack(4, left, left, left, right, right, left, right, right) AS (node, other)"
        )
        representative = F.min_by("other", F.xxhash64("other", F.lit(len(mappings))))
        mappings.append(
            scratch.keep(
                neighbours_df.groupBy("node").agg(representative.alias("component"))
            )
        )
        edges_df = scratch.keep(
            _normalise_edges(
                _relabel_nodes(
                    _relabel_nodes(edges_df, "left", mappings[-1]),
                    "right",
                    mappings[-1],
                )
            )
        )

    components_df = mappings.pop() if mappings else edges_df.toDF("node", "component")
    for mapping_df in reversed(mappings):
        components_df = _relabel_nodes(mapping_df, "component", components_df)
    return components_df.select("node", "component")


def _normalise_edges(edges_df: DataFrame) -> DataFrame:
    endpoints = F.least("left", "right").alias("left"), F.greatest(
        "left", "right"
    ).alias("right")
    return edges_df.filter("left != right").select(*endpoints).distinct()


def _relabel_nodes(df: DataFrame, column: str, components_df: DataFrame) -> DataFrame:
    labels_df = components_df.select(
        F.col("node").alias(column), F.col("component").alias("label")
    )
    return (
        df.join(labels_df, column, "left")
        .withColumn(column, F.coalesce("label", column))
        .drop("label")
    )
