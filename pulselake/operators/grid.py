"""Label connected components on a grid in a fixed number of passes, regardless of component diameter."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulselake.sources.scratch import materialize

TILE_CELLS = 1024
TILE_GROWTH = 128
# Half of a cell's eight neighbours; the other four edges are found from their opposite endpoint.
FORWARD_NEIGHBOUR_OFFSETS = ((0, 1), (1, -1), (1, 0), (1, 1))


def label_connected_components(
    cells: DataFrame, extent: int, tile_cells: int = TILE_CELLS
) -> DataFrame:
    """Label distinct cells (``cell_x``, ``cell_y``) with the minimum cell (``area_x``, ``area_y``) of their component.

    Cells are 8-connected, so diagonal neighbours count. Both coordinates lie between ``-extent`` and ``extent``.

    Components are first computed within square tiles. Each later pass uses much wider tiles and only merges components
    that touch across the previous tile borders. The group size in a task is therefore bounded by the tile geometry,
    regardless of the data.
    """
    grid_size = 2 * extent + 3
    offsets = [dx * grid_size + dy for dx, dy in FORWARD_NEIGHBOUR_OFFSETS]

    def decode_coordinates(id_col: str) -> tuple[Column, Column]:
        return F.floor(F.col(id_col) / grid_size), F.col(id_col) % grid_size

    def tile_id(id_col: str, size: int) -> Column:
        x, y = decode_coordinates(id_col)
        return F.floor(x / size) * grid_size + F.floor(y / size)

    def label_tile(tile: pa.Table) -> pa.Table:
        cell_ids = tile["cell"].to_numpy()
        pairs = [
            (cell_ids[np.isin(cell_ids + offset, cell_ids)], offset)
            for offset in (0, *offsets)
        ]
        return _find_component_roots(
            np.hstack([a for a, _ in pairs]),
            np.hstack([a + offset for a, offset in pairs]),
        )

    def merge_border_components(edges: pa.Table) -> pa.Table:
        return _find_component_roots(
            edges["left"].to_numpy(), edges["right"].to_numpy()
        )

    # Cell ids sort in (x, y) order, and the padding stops a neighbour offset from wrapping into the next column.
    encoded = cells.select(
        (
            (F.col("cell_x") + extent + 1) * grid_size + F.col("cell_y") + extent + 1
        ).alias("cell")
    )
    size, schema = tile_cells, "cell bigint, area bigint"
    labels = materialize(
        encoded.groupBy(tile_id("cell", size)).applyInArrow(label_tile, schema)
    )
    while size < grid_size:
        next_size = size * TILE_GROWTH
        merges = (
            labels.select(
                "cell",
                F.col("area").alias("left"),
                F.explode(F.lit(offsets)).alias("step"),
            )
            .withColumn("neighbour", F.col("cell") + F.col("step"))
            .filter(
                (tile_id("cell", size) != tile_id("neighbour", size))
                & (tile_id("cell", next_size) == tile_id("neighbour", next_size))
            )
            .join(labels.toDF("neighbour", "right"), "neighbour")
            .select("left", "right")
            .distinct()
            .groupBy(tile_id("left", next_size))
            .applyInArrow(merge_border_components, schema)
        )
        relabelled = labels.join(
            materialize(merges).toDF("area", "merged"), "area", "left"
        )
        labels, size = (
            relabelled.select("cell", F.coalesce("merged", "area").alias("area")),
            next_size,
        )

    coordinates = [
        axis - extent - 1
        for name in ("cell", "area")
        for axis in decode_coordinates(name)
    ]
    return labels.select(*coordinates).toDF("cell_x", "cell_y", "area_x", "area_y")


def _find_component_roots(left_cells: np.ndarray, right_cells: np.ndarray) -> pa.Table:
    """Run union-find on one tile's edges: attach the larger root to the smaller, then apply path compression."""
    cells, endpoints = np.unique(
        np.concatenate([left_cells, right_cells]), return_inverse=True
    )
    left, right = np.split(endpoints, 2)
    roots = np.arange(len(cells))
    while (roots[left] != roots[right]).any():
        np.minimum.at(
            roots,
            np.maximum(roots[left], roots[right]),
            np.minimum(roots[left], roots[right]),
        )
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return pa.table({"cell": cells, "area": cells[roots]})
