"""A hierarchical index that assigns time spans of any length a single cell ID for range overlap lookups.

Time is divided into cells at several levels, each 16 times coarser than the previous one. A span is assigned to the
cell containing its start, at the finest level whose cells are at least as long as the span. It therefore ends in that
cell or the next.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulselake.functions.time import DAY_MS, duration_ms, time_slot

# Even with one-hour cells at the finest level, the coarsest cells exceed the full calendar range.
LEVELS = 8


def span_cell(start_ms: str, end_ms: str, min_width_ms: int) -> Column:
    return F.coalesce(
        *(
            F.when(
                duration_ms(start_ms, end_ms) <= width,
                time_slot(start_ms, width) * LEVELS + level,
            )
            for level, width in enumerate(_level_widths(min_width_ms))
        )
    )


def candidate_cells(from_ms: str, to_ms: str, min_width_ms: int) -> Column:
    """Return an array of all cell IDs whose spans may overlap the given range."""

    def cells_at_level(level: int, width: int) -> Column:
        first = time_slot(from_ms, width) - 1
        last = time_slot(to_ms, width)
        return F.sequence(first * LEVELS + level, last * LEVELS + level, F.lit(LEVELS))

    return F.concat(*map(cells_at_level, range(LEVELS), _level_widths(min_width_ms)))


def filter_overlapping_spans(
    spans: DataFrame, start_ms: str, end_ms: str, ranges: DataFrame
) -> DataFrame:
    """Return spans that overlap any of their subject's ranges (``from_ms`` to ``to_ms``). Ranges should be short."""
    lookups = ranges.select(
        F.col("subject_id").alias("_owner"),
        "from_ms",
        "to_ms",
        F.explode(candidate_cells("from_ms", "to_ms", DAY_MS)).alias("_cell"),
    )
    same_cell = (F.col("subject_id") == F.col("_owner")) & (
        span_cell(start_ms, end_ms, DAY_MS) == F.col("_cell")
    )
    overlaps = (F.col(end_ms) >= F.col("from_ms")) & (F.col(start_ms) <= F.col("to_ms"))
    return spans.join(lookups.hint("merge"), same_cell & overlaps, "left_semi")


def _level_widths(min_width_ms: int) -> list[int]:
    return [min_width_ms * 16**level for level in range(LEVELS)]
