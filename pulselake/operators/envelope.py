"""Integrate the maximum rate (upper envelope) of overlapping intervals over time."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from pulselake.functions.time import HOUR_MS
from pulselake.operators.intervals import split_at_hours

HOUR_KEYS = ["subject_id", "hour"]


def accumulate_highest_rate(intervals: DataFrame) -> DataFrame:
    """Return ``amount``, the integral of the maximum active rate, and ``covered_ms`` per subject and clock ``hour``.

    Each interval has a positive ``rate`` per millisecond over ``[start_time, end_time)``.
    Partial envelopes can be merged, so each task pre-aggregates its own intervals, and tasks after the shuffle stream
    through the resulting segments. Intervals are never compared pairwise, and no hour's input has to fit in memory.
    """
    segments = split_at_hours(intervals).select(
        *HOUR_KEYS, "start_time", "end_time", "rate"
    )
    return (
        segments.sortWithinPartitions(*HOUR_KEYS)
        .mapInArrow(_compute_batch_envelopes, segments.schema)
        .repartition(*HOUR_KEYS)
        .sortWithinPartitions(*HOUR_KEYS)
        .mapInArrow(
            _compute_hourly_totals,
            "subject_id string, hour bigint, amount double, covered_ms bigint",
        )
    )


def _compute_batch_envelopes(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from _envelope(pa.Table.from_batches([batch]))[0].to_batches()


def _compute_hourly_totals(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield totals per subject and hour from sorted batches.

    An hour may continue in the next batch, so its partial envelope (at most one segment per millisecond) carries over.
    """
    carryover: list[pa.RecordBatch] = []
    for batch in batches:
        segments, group_ids = _envelope(pa.Table.from_batches([*carryover, batch]))
        last_group_start = np.searchsorted(group_ids, group_ids[-1])
        carryover = segments[last_group_start:].cast(batch.schema).to_batches()
        yield from _sum_segments(segments[:last_group_start])
    if carryover:
        yield from _sum_segments(pa.Table.from_batches(carryover))


def _sum_segments(segments: pa.Table) -> list[pa.RecordBatch]:
    length = pc.subtract(segments["end_time"], segments["start_time"])
    amounts = segments.append_column(
        "amount", pc.multiply(segments["rate"], length)
    ).append_column("length", length)
    totals = amounts.group_by(HOUR_KEYS, use_threads=False).aggregate(
        [("amount", "sum"), ("length", "sum")]
    )
    columns = [totals[name] for name in (*HOUR_KEYS, "amount_sum", "length_sum")]
    return pa.table(columns, names=[*HOUR_KEYS, "amount", "covered_ms"]).to_batches()


def _envelope(intervals: pa.Table) -> tuple[pa.Table, np.ndarray]:
    """Return disjoint maximum-rate segments and their (subject, hour) group ids.

    Groups are shifted to consecutive hours on a single time axis so that they can be processed together.
    """
    key_changes = [
        pc.not_equal(intervals[name][1:], intervals[name][:-1]).to_numpy()
        for name in HOUR_KEYS
    ]
    is_group_start = np.concatenate([[True], np.logical_or(*key_changes)])
    group_starts = np.flatnonzero(is_group_start)
    shift = (np.cumsum(is_group_start) - 1 - intervals["hour"].to_numpy()) * HOUR_MS
    endpoints = np.concatenate(
        [intervals[name].to_numpy() + shift for name in ("start_time", "end_time")]
    )
    boundaries, indices = np.unique(endpoints, return_inverse=True)
    rates = _compute_covering_max(
        *np.split(indices, 2), intervals["rate"].to_numpy(), len(boundaries)
    )

    # Keep only the boundaries where the rate changes or a new hour begins.
    is_breakpoint = (np.diff(rates, prepend=0) != 0) | (boundaries % HOUR_MS == 0)
    boundaries = boundaries[is_breakpoint]
    rates = rates[is_breakpoint]
    covered = np.flatnonzero(rates > 0)
    group_ids = boundaries[covered] // HOUR_MS
    keys = intervals.select(HOUR_KEYS).take(group_starts[group_ids])
    offsets = shift[group_starts[group_ids]]
    columns = [
        *keys.columns,
        boundaries[covered] - offsets,
        boundaries[covered + 1] - offsets,
        rates[covered],
    ]
    return pa.table(columns, names=intervals.column_names), group_ids


def _compute_covering_max(
    starts: np.ndarray, ends: np.ndarray, values: np.ndarray, size: int
) -> np.ndarray:
    """For each index, return the maximum value whose range ``[start, end)`` covers it, in O(n log n).

    This is a sparse table in reverse: every range is the union of two blocks of power-of-two length. Each range is
    inserted at its block length, and maxima are pushed down by halving blocks until they are single indices.
    """
    levels = np.log2(ends - starts).astype(np.int64)
    maxima = np.zeros(size)
    for level in range(levels.max(), -1, -1):
        length, is_at_level = 1 << level, levels == level
        maxima[length:] = np.maximum(maxima[length:], maxima[:-length])
        np.maximum.at(maxima, starts[is_at_level], values[is_at_level])
        np.maximum.at(maxima, ends[is_at_level] - length, values[is_at_level])
    return maxima
