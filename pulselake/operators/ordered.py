"""Skew-tolerant ordered operations: lag, running aggregates, as-of join and median.

A plain window sends all rows of a key to one task. These operators split each key's rows into ordered slices, process
the slices in parallel, and give each slice one summary row that aggregates the preceding slices.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pulselake.functions.time import HOUR_MS, time_slot

# An aggregate function that can merge its own partial results (F.sum, F.min or F.max), and the value to aggregate.
Measure = tuple[Callable[[Column | str], Column], Column]

# Slices per unit of the logarithmic scale that ``rank_distinct_values`` uses to partition values.
VALUE_SLICES = 256
CROWDED_ROWS = 1_000_000


def build_aggregates(measures: dict[str, Measure]) -> list[Column]:
    """Build each measure's aggregate over the column of the same name, which holds raw values or partial results."""
    return [agg_func(name).alias(name) for name, (agg_func, _) in measures.items()]


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    slice_by: Column,
    **measures: Measure,
) -> DataFrame:
    """Add each measure, aggregated over all preceding rows of the same key; it is null on a key's first row.

    ``slice_by`` must be non-decreasing in ``order_by`` order. No window partition holds more than one slice of a key's
    input rows.
    """
    frame = (Window.unboundedPreceding, -1)
    sliced = df.withColumns(
        {"_slice": slice_by, **{name: value for name, (_, value) in measures.items()}}
    )

    key_window = Window.partitionBy(*keys).orderBy("_slice").rowsBetween(*frame)
    prefix_aggregates = (
        sliced.groupBy(*keys, "_slice")
        .agg(*build_aggregates(measures))
        .withColumns(
            {
                name: agg_func(name).over(key_window)
                for name, (agg_func, _) in measures.items()
            }
        )
    )

    slice_window = (
        Window.partitionBy(*keys, "_slice")
        .orderBy("_is_row", *order_by)
        .rowsBetween(*frame)
    )
    return (
        sliced.withColumn("_is_row", F.lit(True))
        .unionByName(
            prefix_aggregates.withColumn("_is_row", F.lit(False)),
            allowMissingColumns=True,
        )
        .withColumns(
            {
                name: agg_func(name).over(slice_window)
                for name, (agg_func, _) in measures.items()
            }
        )
        .filter("_is_row")
        .drop("_slice", "_is_row")
    )


def build_time_slices(
    df: DataFrame, keys: Sequence[str], time_col: str, tie_breaker: Column
) -> Column:
    """Build an hourly slice key on ``time_col``, subdividing the hours in which an initial pass finds a hot key.

    Those hours are split by millisecond and by ``tie_breaker``, a coarse form of the next sort column, so that even
    rows with identical timestamps (e.g. from a stuck clock) are spread across tasks.
    """
    hour = time_slot(time_col, HOUR_MS).alias("hour")
    skewed = (
        df.groupBy(*keys, hour)
        .count()
        .filter(F.col("count") > CROWDED_ROWS)
        .select("hour")
        .distinct()
    )
    # Safe to collect: at most one value per calendar hour.
    hot_hours = [hour_index for (hour_index,) in skewed.collect()]
    return (
        F.struct(hour, F.when(hour.isin(hot_hours), F.struct(time_col, tie_breaker)))
        if hot_hours
        else hour
    )


def with_previous(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    slice_by: Column | None = None,
) -> DataFrame:
    """Add ``previous``, a struct of the preceding row's ``order_by`` columns. The first must be a time in ms."""
    slice_by = time_slot(order_by[0], HOUR_MS) if slice_by is None else slice_by
    return with_running_aggregates(
        df, keys, order_by, slice_by, previous=(F.max, F.struct(*order_by))
    )


def with_position(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    slice_by: Column | None = None,
) -> DataFrame:
    """Add ``position``, the 1-based row number within each key. The first ``order_by`` column must be a time in ms."""
    slice_by = time_slot(order_by[0], HOUR_MS) if slice_by is None else slice_by
    counted = with_running_aggregates(
        df, keys, order_by, slice_by, position=(F.sum, F.lit(1))
    )
    return counted.withColumn("position", F.coalesce("position", F.lit(0)) + 1)


def as_of_join(
    df: DataFrame,
    versions: DataFrame,
    keys: Sequence[str],
    time_col: str,
    order_by: Sequence[str],
) -> DataFrame:
    """Join each row to the latest version of its key at or before the row's ``time_col``.

    ``order_by`` lists the columns to take from ``versions``: the time in ms, followed by any tie-breakers.
    They are null for a row that precedes every version. Row-version pairs are never generated. ``df`` should be
    unique on key and time, so that the millisecond resolution bounds the size of a slice.
    """
    deduplicated_versions = (
        versions.dropna(subset=[*keys, order_by[0]])
        .groupBy(*keys, F.col(order_by[0]).alias("_at"))
        .agg(F.max(F.struct(*order_by)).alias("_version"), F.lit(False).alias("_asks"))
    )
    lookups = df.withColumns({"_at": F.col(time_col), "_asks": F.lit(True)})
    timeline = lookups.unionByName(deduplicated_versions, allowMissingColumns=True)
    matched = with_running_aggregates(
        timeline,
        keys,
        ["_at", "_asks"],
        time_slot("_at", HOUR_MS),
        _version=(F.max, F.col("_version")),
    )
    return matched.filter("_asks").select(*df.columns, "_version.*")


def rank_distinct_values(
    counts: DataFrame, keys: Sequence[str], column: str
) -> DataFrame:
    """Rank each key's distinct values from their frequencies (``copies``), adding ``smaller`` and ``total`` counts.

    Any exact quantile can be derived from these. Spark's exact quantiles collect all of a key's values in one task.
    """
    value = F.col(column)
    log_bucket = F.floor(F.signum(value) * F.log1p(F.abs(value)) * VALUE_SLICES)
    sliced = counts.withColumn("_slice", log_bucket)
    by_key = Window.partitionBy(*keys)
    by_slice = Window.partitionBy(*keys, "_slice").orderBy(F.asc_nulls_first(column))
    # Each slice starts with a null-valued row that holds the cumulative count of all preceding slices.
    slice_offsets = (
        sliced.groupBy(*keys, "_slice")
        .agg(F.sum("copies").alias("copies"))
        .withColumns(
            {
                "copies": F.sum("copies").over(by_key.orderBy("_slice"))
                - F.col("copies"),
                "total": F.sum("copies").over(by_key),
            }
        )
    )
    return (
        sliced.unionByName(slice_offsets, allowMissingColumns=True)
        .withColumns(
            {
                "smaller": F.sum("copies").over(by_slice) - F.col("copies"),
                "total": F.first("total").over(by_slice),
            }
        )
        .filter(value.isNotNull())
        .drop("_slice")
    )


def exact_median(df: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Compute the exact ``median`` of each key's non-null values, averaging the middle two if the count is even."""
    counts = (
        df.filter(F.col(column).isNotNull())
        .groupBy(*keys, column)
        .agg(F.count("*").alias("copies"))
    )
    middle = rank_distinct_values(counts, keys, column).filter(
        "total BETWEEN 2 * smaller AND 2 * (smaller + copies)"
    )
    return middle.groupBy(*keys).agg(F.avg(column).alias("median"))
