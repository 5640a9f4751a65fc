"""Helpers for handling data skew caused by hot keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulselake.sources.scratch import materialize

NAMED_KEYS = 1_000


def prepare_skew_join_lookup(aggregated: DataFrame) -> DataFrame:
    """Rebalance an aggregate before joining it on its grouping key to a potentially skewed DataFrame.

    Spark splits a skewed join only if both sides come directly from a shuffle. An aggregate is already partitioned
    by its key and would not be shuffled again, leaving the hot key in one task. Reshuffling the small side is cheap.
    """
    return aggregated.hint("rebalance")


class HotKeys:
    """Keys that need separate handling, computed once from a single-column DataFrame of distinct, non-null values.

    Up to ``NAMED_KEYS`` keys are inlined in a filter that is pushed down to the scans. Larger sets are materialized
    and joined. To save a pass, supply ``collected_keys`` with either all the keys or more than ``NAMED_KEYS`` of them.
    """

    def __init__(self, keys: DataFrame, collected_keys: list | None = None) -> None:
        [self._column] = keys.columns
        self._named = (
            [key for (key,) in keys.take(NAMED_KEYS + 1)]
            if collected_keys is None
            else collected_keys
        )
        self._table = materialize(keys) if len(self._named) > NAMED_KEYS else None

    def __bool__(self) -> bool:
        return bool(self._named)

    def split(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into rows with hot keys and rows with other keys."""
        if self._table is None:
            is_hot = F.col(self._column).isin(self._named)
            return df.filter(is_hot), df.filter(~is_hot)
        return df.join(self._table, self._column, "left_semi"), df.join(
            self._table, self._column, "left_anti"
        )
