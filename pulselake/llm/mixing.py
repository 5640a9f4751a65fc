"""Mix sources according to target weights, filling each source's budget with whole documents.

Each source is first repeated for as many full passes as its target allows. To fill the remainder, its documents are
counted by exact length, and a subset-sum solver sets a sampling quota per length. A seeded hash (the ``ticket`` column)
determines which documents are sampled.

Only the hashes are ranked. This produces a small table of cutoff hashes per source and length, which is joined to the
documents so that they do not need to be sorted.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pulselake.llm.corpus import word_count, document_struct
from pulselake.sources.scratch import Scratch, materialize

# Minimum budget reserved for the knapsack solver. The rest is first allocated proportionally across lengths.
KNAPSACK_BUDGET = 1 << 16
# Hashes are counted in 2**10 buckets per source and length. Only the bucket containing the cutoff is ranked.
SLICE_BITS = 10
LENGTH_KEY = ["source", "size"]


def mix_sources(
    docs_df: DataFrame,
    weights_df: DataFrame,
    budget_share: float = 1.0,
    max_passes: int = 2,
    size: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Compute how many ``copies`` of each row to include in the mix.

    ``weights_df`` has ``source`` and ``weight`` columns. The total budget is ``budget_share`` times the size of all
    rows. Each target is capped at ``max_passes`` times its source's size; the excess is redistributed to the other
    sources by weight. ``size`` defaults to the word count, and a null size is treated as 0.

    Returns each row as ``document``, with ``size``, ``source_size``, ``target`` and ``copies``. A null source is its
    own group. Sources without a weight and rows of size 0 get no copies. Duplicate rows are sampled separately; see
    ``corpus`` for other edge cases. The result is deterministic for the same rows and ``seed``.
    """
    sampling_hash = F.xxhash64(F.lit(seed), "doc_id", "text")
    df = docs_df.select(
        document_struct(),
        _source_key(),
        F.greatest(
            (word_count() if size is None else size).cast("long"), F.lit(0)
        ).alias("size"),
        sampling_hash.alias("ticket"),
    )

    with Scratch(docs_df.sparkSession) as scratch:
        hashes_df = scratch.keep(df.drop("document"))
        length_counts_df = hashes_df.groupBy(*LENGTH_KEY).count()
        source_sizes_df = hashes_df.groupBy("source").agg(
            F.sum("size").alias("source_size")
        )
        source_weights_df = (
            weights_df.groupBy(_source_key())
            .agg(F.sum("weight").alias("weight"))
            .where("weight > 0")
        )
        targets_df = _compute_token_targets(
            scratch.keep(
                source_sizes_df.join(source_weights_df, "source", "left").fillna(0)
            ),
            budget_share,
            max_passes,
        )

        # A source with n tokens has fewer than sqrt(2n) + 1 distinct lengths, so its histogram fits in one task.
        histograms = length_counts_df.join(targets_df, "source").groupBy("source")
        schema = "source string, size bigint, source_size bigint, target double, passes bigint, quota bigint"
        quotas_df = scratch.keep(
            histograms.applyInPandas(
                lambda histogram: _compute_quotas(histogram, seed), schema
            )
        )
        plan_df = materialize(
            quotas_df.drop("quota").join(
                _find_sampling_cutoffs(hashes_df, quotas_df, scratch),
                LENGTH_KEY,
                "left",
            )
        )

    def add_copy_counts(joined_df: DataFrame, is_sampled: Column) -> DataFrame:
        copies = F.col("passes") + F.when(is_sampled, 1).otherwise(0)
        return joined_df.select(
            "document", "size", "source_size", "target", copies.alias("copies")
        )

    df = df.join(plan_df, LENGTH_KEY)
    is_within_cutoff = F.col("ticket") <= F.col("last_ticket")
    if plan_df.where("tied_winners > 0").isEmpty():
        return add_copy_counts(df, is_within_cutoff)
    is_tied = F.col("ticket").eqNullSafe(F.col("last_ticket")) & (
        F.col("tied_winners") > 0
    )
    tie_rank = F.row_number().over(
        Window.partitionBy(*LENGTH_KEY).orderBy(
            F.xxhash64(F.col("document").cast("string"))
        )
    )
    return add_copy_counts(df.where(~is_tied), is_within_cutoff).union(
        add_copy_counts(df.where(is_tied), tie_rank <= F.col("tied_winners"))
    )


def replicate_documents(mix_df: DataFrame) -> DataFrame:
    """Repeat each document from ``mix_sources`` ``copies`` times, preserving its original id."""
    return mix_df.select(
        F.inline(F.array_repeat("document", F.col("copies").cast("int")))
    )


def assign_round_robin_weights(
    docs_df: DataFrame, weights: Sequence[float]
) -> DataFrame:
    """Assign ``weights`` round-robin to the sources, sorted by code point with nulls last."""
    source_index = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    weight = F.get(
        F.array(*(F.lit(float(value)) for value in weights)),
        source_index % len(weights),
    )
    return docs_df.select("source").distinct().withColumn("weight", weight)


def fit_budget(
    sizes: np.ndarray, counts: np.ndarray, budget: int, seed: int = 0
) -> np.ndarray:
    """Return how many documents of each positive size to select, up to ``counts``, to fill ``budget``."""
    selected_counts = np.zeros_like(counts)
    proportional_budget = budget - max(KNAPSACK_BUDGET, 2 * int(sizes.max(initial=0)))
    if proportional_budget > 0:
        total_size, carry = int(sizes @ counts), 0
        # Carry the rounding remainder to the next length so that rare lengths are also represented.
        for index in np.argsort(-sizes).tolist():
            size = int(sizes[index])
            count = int(counts[index])
            carry += proportional_budget * size * count
            selected_counts[index] = allocated = min(
                count, carry // (size * total_size)
            )
            carry -= allocated * size * total_size
    return selected_counts + bounded_knapsack(
        sizes, counts - selected_counts, budget - int(sizes @ selected_counts), seed
    )


def bounded_knapsack(
    sizes: np.ndarray, counts: np.ndarray, budget: int, seed: int = 0
) -> np.ndarray:
    """Return the count per size, up to ``counts``, whose total is closest to ``budget``. Ties go to the lower total.

    Counts are binary-split into bundles of 1, 2, 4 and so on. The DP table stores the first bundle to reach each sum.
    """
    max_sum = budget + min(budget, int(sizes.max(initial=0)))
    bundles = []
    for size_index in (
        np.random.default_rng(seed % 2**32).permutation(len(sizes)).tolist()
    ):
        remaining = min(int(counts[size_index]), max_sum // int(sizes[size_index]))
        bundle_size = 1
        while remaining:
            bundles.append((size_index, min(bundle_size, remaining)))
            remaining = remaining - min(bundle_size, remaining)
            bundle_size = 2 * bundle_size

    backpointers = np.full(max_sum + 1, -1, np.int32)
    backpointers[0] = len(bundles)
    for bundle_index, (size_index, count) in enumerate(bundles):
        if backpointers[budget] >= 0:
            break
        weight = count * sizes[size_index]
        backpointers[weight:][
            (backpointers[:-weight] >= 0) & (backpointers[weight:] < 0)
        ] = bundle_index

    reachable_sums = np.flatnonzero(backpointers >= 0)
    selected_counts = np.zeros_like(counts)
    remaining_sum = reachable_sums[np.argmin(np.abs(reachable_sums - budget))]
    while remaining_sum:
        size_index, count = bundles[backpointers[remaining_sum]]
        selected_counts[size_index] += count
        remaining_sum -= count * sizes[size_index]
    return selected_counts


def _source_key() -> Column:
    """Encode the source as a null-safe join key."""
    return F.to_json(F.array(F.col("source").cast("string"))).alias("source")


def _compute_token_targets(
    sources_df: DataFrame, budget_share: float, max_passes: int
) -> DataFrame:
    """Compute targets by water-filling: increase tokens per unit weight until uncapped sources use up the budget."""
    cap = F.col("source_size") * max_passes
    tokens_per_weight = 0.0
    while True:
        is_capped = cap <= tokens_per_weight * F.col("weight")
        remaining_budget = budget_share * F.sum("source_size") - F.sum(
            F.when(is_capped, cap).otherwise(0)
        )
        [next_tokens_per_weight] = sources_df.agg(
            F.try_divide(remaining_budget, F.sum(F.when(~is_capped, F.col("weight"))))
        ).first()
        if (
            next_tokens_per_weight is None
            or next_tokens_per_weight <= tokens_per_weight
        ):
            return sources_df.select(
                "source",
                "source_size",
                F.least(cap, tokens_per_weight * F.col("weight")).alias("target"),
            )
        tokens_per_weight = next_tokens_per_weight


def _find_sampling_cutoffs(
    hashes_df: DataFrame, quotas_df: DataFrame, scratch: Scratch
) -> DataFrame:
    """Find the cutoff hash, ``last_ticket``, for each quota.

    If only some of the rows sharing that hash fit within the quota, ``tied_winners`` is the number to sample.
    """

    def find_cutoff_rows(counts_df: DataFrame, order_col: str) -> DataFrame:
        preceding_count = F.sum("count").over(
            Window.partitionBy(*LENGTH_KEY).orderBy(order_col)
        ) - F.col("count")
        return counts_df.withColumn("quota", F.col("quota") - preceding_count).where(
            "quota BETWEEN 1 AND count"
        )

    bucketed_df = hashes_df.withColumn("slice", F.shiftright("ticket", 64 - SLICE_BITS))
    bucket_key = [*LENGTH_KEY, "slice"]
    cutoff_buckets_df = find_cutoff_rows(
        bucketed_df.groupBy(*bucket_key)
        .count()
        .join(quotas_df.where("quota > 0"), LENGTH_KEY),
        "slice",
    )
    candidates_df = bucketed_df.join(
        scratch.keep(cutoff_buckets_df.select(*bucket_key, "quota")), bucket_key
    )
    cutoffs_df = find_cutoff_rows(
        candidates_df.groupBy(*LENGTH_KEY, "quota", "ticket").count(), "ticket"
    )
    return cutoffs_df.selectExpr(
        *LENGTH_KEY, "ticket AS last_ticket", "quota % count AS tied_winners"
    )


def _compute_quotas(histogram: pd.DataFrame, seed: int) -> pd.DataFrame:
    """Compute the full ``passes`` and the ``quota`` of extra documents to sample for each length in one source."""
    histogram = histogram.sort_values("size").assign(passes=0, quota=0)
    if source_size := int(histogram["source_size"].iloc[0]):
        passes, budget = divmod(round(histogram["target"].iloc[0]), source_size)
        is_nonempty = histogram["size"] > 0
        sizes, counts = histogram.loc[is_nonempty, ["size", "count"]].to_numpy().T
        histogram.loc[is_nonempty, "passes"] = passes
        histogram.loc[is_nonempty, "quota"] = fit_budget(sizes, counts, budget, seed)
    return histogram.drop(columns="count")
