"""Test mixing targets against exact rational arithmetic and the knapsack solver against exhaustive search."""

from __future__ import annotations

from collections import Counter
from fractions import Fraction
from itertools import cycle, product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pulselake.llm import queries
from pulselake.llm.mixing import (
    bounded_knapsack,
    fit_budget,
    mix_sources,
    replicate_documents,
)
from tests.compare import assert_same_rows
from tests.llm.samples import (
    documents,
    build_edge_case_rows,
    generate_text,
    stored,
    words_of,
)


def compute_reference_targets(source_sizes: Counter) -> dict:
    weights = dict(
        zip(
            sorted(source_sizes, key=lambda source: (source is None, source)),
            cycle([3, 1, 2]),
        )
    )
    capped_targets = {}
    while True:
        remaining_budget = Fraction(3, 2) * source_sizes.total() - sum(
            capped_targets.values()
        )
        uncapped_weights = {
            source: weight
            for source, weight in weights.items()
            if source not in capped_targets
        }
        targets = {
            source: remaining_budget * weight / sum(uncapped_weights.values())
            for source, weight in uncapped_weights.items()
        }
        newly_capped = {
            source: 2 * source_sizes[source]
            for source in uncapped_weights
            if targets[source] > 2 * source_sizes[source]
        }
        if not newly_capped:
            return targets | capped_targets
        capped_targets |= newly_capped


def compute_source_sizes(rows: list[tuple]) -> Counter:
    source_sizes = Counter()
    for _, text, source in rows:
        source_sizes[source] += len(words_of(text))
    return source_sizes


def test_query_meets_every_target(spark, sample_dir):
    rows = stored(sample_dir, "documents", "doc_id", "text", "source")
    source_sizes = compute_source_sizes(rows)
    sampled_sizes = Counter()
    targets = compute_reference_targets(source_sizes)
    result = {
        row.doc_id: row for row in queries.source_mix(spark, sample_dir).collect()
    }
    assert len(result) == len(rows)
    for doc_id, text, source in rows:
        row = result[doc_id]
        assert row[1:4] == (
            len(words_of(text)),
            source_sizes[source],
            pytest.approx(float(targets[source])),
        )
        assert row.taken in (0, row.size, 2 * row.size)
        sampled_sizes[source] += row.taken
    for source, target in targets.items():
        reachable_sums = {int(target // source_sizes[source]) * source_sizes[source]}
        for size in (
            result[doc_id].size
            for doc_id, _, doc_source in rows
            if doc_source == source
        ):
            reachable_sums |= {total + size for total in reachable_sums}
        assert (
            abs(sampled_sizes[source] - target)
            <= min(abs(total - float(target)) for total in reachable_sums) + 1
            < target / 500
        )


def test_edge_case_rows(spark):
    rows = [*build_edge_case_rows(), (20, "", "blank")]
    targets = compute_reference_targets(compute_source_sizes(rows))
    mix = queries.training_mix(documents(spark, rows, clashing=True)).collect()
    assert_same_rows(
        [(row.document.doc_id, row.document.text, row.document.source) for row in mix],
        rows,
    )
    for row in mix:
        assert row.target == pytest.approx(float(targets[row.document.source]))
        assert 0 <= row.copies <= (2 if row.size else 0)


def test_sampling_of_duplicate_texts_depends_only_on_seed(spark):
    docs = documents(
        spark,
        [
            *((n, generate_text(0, 10), "hot") for n in range(600)),
            (600, generate_text(1, 2000), "unweighted"),
        ],
    )
    weights = spark.createDataFrame(
        [("hot", 1.0), ("absent", 5.0)], "source string, weight double"
    )

    def sample_doc_ids(df, seed: int) -> list[int]:
        return sorted(
            row.doc_id
            for row in replicate_documents(
                mix_sources(df, weights, 0.25, seed=seed)
            ).collect()
        )

    sampled_ids = sample_doc_ids(docs, 1)
    assert len(set(sampled_ids)) == len(sampled_ids) == 200 and 600 not in sampled_ids
    assert (
        sampled_ids == sample_doc_ids(docs.repartition(3), 1) != sample_doc_ids(docs, 2)
    )


@pytest.mark.parametrize("share", [0.1, 0.37, 1.99])
def test_quota_cutoff_can_split_duplicate_rows(spark, share):
    docs = documents(
        spark, [(n % 4, generate_text(n % 4, 10)) for n in range(100)], clashing=True
    )
    mix = mix_sources(
        docs,
        spark.createDataFrame([("web", 1.0)], "source string, weight double"),
        share,
    )
    copy_counts = [row.copies for row in mix.collect()]
    assert (
        len(copy_counts) == 100
        and sum(copy_counts) == round(100 * share)
        and max(copy_counts) - min(copy_counts) == 1
    )


def test_plan_has_no_window_or_hash_shuffle_for_distinct_documents(spark, sample_dir):
    mixed = replicate_documents(
        queries.training_mix(spark.read.parquet(f"{sample_dir}/documents.parquet"))
    )
    plan = mixed._jdf.queryExecution().executedPlan().toString()
    assert "Window" not in plan and "hashpartitioning" not in plan


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    st.dictionaries(st.integers(1, 40), st.integers(0, 5), max_size=4),
    st.integers(0, 200),
)
def test_knapsack_finds_sum_closest_to_budget(counts_by_size, budget):
    sizes = np.array(list(counts_by_size), int)
    counts = np.array(list(counts_by_size.values()), int)
    selected_counts = bounded_knapsack(sizes, counts, budget)
    reachable_sums = {
        int(sizes @ np.array(choice, int))
        for choice in product(*(range(count + 1) for count in counts))
    }
    assert (selected_counts <= counts).all() and sizes @ selected_counts == min(
        reachable_sums, key=lambda total: (abs(total - budget), total)
    )


def test_fits_large_budget_exactly_and_preserves_length_distribution():
    sizes = np.arange(50, 20_000)
    counts = 10**12 // sizes**2
    budget = int(sizes @ counts) // 3 + 1
    selected_counts = fit_budget(sizes, counts, budget)
    assert sizes @ selected_counts == budget and np.allclose(
        selected_counts / counts, 1 / 3, atol=0.01
    )


def test_empty_table(spark):
    assert queries.training_mix(documents(spark, [])).collect() == []
