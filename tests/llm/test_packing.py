"""Test token chunks against direct tokenizer output and the bin-packing reduction against exhaustive search."""

from __future__ import annotations

import math
import os
import zlib
from collections import defaultdict
from functools import cache

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from pulselake.llm import queries
from pulselake.llm.packing import (
    assemble_sequences,
    best_fit_decreasing,
    pack_lengths,
    pack_pieces,
    reduce_instance,
)
from pulselake.llm.tokens import tokenize_and_split
from tests.compare import assert_same_rows
from tests.llm.samples import documents, build_edge_case_rows, stored


def get_tokenizer_path(name: str = queries.TOKENIZER_FILE) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def compute_reference_chunks(
    rows: list[tuple], tokenizer_path: str, chunk_size: int = 4096
) -> list[tuple]:
    tokenizer = Tokenizer.from_file(tokenizer_path)
    chunks = []
    for doc_id, text, *_ in rows:
        token_ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        doc_chunks = [
            (start, token_ids[start : start + chunk_size])
            for start in range(0, len(token_ids), chunk_size)
        ]
        chunks += [
            (doc_id, start // chunk_size, start, len(chunk), chunk.tobytes())
            for start, chunk in doc_chunks
        ]
    return chunks


def validate_and_count_sequences(rows, capacity: int) -> int:
    sequence_lengths = defaultdict(int)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


@cache
def fewest_bins(
    items: tuple[int, ...], capacity: int, rooms: tuple[int, ...] = ()
) -> int:
    if not items:
        return len(rooms)
    placements = [
        (*rooms[:i], free_space - items[0], *rooms[i + 1 :])
        for i, free_space in enumerate((*rooms, capacity))
    ]
    return min(
        fewest_bins(items[1:], capacity, tuple(sorted(placement)))
        for placement in placements
        if min(placement) >= 0
    )


def test_query_packs_all_chunks_near_optimally(spark, sample_dir):
    rows = queries.packed_sequences(spark, sample_dir).collect()
    chunks = compute_reference_chunks(
        stored(sample_dir, "documents", "doc_id", "text"), get_tokenizer_path()
    )
    assert_same_rows(
        [row[:5] for row in rows],
        [(*chunk[:4], zlib.crc32(chunk[4])) for chunk in chunks],
    )
    assert (
        validate_and_count_sequences(rows, 4096)
        <= math.ceil(sum(row.length for row in rows) / 4096) + 1
    )


@pytest.mark.parametrize(
    ("name", "by_word"), [(queries.TOKENIZER_FILE, True), ("byte_bpe_50k.json", False)]
)
def test_edge_case_rows_round_trip(spark, name, by_word):
    chunks = tokenize_and_split(
        documents(spark, build_edge_case_rows(), clashing=True),
        get_tokenizer_path(name),
        1,
        500,
        by_word,
    )
    packed = pack_pieces(
        chunks.selectExpr("*", "'other' AS number", "'other' AS offset"),
        500,
        shard_pieces=100,
    )
    expected = compute_reference_chunks(
        build_edge_case_rows(), get_tokenizer_path(name), 500
    )

    assert_same_rows(packed.select(chunks.columns), expected)
    validate_and_count_sequences(packed.collect(), 500)
    unpacked = [
        (doc_id, bytes(row.ids[4 * start : 4 * end]))
        for row in assemble_sequences(packed).collect()
        for doc_id, start, end in zip(row.doc_ids, row.offsets, [*row.offsets[1:], 500])
    ]
    assert_same_rows(unpacked, [(chunk[0], chunk[4]) for chunk in expected])


@settings(max_examples=500, deadline=None, database=None, derandomize=True)
@given(st.lists(st.integers(1, 30) | st.integers(7, 14), max_size=9))
def test_reduction_preserves_optimal_bin_count(items):
    fixed_bins, remaining_counts = reduce_instance(
        np.bincount(np.array(items, int), minlength=31)
    )
    remaining_items = np.repeat(np.arange(31), remaining_counts).tolist()
    assert sorted(
        [*remaining_items, *(item for bin_items in fixed_bins for item in bin_items)]
    ) == sorted(items)
    assert all(sum(bin_items) <= 30 for bin_items in fixed_bins)
    assert len(fixed_bins) + fewest_bins(tuple(remaining_items), 30) == fewest_bins(
        tuple(sorted(items)), 30
    )


def test_reduction_fixes_bins_of_one_two_and_three_items():
    fixed_bins, remaining_counts = reduce_instance(
        np.bincount([99, 70, 30, 40, 31, 28], minlength=101)
    )
    assert fixed_bins == [[99], [70, 30], [40, 31, 28]] and not remaining_counts.any()


def test_best_fit_selects_fullest_bin():
    assert best_fit_decreasing(np.bincount([12, 10, 9, 1], minlength=21)) == [
        [12],
        [10, 9, 1],
    ]
    assert len(pack_lengths(np.full(1000, 3), 30)) == 100


def test_rejects_oversized_and_null_length_chunks(spark):
    with pytest.raises(ValueError, match="2 pieces"):
        pack_pieces(spark.createDataFrame([(11,), (None,), (10,)], "length int"), 10)


def test_empty_table(spark):
    assert queries.packing_layout(documents(spark, [])).collect() == []
