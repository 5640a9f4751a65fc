"""Test word byte offsets against Python's built-in split. All texts are synthetic."""

from __future__ import annotations

import random
from itertools import pairwise, product

import pyarrow as pa

from pulselake.llm.word_ranges import (
    ROW_BYTES,
    SLICE_BYTES,
    WordOffsets,
    iter_word_slices,
)


def test_word_slices_match_builtin_split():
    rng = random.Random(1)
    texts = [rng.randbytes(rng.randint(0, 600)) for _ in range(2000)]
    texts += [b"long " * SLICE_BYTES, *[b""] * 20_000, b" \t\n", b"last"]
    actual = []
    for row_slice, words in iter_word_slices(pa.array([b"skipped", *texts])[1:]):
        assert (
            words.texts == texts[row_slice]
            and len(words.texts) <= SLICE_BYTES // ROW_BYTES
        )
        tokens = [words.data[start:end] for start, end in zip(words.starts, words.ends)]
        actual += [tokens[start:end] for start, end in pairwise(words.first)]
    assert actual == [text.split() for text in texts]


def test_hash_covers_whole_word_and_ignores_context():
    zeros = [b"\0" * length for length in range(20)]
    distinct_words = set(map(b"".join, product(zeros, (b"\0", b"x"), zeros)))
    distinct_words |= set(map(b"".join, product((b"abcdefgh", b"ijklmnop"), repeat=4)))
    sorted_words = sorted(distinct_words)
    hashes = WordOffsets(sorted_words).hashes().tolist()
    assert len(set(hashes)) == len(sorted_words)
    assert (
        WordOffsets([b"\n".join(reversed(sorted_words))]).hashes().tolist()
        == hashes[::-1]
    )


def test_windows_do_not_cross_text_boundaries():
    rows, positions = WordOffsets([b"a b c", b"", b"d", b"e f"]).windows(2)
    assert list(zip(rows, positions)) == [(0, 0), (0, 1), (3, 0)]
