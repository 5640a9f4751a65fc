"""Represent the words in a batch of texts as byte ranges, to avoid creating a Python object per word."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Texts are processed in slices whose arrays fit in the CPU cache. Each row adds ROW_BYTES, even if its text is empty.
SLICE_BYTES = 1 << 18
ROW_BYTES = 32
# Words are hashed in blocks of eight bytes. BLOCK_MASKS[n] keeps the first n bytes of a block.
BLOCK_BYTES = 8
BLOCK_MASKS = np.array([256**n - 1 for n in range(BLOCK_BYTES + 1)], np.uint64)


class WordOffsets:
    """Byte offsets of words delimited by ASCII whitespace, indexed consecutively across all ``texts``.

    Word ``n`` is ``data[starts[n]:ends[n]]``. Text ``row`` begins at byte ``text_starts[row]`` and contains the words
    from ``first[row]`` up to, but excluding, ``first[row + 1]``.
    """

    def __init__(self, texts: list[bytes]) -> None:
        self.texts = texts
        self.data = b" ".join([b"", *texts, b" " * BLOCK_BYTES])
        self.text_starts = np.cumsum(np.array([0, *map(len, texts)]) + 1)
        byte_values = np.frombuffer(self.data, np.uint8)
        is_space = (byte_values == 0x20) | (
            (byte_values >= 0x09) & (byte_values <= 0x0D)
        )
        boundaries = np.flatnonzero(is_space[1:] != is_space[:-1])
        self.starts = boundaries[0::2] + 1
        self.ends = boundaries[1::2] + 1
        self.first = np.searchsorted(self.starts, self.text_starts)

    def hashes(self) -> np.ndarray:
        """Return an unsigned 64-bit hash of each word, computed over all its bytes."""
        lengths = self.ends - self.starts
        hashes = self._block_hashes(self.starts, lengths)
        long_words = np.flatnonzero(lengths > BLOCK_BYTES)
        group_indices, block_indices = _expand_group_indices(
            (lengths[long_words] - 1) // BLOCK_BYTES
        )
        words = long_words[group_indices]
        offsets = (block_indices + 1) * BLOCK_BYTES
        np.add.at(
            hashes,
            words,
            self._block_hashes(self.starts[words] + offsets, lengths[words] - offsets),
        )
        return hashes

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the row index and in-text word offset of each sliding window of ``width`` words within a text."""
        return _expand_group_indices(np.maximum(np.diff(self.first) - width + 1, 0))

    def _block_hashes(self, starts: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        """Hash each block with the number of bytes ``remaining`` in its word, which encodes the block's position."""
        blocks = np.ndarray(
            len(self.data) - BLOCK_BYTES + 1, "<u8", self.data, strides=1
        )[starts]
        blocks &= BLOCK_MASKS.take(remaining, mode="clip")
        return _mix64(_mix64(blocks) + remaining.view(np.uint64))


def iter_word_slices(texts: pa.Array) -> Iterator[tuple[slice, WordOffsets]]:
    """Split non-null binary ``texts`` into slices of whole rows with their word offsets. Always yields at least one."""
    slice_ids = (
        np.cumsum(pc.binary_length(texts).to_numpy().astype(np.int64) + ROW_BYTES)
        // SLICE_BYTES
    )
    for start, end in pairwise(
        [0, *(np.flatnonzero(np.diff(slice_ids)) + 1).tolist(), len(texts)]
    ):
        yield slice(start, end), WordOffsets(
            texts[start:end].to_numpy(zero_copy_only=False).tolist()
        )


def _expand_group_indices(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand the group sizes in ``counts`` into each element's group index and its offset within that group."""
    offsets = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    return np.repeat(np.arange(len(counts)), counts), offsets


def _mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser in place. It is bijective, and each input bit affects every output bit."""
    for shift, multiplier in (30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB):
        values ^= values >> shift
        values *= np.uint64(multiplier)
    values ^= values >> 31
    return values
