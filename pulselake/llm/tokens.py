"""Tokenize documents and split the token ids into pieces that fit a training sequence."""

from __future__ import annotations

from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from pulselake.llm.corpus import sanitised_text

TOKEN_ID_DTYPE = np.dtype("<u4")
PIECE_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
PIECES_PER_BATCH = 1024
WORDS_PER_CALL = 64
# Control character that separates words encoded in a single tokenizer call.
WORD_SEPARATOR = "\x01"


def tokenize_and_split(
    docs: DataFrame,
    tokenizer_file: str,
    eos_id: int,
    piece_tokens: int = 4096,
    by_word: bool = False,
) -> DataFrame:
    """Tokenize each row's text, append ``eos_id``, and split the ids into pieces of at most ``piece_tokens``.

    Returns ``doc_id``, ``piece`` (zero-based), ``start`` (token offset), ``length`` and ``ids`` (little-endian 32-bit
    integers). A null or empty text produces one piece containing only ``eos_id``. Duplicate rows and rows with
    duplicate or null ids are each split independently. Other columns are ignored.

    ``tokenizer_file`` is a ``tokenizers`` JSON file on the submitting machine. If the tokenizer drops whitespace and
    never merges across it, ``by_word`` produces the same ids several times faster by encoding each distinct word in a
    batch only once.
    """
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    encode = _encode_by_word if by_word else _encode_full_texts

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = Tokenizer.from_str(tokenizer_json)
        eos_suffix = np.array([eos_id], TOKEN_ID_DTYPE)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        pieces = []
        for batch in batches:
            for doc_id, token_ids in zip(
                batch["doc_id"].to_pylist(), encode(tokenizer, batch["text"])
            ):
                ids = np.concatenate([token_ids, eos_suffix], dtype=TOKEN_ID_DTYPE)
                for piece_index, start in enumerate(range(0, len(ids), piece_tokens)):
                    piece = ids[start : start + piece_tokens]
                    pieces.append(
                        (doc_id, piece_index, start, len(piece), piece.tobytes())
                    )
                if len(pieces) >= PIECES_PER_BATCH:
                    yield _build_piece_batch(pieces)
                    pieces = []
        if pieces:
            yield _build_piece_batch(pieces)

    return docs.select(
        F.col("doc_id").cast("long"), sanitised_text().alias("text")
    ).mapInArrow(tokenize_batches, PIECE_SCHEMA)


def _build_piece_batch(pieces: list[tuple]) -> pa.RecordBatch:
    types = {
        "doc_id": pa.int64(),
        "piece": pa.int32(),
        "start": pa.int64(),
        "length": pa.int64(),
        "ids": pa.binary(),
    }
    return pa.record_batch(list(map(list, zip(*pieces))), schema=pa.schema(types))


def _encode_text(tokenizer: Tokenizer, text: str) -> np.ndarray:
    return np.array(
        tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids,
        TOKEN_ID_DTYPE,
    )


def _encode_full_texts(tokenizer: Tokenizer, texts: pa.Array) -> Iterator[np.ndarray]:
    return (_encode_text(tokenizer, text.as_py()) for text in texts)


def _encode_by_word(tokenizer: Tokenizer, texts: pa.Array) -> Iterator[np.ndarray]:
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten().dictionary_encode()
    word_indices = pa.ListArray.from_arrays(word_lists.offsets, words.indices)
    # Free the split words and their hash table, which are several times the size of the batch.
    del word_lists
    pa.default_memory_pool().release_unused()
    ids_by_word = _encode_words(tokenizer, words.dictionary)
    return (
        ids_by_word.take(indices.values).values.to_numpy() for indices in word_indices
    )


def _encode_words(tokenizer: Tokenizer, words: pa.Array) -> pa.ListArray:
    """Return each word's token ids. Words are encoded in batches, or individually if the separator is ambiguous."""
    separator_ids = _encode_text(tokenizer, WORD_SEPARATOR)
    ids = [np.empty(0, TOKEN_ID_DTYPE)]
    lengths = [np.zeros(1, np.int64)]
    for start in range(0, len(words), WORDS_PER_CALL):
        word_batch = words[start : start + WORDS_PER_CALL].to_pylist()
        batch_ids = _encode_text(tokenizer, f" {WORD_SEPARATOR} ".join(word_batch))
        is_separator = batch_ids == (
            separator_ids[0] if len(separator_ids) == 1 else -1
        )
        if np.count_nonzero(is_separator) == len(word_batch) - 1:
            ids.append(batch_ids[~is_separator])
            lengths.append(
                np.diff(np.flatnonzero(is_separator), prepend=-1, append=len(batch_ids))
                - 1
            )
        else:
            ids_by_word = [_encode_text(tokenizer, word) for word in word_batch]
            ids += ids_by_word
            lengths.append(np.array(list(map(len, ids_by_word))))
    return pa.ListArray.from_arrays(
        np.cumsum(np.concatenate(lengths), dtype=np.int32), np.concatenate(ids)
    )
