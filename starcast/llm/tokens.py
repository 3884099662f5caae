"""Tokenize documents and split them into pieces that fit in a training sequence."""

import os
import string
from collections.abc import Iterator
from itertools import batched
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer, pre_tokenizers

from starcast.llm.arrays import (
    build_byte_lookup,
    to_bytes_and_offsets,
    counts_to_offsets,
    ragged_indices,
    slices,
)
from starcast.llm.frames import select_keyed_text

SEQUENCE_TOKENS = 1024
END_OF_DOCUMENT = 2

_PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"
_WORDS_PER_CALL = 1_000


def default_tokenizer_path() -> str:
    """Return the path of the byte-level BPE vocabulary in ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def tokenize_documents(
    documents: DataFrame,
    tokenizer_path: str | None = None,
    capacity: int = SEQUENCE_TOKENS,
    end_id: int = END_OF_DOCUMENT,
) -> DataFrame:
    """Tokenize documents into rows of ``doc_id``, ``piece``, ``start``, ``length`` and ``ids``.

    ``end_id`` is appended to every document, so null or empty text yields only that token. Only
    documents longer than ``capacity`` are split; the first piece holds the remainder and the rest
    are full. ``ids`` holds little-endian uint32 values. Rows with null or duplicate ids are still
    tokenized. The tokenizer file is read on the driver, so executors do not need a copy.
    """
    tokenizer_json = Path(tokenizer_path or default_tokenizer_path()).read_text(
        encoding="utf-8"
    )

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        tokenizer = Tokenizer.from_str(tokenizer_json)
        for batch in batches:
            for chunk, token_ids, offsets in _encode(tokenizer, batch["text"]):
                terminated_ids = np.insert(token_ids, offsets[1:], end_id)
                yield _pieces(
                    batch["doc_id"][chunk],
                    terminated_ids,
                    np.diff(offsets) + 1,
                    capacity,
                )
            pa.default_memory_pool().release_unused()

    return (
        select_keyed_text(documents)
        .select("doc_id", "text")
        .mapInArrow(tokenize_partition, _PIECE_SCHEMA)
    )


def _encode(
    tokenizer: Tokenizer, texts: pa.Array
) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Yield each slice of ``texts`` with its flattened token ids and per-text offsets.

    Most words in a batch are duplicates, so each distinct word is tokenized only once.
    """
    chunks = list(slices(texts))
    words_by_chunk, offsets_by_chunk = zip(
        *(_pre_tokenize(tokenizer, texts[chunk]) for chunk in chunks)
    )
    dict_encoded = pa.concat_arrays(words_by_chunk).dictionary_encode()
    id_batches = [pa.array([], pa.list_(pa.uint32()))]
    for word_batch in batched(dict_encoded.dictionary.to_numpy(False), _WORDS_PER_CALL):
        encodings = tokenizer.encode_batch_fast(word_batch, add_special_tokens=False)
        id_batches.append(
            pa.array([encoding.ids for encoding in encodings], id_batches[0].type)
        )
    ids_by_word = pa.concat_arrays(id_batches)
    chunk_starts = counts_to_offsets([len(words) for words in words_by_chunk])
    for chunk, word_offsets, start, end in zip(
        chunks, offsets_by_chunk, chunk_starts, chunk_starts[1:]
    ):
        token_ids = ids_by_word.take(dict_encoded.indices[start:end])
        yield chunk, token_ids.values.to_numpy(), token_ids.offsets.to_numpy()[
            word_offsets
        ].astype(np.int64)


def _pre_tokenize(tokenizer: Tokenizer, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts at guaranteed token boundaries; return the segments and per-text offsets.

    A byte-level tokenizer always starts a new token at a space or line feed after a visible
    character, and at a full stop or comma after a letter. Texts are not split for other tokenizers.
    """
    data, text_starts = to_bytes_and_offsets(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    pre_tokenizer = tokenizer.pre_tokenizer
    is_byte_level = (
        isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and tokenizer.normalizer is None
    )
    if is_byte_level and pre_tokenizer.use_regex and not pre_tokenizer.add_prefix_space:
        prev2 = data[:-2]
        prev = data[1:-1]
        current = data[2:]
        # Two-byte UTF-8 characters from U+00C0 up are never whitespace.
        after_visible = (prev2 >= 0xC3) & (prev2 <= 0xDF)
        after_visible |= (prev > 0x20) & (prev < 0x7F)
        after_letter = build_byte_lookup(string.ascii_letters.encode()).take(prev)
        is_boundary[2:-1] = after_visible & build_byte_lookup(b" \n").take(current)
        is_boundary[2:-1] |= after_letter & build_byte_lookup(b".,").take(current)
    is_boundary[text_starts] = True
    boundaries = np.flatnonzero(is_boundary)
    buffers = pa.py_buffer(boundaries.astype(np.int32)), pa.py_buffer(data)
    return pa.StringArray.from_buffers(len(boundaries) - 1, *buffers), np.searchsorted(
        boundaries, text_starts
    )


def _pieces(
    doc_ids: pa.Array, token_ids: np.ndarray, doc_lengths: np.ndarray, capacity: int
) -> pa.RecordBatch:
    n_pieces = -(-doc_lengths // capacity)
    doc_indices, piece_indices = ragged_indices(n_pieces)
    ends = (
        doc_lengths[doc_indices]
        - (n_pieces[doc_indices] - 1 - piece_indices) * capacity
    )
    starts = np.maximum(ends - capacity, 0)
    buffers = [
        None,
        pa.py_buffer(4 * counts_to_offsets(ends - starts)),
        pa.py_buffer(token_ids.astype("<u4")),
    ]
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "piece": piece_indices.astype(np.int32),
            "start": starts,
            "length": ends - starts,
            "ids": pa.Array.from_buffers(
                pa.large_binary(), len(piece_indices), buffers
            ).cast(pa.binary()),
        }
    )
