"""Tests for tokenization and sequence packing: lossless round trips and swap optimisation."""

import math
import random
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from starcast.llm import jobs
from starcast.llm.packing import (
    best_fit,
    minimise_bins,
    improve_by_swaps,
    pack_pieces,
    assemble_sequences,
)
from starcast.llm.tokens import default_tokenizer_path, tokenize_documents
from tests.llm.support import documents, edge_case_rows
from tests.support import assert_same_rows, create_df


def reference_chunks(
    rows, tokenizer_path: str | None = None, capacity: int = 1024
) -> list[tuple]:
    tokenizer = Tokenizer.from_file(tokenizer_path or default_tokenizer_path())
    chunks = []
    for doc_id, text in rows:
        token_ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4"
        )
        end_offsets = list(range(len(token_ids), 0, -capacity))[::-1]
        for i, (start, end) in enumerate(zip([0, *end_offsets], end_offsets)):
            chunks.append(
                (doc_id, i, start, end - start, token_ids[start:end].tobytes())
            )
    return chunks


def validate_and_count_sequences(packed_df, capacity: int = 1024) -> int:
    chunks_pdf = (
        packed_df.select("sequence_id", "offset", "length")
        .toPandas()
        .sort_values("offset")
    )
    end_offsets = chunks_pdf.groupby("sequence_id").length.cumsum()
    assert (
        end_offsets - chunks_pdf.length == chunks_pdf.offset
    ).all() and end_offsets.max() <= capacity
    return chunks_pdf.sequence_id.nunique()


def test_job_preserves_tokens_with_near_optimal_sequence_count(spark, medium_dir):
    rows = jobs.read_corpus_table(spark, medium_dir).select("doc_id", "text").collect()
    expected = [(*chunk[:4], zlib.crc32(chunk[4])) for chunk in reference_chunks(rows)]
    packed_df = jobs.packed_pieces(spark, medium_dir)
    assert_same_rows(packed_df.drop("sequence_id", "offset"), expected)
    assert (
        validate_and_count_sequences(packed_df)
        <= 1.01 * sum(chunk[3] for chunk in expected) / 1024
    )


@pytest.mark.parametrize("vocabulary", ["byte_bpe_50k", "word_bpe_49k"])
def test_edge_cases_match_full_text_tokenization(spark, vocabulary):
    parts = [*"aZ é1.,'\n\t\r  \u0085😀語", " ", "  ", "'s", "word", "<|endoftext|>"]
    rows = [
        (i, "".join(random.Random(i).choices(parts, k=i))) for i in range(300)
    ] + edge_case_rows()
    path = default_tokenizer_path().replace("byte_bpe_50k", vocabulary)
    assert_same_rows(
        tokenize_documents(documents(spark, rows), path, 64),
        reference_chunks(rows, path, 64),
    )


def test_sequences_from_multiple_pools_contain_each_chunk_at_its_offset(spark):
    rows = [(i, " a" * (i % 70)) for i in range(300)] + edge_case_rows()[4:]
    chunks_df = tokenize_documents(documents(spark, rows), capacity=32)
    colliding_cols = dict.fromkeys(
        ["piece_no", "pool", "row", "offset", "sequence_id"], lit("mine")
    )
    packed_df = pack_pieces(
        chunks_df.withColumns(colliding_cols), capacity=32, pool_pieces=60
    )
    assert_same_rows(
        packed_df.select(*chunks_df.columns), reference_chunks(rows, capacity=32)
    )
    sequences_by_id = dict(
        assemble_sequences(packed_df).select("sequence_id", "ids").collect()
    )
    assert len(sequences_by_id) == validate_and_count_sequences(packed_df, 32)
    for row in packed_df.collect():
        assert (
            sequences_by_id[row.sequence_id][4 * row.offset :].startswith(row.ids)
            and row.pool == "mine"
        )


def test_null_length_and_oversized_chunks_get_separate_sequences(spark):
    rows = [(1, 0, None), (2, None, 99), (None, 0, 3), (None, 0, 3)]
    packed_df = pack_pieces(
        create_df(spark, rows, "doc_id long, piece int, length long"), capacity=8
    )
    assert_same_rows(
        packed_df.select("length", "offset"), [(None, 0), (99, 0), (3, 0), (3, 3)]
    )
    assert packed_df.select("sequence_id").distinct().count() == 3


def test_empty_input_returns_no_rows(spark):
    assert pack_pieces(tokenize_documents(documents(spark, []))).isEmpty()


def test_swaps_use_fewer_bins_than_best_fit():
    assert len(best_fit([4, 4, 3, 3, 3, 3], 10)) == 3
    assert len(improve_by_swaps([[4, 4], [3, 3, 3], [3]], 10)) == 2
    lengths = random.Random(0).choices(range(200, 520), k=3_000)
    baseline_bins = best_fit(sorted(lengths, reverse=True), 1024)
    assert (
        len(minimise_bins(lengths, 1024))
        < 1.02 * sum(lengths) / 1024
        < 0.99 * len(baseline_bins)
    )


@settings(max_examples=200, deadline=None, derandomize=True, database=None)
@given(st.lists(st.integers(1, 40), max_size=60))
def test_swaps_preserve_chunks_and_never_decrease_sum_of_squared_loads(lengths):
    baseline_bins = best_fit(lengths, 40)
    bins = improve_by_swaps(baseline_bins, 40)
    assert sorted(sum(bins, [])) == sorted(lengths) and all(
        0 < sum(items) <= 40 for items in bins
    )
    assert math.ceil(sum(lengths) / 40) <= len(bins) <= len(baseline_bins)
    assert sum(sum(items) ** 2 for items in bins) >= sum(
        sum(items) ** 2 for items in baseline_bins
    )
