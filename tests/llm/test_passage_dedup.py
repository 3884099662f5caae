"""Tests for sparse suffix array passage deduplication against a brute-force n-gram reference."""

import random
import re
from collections import defaultdict
from itertools import groupby

import pytest

from starcast.llm import jobs
from starcast.llm.passage_dedup import deduplicate_passages
from tests.llm.support import documents, edge_case_rows, random_text, split_words
from tests.support import assert_same_rows


def brute_force(rows, min_words: int) -> list[tuple]:
    def extract_ngrams(text: str | None) -> list[str]:
        words = split_words(text)
        return [
            " ".join(words[i : i + min_words])
            for i in range(len(words) - min_words + 1)
        ]

    doc_ids_by_ngram = defaultdict(set)
    for doc_id, text in rows:
        for ngram in extract_ngrams(text):
            doc_ids_by_ngram[ngram] |= {doc_id} - {None}
    results = []
    for doc_id, text in rows:
        word_spans = [
            match.span() for match in re.finditer(r"[^\x20\x09-\x0D]+", text or "")
        ]
        states = [0] * len(word_spans)
        for i, ngram in enumerate(extract_ngrams(text)):
            if len(doc_ids_by_ngram[ngram]) > 1 and doc_id is not None:
                state = 1 if doc_id == min(doc_ids_by_ngram[ngram]) else 2
                states[i : i + min_words] = [
                    max(state, s) for s in states[i : i + min_words]
                ]
        spans, deduplicated_text = [], text or ""
        for state, group in groupby(zip(states, word_spans), key=lambda pair: pair[0]):
            group_spans = [word_span for _, word_span in group]
            if state:
                spans.append(
                    {
                        "start": group_spans[0][0],
                        "end": group_spans[-1][1],
                        "removed": state == 2,
                    }
                )
        for span in reversed(spans):
            if span["removed"]:
                deduplicated_text = (
                    deduplicated_text[: span["start"]]
                    + deduplicated_text[span["end"] :]
                )
        counts = len(states), len(states) - states.count(0), states.count(2)
        results.append((doc_id, *counts, spans, deduplicated_text))
    return results


def test_job_matches_brute_force(spark, medium_dir):
    rows = jobs.read_corpus_table(spark, medium_dir).select("doc_id", "text").collect()
    result_df = jobs.passage_dedup(spark, medium_dir)
    assert_same_rows(result_df.drop("has_repeats"), brute_force(rows, 50))


def test_handles_minimum_passage_length_and_edge_cases(spark):
    rows = [
        (
            i,
            f"{random_text(100 + i, i)} {random_text(i // 2, 49 + i // 2 % 2)} {random_text(200 + i, i % 3)}",
        )
        for i in range(24)
    ]
    rows += [*edge_case_rows(), (30, random_text(20_001, 70).upper().replace("É", "é"))]
    rows += [
        (31, random_text(20_003, 70)),
        (40, "spam " * 300),
        (41, "Spam\n" * 50),
        (42, "ham " * 300),
    ]
    expected = brute_force(rows, 50)
    assert [row[2:4] for row in expected[:4]] == [(0, 0), (0, 0), (50, 0), (50, 50)]
    assert_same_rows(deduplicate_passages(documents(spark, rows)), expected)


def test_empty_input_returns_no_rows(spark):
    assert deduplicate_passages(documents(spark, [])).isEmpty()
