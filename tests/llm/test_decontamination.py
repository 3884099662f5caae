"""Tests for phrase and proximity search in the positional index, with a brute-force reference."""

import re

import pytest

from starcast.llm import jobs, jobs_sql
from starcast.llm.decontamination import PositionalIndex, find_contamination
from tests.llm.support import ascii_lower, documents
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    create_df,
    recorded_plans,
)

BENCHMARK_SCHEMA = "item_id long, text string"


def tokenize_words(text: str | None) -> tuple[str, ...]:
    return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text)))


def brute_force(rows, items, ngram_size: int) -> list[tuple]:
    item_ids_by_ngram = {}
    for item_id, text in items:
        words = tokenize_words(text)
        for start in range(max(len(words) - ngram_size + 1, 1) if words else 0):
            item_ids_by_ngram.setdefault(words[start : start + ngram_size], set()).add(
                item_id
            )
    results = []
    for doc_id, text in rows:
        words = tokenize_words(text)
        matched_positions = set()
        matched_item_ids = set()
        for size in set(map(len, item_ids_by_ngram)):
            for start in range(len(words) - size + 1):
                if item_ids := item_ids_by_ngram.get(words[start : start + size]):
                    matched_positions.update(range(start, start + size))
                    matched_item_ids |= item_ids
        results.append(
            (
                doc_id,
                len(words),
                len(matched_positions),
                sorted(matched_item_ids - {None}),
            )
        )
    return results


def test_job_matches_sql_without_python_on_executors(spark, medium_dir):
    with recorded_plans() as plans:
        result_df = jobs.benchmark_contamination(spark, medium_dir)
    assert_matches_sql(result_df, medium_dir, jobs_sql.BENCHMARK_CONTAMINATION)
    assert len(plans) > 3 and not re.search(
        "Python|Pandas|Arrow|ExistingRDD", "".join(plans)
    )


@pytest.mark.parametrize("rows, items", [([], [(1, "a b")]), ([(1, "a b")], [])])
def test_handles_empty_corpus_or_benchmark(spark, rows, items):
    result_df = find_contamination(
        documents(spark, rows), create_df(spark, items, BENCHMARK_SCHEMA)
    )
    assert_same_rows(result_df.drop("text_hash"), brute_force(rows, items, 10))


def test_saved_index_supports_proximity_search(spark, tmp_path):
    rows = [
        (1, "so the rare fox ran off"),
        (2, "the rare brown fox ran"),
        (3, "the rare big brown fox ran"),
        (4, "the fox ran, the fox ran"),
    ]
    PositionalIndex.build(documents(spark, rows), str(tmp_path / "index"))
    index = PositionalIndex.load(spark, str(tmp_path / "index"))
    matches_df = index.matches(
        create_df(spark, [(7, "The rare fox ran.")], BENCHMARK_SCHEMA), slop=1
    )
    assert_same_rows(matches_df, [(1, 7, 1, 5, 0), (2, 7, 0, 4, 1)])
