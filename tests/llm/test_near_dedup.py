"""Tests for near-duplicate grouping and set sketches, with an all-pairs brute-force reference."""

import random
from itertools import combinations

import numpy as np
import pytest

from starcast.llm import jobs, jobs_sql, near_dedup, set_sketch
from starcast.llm.near_dedup import near_duplicates
from tests.llm.support import documents, random_text, split_words
from tests.support import assert_matches_sql, assert_same_rows


def brute_force(rows) -> list[tuple]:
    shingle_sets = [
        {tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))}
        - {()}
        for words in (split_words(text) for _, text in rows)
    ]
    groups = [{i} for i in range(len(rows))]
    valid_indices = [
        i
        for i, (doc_id, _) in enumerate(rows)
        if shingle_sets[i] and doc_id is not None
    ]
    for a, b in combinations(valid_indices, 2):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        if b not in groups[a] and 100 * overlap >= 75 * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        ):
            for member in (merged := groups[a] | groups[b]):
                groups[member] = merged
    group_ids = [min(rows[member][0] for member in group) for group in groups]
    return [
        (row[0], len(shingles), group_id, row[0] == group_id)
        for row, shingles, group_id in zip(rows, shingle_sets, group_ids)
    ]


def apply_random_edits(text: str, seed: int, n_edits: int) -> str:
    rng, words = random.Random(seed), text.split()
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = f"edit{rng.random()}"
    return " ".join(words)


def build_sketches(*hash_sets: np.ndarray) -> np.ndarray:
    return set_sketch.sketch_sets(
        np.concatenate(hash_sets), np.cumsum([0, *map(len, hash_sets)])
    )


@pytest.fixture
def tried(monkeypatch) -> list[int]:
    """Record the number of candidate pairs verified in each batch."""
    pair_counts = []
    original_links = near_dedup._SimilarityVerifier.links

    def links_spy(self, pairs):
        pair_counts.append(pairs.count())
        return original_links(self, pairs)

    monkeypatch.setattr(near_dedup._SimilarityVerifier, "links", links_spy)
    return pair_counts


def test_job_matches_sql(spark, medium_dir):
    result_df = jobs.near_duplicate_groups(spark, medium_dir)
    assert_matches_sql(result_df, medium_dir, jobs_sql.NEAR_DUPLICATE_GROUPS)


def test_large_buckets_verify_about_one_pair_per_document(spark, tried):
    texts = [random_text(1, 50)] * 500
    texts += [
        apply_random_edits(random_text(2, 150), seed, 3) for seed in range(500)
    ] + [random_text(2, 150)]
    texts += [
        f"{random_text(3, 70)} {random_text(10 + seed, 30)}" for seed in range(500)
    ]
    assert (
        near_duplicates(documents(spark, enumerate(texts))).filter("kept").count()
        == 502
    )
    assert sum(tried) < 1_100


def test_large_buckets_without_pivot_matches_avoid_all_pairs_comparison(
    spark, tried, monkeypatch
):
    original_pivot_pairs = near_dedup._pivot_pairs
    monkeypatch.setattr(
        near_dedup, "_pivot_pairs", lambda *args: original_pivot_pairs(*args).limit(0)
    )
    texts = [
        apply_random_edits(random_text(2 + seed % 2, 150), seed, 1)
        for seed in range(1_200)
    ]
    deduplicated_df = near_duplicates(documents(spark, enumerate(texts))).filter("kept")
    assert_same_rows(deduplicated_df.select("doc_id"), [(0,), (1,)])
    assert sum(tried) < 4 * len(texts)


def test_empty_input_returns_no_rows(spark):
    assert near_duplicates(documents(spark, [])).isEmpty()


def test_merged_sketches_equal_sketch_of_union():
    hashes = np.random.default_rng(0).integers(0, 2**64, 900, np.uint64)
    a, b, union, empty = build_sketches(hashes[:600], hashes[300:], hashes, hashes[:0])
    assert (set_sketch.merge(a, b) == union).all() and (
        set_sketch.merge(a, empty) == a
    ).all()


@pytest.mark.parametrize("only_a, only_b", [(50, 50), (0, 100), (250, 30)])
def test_register_collisions_and_estimates_follow_jaccard_similarity(only_a, only_b):
    unions = np.random.default_rng(1).integers(0, 2**64, (400, 400), np.uint64)
    a = build_sketches(*unions[:, : 400 - only_b])
    b = build_sketches(*unions[:, only_a:])
    jaccard = 1 - (only_a + only_b) / 400
    std_error = np.sqrt(jaccard * (1 - jaccard) / set_sketch.NUM_REGISTERS)
    assert (a == b).mean(axis=1).std() == pytest.approx(std_error, rel=0.15)
    assert (a == b).reshape(-1, 5).all(axis=1).mean() == pytest.approx(
        jaccard**5, abs=0.01
    )
    cardinalities = np.full(400, 400 - only_b), np.full(400, 400 - only_a)
    estimates = set_sketch.JointLikelihood(a, b, *cardinalities).estimate()
    assert np.sqrt(np.mean((estimates - jaccard) ** 2)) < 1.1 * std_error
