"""Tests for exact-duplicate detection and text diffs using Merkle tree fingerprints."""

from pyspark.sql.functions import col

from starcast.llm.merkle import (
    LEVELS,
    compare_texts,
    compare_trees,
    diff_fingerprints,
    find_exact_duplicates,
    fingerprint_documents,
    merkle_tree,
)
from tests.llm.support import documents, edge_case_rows, random_text, sentences
from tests.support import assert_same_rows, create_df

PARAGRAPHS = [sentences(seed, 3) + "\n" for seed in range(200)]


def test_root_hashes_match_only_for_identical_texts(spark):
    texts = [
        "a. b.",
        "a. b.",
        "b. a.",
        "a.\nb.",
        "a.\n\nb.",
        "a. b. ",
        "A. b.",
        "\n",
        ".",
        "..",
    ]
    rows = [*enumerate(texts), *edge_case_rows()]
    expected = []
    for doc_id, text in rows:
        ids = [
            other_id
            for other_id, other_text in rows
            if (other_text or "") == (text or "")
        ]
        expected.append((doc_id, min(set(ids) - {None}, default=None), len(ids)))
    assert_same_rows(
        find_exact_duplicates(fingerprint_documents(documents(spark, rows))).drop(
            "root"
        ),
        expected,
    )


def test_every_tree_level_covers_full_text(spark):
    rows = [
        *edge_case_rows(),
        (1, f"  {random_text(1, 900)} "),
        (2, "x" * 1_000),
        (3, " " * 1_000),
    ]
    trees_df = documents(spark, rows).select("n_chars", merkle_tree(col("text")))
    for n_chars, tree in trees_df.collect():
        assert {sum(node.chars for node in tree[level]) for level in LEVELS} == {
            n_chars or 0
        }


def test_diff_locates_edits_and_few_sections_change(spark):
    prefix = "".join(PARAGRAPHS[:80])
    suffix = "".join(PARAGRAPHS[81:])
    inserted_text = "Quite néw. "
    original_text = prefix + PARAGRAPHS[80] + suffix
    old_df = fingerprint_documents(
        documents(spark, [(doc_id, original_text) for doc_id in (1, 2, 3, 3, None)])
    )
    rows = [
        (1, prefix + inserted_text + PARAGRAPHS[80] + suffix),
        (2, prefix + suffix),
        (3, original_text),
        (None, "b"),
    ]
    new_df = fingerprint_documents(documents(spark, rows))
    inserted_span = {"start": len(prefix), "end": len(prefix + inserted_text)}
    deleted_span = {"start": len(prefix), "end": len(prefix + PARAGRAPHS[80])}
    assert_same_rows(
        diff_fingerprints(old_df, new_df).drop("likeness"),
        [(1, [], [inserted_span]), (2, [deleted_span], [])],
    )
    old_sections, new_sections = (
        set(df.filter("doc_id = 2").first().tree.sections) for df in (old_df, new_df)
    )
    assert len(old_sections) > 20 and len(old_sections ^ new_sections) <= 3


def test_diff_locates_edit_in_text_without_punctuation(spark):
    prefix = random_text(1, 500)
    suffix = random_text(2, 500)
    versions = f"{prefix} {suffix}", f"{prefix} new words {suffix}"
    diff = diff_fingerprints(
        *(fingerprint_documents(documents(spark, [(1, text)])) for text in versions)
    ).first()
    [(start, end)] = diff.added
    assert start <= len(prefix) + 1 < end < start + 400 and diff.likeness > 0.95


def test_similarity_is_fraction_of_shared_text(spark):
    expected = [
        (None, "", 1.0),
        ("Same.", "Same.", 1.0),
        ("One.", "", 0.0),
        ("One. Two.", "One. Six.", 10 / 18),
        ("One.\nTwo.\n", "Two.\nOne.\n", 1.0),
        ("Ha. Ha. Ha. ", "Ha. ", 8 / 16),
    ]
    pairs_df = create_df(spark, [row[:2] for row in expected], "old string, new string")
    comparison_col = compare_trees(merkle_tree(col("old")), merkle_tree(col("new")))
    assert_same_rows(pairs_df.select("*", comparison_col["likeness"]), expected)
    text_comparison_df = pairs_df.select(
        compare_texts(col("old"), new=col("new")).alias("both")
    )
    tree_comparison_df = pairs_df.select(
        merkle_tree(col("old"))["root"], comparison_col
    )
    assert_same_rows(
        text_comparison_df.select("both.root", "both.new.change"), tree_comparison_df
    )


def test_empty_input_returns_no_rows(spark):
    trees_df = fingerprint_documents(documents(spark, []))
    assert (
        find_exact_duplicates(trees_df).isEmpty()
        and diff_fingerprints(trees_df, trees_df).isEmpty()
    )
