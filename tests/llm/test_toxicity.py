"""Tests for the toxicity classifier trained on document-level labels. The toxic words are synthetic."""

import numpy as np
import pytest

from starcast.llm import jobs, toxicity
from starcast.llm.toxicity import fit_toxicity, score_toxicity
from tests.llm.support import documents, edge_case_rows, random_text, sentences
from tests.support import assert_same_rows, create_df, get_test_data_dir

LABELS_SCHEMA = "doc_id long, toxic int"
INSULTS = ["Grumbo tami snarg", "Snarg lolo blurf", "Kalo blurf grumbo"]


def make_document_text(doc_id: int) -> str:
    insult = f" {INSULTS[doc_id % 3]}!" if doc_id % 5 == 0 else ""
    return (
        f"{sentences(doc_id, 1 + doc_id % 7)}{insult}\n{sentences(doc_id + 5_000, 3)}"
    )


def predict_toxic_flags(
    spark, toxic_texts: list[str], clean_texts: list[str], eval_texts: list[str]
) -> list[bool]:
    labels_df = create_df(
        spark, enumerate([1] * len(toxic_texts) + [0] * len(clean_texts)), LABELS_SCHEMA
    )
    model = fit_toxicity(
        documents(spark, enumerate(toxic_texts + clean_texts)), labels_df
    )
    scored_df = score_toxicity(documents(spark, enumerate(eval_texts)), model).orderBy(
        "doc_id"
    )
    return [row.score >= toxicity.THRESHOLD for row in scored_df.collect()]


@pytest.fixture(scope="module")
def labelled(spark):
    labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(400)] + [
        (0, 0),
        (1, None),
        (None, 1),
    ]
    rows = [
        (doc_id, make_document_text(doc_id)) for doc_id in range(400)
    ] + edge_case_rows()
    return documents(spark, rows), create_df(
        spark, [*labels, (9_001, 1), (9_006, 0)], LABELS_SCHEMA
    )


@pytest.fixture(scope="module")
def model(labelled):
    return fit_toxicity(*labelled)


def test_held_out_accuracy(spark):
    data_dir = get_test_data_dir("sf0.1")
    labels_df = jobs.read_corpus_table(spark, data_dir, "labels")
    held_out_df = jobs.toxicity_scores(spark, data_dir).where("held_out")
    eval_pdf = held_out_df.join(labels_df, "doc_id").toPandas()
    assert eval_pdf.predicted[eval_pdf.toxic == 1].mean() > 0.9
    assert eval_pdf.predicted[eval_pdf.toxic == 0].mean() < 0.01


def test_held_out_labels_do_not_leak_into_scores(spark, medium_dir, tmp_path):
    labels_df = jobs.read_corpus_table(spark, medium_dir, "labels")
    flipped_label_expr = (
        "if(crc32(binary(string(doc_id))) % 5 = 0, 1 - toxic, toxic) AS toxic"
    )
    labels_df.selectExpr("doc_id", flipped_label_expr).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    shuffled_df = (
        jobs.read_corpus_table(spark, medium_dir)
        .select("doc_id", "text")
        .repartition(5)
    )
    shuffled_df.write.parquet(f"{tmp_path}/documents.parquet")
    assert_same_rows(
        *(jobs.toxicity_scores(spark, data_dir) for data_dir in (medium_dir, tmp_path))
    )


def test_returns_toxic_sentence_spans(spark, model):
    rows = [(doc_id, make_document_text(doc_id)) for doc_id in range(1_000, 1_100)]
    for row in score_toxicity(documents(spark, rows), model).collect():
        flagged_sentences = [
            make_document_text(row.doc_id)[span.start : span.end]
            for span in row.sentences
        ]
        assert flagged_sentences == (
            [] if row.doc_id % 5 else [INSULTS[row.doc_id % 3]]
        )
        assert (row.score >= 0.5) == bool(flagged_sentences)


def test_learns_unseen_stem_variants_from_three_examples(spark):
    def make_toxic_text(seed: int) -> str:
        return " ".join(
            [
                sentences(seed, 5),
                *(f"grumbo{suffix}" for suffix in random_text(seed, 4).split()),
            ]
        )

    clean_texts = [sentences(seed, 5) for seed in range(100, 200)]
    eval_texts = [
        make_toxic_text(4),
        make_toxic_text(5),
        sentences(4, 5),
        sentences(1, 5),
    ]
    assert predict_toxic_flags(
        spark,
        [make_toxic_text(1), make_toxic_text(2), make_toxic_text(3)],
        clean_texts,
        eval_texts,
    ) == [True, True, False, False]


def test_learns_fixed_toxic_phrase_between_benign_words(spark):
    toxic_texts = [
        f"{sentences(seed, 4)} Ka lo grumbo snarg mi su." for seed in range(21)
    ]
    clean_texts = [f"{sentences(seed, 4)} Ka lo mi su." for seed in range(100, 161)]
    assert predict_toxic_flags(
        spark, toxic_texts[1:], clean_texts[1:], [toxic_texts[0], clean_texts[0]]
    ) == [True, False]


def test_toxic_near_duplicates_do_not_cause_false_positives(spark):
    near_duplicates = [
        f"{sentences(1, 12)} Grumbo snarg. Copy {i} ends." for i in range(200)
    ]
    toxic_texts = [f"{sentences(seed, 5)} Grumbo snarg." for seed in range(10, 30)]
    clean_texts = [sentences(seed, 5) for seed in range(100, 200)]
    eval_texts = [f"{sentences(2, 5)} Grumbo snarg.", sentences(1, 8)]
    assert predict_toxic_flags(
        spark, near_duplicates + toxic_texts, clean_texts, eval_texts
    ) == [True, False]


def test_document_score_is_noisy_or_of_sentence_scores(spark):
    bias_only_model = toxicity.ToxicityModel(
        np.array([], np.uint64), np.array([]), -np.log(3), 0.0
    )
    rows = [(1, "a b"), (2, "a. b!\n\nc?"), (3, "...")]
    scored_df = score_toxicity(documents(spark, rows), bias_only_model)
    assert_same_rows(
        scored_df.drop("sentences"), [(1, 0.25), (2, 1 - 0.75**3), (3, 0.0)]
    )


def test_scores_edge_cases_and_does_not_truncate_long_texts(spark, model):
    rows = [*edge_case_rows(), (1, sentences(1, 900) + f" {INSULTS[0]}." * 20)]
    scored_df = score_toxicity(documents(spark, rows), model)
    assert_same_rows(
        scored_df.selectExpr("doc_id", "score >= 0.5"),
        [(doc_id, doc_id == 1) for doc_id, _ in rows],
    )
    assert scored_df.where("doc_id IN (9001, 9002, 9003) AND score = 0").count() == 3


def test_training_sample_is_bounded_and_has_both_classes(labelled):
    sample_pdf = toxicity._sample_training_texts(
        *labelled, training_bytes=40_000
    ).toPandas()
    chars_by_label = sample_pdf.groupby("label").text.sum().str.len()
    assert len(chars_by_label) == 2 and chars_by_label.between(8_000, 25_000).all()


@pytest.mark.parametrize("rows", [[], [(1, "Some text.")]])
def test_predicts_non_toxic_without_labels(spark, rows):
    corpus_df = documents(spark, rows)
    scored_df = score_toxicity(
        corpus_df, fit_toxicity(corpus_df, create_df(spark, [], LABELS_SCHEMA))
    )
    assert scored_df.where("score < 0.5").count() == len(rows)
