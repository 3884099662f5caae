"""Tests for the co-trained quality classifier on held-out data. Low-quality text is synthetic."""

import pytest

from starcast.llm import jobs
from starcast.llm.quality import CoTrainingConfig, QualityModel, score_quality
from tests.llm.support import documents, edge_case_rows, random_text, sentences
from tests.support import assert_same_rows, create_df

LABELS_SCHEMA = "doc_id long, quality int"
ONE_ROUND = CoTrainingConfig(rounds=1)


def make_document_text(doc_id: int) -> str:
    """Generate document text. Every fourth document is low quality (repetitive or spam-like)."""
    words = random_text(doc_id, 100 + doc_id % 50).split()
    low_quality_text = (
        " ".join(words[:2] * 60) if doc_id % 8 else "$$$ ".join(words).upper()
    )
    return sentences(doc_id, 10 + doc_id % 9) if doc_id % 4 else low_quality_text


def test_held_out_accuracy_and_calibration(spark, medium_dir):
    labels_df = jobs.read_corpus_table(spark, medium_dir, "labels")
    scored_df = jobs.quality_scores(spark, medium_dir)
    assert scored_df.count() == jobs.read_corpus_table(spark, medium_dir).count()
    eval_pdf = scored_df.where("held_out").join(labels_df, "doc_id").toPandas()
    assert (eval_pdf.predicted == eval_pdf.quality).groupby(
        eval_pdf.quality
    ).mean().min() > 0.85
    assert ((eval_pdf.score - eval_pdf.quality) ** 2).mean() < 0.03


def test_co_training_learns_from_few_labels(spark):
    corpus_df = documents(
        spark, [(doc_id, make_document_text(doc_id)) for doc_id in range(600)]
    )
    labels_df = create_df(
        spark, [(doc_id, int(doc_id % 4 > 0)) for doc_id in range(80)], LABELS_SCHEMA
    )
    model = QualityModel.fit(
        corpus_df, labels_df, CoTrainingConfig(rounds=2, sample_rows=200)
    )
    first_round, second_round = model.exchanged
    assert (
        first_round["metadata"] > 400
        and second_round["content"] > first_round["content"]
    )
    eval_pdf = model.score(
        documents(
            spark, [(doc_id, make_document_text(doc_id)) for doc_id in range(600, 800)]
        )
    ).toPandas()
    for column in ("content_score", "metadata_score", "score"):
        assert ((eval_pdf[column] >= 0.5) == (eval_pdf.doc_id % 4 > 0)).mean() > 0.97


def test_handles_edge_case_rows_and_labels(spark):
    labels_df = create_df(
        spark,
        [(9_006, 1), (9_006, 0), (9_002, 0), (9_001, None), (None, 1)],
        LABELS_SCHEMA,
    )
    scored_df = score_quality(documents(spark, edge_case_rows()), labels_df, ONE_ROUND)
    assert_same_rows(scored_df.select("doc_id"), [row[:1] for row in edge_case_rows()])
    assert scored_df.where("score BETWEEN 0 AND 1").count() == len(edge_case_rows())


@pytest.mark.parametrize("rows", [[], [(1, "Some text."), (2, None)]])
def test_scores_are_neutral_without_labels(spark, rows):
    scored_df = score_quality(
        documents(spark, rows), create_df(spark, [], LABELS_SCHEMA), ONE_ROUND
    )
    assert_same_rows(scored_df, [(doc_id, 0.5, 0.5, 0.5) for doc_id, _ in rows])
