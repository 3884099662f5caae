"""Tests for the corpus pipeline with known cases for each stage. The toxic words are synthetic."""

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from starcast.llm.frames import SMALL_BATCH_BYTES, use_small_batches
from starcast.llm.tokens import default_tokenizer_path
from tests.llm.support import documents, edge_case_rows, sentences
from tests.support import assert_same_rows, create_df

FOOTER = "\nThis footer stands on many pages."
QUESTION = sentences(900, 3)
CLEAN = [(doc_id, sentences(doc_id, 8)) for doc_id in range(100, 200)]
TOXIC = [
    (doc_id, f"{sentences(doc_id, 8)} Grumbo snarg.") for doc_id in range(200, 240)
]
WITH_FOOTER = [(doc_id, sentences(doc_id, 8) + FOOTER) for doc_id in (301, 302, 303)]
NEAR_DUPLICATES = [(401, sentences(100, 8) + " More."), (402, sentences(101, 8))]
CONTAMINATED = [(501, f"{sentences(501, 8)} {QUESTION}"), (None, QUESTION)]
ROWS = CLEAN + TOXIC + WITH_FOOTER + NEAR_DUPLICATES + CONTAMINATED + edge_case_rows()

DUPLICATE_ROW = edge_case_rows()[5]
FOOTER_REMOVED = [
    (doc_id, text.removesuffix(FOOTER)) for doc_id, text in WITH_FOOTER[:2]
]
REMOVED_AND_ADDED_BY_STAGE = {
    "toxicity": (TOXIC, []),
    "line_dedup": (WITH_FOOTER[:2], FOOTER_REMOVED),
    "near_dedup": ([*NEAR_DUPLICATES, DUPLICATE_ROW], []),
    "decontamination": (CONTAMINATED, []),
}


def after(*stages: str) -> list[tuple]:
    rows = list(ROWS)
    for removed_rows, added_rows in map(REMOVED_AND_ADDED_BY_STAGE.get, stages):
        for row in removed_rows:
            rows.remove(row)
        rows += added_rows
    return rows


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("corpus")
    labels = [(doc_id, int(doc_id >= 200)) for doc_id, _ in CLEAN + TOXIC]
    documents(spark, ROWS).write.parquet(f"{data_dir}/documents.parquet")
    create_df(spark, labels, "doc_id long, toxic int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    benchmark_df = create_df(spark, [(1, QUESTION)], "item_id long, text string")
    benchmark_df.write.parquet(f"{data_dir}/benchmark.parquet")
    return str(data_dir)


@pytest.mark.parametrize("name, apply", corpus_pipeline.PIPELINE_STAGES[:-1])
def test_stage_changes_only_target_rows_and_preserves_schema(
    spark, tables, name, apply
):
    result_df = apply(spark, spark.read.parquet(f"{tables}/documents.parquet"), tables)
    expected_df = documents(spark, after(name))
    assert result_df.dtypes == expected_df.dtypes
    assert_same_rows(result_df, expected_df)


@pytest.mark.parametrize("name, apply", corpus_pipeline.PIPELINE_STAGES)
def test_empty_input_returns_no_rows(spark, tables, name, apply):
    assert apply(spark, documents(spark, []), tables).isEmpty()


@pytest.mark.parametrize("own_size", [None, 2**20])
def test_uses_small_arrow_batches_unless_overridden_by_session(spark, own_size):
    def get_batch_sizes(batches):
        return (pa.record_batch({"size": [batch.nbytes]}) for batch in batches)

    session = spark.newSession()
    if own_size:
        session.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", own_size)
    use_small_batches(session)
    texts_df = session.range(0, 2_000, numPartitions=1).selectExpr(
        "rpad(string(id), 10000, 'x')"
    )
    max_batch_bytes = (
        texts_df.mapInArrow(get_batch_sizes, "size long").groupBy().max().first()[0]
    )
    assert max_batch_bytes == pytest.approx(own_size or SMALL_BATCH_BYTES, rel=0.1)


def test_packed_tokens_decode_to_cleaned_corpus(spark, tables):
    chunks = (
        corpus_pipeline.run(spark, tables)
        .filter("doc_id != 9006")
        .orderBy("piece")
        .collect()
    )
    token_ids_by_doc = {}
    for chunk in chunks:
        token_ids_by_doc.setdefault(chunk.doc_id, []).extend(
            np.frombuffer(chunk.ids, "<u4").tolist()
        )
    decode = Tokenizer.from_file(default_tokenizer_path()).decode
    expected = {
        doc_id: text or ""
        for doc_id, text in after(*REMOVED_AND_ADDED_BY_STAGE)
        if doc_id not in (None, 9_006)
    }
    assert {
        doc_id: decode(token_ids[:-1]) for doc_id, token_ids in token_ids_by_doc.items()
    } == expected
