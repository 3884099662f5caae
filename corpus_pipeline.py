"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage.
``sf_dir`` is the directory containing the ``documents``, ``labels`` and ``benchmark`` tables. Every
stage except the last preserves its input columns, regardless of their names, and empty input gives
empty output. Null text is treated as an empty string, which no stage filters out. Rows with null or
duplicate ids are evaluated independently, based on their own text.

Stages that send text to Python workers reduce the session's Arrow batch size unless it is set.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, when

from starcast.llm import toxicity
from starcast.llm.decontamination import find_contamination
from starcast.llm.frames import use_small_batches, exclude_documents
from starcast.llm.jobs import read_corpus_table, read_training_labels
from starcast.llm.line_dedup import deduplicate_lines
from starcast.llm.near_dedup import drop_near_duplicates
from starcast.llm.packing import pack_pieces
from starcast.llm.tokens import tokenize_documents
from starcast.storage import stage


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a model trained on the labelled documents in ``sf_dir``."""
    use_small_batches(spark)
    training_data = read_corpus_table(spark, sf_dir), read_training_labels(
        spark, sf_dir
    )
    assessment = toxicity.fit_toxicity(*training_data).assess(col("text"))
    return docs.filter(assessment["score"] < toxicity.THRESHOLD)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove boilerplate lines from ``text`` and update ``n_chars``. No documents are dropped."""
    new_length = when(col("n_dropped") > 0, length("text"))
    n_chars = coalesce(new_length, "original.n_chars")
    cleaned = (
        col("original").withField("text", col("text")).withField("n_chars", n_chars)
    )
    return deduplicate_lines(docs).select(cleaned.alias("cleaned")).select("cleaned.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id in each group of near-duplicates."""
    use_small_batches(spark)
    return drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain benchmark text."""
    contamination = find_contamination(
        docs, read_corpus_table(spark, sf_dir, "benchmark")
    )
    return exclude_documents(docs, contamination.filter("n_hit > 0"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document piece with its token ``ids`` and position in a training sequence."""
    use_small_batches(spark)
    return pack_pieces(tokenize_documents(docs))


PIPELINE_STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("near_dedup", drop_near_copies),
    ("decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result to shared storage."""
    docs = read_corpus_table(spark, sf_dir)
    for name, transform in PIPELINE_STAGES:
        docs = stage(transform(spark, docs, sf_dir), name)
    return docs
