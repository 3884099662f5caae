"""Jobs that run the corpus operators on a directory of tables and return compact, auditable results.

The tables are ``documents(doc_id, text, lang, source, n_chars)``, ``benchmark(item_id, text)``,
``labels(doc_id, quality, toxic)`` and ``pages(page_id, url, html)``. Hashes are hex-encoded SHA-256.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    length,
    sha2,
    size,
    sort_array,
    transform,
)

from starcast.llm import toxicity
from starcast.llm.decontamination import find_contamination
from starcast.llm.frames import text_or_empty
from starcast.llm.html_extraction import extract_main_text
from starcast.llm.learning import is_held_out
from starcast.llm.line_dedup import deduplicate_lines
from starcast.llm.merkle import find_exact_duplicates, fingerprint_documents
from starcast.llm.near_dedup import near_duplicates
from starcast.llm.packing import pack_pieces
from starcast.llm.passage_dedup import deduplicate_passages
from starcast.llm.quality import score_quality
from starcast.llm.secret_scan import SHAPES, scan_secrets
from starcast.llm.tokens import tokenize_documents
from starcast.sources.tables import table_path


def read_corpus_table(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, table_name))


def read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the classifier training labels, excluding the 20% held out for testing."""
    return read_corpus_table(spark, data_dir, "labels").filter(~is_held_out())


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's total and dropped boilerplate lines, and hash the remaining text."""
    return deduplicate_lines(read_corpus_table(spark, data_dir)).select(
        "doc_id",
        "n_lines",
        "n_dropped",
        sha2(text_or_empty(), 256).alias("kept_sha256"),
    )


def html_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    extracted = extract_main_text(read_corpus_table(spark, data_dir, "pages"))
    return extracted.withColumn("n_chars", length("text").cast("long"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality; ``predicted`` is 1 for high-quality documents."""
    scored = score_quality(
        read_corpus_table(spark, data_dir), read_training_labels(spark, data_dir)
    )
    return scored.select(*_prediction_columns(), "content_score", "metadata_score")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that overlap the benchmark, and hash the matched item ids."""
    contamination = find_contamination(
        read_corpus_table(spark, data_dir),
        read_corpus_table(spark, data_dir, "benchmark"),
    )
    item_ids_csv = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(item_ids_csv, 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's secrets as kind:start:end, and count and hash those with a known format."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(formatted, ",")

    known_kinds = [secret_format.kind for secret_format in SHAPES]
    return scan_secrets(read_corpus_table(spark, data_dir)).select(
        "doc_id",
        *[
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in known_kinds
        ],
        sha2(format_spans(filter_by_kind(*known_kinds)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def identical_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fingerprint, with the minimum id and size of its duplicate group."""
    return find_exact_duplicates(
        fingerprint_documents(read_corpus_table(spark, data_dir))
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group and flag the one to keep in each group."""
    return near_duplicates(read_corpus_table(spark, data_dir)).drop("text_hash")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity and locate its toxic sentences."""
    documents = read_corpus_table(spark, data_dir)
    model = toxicity.fit_toxicity(documents, read_training_labels(spark, data_dir))
    return toxicity.score_toxicity(documents, model).select(
        *_prediction_columns(), "sentences"
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack document chunks into training sequences, with a checksum of each chunk's token ids."""
    chunks = tokenize_documents(read_corpus_table(spark, data_dir))
    return pack_pieces(chunks.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def passage_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate long passages shared between documents, keeping the first occurrence of each."""
    deduplicated = deduplicate_passages(read_corpus_table(spark, data_dir))
    return deduplicated.withColumn("has_repeats", col("n_repeated") > 0)


def _prediction_columns() -> list[Column | str]:
    predicted = (col("score") >= 0.5).cast("int")
    return [
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        predicted.alias("predicted"),
    ]
