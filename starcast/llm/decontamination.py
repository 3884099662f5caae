"""Detect benchmark contamination in training documents using a positional inverted index.

The index stores one posting (term, document, position) per word in the corpus and can be reused
across benchmarks. A phrase is matched by intersecting its terms' postings, each shifted by the
term's offset in the phrase. The rarest term generates candidate start positions, the second rarest
prunes nearly all false positives, and the long posting lists of common words are read only for the
remaining documents.

Only built-in DataFrame functions are used; no Python runs on the executors.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    asc_nulls_first,
    broadcast,
    col,
    collect_set,
    count,
    explode,
    expr,
    greatest,
    lit,
    monotonically_increasing_id,
    row_number,
    sequence,
    size,
    sort_array,
    split,
    xxhash64,
)

from starcast.llm import frames
from starcast.llm.frames import (
    ascii_lower,
    broadcast_if_few_rows,
    select_keyed_text,
    text_or_empty,
)
from starcast.operators.skew import join_lookups
from starcast.storage import scratch_path, stage, stage_result

WINDOW_WORDS = 10

# Any ASCII character other than a digit or a lowercase letter is a word separator.
_SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# A large dictionary page for terms and delta encoding for positions keep a posting to a few bytes.
_POSTING_WRITE_OPTIONS = {
    "parquet.writer.version": "v2",
    "parquet.block.size": 32 * 2**20,
    "parquet.dictionary.page.size": 16 * 2**20,
    "parquet.enable.dictionary#position": False,
}
_MATCH_COLUMNS = ["phrase_no", "doc", "start"]
_POSTING_COLUMNS = ["doc", "position", "term"]


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    ngram_size: int = WINDOW_WORDS,
    slop: int = 0,
) -> DataFrame:
    """Compute contamination using a temporary index; see ``PositionalIndex.contamination``."""
    return stage_result(
        documents.sparkSession,
        "contamination",
        lambda: PositionalIndex.build(documents).contamination(
            benchmark, ngram_size, slop
        ),
    )


@dataclass(frozen=True)
class PositionalIndex:
    """Persisted postings. ``doc`` is a surrogate row id; a row's first posting has its metadata."""

    postings: DataFrame

    @classmethod
    def build(cls, documents: DataFrame, path: str | None = None) -> "PositionalIndex":
        """Write the postings, without a shuffle, to a new directory ``path`` or scratch space."""
        spark = documents.sparkSession
        path = path or scratch_path(spark, "postings")
        postings = (
            select_keyed_text(documents)
            .withColumns(
                {"doc": monotonically_increasing_id(), "words": _tokenize_text()}
            )
            .withColumn("n_words", size("words").cast("long"))
            .selectExpr("*", "posexplode_outer(words) AS (position, word)")
            .withColumn("term", _term_hash())
            .selectExpr(
                *_POSTING_COLUMNS,
                "if(position > 0, NULL, struct(doc_id, text_hash, n_words)) AS document",
            )
        )
        postings.write.options(**_POSTING_WRITE_OPTIONS).parquet(path)
        return cls.load(spark, path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "PositionalIndex":
        return cls(spark.read.parquet(path))

    def matches(
        self, benchmark: DataFrame, ngram_size: int = WINDOW_WORDS, slop: int = 0
    ) -> DataFrame:
        """Find all occurrences of word n-grams from the benchmark items (``item_id``, ``text``).

        A non-empty item with fewer than ``ngram_size`` words is a single phrase. Each word may be
        up to ``slop`` positions from its expected position relative to the phrase's rarest word.
        Returns ``doc_id``, ``item_id``, the word offsets ``start`` and ``end``, and ``distance``,
        the maximum displacement of any word (0 for an exact match).
        """
        phrases, phrase_items = _extract_phrases(benchmark, ngram_size)
        matches = stage(self._search(phrases, slop), "matches")
        enriched = join_lookups(
            matches, (self._documents, "doc"), (phrase_items, "phrase_no"), how="inner"
        )
        return enriched.select("doc_id", "item_id", "start", "end", "distance")

    def contamination(
        self, benchmark: DataFrame, ngram_size: int = WINDOW_WORDS, slop: int = 0
    ) -> DataFrame:
        """Aggregate ``matches`` per indexed row, including rows with null or duplicate ids.

        Returns ``doc_id``, ``text_hash``, ``n_words``, ``n_hit`` (words covered by any match) and
        the distinct, sorted ``item_ids``. Null and empty texts have no words, in either input.
        Items with a null id count towards ``n_hit`` but are omitted from ``item_ids``.
        """
        phrases, phrase_items = _extract_phrases(benchmark, ngram_size)
        matches = stage(self._search(phrases, slop), "matches")
        doc_window = Window.partitionBy("doc").orderBy("start")
        prev_max_end = F.max("end").over(
            doc_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        newly_covered = col("end") - greatest("start", prev_max_end, lit(0))
        coverage = (
            matches.withColumn("fresh", greatest(newly_covered, lit(0)))
            .groupBy("doc")
            .agg(F.sum("fresh").alias("covered"), F.max("end").alias("end"))
        )
        matched_items = (
            join_lookups(matches, (phrase_items, "phrase_no"), how="inner")
            .groupBy("doc")
            .agg(sort_array(collect_set("item_id")).alias("item_ids"))
        )
        return self._documents.join(
            coverage.join(matched_items, "doc"), "doc", "left"
        ).selectExpr(
            "doc_id",
            "text_hash",
            "n_words",
            "coalesce(covered - greatest(end - n_words, 0), 0) AS n_hit",
            "coalesce(item_ids, array()) AS item_ids",
        )

    @property
    def _documents(self) -> DataFrame:
        return self.postings.filter("document.n_words IS NOT NULL").select(
            "doc", "document.*"
        )

    def _search(self, phrases: DataFrame, slop: int) -> DataFrame:
        """Return ``phrase_no``, ``doc``, ``start``, ``end`` and ``distance`` for each match."""
        terms = phrases.selectExpr("phrase_no", "posexplode(words) AS (offset, word)")
        terms = terms.select("phrase_no", "offset", _term_hash().alias("term"))
        can_broadcast_terms = terms.count() <= frames.MAX_BROADCAST_ROWS

        def join_terms(df: DataFrame, lookup: DataFrame, join_key: str) -> DataFrame:
            if can_broadcast_terms:
                return df.join(broadcast(lookup), join_key)
            return join_lookups(df, (lookup, join_key), how="inner")

        def filter_postings(
            query_terms: DataFrame, postings: DataFrame = self.postings
        ) -> DataFrame:
            return join_terms(
                postings.select(*_POSTING_COLUMNS),
                query_terms.select("term").distinct(),
                "term",
            )

        def intersect(
            starts: DataFrame, query_terms: DataFrame, postings: DataFrame
        ) -> DataFrame:
            """Return a row per candidate start and query term occurrence within ``slop``."""
            shifts = explode(sequence(lit(-slop), lit(slop))) if slop else lit(0)
            return (
                join_terms(starts.select(*_MATCH_COLUMNS), query_terms, "phrase_no")
                .withColumn("shift", shifts)
                .withColumn("position", expr("start + offset + shift"))
                .join(
                    filter_postings(query_terms, postings),
                    _POSTING_COLUMNS,
                    "left_semi",
                )
            )

        terms = _rank_terms_by_rarity(
            terms, filter_postings(terms).groupBy("term").count()
        )
        seeds = join_terms(self.postings, terms.filter("rarity = 1"), "term")
        seeds = seeds.withColumn("start", expr("position - offset"))
        candidates = intersect(
            seeds, terms.filter("rarity = least(2, length)"), self.postings
        )
        candidates = stage(candidates.select(*_MATCH_COLUMNS).distinct(), "likely")
        candidate_docs = broadcast_if_few_rows(candidates.select("doc").distinct())
        return (
            intersect(
                candidates,
                terms,
                self.postings.join(candidate_docs, "doc", "left_semi"),
            )
            .groupBy(*_MATCH_COLUMNS, "length", "offset")
            .agg(F.min(F.abs("shift")).alias("distance"))
            .groupBy(*_MATCH_COLUMNS, "length")
            .agg(count("*").alias("in_place"), F.max("distance").alias("distance"))
            .filter("in_place = length")
            .selectExpr(*_MATCH_COLUMNS, "start + length AS end", "distance")
        )


def _tokenize_text() -> Column:
    return array_remove(split(ascii_lower(text_or_empty()), _SEPARATORS), "")


def _term_hash() -> Column:
    """Hash ``word`` to 64 bits, which is several times faster to scan and join than a string."""
    return xxhash64("word")


def _extract_phrases(
    benchmark: DataFrame, ngram_size: int
) -> tuple[DataFrame, DataFrame]:
    """Return the distinct n-grams as (``phrase_no``, ``words``) and a phrase-to-item mapping."""
    ngrams = (
        benchmark.select("item_id", _tokenize_text().alias("words"))
        .filter("size(words) > 0")
        .selectExpr(
            "*",
            f"explode(sequence(1, greatest(size(words) - {ngram_size} + 1, 1))) AS first",
        )
        .selectExpr("item_id", f"slice(words, first, {ngram_size}) AS words")
    )
    ngrams = stage(ngrams.distinct(), "windows")
    phrases = ngrams.select("words").distinct()
    phrases = stage(
        phrases.withColumn("phrase_no", monotonically_increasing_id()), "phrases"
    )
    return phrases, stage(
        join_lookups(ngrams, (phrases, "words")).drop("words"), "sources"
    )


def _rank_terms_by_rarity(terms: DataFrame, frequencies: DataFrame) -> DataFrame:
    """Rank each phrase's terms by ascending corpus frequency and add the phrase length."""
    phrase_window = Window.partitionBy("phrase_no")
    ranked = join_lookups(terms, (stage(frequencies, "frequencies"), "term")).select(
        *terms.columns,
        row_number()
        .over(phrase_window.orderBy(asc_nulls_first("count"), "offset"))
        .alias("rarity"),
        count("*").over(phrase_window).cast("int").alias("length"),
    )
    return stage(ranked, "terms")
