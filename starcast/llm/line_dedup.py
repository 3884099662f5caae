"""Cross-document line deduplication, backed by an index that supports inserts and deletes.

A line's key is the line trimmed of whitespace and ASCII-lowercased. A key that meets the minimum
length and document count is boilerplate, and is kept only in the document with the largest ``doc_id``.

Exact tables store the documents that contain each key and their count. Sharded cuckoo filters store
the boilerplate keys in two bytes each and act as a prefilter, so that other lines skip the table
lookup. Inserts and deletes update the counts, and a key is added to or removed from its filter when
its count crosses the threshold. Deleting documents therefore exactly reverses their insertion.
"""

import json
import math
from dataclasses import asdict, dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    isnotnull,
    length,
    lit,
    pmod,
    posexplode,
    sequence,
    split,
    struct,
)

from starcast.llm.arrays import WHITESPACE_BYTES
from starcast.llm.cuckoo import CuckooFilter
from starcast.llm.frames import (
    DOCUMENT_KEY,
    ascii_lower,
    select_keyed_text,
    text_hash,
    text_or_empty,
)
from starcast.operators.skew import join_lookups
from starcast.storage import publish, read_text, stage, stage_result, write_text

# A key is represented by two 64-bit hashes with different seeds. The filters use only the first.
LINE_KEY = ["key", "key_check"]
# Approximate maximum number of line keys that a task holds in memory at once.
LINES_PER_TASK = 2_000_000
_TABLE_SCHEMAS = {
    "references": "key long, key_check long, doc_id long",
    "counts": "key long, key_check long, n_documents long, keeper long",
    "filters": "shard long, slots binary",
}


@dataclass(frozen=True)
class BoilerplateRule:
    """The minimum length (in code points) and document count for a key to be boilerplate."""

    min_chars: int = 20
    min_documents: int = 3


def deduplicate_lines(
    documents: DataFrame, rule: BoilerplateRule = BoilerplateRule()
) -> DataFrame:
    """Index the documents and remove their boilerplate; see ``LineIndex.deduplicate``."""
    spark = documents.sparkSession

    def find_lines_to_drop() -> DataFrame:
        lines = _extract_keyed_lines(documents, rule)
        num_shards = max(spark.sparkContext.defaultParallelism, _num_partitions(lines))
        return (
            LineIndex.empty(spark, rule, num_shards)._with_lines(lines)._dropped(lines)
        )

    return _remove_lines(
        documents, stage_result(spark, "dropped_lines", find_lines_to_drop)
    )


@dataclass(frozen=True)
class LineIndex:
    """An immutable snapshot of the index. Updates return a new snapshot and leave this one valid."""

    rule: BoilerplateRule
    shards: int
    references: DataFrame
    counts: DataFrame
    filters: DataFrame

    @classmethod
    def empty(
        cls,
        spark: SparkSession,
        rule: BoilerplateRule = BoilerplateRule(),
        shards: int | None = None,
    ) -> "LineIndex":
        """Create an empty index, with one shard per shuffle partition by default."""
        shards = shards or int(spark.conf.get("spark.sql.shuffle.partitions"))
        tables = [
            spark.createDataFrame([], schema).limit(0)
            for schema in _TABLE_SCHEMAS.values()
        ]
        return cls(rule, shards, *tables)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LineIndex":
        settings = json.loads(read_text(spark, f"{path}/settings.json"))
        tables = [
            spark.read.schema(ddl).parquet(f"{path}/{name}")
            for name, ddl in _TABLE_SCHEMAS.items()
        ]
        return cls(BoilerplateRule(**settings["rule"]), settings["shards"], *tables)

    def save(self, path: str) -> None:
        """Atomically write this snapshot to a new directory."""
        spark = self.counts.sparkSession
        settings = json.dumps({"rule": asdict(self.rule), "shards": self.shards})

        def write_snapshot(output_dir: str) -> None:
            for name in _TABLE_SCHEMAS:
                getattr(self, name).write.parquet(f"{output_dir}/{name}")
            write_text(spark, f"{output_dir}/settings.json", settings)

        publish(spark, path, write_snapshot)

    def insert(self, documents: DataFrame) -> "LineIndex":
        """Add the documents' lines to the index. Inserts are idempotent."""
        return self._with_lines(_extract_keyed_lines(documents, self.rule))

    def delete(self, documents: DataFrame) -> "LineIndex":
        """Remove documents from the index. Only ``doc_id`` is required; unknown ids are ignored."""
        doc_ids = documents.select("doc_id")
        affected_keys = (
            self.references.join(doc_ids, "doc_id", "left_semi")
            .select(*LINE_KEY)
            .distinct()
        )
        affected_keys = stage(affected_keys, "touched")
        remaining_refs = self.references.join(doc_ids, "doc_id", "left_anti").select(
            *LINE_KEY, "doc_id"
        )
        remaining_refs = stage(remaining_refs, "references")
        updated_counts = _count(
            join_lookups(remaining_refs, (affected_keys, LINE_KEY), how="left_semi")
        )
        return self._updated(
            remaining_refs, affected_keys.join(updated_counts, LINE_KEY, "left")
        )

    def resharded(self, shards: int) -> "LineIndex":
        """Rebuild the filters from the exact counts, for an index that has outgrown its shards."""
        empty_index = LineIndex.empty(self.counts.sparkSession, self.rule, shards)
        return empty_index._updated(self.references, self.counts)

    def deduplicate(self, documents: DataFrame) -> DataFrame:
        """Return each row's ``doc_id``, cleaned ``text``, ``n_lines``, ``n_dropped`` and ``original``.

        ``original`` is the full input row as a struct. Text is split on line feeds, and null or
        empty text counts as one empty line. Text with no dropped lines, including null, is returned
        unchanged. Rows with the same id count as one document, but all are returned. Rows with a
        null id are not counted and keep all their lines.
        """
        lines_to_drop = self._dropped(_extract_keyed_lines(documents, self.rule))
        return _remove_lines(documents, stage(lines_to_drop, "dropped_lines"))

    def _with_lines(self, lines: DataFrame) -> "LineIndex":
        incoming_refs = lines.select(*LINE_KEY, "doc_id").distinct()
        new_refs = stage(
            incoming_refs.join(self.references, [*LINE_KEY, "doc_id"], "left_anti"),
            "references",
        )
        previous_counts = self.counts.toDF(*LINE_KEY, "n_before", "keeper_before")
        updated_counts = (
            _count(new_refs)
            .join(previous_counts, LINE_KEY, "left")
            .selectExpr(
                *LINE_KEY,
                "n_documents + coalesce(n_before, 0) AS n_documents",
                "greatest(keeper, keeper_before) AS keeper",
            )
        )
        return self._updated(self.references.unionByName(new_refs), updated_counts)

    def _updated(self, references: DataFrame, updated_counts: DataFrame) -> "LineIndex":
        """Upsert key counts and update the filters. A null count deletes an unreferenced key."""
        updated_counts = stage(updated_counts, "counts")
        is_boilerplate = coalesce("n_documents", lit(0)) >= self.rule.min_documents
        filter_members = self.counts.filter(is_boilerplate).select(
            *LINE_KEY, lit(True).alias("was_member")
        )
        membership_changes = (
            updated_counts.join(filter_members, LINE_KEY, "left")
            .filter(is_boilerplate != isnotnull("was_member"))
            .select(self._shard(), "key", is_boilerplate.alias("enters"))
        )
        filters = (
            membership_changes.groupBy("shard")
            .cogroup(self.filters.groupBy("shard"))
            .applyInArrow(_update_filter, _TABLE_SCHEMAS["filters"])
        )
        counts = self.counts.join(updated_counts, LINE_KEY, "left_anti").unionByName(
            updated_counts.dropna()
        )
        return LineIndex(
            self.rule, self.shards, references, counts, stage(filters, "filters")
        )

    def _dropped(self, lines: DataFrame) -> DataFrame:
        """Return the line numbers to drop from each document.

        Each distinct key is probed once. If shards have too many keys for one task, the keys are
        split into subpartitions and the filter is replicated to each.
        """
        partitions_per_shard = lit(
            math.ceil(_num_partitions(lines) / self.shards)
        ).cast("long")
        filter_replicas = self.filters.withColumn(
            "part", explode(sequence(lit(0), partitions_per_shard - 1))
        )
        candidates = (
            lines.select(*LINE_KEY)
            .distinct()
            .select(
                self._shard(),
                pmod("key", partitions_per_shard).alias("part"),
                *LINE_KEY,
            )
            .groupBy("shard", "part")
            .cogroup(filter_replicas.groupBy("shard", "part"))
            .applyInArrow(_probe_filter, "key long, key_check long")
        )
        boilerplate = self.counts.filter(col("n_documents") >= self.rule.min_documents)
        confirmed = stage(
            candidates.join(boilerplate, LINE_KEY).select(*LINE_KEY, "keeper"),
            "boilerplate",
        )
        return (
            join_lookups(lines, (confirmed, LINE_KEY), how="inner")
            .filter("doc_id != keeper")
            .groupBy(*DOCUMENT_KEY)
            .agg(collect_set("line_no").alias("dropped"))
        )

    def _shard(self) -> Column:
        return pmod("key_check", lit(self.shards)).alias("shard")


def _extract_keyed_lines(documents: DataFrame, rule: BoilerplateRule) -> DataFrame:
    trimmed_line = btrim("line", lit(WHITESPACE_BYTES.decode()))
    lines = (
        select_keyed_text(documents)
        .filter("doc_id IS NOT NULL")
        .select(*DOCUMENT_KEY, posexplode(split("text", "\n")).alias("line_no", "line"))
        .withColumn("line", trimmed_line)
        .filter(length("line") >= rule.min_chars)
        .withColumn("line", ascii_lower(col("line")))
        .selectExpr(
            *DOCUMENT_KEY,
            "line_no",
            "xxhash64(line) AS key",
            "xxhash64(1, line) AS key_check",
        )
    )
    return stage(lines, "lines")


def _num_partitions(lines: DataFrame) -> int:
    return max(1, math.ceil(lines.count() / LINES_PER_TASK))


def _count(references: DataFrame) -> DataFrame:
    return references.groupBy(*LINE_KEY).agg(
        count("*").alias("n_documents"), F.max("doc_id").alias("keeper")
    )


def _load_filter(stored: pa.Table) -> CuckooFilter:
    return CuckooFilter(stored["slots"][0].as_py() if stored.num_rows else None)


def _update_filter(shard: tuple, crossings: pa.Table, stored: pa.Table) -> pa.Table:
    cuckoo_filter = _load_filter(stored)
    cuckoo_filter.delete(
        crossings["key"].filter(pc.invert(crossings["enters"])).to_numpy()
    )
    cuckoo_filter.insert(crossings["key"].filter(crossings["enters"]).to_numpy())
    return pa.table({"shard": [shard[0].as_py()], "slots": [cuckoo_filter.to_bytes()]})


def _probe_filter(keys: pa.Table, stored: pa.Table) -> pa.Table:
    is_candidate = _load_filter(stored).may_contain(keys["key"].to_numpy())
    return keys.select(LINE_KEY).filter(pa.array(is_candidate))


def _remove_lines(documents: DataFrame, lines_to_drop: DataFrame) -> DataFrame:
    retained_lines_sql = "transform(array_except(sequence(0, size(lines) - 1), dropped), no -> lines[no])"
    return (
        documents.select(
            "doc_id", text_hash().alias("text_hash"), struct("*").alias("original")
        )
        .join(lines_to_drop, DOCUMENT_KEY, "left")
        .withColumn("text", col("original.text"))
        .withColumn("lines", split(text_or_empty(), "\n"))
        .selectExpr(
            "doc_id",
            f"if(dropped IS NULL, text, array_join({retained_lines_sql}, '\\n')) AS text",
            "bigint(size(lines)) AS n_lines",
            "bigint(coalesce(array_size(dropped), 0)) AS n_dropped",
            "original",
        )
    )
