"""Near-duplicate document clustering using SetSketch and locality-sensitive hashing (LSH).

Two documents share an edge if the Jaccard similarity of their word shingles meets a threshold.
Documents that match on a whole band of registers fall into the same LSH bucket and become
candidates. Candidate pairs are pruned with a likelihood-ratio test, then verified on the full sets.

A bucket may hold a third of the corpus, so its pairs are never enumerated. Instead:

1. Documents with identical shingle sets are collapsed into one node.
2. Each node is compared with one pivot, the most central node of its buckets. This connects a
   large cluster of near duplicates with one edge per node.
3. Buckets contained in a single component are resolved. Nodes in the remaining buckets, such as
   cluster outliers or documents sharing a common passage, go through an exact prefix filter (Xiao
   et al., WWW 2008): nodes on a cross-component edge must share one of their rarest shingles.
4. Before the filter generates pairs, each prefix bucket that is still large gets a leader, and its
   members are compared with that node. This repeats while it yields enough new edges.

No step caps or samples candidates. At the 0.75 threshold, banding has a false negative rate of
about two in a million.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    arrow_udf,
    coalesce,
    col,
    desc,
    explode,
    expr,
    floor,
    isnotnull,
    least,
    lit,
    log,
    max_by,
    min_by,
    monotonically_increasing_id,
    row_number,
    sequence,
    struct,
    substring,
    when,
    xxhash64,
)

from starcast.llm import set_sketch
from starcast.llm.arrays import (
    Words,
    mix64,
    counts_to_offsets,
    ragged_indices,
    hash_ranges,
    slices,
    to_binary_array,
    to_matrix,
)
from starcast.llm.frames import (
    DOCUMENT_KEY,
    broadcast_if_few_rows,
    select_keyed_text,
    text_hash,
    exclude_documents,
)
from starcast.operators.components import label_connected_components
from starcast.operators.skew import (
    HotKeys,
    salted_many_to_many_join,
    find_hot_keys_from_counts,
    find_hot_keys,
    join_lookups,
    salted_join,
)
from starcast.storage import stage, stage_result

# Prune a below-threshold pair if its estimate is e^14 times more likely than the threshold. By the
# Chernoff bound, this drops a true match less than once in a million.
_DECISIVE_LOG_RATIO = 14.0
_SIZE_CLASS_RATIO = 1.06
# A bucket with more nodes than this outside its largest component is compared with a leader first.
MAX_NODES_WITHOUT_LEADER = 256
# Leader selection repeats while more than this fraction of leader pairs are verified as edges.
_MIN_LINK_YIELD = 0.05


@dataclass(frozen=True)
class SimilarityConfig:
    """Jaccard similarity threshold (``percent``) over shingles of ``shingle_words`` words.

    A lower ``percent`` needs fewer ``band_registers`` to maintain the same false negative rate.
    """

    percent: int = 75
    shingle_words: int = 5
    band_registers: int = 5

    def is_met(self, overlap: Column, size_sum: Column) -> Column:
        """Check whether two sets meet the threshold, using integers to avoid rounding errors."""
        return (100 + self.percent) * overlap.cast(
            "long"
        ) >= self.percent * size_sum.cast("long")


def near_duplicates(
    documents: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``text_hash``, ``n_shingles``, ``component_id`` and ``kept`` for each row.

    ``component_id`` is the smallest id in the connected component, and that document is kept. Words
    are split on ASCII whitespace, with A to Z lowercased. A text shorter than a shingle counts as
    one shingle. Rows with no words (including null text) or a null id match nothing and are kept.
    Rows that share an id are evaluated independently, each on its own text.
    """

    def cluster_documents() -> DataFrame:
        sketches = stage(_sketch_documents(documents, config), "sketches")
        nodes = (
            sketches.filter("n_shingles > 0 AND doc_id IS NOT NULL")
            .groupBy("set_hash", "n_shingles", "registers")
            .agg(*[min_by(name, "doc_id").alias(name) for name in DOCUMENT_KEY])
        )
        nodes = stage(nodes.withColumn("node", monotonically_increasing_id()), "nodes")
        components = _assign_component_ids(nodes, _links(documents, nodes, config))
        component_id = when(isnotnull("doc_id"), coalesce("component_id", "doc_id"))
        return join_lookups(
            sketches.drop("registers"), (components, "set_hash")
        ).select(
            *DOCUMENT_KEY,
            "n_shingles",
            component_id.alias("component_id"),
            component_id.eqNullSafe(col("doc_id")).alias("kept"),
        )

    return stage_result(documents.sparkSession, "near_duplicates", cluster_documents)


def drop_near_duplicates(
    documents: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the rows that ``near_duplicates`` keeps, with all their columns.

    Kept rows that contain words and have the same id and text are deduplicated to an arbitrary one.
    """
    dedup_results = (
        near_duplicates(documents, config)
        .filter("n_shingles > 0 AND doc_id IS NOT NULL")
        .groupBy(*DOCUMENT_KEY, "kept")
        .count()
    )
    duplicates = stage(dedup_results.filter("NOT kept OR count > 1"), "surplus")
    unique_docs = exclude_documents(documents, duplicates)
    repeated_keys = duplicates.filter("kept")
    if repeated_keys.isEmpty():
        return unique_docs
    rows = documents.select(
        "doc_id", text_hash().alias("text_hash"), struct("*").alias("row")
    )
    rows = rows.join(broadcast_if_few_rows(repeated_keys), DOCUMENT_KEY, "left_semi")
    return unique_docs.union(rows.dropDuplicates(DOCUMENT_KEY).select("row.*"))


def _links(
    documents: DataFrame, nodes: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return enough verified edges (``node``, ``other``) to span every connected component."""
    members, hot_buckets = _find_shared_buckets(nodes, config)
    centrality = members.groupBy("node").agg(F.sum("bucket_size").alias("centrality"))
    candidates = stage(nodes.join(centrality, "node"), "candidates")
    verifier = _SimilarityVerifier(
        config, candidates, _build_node_shingle_sets(documents, candidates, config)
    )

    edges = stage(
        verifier.links(_pivot_pairs(members, candidates, hot_buckets)), "links"
    )
    labelled_members = _with_components(members.select("bucket", "node"), edges)
    unresolved = (
        _filter_multi_component_buckets(labelled_members, hot_buckets)
        .groupBy("node")
        .min("component")
    )
    prefixes, hot_buckets = _build_prefix_index(
        unresolved.toDF("node", "component"), verifier.sets, config
    )
    for iteration in count():
        prefixes = stage(
            _filter_multi_component_buckets(prefixes, hot_buckets), "prefixes"
        )
        leaders = stage(_select_bucket_leaders(prefixes, config, iteration), "leaders")
        if leaders.isEmpty():
            break
        leader_pairs = stage(
            _generate_leader_pairs(prefixes, leaders, hot_buckets, config), "tried"
        )
        new_edges = stage(verifier.links(leader_pairs), "links")
        if new_edges.count() <= _MIN_LINK_YIELD * leader_pairs.count():
            break
        edges = edges.union(new_edges)
        prefixes = _with_components(prefixes.drop("largest"), edges)
    return edges.union(
        verifier.links(_generate_cross_component_pairs(prefixes, config))
    )


def _with_components(df: DataFrame, edges: DataFrame) -> DataFrame:
    """Set ``component`` to the connected component of each row's ``node``, given ``edges``."""
    labelled = df.join(
        stage(label_connected_components(edges), "components"), "node", "left"
    )
    return labelled.withColumn("component", coalesce("label", "node")).drop("label")


def _find_shared_buckets(
    nodes: DataFrame, config: SimilarityConfig
) -> tuple[DataFrame, HotKeys]:
    """Return ``node``, ``bucket`` and ``bucket_size`` for shared LSH buckets, plus the hot keys."""
    band_bytes = 2 * config.band_registers
    buckets = [
        xxhash64(lit(band), substring("registers", band * band_bytes + 1, band_bytes))
        for band in range(set_sketch.NUM_REGISTERS // config.band_registers)
    ]
    node_buckets = nodes.select("node", explode(array(*buckets)).alias("bucket"))
    bucket_sizes = node_buckets.groupBy("bucket").agg(F.count("*").alias("bucket_size"))
    shared_buckets = stage(bucket_sizes.filter("bucket_size > 1"), "buckets")
    hot_buckets = find_hot_keys_from_counts(
        shared_buckets, "bucket", col("bucket_size")
    )
    return (
        stage(
            salted_join(node_buckets, shared_buckets, "bucket", hot_buckets, "inner"),
            "members",
        ),
        hot_buckets,
    )


def _pivot_pairs(
    members: DataFrame, candidates: DataFrame, crowded: HotKeys
) -> DataFrame:
    """Pair each node with the most frequent pivot across its buckets."""
    pivots = (
        members.join(candidates.select("node", "centrality"), "node")
        .groupBy("bucket")
        .agg(F.max(struct("centrality", "node")).alias("pivot"))
    )
    return (
        salted_join(members, stage(pivots, "pivots"), "bucket", crowded, "inner")
        .filter("node != pivot.node")
        .repartition("node")
        .groupBy("node", "pivot")
        .count()
        .groupBy("node")
        .agg(expr("max(struct(count, pivot)).pivot.node AS other"))
    )


def _filter_multi_component_buckets(
    labelled_members: DataFrame, crowded: HotKeys
) -> DataFrame:
    """Keep members of multi-component buckets, adding each bucket's ``largest`` component."""
    labelled_members = stage(labelled_members, "placed")
    mixed_buckets = (
        labelled_members.groupBy("bucket", "component")
        .count()
        .groupBy("bucket")
        .agg(
            F.count("*").alias("components"),
            max_by("component", "count").alias("largest"),
        )
        .filter("components > 1")
        .drop("components")
    )
    return salted_join(
        labelled_members, stage(mixed_buckets, "mixed"), "bucket", crowded, "inner"
    )


def _build_prefix_index(
    nodes: DataFrame, shingle_sets: DataFrame, config: SimilarityConfig
) -> tuple[DataFrame, HotKeys]:
    """Build the inverted index for prefix filtering and return it with its hot buckets.

    Each ``bucket`` is a shingle that could be the rarest one a node shares with a match. ``reach``
    is the upper bound on their overlap in that case: the number of the node's shingles from that
    one on, rarest first, counting only those that also occur in another component.
    """
    node_shingles = stage(nodes.join(shingle_sets, "node"), "held").selectExpr(
        "node",
        "component",
        "size(shingles) AS n_shingles",
        "explode(shingles) AS bucket",
    )
    shared_shingles = (
        node_shingles.groupBy("bucket")
        .agg(
            F.count("*").alias("holders"),
            expr("min(component) < max(component) AS is_foreign"),
        )
        .filter("is_foreign")
    )
    shared_shingles = stage(shared_shingles, "foreign")
    hot_buckets = find_hot_keys_from_counts(shared_shingles, "bucket", col("holders"))
    frequency_window = Window.partitionBy("node").orderBy(desc("holders"), "bucket")
    prefixes = (
        salted_join(node_shingles, shared_shingles, "bucket", hot_buckets, "inner")
        .select(
            *node_shingles.columns, row_number().over(frequency_window).alias("reach")
        )
        .filter(config.is_met(col("reach"), col("reach") + col("n_shingles")))
    )
    return prefixes, hot_buckets


def _select_bucket_leaders(
    prefixes: DataFrame, config: SimilarityConfig, iteration: int
) -> DataFrame:
    """Select a ``leader`` for each bucket with many eligible nodes outside its largest component.

    A node is eligible if it could match a node of its own size. All buckets use the same hash
    order, so buckets from the same cluster tend to select the same leader.
    """
    leader = struct("node", "component", "n_shingles", "reach")
    return (
        prefixes.filter("component != largest")
        .filter(config.is_met(col("reach"), 2 * col("n_shingles")))
        .groupBy("bucket")
        .agg(
            min_by(leader, xxhash64("node", lit(iteration))).alias("leader"),
            F.count("*").alias("outsiders"),
        )
        .filter(col("outsiders") > MAX_NODES_WITHOUT_LEADER)
    )


def _generate_leader_pairs(
    prefixes: DataFrame, leaders: DataFrame, crowded: HotKeys, config: SimilarityConfig
) -> DataFrame:
    """Pair each node with its bucket leaders that are in another component and could match it."""
    size_sum = col("n_shingles") + col("leader.n_shingles")
    return (
        salted_join(prefixes, leaders, "bucket", crowded, "inner")
        .filter("component != leader.component")
        .filter(config.is_met(least("reach", "leader.reach"), size_sum))
        .selectExpr("node", "leader.node AS other")
        .distinct()
    )


def _generate_cross_component_pairs(
    prefixes: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Generate cross-component pairs within each bucket that satisfy the size and overlap bounds.

    A node outside the bucket's largest component is joined only to size classes it could match.
    """

    def size_class(size: Column) -> Column:
        return floor(log(_SIZE_CLASS_RATIO, size))

    size = col("n_shingles")
    threshold = config.percent / 100
    min_size = size * threshold * 0.999
    max_size = col("reach") * (1 + 1 / threshold) * 1.001 - size
    probes = prefixes.filter("component != largest").select(
        "bucket",
        struct("node", "component", "n_shingles", "reach").alias("b"),
        explode(sequence(size_class(min_size), size_class(max_size))).alias(
            "size_class"
        ),
    )
    members = prefixes.withColumn("size_class", size_class(size))
    return (
        salted_many_to_many_join(probes, members, ["bucket", "size_class"])
        .filter("component = largest OR component < b.component")
        .filter(config.is_met(least("reach", "b.reach"), size + col("b.n_shingles")))
        .selectExpr("least(node, b.node) AS node", "greatest(node, b.node) AS other")
        .distinct()
    )


def _assign_component_ids(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Map each ``set_hash`` to its ``component_id``, the smallest ``doc_id`` in its component."""
    labelled = nodes.join(label_connected_components(edges), "node", "left").selectExpr(
        "set_hash", "doc_id", "coalesce(label, node) AS label"
    )
    labelled = stage(labelled, "labelled")
    component_ids = labelled.groupBy("label").agg(F.min("doc_id").alias("component_id"))
    return join_lookups(labelled, (component_ids, "label")).select(
        "set_hash", "component_id"
    )


@dataclass(frozen=True)
class _SimilarityVerifier:
    """Prunes candidate pairs using ``sketches``, then verifies them on full shingle ``sets``."""

    likeness: SimilarityConfig
    sketches: DataFrame
    sets: DataFrame

    def links(self, pairs: DataFrame) -> DataFrame:
        """Return the pairs (``node``, ``other``) that meet the similarity threshold."""
        threshold = self.likeness.percent / 100

        @arrow_udf("boolean")
        def is_plausible(a: pa.Array, b: pa.Array) -> pa.Array:
            likelihood = set_sketch.JointLikelihood(
                *(to_matrix(side.field("registers"), np.uint16) for side in (a, b)),
                *(side.field("n_shingles").to_numpy() for side in (a, b)),
            )
            estimate = likelihood.estimate()
            log_ratio = likelihood.log(estimate) - likelihood.log(threshold)
            return pa.array((estimate >= threshold) | (log_ratio < _DECISIVE_LOG_RATIO))

        pairs = stage(pairs, "pairs")
        hot_nodes = find_hot_keys(
            pairs.selectExpr("explode(array(node, other)) AS node"), "node"
        )

        def join_both_sides(df: DataFrame, lookup: DataFrame) -> DataFrame:
            for key, name in (("node", "a"), ("other", "b")):
                df = salted_join(df, lookup.toDF(key, name), key, hot_nodes, "inner")
            return df

        sketches = self.sketches.select("node", struct("registers", "n_shingles"))
        plausible_pairs = (
            join_both_sides(pairs, sketches)
            .filter(is_plausible("a", "b"))
            .drop("a", "b")
        )
        overlap = F.size(array_intersect("a", "b"))
        size_sum = F.size("a") + F.size("b")
        verified_pairs = join_both_sides(plausible_pairs, self.sets).filter(
            self.likeness.is_met(overlap, size_sum)
        )
        return verified_pairs.select("node", "other")


def _sketch_documents(documents: DataFrame, config: SimilarityConfig) -> DataFrame:
    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in (
            batch[chunk] for batch in batches for chunk in slices(batch["text"])
        ):
            shingles, offsets = _hash_shingles(rows["text"], config.shingle_words)
            prefix_sums = np.zeros((len(shingles) + 1, 2), np.uint64)
            np.cumsum(
                np.column_stack([shingles, mix64(shingles)]),
                axis=0,
                out=prefix_sums[1:],
            )
            yield (
                rows.drop_columns("text")
                .append_column("n_shingles", pa.array(np.diff(offsets)))
                .append_column(
                    "set_hash", to_binary_array(np.diff(prefix_sums[offsets], axis=0))
                )
                .append_column(
                    "registers",
                    to_binary_array(set_sketch.sketch_sets(shingles, offsets)),
                )
            )

    schema = "doc_id long, text_hash long, n_shingles long, set_hash binary, registers binary"
    return select_keyed_text(documents).mapInArrow(sketch_batches, schema)


def _build_node_shingle_sets(
    documents: DataFrame, nodes: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Compute ``shingles`` for these nodes only. Storing all sets would exceed the corpus size."""

    @arrow_udf("array<long>")
    def compute_shingles(texts: pa.Array) -> pa.Array:
        shingle_sets = (
            _hash_shingles(texts[chunk], config.shingle_words)
            for chunk in slices(texts)
        )
        columns = (
            (offsets.astype(np.int32), hashes.view(np.int64))
            for hashes, offsets in shingle_sets
        )
        return pa.concat_arrays(
            [pa.ListArray.from_arrays(*column) for column in columns]
        )

    texts = select_keyed_text(documents).join(
        broadcast_if_few_rows(nodes.select(*DOCUMENT_KEY, "node")), DOCUMENT_KEY
    )
    distinct_texts = texts.select("node", "text").distinct()
    return stage(
        distinct_texts.select("node", compute_shingles("text").alias("shingles")),
        "sets",
    )


def _hash_shingles(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingle hashes in one flat array, with per-text offsets."""
    words = Words.of(texts)
    counts = np.where(words.counts > 0, (words.counts - shingle_words + 1).clip(1), 0)
    row_indices, positions = ragged_indices(counts)
    starts = words.offsets[row_indices] + positions
    ends = np.minimum(starts + shingle_words, words.offsets[row_indices + 1])
    shingles = np.split(
        hash_ranges(words.hashes(), starts, ends), np.cumsum(counts)[:-1]
    )
    sorted_hashes = np.concatenate([np.sort(row_hashes) for row_hashes in shingles])
    is_first = (positions == 0) | (sorted_hashes != np.roll(sorted_hashes, 1))
    return sorted_hashes[is_first], counts_to_offsets(
        np.bincount(row_indices[is_first], minlength=len(texts))
    )
