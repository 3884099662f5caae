"""Connected components of the graph that links businesses rated by the same user."""

from collections.abc import Iterator
from itertools import count

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, max_by

from starcast.operators.ratings import PAIR_COLUMNS, aggregate_ratings, usable
from starcast.operators.skew import join_lookups
from starcast.storage import stage

LINKS_PER_TASK = 200_000


def find_business_components(ratings: DataFrame) -> DataFrame:
    """Return each rated business with its ``component_id``, ``business_count`` and ``user_count``."""
    businesses = stage(
        aggregate_ratings(ratings, "business_id").selectExpr(
            "business_id", "rating_count", "monotonically_increasing_id() AS node"
        ),
        "businesses",
    )
    rated_nodes = join_lookups(
        usable(ratings).select("seq", *PAIR_COLUMNS), (businesses, "business_id")
    )
    # Linking each of a user's businesses to the most-rated one among them gives the same components
    # as linking all pairs, with at most one edge per rating.
    anchors = stage(
        rated_nodes.groupBy("user_id").agg(
            max_by("node", "rating_count").alias("other")
        ),
        "anchors",
    )
    edges = join_lookups(rated_nodes, (anchors, "user_id"), skew_of=ratings).select(
        "node", "other"
    )
    user_counts = anchors.groupBy(col("other").alias("node")).agg(
        F.count("*").alias("users")
    )
    members = stage(
        businesses.join(label_connected_components(edges), "node", "left")
        .join(user_counts, "node", "left")
        .selectExpr("business_id", "coalesce(label, node) AS label", "users"),
        "members",
    )
    components = members.groupBy("label").agg(
        F.min("business_id").alias("component_id"),
        F.count("*").alias("business_count"),
        F.sum("users").alias("user_count"),
    )
    return join_lookups(members.drop("users"), (components, "label")).drop("label")


def label_connected_components(edges: DataFrame) -> DataFrame:
    """Assign a component ``label`` to each non-isolated node in the (``node``, ``other``) edge list.

    Uses randomised contraction (Bögeholz et al., ICDE 2020): each iteration maps every node to the
    minimum of itself and its neighbours under a new pseudo-random order. This removes a constant
    fraction of the nodes in expectation, so even a long path needs only a logarithmic number of
    iterations over a shrinking edge set. Once an iteration leaves at most ``LINKS_PER_TASK`` edges,
    a single task finishes with union-find.
    """
    symmetrise_sql = "stack(2, node, other, other, node) AS (node, other)"
    contractions = []
    for iteration in count():
        links = stage(
            edges.filter("node != other").selectExpr(symmetrise_sql).distinct(), "links"
        )
        if links.count() <= (LINKS_PER_TASK if contractions else 0):
            break
        contraction = (
            links.selectExpr("node", "explode(array(node, other)) AS choice")
            .groupBy("node")
            .agg(expr(f"min_by(choice, xxhash64({iteration}, choice)) AS label"))
        )
        contractions.append(contraction)
        edges = join_lookups(
            links,
            (contraction, "node"),
            (contraction.toDF("other", "other_label"), "other"),
        ).selectExpr("label AS node", "other_label AS other")

    labels = links.coalesce(1).mapInArrow(_union_find, "node long, label long")
    for contraction in reversed(contractions):
        labels = join_lookups(
            contraction, (labels.toDF("label", "final"), "label")
        ).selectExpr("node", "coalesce(final, label) AS label")
    return labels


def _union_find(links: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    parents: dict[int, int] = {}

    def find_root(node: int) -> int:
        while (parent := parents.setdefault(node, node)) != node:
            parents[node], node = parents[parent], parent
        return node

    for batch in links:
        for node, neighbour in zip(
            batch["node"].to_pylist(), batch["other"].to_pylist()
        ):
            min_root, max_root = sorted([find_root(node), find_root(neighbour)])
            parents[max_root] = min_root
    if parents:
        yield pa.record_batch(
            {"node": list(parents), "label": [find_root(node) for node in parents]}
        )
