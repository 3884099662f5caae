"""Sparse user-by-business rating matrix, optimised for finding the common raters of two businesses.

Each user's ratings are stored in pages of bounded size. Most histories fit in one page, so their
co-ratings are generated from that row and filtered to the requested business pairs before any
shuffle. The co-ratings of a long (multi-page) history grow quadratically with its length, so they
are looked up per pair instead. Both strategies are exact and cover every user.

When moments are needed for most pairs, individual co-ratings are not shuffled. Pairs are instead
partitioned by owner: the business with fewer ratings. Each rating is shuffled to its business's
partition with an array of the partners that business owns in the user's history, and the pairs are
aggregated within the partition. Requested pairs are co-partitioned with them, also as arrays.
"""

from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, collect_list, expr, lit, pmod

from starcast.functions.similarity import MOMENTS, merge_moments, moments
from starcast.operators.ratings import (
    PAIR_COLUMNS,
    RATING_COLUMNS,
    aggregate_ratings,
    usable,
    with_means,
)
from starcast.operators.skew import (
    HotKeys,
    expansion_partition_count,
    find_hot_keys_from_counts,
    find_hot_keys,
    is_hot,
    is_small_input,
    join_lookups,
    salted_join,
    partition_count,
)
from starcast.session import run_concurrently
from starcast.storage import lasting_scratch, stage, stage_bucketed

PAGE_SIZE = 1_000
# Above this ratio of users to requests, per-pair lookups are cheaper than exploding the pages.
MIN_USERS_PER_REQUEST_FOR_LOOKUP = 50

KEY_PAIR = ["key_a", "key_b"]
REQUEST_KEY = ["user_key", "business_key"]
_SIDE_STRUCT_SQL = "struct(rating_count AS count, key, star_total AS total)"
# Number of 64-bit words in each business's bitmask of requested partners.
_MASK_WORDS = 8


@dataclass(frozen=True)
class RatingMatrix:
    """Ratings preprocessed once and staged in shared storage for reuse.

    ``users`` and ``businesses`` hold each id's rating totals and a numeric surrogate ``key``, which
    replaces the id in large shuffles. Business keys preserve the id sort order. ``pages`` holds
    ``user_key``, ``page_no``, ``page_count``, the user as ``rater(count, key, total)`` and the
    rated businesses as ``entries(count, key, total, stars)``.

    Co-ratings have the columns ``rater``, ``key_a``, ``key_b``, ``stars_a`` and ``stars_b``.
    """

    users: DataFrame
    businesses: DataFrame
    pages: DataFrame
    short_moments: DataFrame | None = None

    @classmethod
    def of(cls, ratings: DataFrame) -> "RatingMatrix":
        key_sql = "monotonically_increasing_id() AS key"
        page_count_sql = f"int(ceil(rating_count / {PAGE_SIZE})) AS page_count"
        sorted_businesses = aggregate_ratings(ratings, "business_id").orderBy(
            "business_id"
        )
        users, businesses = run_concurrently(
            ratings.sparkSession,
            lambda: stage(
                aggregate_ratings(ratings, "user_id").selectExpr(
                    "*", key_sql, page_count_sql
                ),
                "users",
            ),
            lambda: _with_contiguous_keys(
                stage(sorted_businesses.selectExpr("*", key_sql), "businesses")
            ),
        )
        valid_ratings = usable(ratings).select(*RATING_COLUMNS)
        business_lookup = businesses.selectExpr(
            "business_id", f"{_SIDE_STRUCT_SQL} AS business"
        )
        user_lookup = users.selectExpr(
            "user_id", "page_count", f"{_SIDE_STRUCT_SQL} AS rater"
        )
        cells = join_lookups(valid_ratings, (business_lookup, "business_id"))
        num_partitions = partition_count(ratings)
        page_no = expr("pmod(hash(business.key), page_count)")
        if hot_keys := find_hot_keys(valid_ratings, "user_id"):
            cells = salted_join(cells, user_lookup, "user_id", hot_keys).withColumn(
                "page_no", page_no
            )
            cells = cells.repartition(num_partitions, "user_id", "page_no")
        else:
            # With no skewed users, the join and the page aggregation can share one shuffle.
            cells = cells.repartition(num_partitions, "user_id").join(
                user_lookup, "user_id", "left"
            )
            cells = cells.withColumn("page_no", page_no)
        # Duplicate ratings hash to the same page, where only the latest is kept.
        page_columns = ["user_id", "page_no", "page_count", "rater"]
        pages = (
            cells.groupBy(*page_columns, "business")
            .agg(expr("max_by(stars, seq) AS stars"))
            .groupBy(*page_columns)
            .agg(expr("collect_list(struct(business.*, stars)) AS entries"))
            .selectExpr("rater.key AS user_key", "* EXCEPT (user_id)")
        )
        return cls(users, businesses, stage(pages, "pages"))

    def of_raters(self, condition: Column | str) -> "RatingMatrix":
        """Filter the pages by ``condition``. Keys and totals still reflect all ratings."""
        return RatingMatrix(self.users, self.businesses, self.pages.filter(condition))

    def without(self, excluded_cells: DataFrame) -> "RatingMatrix":
        """Remove ratings by (``user_key``, ``business_key``), leaving keys and totals unchanged."""
        page_columns = ["user_key", "page_no", "page_count", "rater"]
        pages = (
            self.pages.selectExpr(*page_columns, "explode(entries) AS entry")
            .withColumn("business_key", col("entry.key"))
            .join(excluded_cells, REQUEST_KEY, "left_anti")
            .groupBy(*page_columns)
            .agg(collect_list("entry").alias("entries"))
        )
        return RatingMatrix(self.users, self.businesses, stage(pages, "pages"))

    def for_many_batches(self) -> "RatingMatrix":
        """Precompute and stage the moments of single-page histories for reuse across batches."""
        short_moments = self.short_pair_moments("key_a <= key_b")
        if is_small_input(self.pages):
            return replace(self, short_moments=stage(short_moments, "moments"))
        bucketed_moments = stage_bucketed(
            short_moments, "moments", KEY_PAIR, expansion_partition_count(self.pages)
        )
        return replace(self, short_moments=bucketed_moments)

    @property
    def cells(self) -> DataFrame:
        """Deduplicated ratings as ``user_key``, ``business_key``, ``stars`` and ``rater``."""
        return self.pages.selectExpr("user_key", "rater", "inline(entries)").selectExpr(
            "user_key", "key AS business_key", "stars", "rater"
        )

    @cached_property
    def has_long_histories(self) -> bool:
        return not self.users.filter("page_count > 1").isEmpty()

    @cached_property
    def long_histories(self) -> "RatingMatrix":
        return self.of_raters("page_count > 1")

    @cached_property
    def hot_businesses(self) -> HotKeys:
        return _find_hot_rating_keys(self.businesses)

    @cached_property
    def hot_users(self) -> HotKeys:
        return _find_hot_rating_keys(self.users)

    def requests(self, pairs: DataFrame) -> DataFrame:
        """Stage the distinct pairs whose user and ``target`` business both have ratings."""
        known_pairs = join_lookups(
            pairs.select(*PAIR_COLUMNS).distinct(),
            (
                self.businesses.selectExpr(
                    "business_id", f"{_SIDE_STRUCT_SQL} AS target"
                ),
                "business_id",
            ),
            (
                self.users.selectExpr("user_id", "key AS user_key", "page_count"),
                "user_id",
            ),
            how="inner",
            skew_of=pairs,
        ).select("user_key", "target", "page_count")
        return stage(
            known_pairs.repartition(partition_count(pairs), "user_key", "target"),
            "requests",
        )

    def means_and_requests(self, pairs: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return ``with_means`` and ``requests`` for the pairs, sharing a lookup on large inputs."""
        if is_small_input(pairs) and is_small_input(self.pages):
            return self.with_means(pairs), self.requests(pairs)
        users = self.users.selectExpr(
            "user_id", "key AS user_key", "page_count", "mean_stars"
        )
        businesses = self.businesses.selectExpr("*", f"{_SIDE_STRUCT_SQL} AS target")
        enriched_pairs = with_means(
            pairs, users, businesses.withColumnRenamed("key", "business_key")
        )
        enriched_pairs = stage(enriched_pairs, "pairs")
        known_pairs = enriched_pairs.select("user_key", "target", "page_count").dropna()
        requests = known_pairs.repartition(
            partition_count(pairs), "user_key", "target"
        ).distinct()
        return enriched_pairs.drop("target", "page_count"), stage(requests, "requests")

    def neighbours(
        self, requests: DataFrame, entries_sql: str = "entries"
    ) -> DataFrame:
        """Return ``rater``, ``target`` and ``neighbour`` per request and business its user rated.

        A target that the user has rated is its own neighbour. ``entries_sql`` can pre-filter each
        page's entries, but must keep at least one.
        """
        pages = self.pages.withColumn("entries", expr(entries_sql))
        page_requests = requests.selectExpr(
            "user_key", "target", "explode(sequence(0, page_count - 1)) AS page_no"
        )
        return join_lookups(
            page_requests, (pages, ["user_key", "page_no"]), how="inner"
        ).selectExpr("rater", "target", "explode_outer(entries) AS neighbour")

    def co_ratings(
        self, requests: DataFrame, requested_pairs: DataFrame, condition: str
    ) -> DataFrame:
        """Return all co-ratings of the requested pairs that match the SQL ``condition``.

        ``requested_pairs`` holds business pairs as ``key_a`` and ``key_b``. If it is too large to
        broadcast, the result may include a few false positives, so callers should join back to it.
        """
        distinct_pairs = stage(requested_pairs.select(*KEY_PAIR).distinct(), "asked")
        if self._are_few(requests):
            return self.look_up(distinct_pairs).filter(condition)
        if is_small_input(distinct_pairs):
            result = (
                self.short_co_ratings(distinct_pairs)
                .filter(condition)
                .join(distinct_pairs, KEY_PAIR, "left_semi")
            )
        else:
            result = self._marked_co_ratings(distinct_pairs).filter(condition)
        if self.has_long_histories:
            result = result.unionByName(
                self.long_histories.look_up(distinct_pairs).filter(condition)
            )
        return result

    def pair_moments(
        self, requests: DataFrame, requested_pairs: DataFrame
    ) -> DataFrame:
        """Compute moments over all ``co_ratings`` of the requested pairs with ``key_a <= key_b``."""
        if self.short_moments is None:
            return moments_by_pair(
                self.co_ratings(requests, requested_pairs, "key_a <= key_b")
            )
        distinct_pairs = stage(requested_pairs.select(*KEY_PAIR).distinct(), "asked")
        short_moments = self.short_moments.join(distinct_pairs, KEY_PAIR, "left_semi")
        if not self.has_long_histories:
            return short_moments
        long_moments = moments_by_pair(self.long_histories.look_up(distinct_pairs))
        return (
            short_moments.unionByName(long_moments)
            .groupBy(*KEY_PAIR)
            .agg(*merge_moments())
        )

    def with_moments(self, requests: DataFrame, links: DataFrame) -> DataFrame:
        """Add moments to the requests' business pairs. Pairs with no common rater get nulls.

        ``links`` must have ``key_a <= key_b`` and be staged unless it is small.
        """
        # Never broadcast the moments: Spark estimates their size from the much smaller pages.
        if self.short_moments is None or is_small_input(links):
            return join_lookups(
                links, (self.pair_moments(requests, links).hint("merge"), KEY_PAIR)
            )
        # Join large inputs directly to the precomputed moments. Salting would defeat their
        # bucketing, so hot pairs are split out and joined separately.
        hot_pairs = find_hot_keys(links, KEY_PAIR)
        short_moments = self.short_moments.hint("merge")
        is_hot_pair = is_hot(KEY_PAIR, hot_pairs)
        joined = links.filter(~is_hot_pair).join(short_moments, KEY_PAIR, "left")
        if hot_pairs:
            hot_joined = salted_join(
                links.filter(is_hot_pair),
                short_moments.filter(is_hot_pair),
                KEY_PAIR,
                hot_pairs,
            )
            joined = joined.unionByName(hot_joined)
        return self._with_long_histories(joined, links, "true")

    def suits_lists(self, requests: DataFrame) -> bool:
        """Return whether there are enough requests to make ``neighbour_moments`` cheapest."""
        return not (
            is_small_input(self.pages) and is_small_input(requests)
        ) and not self._are_few(requests)

    def neighbour_moments(
        self, requests: DataFrame, stars_b: float | None = None, per_user: bool = True
    ) -> DataFrame:
        """Return ``neighbours`` as business pairs with moments (null if there is no common rater).

        Each row has ``user_key``, the user's ``stars`` for the neighbour, ``target_is_a``, and the
        ``key``, ``count`` and ``total`` of sides a and b. Side a has the lower key. If ``stars_b``
        is set, side a is the target, and only raters who gave the neighbour that rating count.

        If ``per_user`` is false, rows are deduplicated by target and neighbour and have no user or
        stars. They also get the ``owner_id`` of the pair's ``owner``, without reshuffling the pairs.
        """
        is_directed = stars_b is not None
        link_lists = stage(self._link_lists(requests), "links")
        links = _links(link_lists, is_directed)
        is_hot_owner = is_hot(
            "owner", self._busy_owners | find_hot_keys(links, "owner")
        )
        condition = f"stars_b = {stars_b}" if is_directed else "true"
        cold_moments, hot_moments = self._moments_by_owner(
            self._short_rows(), condition, is_hot_owner, stars_b
        )
        cold_links = _links(
            self._to_owners(link_lists.filter(~is_hot_owner)), is_directed, "task"
        )
        hot_links = links.filter(is_hot_owner)
        hot_pairs = find_hot_keys(hot_links, KEY_PAIR)
        if not per_user:
            cold_links, hot_links = (
                df.drop("user_key", "stars").distinct()
                for df in (cold_links, hot_links)
            )
            hot_pairs = {}
        cold_links = cold_links.join(
            cold_moments.hint("merge"), ["task", *KEY_PAIR], "left"
        )
        hot_links = salted_join(
            hot_links, hot_moments.hint("merge"), KEY_PAIR, hot_pairs
        )
        if not per_user:
            owner_ids = self.businesses.selectExpr(
                "key AS owner", "business_id AS owner_id"
            )
            cold_links = cold_links.join(
                self._to_owners(owner_ids).hint("shuffle_hash"),
                ["task", "owner"],
                "left",
            )
            # Safe to broadcast: there are only a few hot owners per partition.
            hot_links = hot_links.join(
                broadcast(owner_ids.filter(is_hot_owner)), "owner", "left"
            )
        return self._with_long_histories(
            cold_links.drop("task").unionByName(hot_links), links, condition
        )

    def with_pair_ids(self, pairs: DataFrame, requests: DataFrame) -> DataFrame:
        """Map keys to ids like ``with_ids``, for distinct requested pairs that have ``owner_id``."""
        partners = self.businesses.selectExpr(
            "key AS partner", "business_id AS partner_id"
        )
        # A business can be skewed by many ratings or many requested links, even from a single user.
        link_counts = requests.selectExpr("target.key AS key", "page_count").groupBy(
            "key"
        )
        link_counts = link_counts.agg(
            expr(f"sum(1 + (page_count - 1L) * {PAGE_SIZE}) AS links")
        )
        hot_keys = (
            {}
            if is_small_input(partners)
            else find_hot_keys_from_counts(link_counts, "key", col("links"))
        )
        owner_is_target = "owner = business_key"
        pairs = pairs.selectExpr(
            "* EXCEPT (owner, business_key, neighbour_key)",
            f"{owner_is_target} AS owns_target",
            f"if({owner_is_target}, neighbour_key, business_key) AS partner",
        )
        return salted_join(
            pairs, partners, "partner", hot_keys | self.hot_businesses
        ).selectExpr(
            "if(owns_target, owner_id, partner_id) AS business_id",
            "if(owns_target, partner_id, owner_id) AS neighbour_id",
            "* EXCEPT (owns_target, owner_id, partner, partner_id)",
        )

    def _link_lists(self, requests: DataFrame) -> DataFrame:
        """Return ``neighbours`` as compact adjacency lists of partners per user and ``owner``.

        A target has null stars, so it sorts before the user's own rating of it and owns that link.
        """
        chunk_count = expr(f"int(ceil(count(*) / {PAGE_SIZE})) AS parts")
        skewed_users = stage(
            requests.groupBy("user_key").agg(chunk_count).filter("parts > 1"), "crowded"
        )
        chunk_id = expr("pmod(hash(target.key), coalesce(parts, 1)) AS part")
        explode_pages_sql = "explode(sequence(0, page_count - 1)) AS page_no"
        page_requests = (
            join_lookups(requests, (skewed_users, "user_key"))
            .groupBy("user_key", "page_count", chunk_id)
            .agg(
                expr("collect_list(struct(target.*, double(NULL) AS stars)) AS targets")
            )
            .selectExpr("user_key", "sort_array(targets) AS targets", explode_pages_sql)
        )
        lookup = self.pages.select("user_key", "page_no", "entries"), [
            "user_key",
            "page_no",
        ]
        owned_sql = "filter(if(a.stars IS NULL, entries, targets), b -> b > a) AS owned"
        return (
            join_lookups(
                page_requests,
                lookup,
                how="inner",
                skew_of=requests.selectExpr("user_key", explode_pages_sql),
            )
            .selectExpr(
                "user_key",
                "targets",
                "entries",
                "explode(concat(targets, entries)) AS a",
            )
            .selectExpr("user_key", "a", owned_sql)
            .filter("size(owned) > 0")
            .selectExpr(
                "user_key",
                "a.key AS owner",
                *[f"a.{field} AS own_{field}" for field in ("count", "total", "stars")],
                *[
                    f"{self._owned(name)} AS {name}"
                    for name in ("key", "count", "total", "stars")
                ],
            )
        )

    def _with_long_histories(
        self, partial_moments: DataFrame, links: DataFrame, condition: str
    ) -> DataFrame:
        """Merge the moments of multi-page histories into the links' partial moments."""
        if not self.has_long_histories:
            return partial_moments
        long_moments = self.long_histories._looked_up_moments(links, condition)
        long_moments = long_moments.withColumnsRenamed(
            {name: f"long_{name}" for name in MOMENTS}
        )
        merged_columns = {
            name: expr(f"coalesce({name} + long_{name}, {name}, long_{name})")
            for name in MOMENTS
        }
        joined = join_lookups(partial_moments, (long_moments, KEY_PAIR), skew_of=links)
        return joined.withColumns(merged_columns).select(*partial_moments.columns)

    def _looked_up_moments(self, links: DataFrame, condition: str) -> DataFrame:
        """Look up each distinct business pair in ``links`` and stage its moments."""
        lookups = [(self._audiences.toDF(key, "raters"), key) for key in KEY_PAIR]
        distinct_pairs = stage(
            join_lookups(links.select(*KEY_PAIR), *lookups, how="left_semi").distinct(),
            "asked",
        )
        return stage(
            moments_by_pair(self.look_up(distinct_pairs).filter(condition)), "moments"
        )

    def look_up(self, pairs: DataFrame) -> DataFrame:
        """Return co-ratings for only the given business pairs, which must be distinct and staged.

        Each pair scans the raters of its less rated business and probes the other for them, so its
        cost is independent of the other's popularity and of the length of any user's history.
        """
        rater_count_lookups = [
            (self._audiences.toDF(key, f"raters_{key[-1]}"), key) for key in KEY_PAIR
        ]
        scans = join_lookups(pairs, *rater_count_lookups, how="inner").selectExpr(
            *KEY_PAIR,
            "raters_a <= raters_b AS from_a",
            "least(raters_a, raters_b) AS steps",
        )
        scans = stage(scans, "walks").withColumn(
            "business_key", expr("if(from_a, key_a, key_b)")
        )
        costs = scans.groupBy("business_key").agg(F.sum("steps").alias("steps"))
        hot_keys = (
            {}
            if is_small_input(scans)
            else find_hot_keys_from_counts(costs, "business_key", col("steps"))
        )
        scanned_cells = self.cells.withColumnRenamed("stars", "walked_stars")
        probes = salted_join(
            scanned_cells, scans, "business_key", hot_keys, "inner", expands=True
        ).withColumn("business_key", expr("if(from_a, key_b, key_a)"))
        if is_small_input(scans) and not is_small_input(self.pages):
            # Staging gives Spark the probes' real size; if small, it can avoid shuffling the cells.
            probes = stage(probes, "probes")
        return probes.join(self.cells.drop("rater"), REQUEST_KEY).selectExpr(
            "rater",
            *KEY_PAIR,
            "if(from_a, walked_stars, stars) AS stars_a",
            "if(from_a, stars, walked_stars) AS stars_b",
        )

    def all_co_ratings(self) -> DataFrame:
        """Return every co-rating with ``key_a < key_b``, for outputs that cover all co-rated pairs.

        Multi-page histories are split into page-by-page blocks distributed across the cluster.
        """
        return _paired(self._all_rows()).filter("key_a < key_b")

    def all_pair_moments(self) -> DataFrame:
        """Compute moments over ``all_co_ratings``."""
        return self._moments_of(self._all_rows(), "key_a < key_b")

    def short_pair_moments(self, condition: str) -> DataFrame:
        """Compute moments of single-page histories, for ``key_a < key_b`` or ``key_a <= key_b``."""
        return self._moments_of(self._short_rows(), condition)

    def with_means(self, pairs: DataFrame) -> DataFrame:
        """Add ``user_key``, ``business_key`` and the fallback means."""
        users = self.users.selectExpr("user_id", "key AS user_key", "mean_stars")
        return with_means(
            pairs, users, self.businesses.withColumnRenamed("key", "business_key")
        )

    def with_businesses(self, pairs: DataFrame) -> DataFrame:
        """Add ``business_a``, ``count_a`` and ``total_a`` for ``key_a``, and likewise for b."""
        for side in "ab":
            business_lookup = self.businesses.selectExpr(
                f"key AS key_{side}",
                f"business_id AS business_{side}",
                f"rating_count AS count_{side}",
                f"star_total AS total_{side}",
            )
            pairs = salted_join(
                pairs, business_lookup, f"key_{side}", self.hot_businesses
            )
        return pairs

    def with_ids(self, rows: DataFrame) -> DataFrame:
        """Map any ``user_key``, ``business_key`` or ``neighbour_key`` to ids, keeping column order."""
        columns = rows.columns
        for i, key in enumerate(columns):
            if key == "user_key":
                id_lookup = self.users.select("key", "user_id")
                hot_keys = self.hot_users
            elif key in ("business_key", "neighbour_key"):
                id_lookup = self.businesses.select("key", "business_id")
                hot_keys = self.hot_businesses
            else:
                continue
            columns[i] = key.replace("_key", "_id")
            rows = salted_join(rows, id_lookup.toDF(key, columns[i]), key, hot_keys)
        return rows.select(*columns)

    def short_co_ratings(self, key_filter: DataFrame | None = None) -> DataFrame:
        """Return co-ratings of single-page histories, optionally for ``key_a`` in ``key_filter``."""
        rows = self._short_rows()
        if key_filter is not None:
            keys = key_filter.select("key_a").distinct()
            rows = rows.join(keys, expr("a.key = key_a"), "left_semi")
        return _paired(rows)

    def _short_rows(self) -> DataFrame:
        """Explode single-page histories to a row per rating ``a``, with ``rater`` and ``entries``."""
        pages = self.pages.filter("page_count = 1")
        if not is_small_input(pages):
            # Pages compress so well that one exploded file split is far too large for a task.
            pages = pages.repartition(expansion_partition_count(pages), "user_key")
        return pages.selectExpr("rater", "explode(entries) AS a", "entries")

    def _all_rows(self) -> DataFrame:
        """Return ``_short_rows`` plus one row per rating and page of each multi-page history."""
        if not self.has_long_histories:
            return self._short_rows()
        long_histories = self.long_histories.pages
        explode_pages_sql = "explode(sequence(0, page_count - 1))"
        row_pages = long_histories.selectExpr(
            "user_key",
            "page_no AS row_no",
            f"{explode_pages_sql} AS column_no",
            "rater",
            "entries",
        )
        column_pages = long_histories.selectExpr(
            "user_key",
            f"{explode_pages_sql} AS row_no",
            "page_no AS column_no",
            "entries AS others",
        )
        block_key = ["user_key", "row_no", "column_no"]
        blocks = row_pages.repartition(partition_count(row_pages), *block_key).join(
            column_pages.hint("merge"), block_key
        )
        blocks = blocks.selectExpr(
            "rater", "explode(entries) AS a", "others AS entries"
        )
        return self._short_rows().unionByName(blocks)

    def _moments_of(self, rows: DataFrame, condition: str) -> DataFrame:
        if is_small_input(self.pages):
            return moments_by_pair(_paired(rows).filter(condition))
        is_hot_owner = is_hot("owner", self._busy_owners)
        cold_moments, hot_moments = self._moments_by_owner(
            rows, condition, is_hot_owner
        )
        return cold_moments.drop("task").unionByName(hot_moments)

    def _moments_by_owner(
        self,
        rows: DataFrame,
        condition: str,
        is_hot_owner: Column,
        stars_b: float | None = None,
    ) -> tuple[DataFrame, DataFrame]:
        """Return the moments with ``key_a <= key_b``, split into cold and hot owners.

        Cold owners are aggregated within their ``task`` partition. A hot owner would overload one
        partition, so its co-ratings are shuffled by pair instead. If the condition filters on
        ``stars_b``, each pair is aggregated in both directions.
        """
        if stars_b is None:
            is_owned, owner_is_a = "b >= a", "owner <= b.partner"
        else:
            is_owned = f"(a.stars = {stars_b} OR b.stars = {stars_b}) AND b >= a"
            owner_is_a = (
                "explode(if(owner = b.partner, array(true), array(true, false)))"
            )

        def explode_co_ratings(
            partner_lists: DataFrame, *passthrough_columns: str
        ) -> DataFrame:
            partners_sql = "explode(arrays_zip(partner, stars)) AS b"
            exploded = partner_lists.selectExpr(
                *passthrough_columns, "owner", "own_stars", partners_sql
            )
            exploded = exploded.selectExpr(
                "*", f"{owner_is_a} AS owner_is_a"
            ).selectExpr(
                *passthrough_columns,
                *_pair_side_exprs("key", "owner", "b.partner"),
                *_pair_side_exprs("stars", "own_stars", "b.stars"),
            )
            return exploded.filter(condition)

        partner_lists = rows.selectExpr(
            "a", f"filter(entries, b -> {is_owned}) AS owned"
        )
        if stars_b is not None:
            partner_lists = partner_lists.filter("size(owned) > 0")
        partner_lists = partner_lists.selectExpr(
            "a.key AS owner",
            "a.stars AS own_stars",
            f"{self._owned('key')} AS partner",
            f"{self._owned('stars')} AS stars",
        )
        cold_co_ratings = explode_co_ratings(
            self._to_owners(partner_lists.filter(~is_hot_owner)), "task"
        )
        hot_co_ratings = explode_co_ratings(partner_lists.filter(is_hot_owner))
        return cold_co_ratings.groupBy("task", *KEY_PAIR).agg(
            *moments()
        ), moments_by_pair(hot_co_ratings)

    def _to_owners(self, rows: DataFrame) -> DataFrame:
        """Repartition by owner so that joins and aggregations keyed on ``task`` avoid a shuffle."""
        num_partitions = expansion_partition_count(self.pages)
        partition_id = pmod(F.hash("owner"), lit(num_partitions))
        return rows.withColumn("task", partition_id).repartitionById(
            num_partitions, "task"
        )

    def _owned(self, field: str) -> str:
        """Build SQL that casts a field of ``owned`` to an array of the narrowest lossless type."""
        return f"CAST(owned.{field} AS array<{self._field_types[field]}>)"

    @cached_property
    def _field_types(self) -> dict[str, str]:
        business_stats = self.businesses.selectExpr(
            f"{_SIDE_STRUCT_SQL} AS side"
        ).select("side.*")
        return _narrowest_types(business_stats) | _narrowest_types(
            self.cells.select("stars")
        )

    @cached_property
    def _busy_owners(self) -> HotKeys:
        return find_hot_keys_from_counts(self.businesses, "key", col("rating_count"))

    def _marked_co_ratings(self, requested_pairs: DataFrame) -> DataFrame:
        """Return the requested pairs' co-ratings from single-page histories, without a broadcast.

        Each business gets a fixed-size bitmask of its requested partners, which is joined to its
        ratings. Two ratings are paired only if each business's mask has the other's bit set. As
        with a Bloom filter, the result may include a few false positives.
        """

        def word_index_sql(key: str) -> str:
            return f"int(shiftright({key}, 6) % {_MASK_WORDS})"

        def bit_sql(key: str) -> str:
            return f"shiftleft(1L, int({key} % 64))"

        word_exprs = [
            f"bit_or(if({word_index_sql('key')} = {i}, {bit_sql('key')}, 0))"
            for i in range(_MASK_WORDS)
        ]
        masks = (
            requested_pairs.selectExpr(
                "stack(2, key_a, key_b, key_b, key_a) AS (business_key, key)"
            )
            .groupBy("business_key")
            .agg(expr(f"array({', '.join(word_exprs)}) AS mask"))
        )
        cells = self.of_raters("page_count = 1").cells
        rows = (
            salted_join(cells, masks, "business_key", self.hot_businesses, "inner")
            .repartition(partition_count(cells), "rater")
            .groupBy("rater")
            .agg(
                expr(
                    "collect_list(struct(business_key AS key, stars, mask)) AS entries"
                )
            )
            .selectExpr("rater", "explode(entries) AS a", "entries")
        )
        b_in_mask_a = f"(a.mask[{word_index_sql('b.key')}] & {bit_sql('b.key')}) != 0"
        a_in_mask_b = f"(b.mask[{word_index_sql('a.key')}] & {bit_sql('a.key')}) != 0"
        return _paired(rows, f"{b_in_mask_a} AND {a_in_mask_b}")

    @cached_property
    def _audiences(self) -> DataFrame:
        with lasting_scratch():
            return stage(self.cells.groupBy("business_key").count(), "audiences")

    @cached_property
    def _user_count(self) -> int:
        return self.users.count()

    def _are_few(self, requests: DataFrame) -> bool:
        if is_small_input(self.pages):
            return False
        return requests.count() * MIN_USERS_PER_REQUEST_FOR_LOOKUP < self._user_count


def moments_by_pair(co_ratings: DataFrame) -> DataFrame:
    return co_ratings.groupBy(*KEY_PAIR).agg(*moments())


def _with_contiguous_keys(df: DataFrame) -> DataFrame:
    """Compact the gaps ``monotonically_increasing_id`` leaves between partitions, keeping order."""
    partition_id_sql = "shiftright(key, 33)"
    offset_sql = f"key % {2**33}"
    (max_partition_size,) = df.selectExpr(f"coalesce(max({offset_sql}), 0) + 1").first()
    return df.withColumn(
        "key", expr(f"{partition_id_sql} * {max_partition_size} + {offset_sql}")
    )


def _narrowest_types(df: DataFrame) -> dict[str, str]:
    """Return the narrowest lossless type for each numeric column."""

    def narrowest_type_sql(name: str, source_type: str) -> str:
        cases = [
            f"WHEN every(CAST(try_cast({name} AS {target_type}) AS {source_type}) <=> {name}) THEN '{target_type}'"
            for target_type in (
                ("tinyint", "int", "float") if source_type == "double" else ("int",)
            )
        ]
        return f"CASE {' '.join(cases)} ELSE '{source_type}' END AS {name}"

    return (
        df.selectExpr(*[narrowest_type_sql(*column) for column in df.dtypes])
        .first()
        .asDict()
    )


def _links(
    link_lists: DataFrame, is_directed: bool, *passthrough_columns: str
) -> DataFrame:
    """Explode ``_link_lists`` by partner. Side a is the target if directed, else the lower key."""
    owner_is_a = "own_stars IS NULL" if is_directed else "owner <= b.key"
    exploded = link_lists.selectExpr(
        "*", "explode(arrays_zip(key, count, total, stars)) AS b"
    )
    return exploded.withColumn("owner_is_a", expr(owner_is_a)).selectExpr(
        *passthrough_columns,
        "owner",
        "user_key",
        "coalesce(own_stars, b.stars) AS stars",
        "owner_is_a = (own_stars IS NULL) AS target_is_a",
        *_pair_side_exprs("key", "owner", "b.key"),
        *_pair_side_exprs("count", "own_count", "b.count"),
        *_pair_side_exprs("total", "own_total", "b.total"),
    )


def _pair_side_exprs(name: str, owner_sql: str, partner_sql: str) -> list[str]:
    return [
        f"if(owner_is_a, {owner_sql}, {partner_sql}) AS {name}_a",
        f"if(owner_is_a, {partner_sql}, {owner_sql}) AS {name}_b",
    ]


def _find_hot_rating_keys(totals: DataFrame) -> HotKeys:
    return (
        {}
        if is_small_input(totals)
        else find_hot_keys_from_counts(totals, "key", col("rating_count"))
    )


def _paired(rows: DataFrame, condition: str = "true") -> DataFrame:
    """Pair each row's entry ``a`` with every ``b`` in its ``entries`` that matches ``condition``."""
    return (
        rows.selectExpr("rater", "a", "explode(entries) AS b")
        .filter(condition)
        .selectExpr(
            "rater",
            "a.key AS key_a",
            "b.key AS key_b",
            "a.stars AS stars_a",
            "b.stars AS stars_b",
        )
    )
