"""Bin packing of document pieces into as few training sequences as possible, using local search.

Full-length pieces already form sequences. The rest are hash-partitioned into pools of bounded size
and packed by length, without their token data. Each pool starts from a best-fit packing. Underfull
bins then move one piece, or swap one or two pieces for one, whenever that increases the load of the
fuller bin. Every swap raises the sum of squared loads, which gradually empties the lightest bins.
"""

import heapq
import math
import random
from collections import defaultdict
from itertools import combinations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    greatest,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from starcast.llm.tokens import SEQUENCE_TOKENS
from starcast.storage import stage

# Packing pools independently adds about one sequence per pool, which is negligible at this size.
PIECES_PER_POOL = 50_000

Bin = list[int]
Bundle = tuple[int, ...]


def pack_pieces(
    pieces: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    pool_pieces: int = PIECES_PER_POOL,
) -> DataFrame:
    """Assign each piece (``doc_id``, ``piece``, ``length``) a ``sequence_id`` and an ``offset``.

    Pieces are contiguous from offset 0, and no sequence exceeds ``capacity``. Other columns are
    preserved, but existing ``sequence_id`` and ``offset`` columns are replaced. Every row is
    assigned, including those with null or duplicate ids, and pieces of equal length are assigned in
    id order. A null length counts as 0, and a piece longer than ``capacity`` gets its own sequence.
    """
    indexed_pieces = pieces.drop("sequence_id", "offset").select(
        monotonically_increasing_id().alias("piece_no"),
        greatest("length", lit(0)).cast("long").alias("length"),
        struct("*").alias("row"),
    )
    indexed_pieces = stage(indexed_pieces, "pieces")
    partial_pieces = indexed_pieces.filter(col("length").between(1, capacity - 1))
    standalone_pieces = indexed_pieces.filter(~col("length").between(1, capacity - 1))
    n_pools = max(1, math.ceil(partial_pieces.count() / pool_pieces))

    def pack_group(pool: pa.Table) -> pa.Table:
        return _pack_pool(pool, capacity)

    assignments = (
        partial_pieces.select("piece_no", "length", "row.doc_id", "row.piece")
        .withColumn("pool", pmod(xxhash64("piece_no"), lit(n_pools)).cast("int"))
        .repartitionById(n_pools, "pool")
        .groupBy("pool")
        .applyInArrow(pack_group, "piece_no long, sequence_id long, offset long")
    )
    packed = partial_pieces.join(assignments, "piece_no").select(
        "row.*", "sequence_id", "offset"
    )
    return packed.union(
        standalone_pieces.select("row.*", "piece_no", lit(0).cast("long"))
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate each sequence's ``ids`` and collect its pieces' ``doc_ids`` and ``offsets``."""
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .selectExpr(
            "sequence_id",
            "aggregate(pieces, X'', (ids, piece) -> concat(ids, piece.ids)) AS ids",
            "pieces.doc_id AS doc_ids",
            "pieces.offset AS offsets",
        )
    )


def minimise_bins(lengths: list[int], capacity: int) -> list[Bin]:
    """Run local search from best-fit decreasing and shuffled next-fit, returning the better result.

    The first suits long pieces. The second leaves nearly every bin underfull, allowing more swaps.
    """
    sorted_lengths = sorted(lengths, reverse=True)
    next_fit_bins: list[Bin] = []
    for length in random.Random(0).sample(sorted_lengths, len(sorted_lengths)):
        if not next_fit_bins or sum(next_fit_bins[-1]) + length > capacity:
            next_fit_bins.append([])
        next_fit_bins[-1].append(length)
    initial_packings = best_fit(sorted_lengths, capacity), next_fit_bins
    return min((improve_by_swaps(bins, capacity) for bins in initial_packings), key=len)


def best_fit(lengths: list[int], capacity: int) -> list[Bin]:
    """Assign each length, in order, to the bin with the least free space that fits it."""
    bins: list[Bin] = []
    bins_by_free_space: dict[int, list[Bin]] = defaultdict(list)
    free_space_mask = 0  # Bit r is set while some bin has free space r.
    for length in lengths:
        if fit_mask := free_space_mask >> length:
            free_space = length + (fit_mask & -fit_mask).bit_length() - 1
            target_bin = bins_by_free_space[free_space].pop()
            free_space_mask ^= (not bins_by_free_space[free_space]) << free_space
        else:
            free_space, target_bin = capacity, []
            bins.append(target_bin)
        target_bin.append(length)
        bins_by_free_space[free_space - length].append(target_bin)
        free_space_mask |= 1 << (free_space - length)
    return bins


def improve_by_swaps(bins: list[Bin], capacity: int) -> list[Bin]:
    """Swap between underfull bins until no swap helps or the bin count reaches its lower bound."""
    bins = [list(contents) for contents in bins]
    lower_bound = math.ceil(sum(map(sum, bins)) / capacity)
    while (
        len(bins) > lower_bound
        and _SwapSweep([b for b in bins if sum(b) < capacity], capacity).sweep()
    ):
        bins = [contents for contents in bins if contents]
    return bins


class _SwapSweep:
    """One local search pass. Each bin, fullest first, is filled from lighter bins, then finalised.

    Swap candidates (``_offers``) are a bin's single pieces and pairs, indexed by total length. Each
    records its bin's load, which drops with every swap, so stale entries are detected and skipped.
    """

    def __init__(self, bins: list[Bin], capacity: int):
        self._bins, self._capacity = bins, capacity
        self._fills: dict[int, int] = {}
        self._turns: list[tuple[int, int]] = []
        self._offers: dict[tuple[int, int], list[tuple[int, int, Bundle]]] = (
            defaultdict(list)
        )
        self._offered_totals = {
            1: 0,
            2: 0,
        }  # Bitmask of available total lengths per bundle size.
        for bin_idx in range(len(bins)):
            self._enter(bin_idx)

    def sweep(self) -> bool:
        swapped = False
        while self._turns:
            neg_load, bin_idx = heapq.heappop(self._turns)
            if self._fills.get(bin_idx) == -neg_load:
                del self._fills[bin_idx]
                while self._trade(self._bins[bin_idx]):
                    swapped = True
        return swapped

    def _enter(self, bin_idx: int) -> None:
        load = self._fills[bin_idx] = sum(self._bins[bin_idx])
        heapq.heappush(self._turns, (-load, bin_idx))
        for bundle in _enumerate_bundles(self._bins[bin_idx]):
            heapq.heappush(
                self._offers[len(bundle), sum(bundle)], (load, bin_idx, bundle)
            )
            self._offered_totals[len(bundle)] |= 1 << sum(bundle)

    def _trade(self, target_bin: Bin) -> bool:
        """Apply the swap that fills ``target_bin`` the most, preferring the lightest source bin."""
        free_space = self._capacity - sum(target_bin)
        swaps = [
            (sum(outgoing) - sum(candidate[2]), *candidate, outgoing)
            for outgoing in [(), *_enumerate_bundles(target_bin)]
            for bundle_size in ((1, 2) if len(outgoing) == 1 else (1,))
            if (
                candidate := self._largest_offer(
                    bundle_size, sum(outgoing), sum(outgoing) + free_space
                )
            )
        ]
        if not swaps:
            return False
        _, _, source_idx, incoming, outgoing = min(swaps)
        for contents, removed, added in (
            (target_bin, outgoing, incoming),
            (self._bins[source_idx], incoming, outgoing),
        ):
            for length in removed:
                contents.remove(length)
            contents.extend(added)
        self._enter(source_idx)
        return True

    def _largest_offer(
        self, bundle_size: int, outgoing_total: int, max_total: int
    ) -> tuple[int, int, Bundle] | None:
        while (
            total := (
                self._offered_totals[bundle_size] & ((2 << max_total) - 1)
            ).bit_length()
            - 1
        ) > outgoing_total:
            candidates = self._offers[bundle_size, total]
            while candidates and self._fills.get(candidates[0][1]) != candidates[0][0]:
                heapq.heappop(candidates)
            if candidates:
                return candidates[0]
            self._offered_totals[bundle_size] ^= 1 << total
        return None


def _enumerate_bundles(contents: Bin) -> list[Bundle]:
    """Return the distinct combinations of one or two piece lengths in a bin."""
    lengths = sorted(set(contents))
    equal_pairs = [(length, length) for length in lengths if contents.count(length) > 1]
    return [*combinations(lengths, 1), *combinations(lengths, 2), *equal_pairs]


def _pack_pool(pool: pa.Table, capacity: int) -> pa.Table:
    pool = pool.sort_by(
        [(name, "descending") for name in ("doc_id", "piece", "piece_no")]
    )
    lengths = pool["length"].to_pylist()
    pieces_by_length = defaultdict(list)
    for piece_no, length in zip(pool["piece_no"].to_pylist(), lengths):
        pieces_by_length[length].append(piece_no)
    rows = []
    for contents in minimise_bins(lengths, capacity):
        sequence_id = pieces_by_length[contents[0]][-1]
        offset = 0
        for length in contents:
            rows.append((pieces_by_length[length].pop(), sequence_id, offset))
            offset += length
    return pa.table(list(zip(*rows)), names=["piece_no", "sequence_id", "offset"])
