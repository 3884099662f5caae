"""Cross-document passage deduplication using a sparse, word-level suffix array.

Every n-gram of ``min_words`` words has a minimiser: the position where the next few words have the
lowest hash. Identical n-grams select the same position, so only suffixes that start at minimisers
are indexed, about one in twelve. They are sorted by that prefix hash, with ties broken by the words
that follow. Each suffix is then compared with its neighbour, and the match is extended in both
directions. A match of ``min_words`` words is a repeated range, and the ranges of consecutive
minimisers combine to cover the whole passage.

The array is compared in blocks of bounded size, so no task holds all copies of a common passage.
If a block cannot rule out matches beyond an n-gram's neighbours, the occurrences with the smallest
and largest document id go to a small second pass. The result equals that of a full suffix array.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, collect_set, expr, pmod, struct

from starcast.llm.arrays import (
    Words,
    mix64,
    ragged_indices,
    hash_ranges,
    slices,
    to_binary_array,
    to_matrix,
)
from starcast.llm.frames import DOCUMENT_KEY, select_keyed_text
from starcast.operators.skew import join_lookups
from starcast.storage import stage, stage_result

MIN_WORDS = 50
# Prefixes with more suffixes than this are salted across multiple tasks.
SUFFIXES_PER_PARTITION = 1_000

_MINIMISER_WINDOW = 24
_DOCUMENT_KEY_SCHEMA = "doc_id long, text_hash long"
_SUFFIX_SCHEMA = (
    f"{_DOCUMENT_KEY_SCHEMA}, prefix long, parts int, position long, least_left long, most_left long, "
    "before binary, after binary"
)
_REPEATED_RANGE_SCHEMA = f"{_DOCUMENT_KEY_SCHEMA}, start long, end long, is_copy boolean, unsettled_hash long"
_SPAN_TYPE = pa.struct({"start": pa.int64(), "end": pa.int64(), "removed": pa.bool_()})
_RESULT_SCHEMA = (
    "doc_id long, n_words long, n_repeated long, n_removed long, "
    "spans array<struct<start: long, end: long, removed: boolean>>, text string"
)


def deduplicate_passages(documents: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Remove repeated passages of ``min_words`` words from all but the lowest-id document.

    Returns each row's ``doc_id``, ``n_words``, ``n_repeated`` (words in passages shared with
    another document), ``n_removed``, those passages as ``spans(start, end, removed)`` in code
    points, and the remaining ``text``. Words are split on ASCII whitespace and compared by hash,
    with A to Z lowercased. Null text is treated as empty. Repeats within a single id are ignored,
    whether in one row or several, and rows with a null id are left unchanged.
    """
    if min_words < 2:
        raise ValueError("a passage has at least two words")
    texts = select_keyed_text(documents)
    suffix_array = _SparseSuffixArray(
        min_words, min(_MINIMISER_WINDOW, min_words // 2 + 1)
    )
    repeats = stage_result(
        documents.sparkSession,
        "repeats",
        lambda: _find_repeated_ranges(texts, suffix_array),
    )
    return texts.join(repeats, DOCUMENT_KEY, "left").mapInArrow(
        _remove_passages, _RESULT_SCHEMA
    )


def _find_repeated_ranges(
    texts: DataFrame, suffix_array: "_SparseSuffixArray"
) -> DataFrame:
    """Return word ranges as ``stretches(start, end, is_copy)`` for each document with repeats."""
    texts = texts.filter("doc_id IS NOT NULL")
    ranges = (
        texts.join(_find_shared_prefixes(texts, suffix_array), DOCUMENT_KEY)
        .mapInArrow(suffix_array.tied_suffixes, _SUFFIX_SCHEMA)
        .repartition("prefix", pmod(F.hash("doc_id", "position"), "parts"))
        .sortWithinPartitions("prefix", "after", "before")
        .mapInArrow(suffix_array.compare, _REPEATED_RANGE_SCHEMA)
    )
    ranges = stage(ranges, "stretches")
    unresolved = ranges.filter("unsettled_hash IS NOT NULL")
    shared_hashes = (
        unresolved.groupBy("unsettled_hash")
        .agg(F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id"))
        .filter("first_id != last_id")
    )
    second_pass_ranges = join_lookups(
        unresolved, (stage(shared_hashes, "holders"), "unsettled_hash"), how="inner"
    )
    second_pass_ranges = second_pass_ranges.withColumn(
        "is_copy", expr("doc_id != first_id")
    )
    return (
        ranges.filter("unsettled_hash IS NULL")
        .unionByName(second_pass_ranges.select(*ranges.columns))
        .groupBy(*DOCUMENT_KEY)
        .agg(collect_set(struct("start", "end", "is_copy")).alias("stretches"))
    )


def _find_shared_prefixes(
    texts: DataFrame, suffix_array: "_SparseSuffixArray"
) -> DataFrame:
    """Return the prefixes each document shares with another. Only their suffixes can match."""
    prefixes = texts.mapInArrow(
        suffix_array.prefixes, f"{_DOCUMENT_KEY_SCHEMA}, prefix long, suffixes long"
    )
    prefixes = stage(prefixes, "prefixes")
    shared_prefixes = (
        prefixes.groupBy("prefix")
        .agg(
            ceil(F.sum("suffixes") / SUFFIXES_PER_PARTITION).cast("int").alias("parts"),
            (F.min("doc_id") != F.max("doc_id")).alias("is_tied"),
        )
        .filter("is_tied")
    )
    by_document = join_lookups(
        prefixes, (stage(shared_prefixes, "tied"), "prefix"), how="inner"
    ).groupBy(*DOCUMENT_KEY)
    return stage(
        by_document.agg(collect_set(struct("prefix", "parts")).alias("ties")), "ties"
    )


@dataclass(frozen=True)
class _SparseSuffixArray:
    """Suffix array of minimisers: the lowest hash of ``prefix_words`` words in each ``window``."""

    min_words: int
    window: int

    @property
    def prefix_words(self) -> int:
        return self.min_words - self.window + 1

    def _minimisers(self, words: Words, hashes: np.ndarray) -> pa.Table:
        """Return each minimiser's ``row``, ``word``, ``prefix`` and offset range in its n-grams."""
        row_indices, positions = ragged_indices(
            (words.counts - self.min_words + 1).clip(0)
        )
        starts = words.offsets[row_indices] + positions
        prefix_starts = np.arange(len(hashes) + self.window).clip(max=len(hashes))
        prefix_ends = (prefix_starts + self.prefix_words).clip(max=len(hashes))
        prefixes = hash_ranges(hashes, prefix_starts, prefix_ends).view(np.int64)
        left_offsets = sliding_window_view(prefixes, self.window)[starts].argmin(axis=1)
        minimiser_positions = starts + left_offsets
        first_indices = np.flatnonzero(np.diff(minimiser_positions, prepend=-1))
        last_indices = np.flatnonzero(np.diff(minimiser_positions, append=-1))
        return pa.table(
            {
                "row": row_indices[first_indices],
                "word": minimiser_positions[first_indices],
                "prefix": prefixes[minimiser_positions[first_indices]],
                "least_left": left_offsets[last_indices],
                "most_left": left_offsets[first_indices],
            }
        )

    def prefixes(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, words in _tokenize_batches(batches):
            by_prefix = self._minimisers(words, words.hashes()).group_by(
                ["row", "prefix"], False
            )
            for prefix_counts in by_prefix.aggregate([([], "count_all")]).to_batches():
                keyed_batch = batch.select(DOCUMENT_KEY).take(prefix_counts["row"])
                keyed_batch = keyed_batch.append_column(
                    "prefix", prefix_counts["prefix"]
                )
                yield keyed_batch.append_column("suffixes", prefix_counts["count_all"])

    def tied_suffixes(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield shared-prefix suffixes with their left and right context, nearest word first."""
        offsets = np.arange(self.window - 1)
        for batch, words in _tokenize_batches(batches):
            hashes = words.hashes()
            shared_prefixes = pa.Table.from_struct_array(batch["ties"].flatten())
            shared_prefixes = shared_prefixes.append_column(
                "row", pc.list_parent_indices(batch["ties"])
            )
            suffixes = self._minimisers(words, hashes).join(
                shared_prefixes, ["row", "prefix"], join_type="inner", use_threads=False
            )
            columns = {
                name: suffixes[name].to_numpy() for name in suffixes.column_names
            }
            word_idx, max_left, min_left = (
                columns[name][:, None] for name in ("word", "most_left", "least_left")
            )
            fingerprints = (hashes >> np.uint64(32)).astype(np.uint32).clip(1)
            before = fingerprints.take(word_idx - 1 - offsets, mode="clip") * (
                offsets < max_left
            )
            after = fingerprints.take(
                word_idx + self.prefix_words + offsets, mode="clip"
            )
            yield pa.record_batch(
                {
                    **{name: batch[name].take(columns["row"]) for name in DOCUMENT_KEY},
                    "prefix": columns["prefix"],
                    "parts": columns["parts"],
                    "position": columns["word"] - words.offsets[columns["row"]],
                    "least_left": columns["least_left"],
                    "most_left": columns["most_left"],
                    "before": to_binary_array(before),
                    "after": to_binary_array(
                        after * (offsets < len(offsets) - min_left)
                    ),
                }
            )

    def compare(self, blocks: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks:
            yield from _SuffixBlock(block, self.min_words).stretches()


class _SuffixBlock:
    """Consecutive suffix array entries, each with its match lengths against the previous entry."""

    def __init__(self, suffixes: pa.RecordBatch, min_words: int):
        self._suffixes = suffixes
        self._min_words = min_words
        self._before = to_matrix(suffixes["before"], np.uint32)
        self._after = to_matrix(suffixes["after"], np.uint32)
        self._prefix = suffixes["prefix"].to_numpy()
        has_same_prefix = np.append(False, self._prefix[1:] == self._prefix[:-1])
        self._right_match = np.where(
            has_same_prefix, _common_prefix_lengths(self._after), -1
        )
        self._left_match = _common_prefix_lengths(self._before)

    def stretches(self) -> Iterator[pa.RecordBatch]:
        """Yield repeated ranges merged per suffix, then one row for each unresolved n-gram."""
        left_offsets = np.arange(self._before.shape[1] + 1)
        repeated, copied, unresolved = map(
            np.column_stack, zip(*map(self._classify, left_offsets))
        )
        for is_copy, mask in ((True, copied), (False, repeated & ~copied)):
            indices = np.flatnonzero(mask.any(axis=1))
            min_left = mask[indices].argmax(1)
            max_left = left_offsets[-1] - mask[indices, ::-1].argmax(1)
            yield self._rows(
                indices, min_left, max_left, is_copy, pa.nulls(len(indices), pa.int64())
            )
        indices, left_offset = np.nonzero(unresolved)
        yield self._rows(
            indices,
            left_offset,
            left_offset,
            False,
            pa.array(self._hashes(indices, left_offset)),
        )

    def _classify(self, left_offset: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return masks of the repeated, copied and unresolved n-grams at ``left_offset``.

        Each n-gram starts ``left_offset`` words before its suffix. Entries with a long enough right
        match are adjacent and form an interval. Neighbours that also have a long enough left match
        form a run of identical n-grams. Separate runs may still be identical, either within one
        interval or across blocks.
        """
        columns = self._suffixes.select(
            ["doc_id", "parts", "least_left", "most_left"]
        ).columns
        doc_id, n_salts, min_left, max_left = (column.to_numpy() for column in columns)
        in_range = (min_left <= left_offset) & (left_offset <= max_left)
        is_interval_start = self._right_match < self._after.shape[1] - left_offset
        is_run_start = is_interval_start | (self._left_match < left_offset)
        interval_id = np.cumsum(is_interval_start) - 1
        run_id = np.cumsum(is_run_start) - 1
        min_doc_id = np.minimum.reduceat(doc_id, np.flatnonzero(is_run_start))[run_id]
        max_doc_id = np.maximum.reduceat(doc_id, np.flatnonzero(is_run_start))[run_id]
        has_multiple_runs = (
            np.bincount(interval_id, is_run_start & in_range)[interval_id] > 1
        )
        may_span_blocks = (
            (n_salts > 1) | (interval_id == 0) | (interval_id == interval_id[-1])
        )
        return (
            in_range & (min_doc_id != max_doc_id),
            in_range & (doc_id != min_doc_id),
            in_range
            & ((doc_id == min_doc_id) | (doc_id == max_doc_id))
            & (has_multiple_runs | may_span_blocks),
        )

    def _hashes(self, indices: np.ndarray, left_offsets: np.ndarray) -> np.ndarray:
        offsets = np.arange(self._before.shape[1])
        before = self._before[indices] * (offsets < left_offsets[:, None])
        after = self._after[indices] * (offsets < len(offsets) - left_offsets[:, None])
        multipliers = mix64(np.arange(1, 2 * len(offsets) + 1, dtype=np.uint64))
        return self._prefix[indices] + (np.hstack([before, after]) @ multipliers).view(
            np.int64
        )

    def _rows(
        self,
        indices: np.ndarray,
        min_left: np.ndarray,
        max_left: np.ndarray,
        is_copy: bool,
        hashes: pa.Array,
    ) -> pa.RecordBatch:
        position = self._suffixes["position"].to_numpy()[indices]
        return pa.record_batch(
            {
                **{name: self._suffixes[name].take(indices) for name in DOCUMENT_KEY},
                "start": position - max_left,
                "end": position - min_left + self._min_words,
                "is_copy": np.full(len(indices), is_copy),
                "unsettled_hash": hashes,
            }
        )


def _common_prefix_lengths(rows: np.ndarray) -> np.ndarray:
    """Return the longest common prefix (LCP) length of each row and the previous row."""
    return np.append(
        0, np.logical_and.accumulate(rows[1:] == rows[:-1], axis=1).sum(axis=1)
    )


def _tokenize_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, Words]]:
    for batch in batches:
        for chunk in slices(batch["text"]):
            yield batch[chunk], Words.of(batch["text"][chunk])


def _remove_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch, words in _tokenize_batches(batches):
        texts, spans = batch["text"].to_pylist(), [[] for _ in range(len(batch))]
        n_repeated, n_removed = np.zeros((2, len(batch)), np.int64)
        for row in np.flatnonzero(batch["stretches"].is_valid()).tolist():
            states = _classify_words(batch["stretches"][row].values, words.counts[row])
            n_repeated[row], n_removed[row] = (states > 0).sum(), (states > 1).sum()
            spans[row] = _states_to_spans(words, row, states)
            keep_bounds = [
                0,
                *(
                    offset
                    for *bounds, removed in spans[row]
                    if removed
                    for offset in bounds
                ),
                None,
            ]
            texts[row] = "".join(
                texts[row][start:end]
                for start, end in zip(keep_bounds[::2], keep_bounds[1::2])
            )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_words": words.counts,
                "n_repeated": n_repeated,
                "n_removed": n_removed,
                "spans": pa.array(spans, pa.list_(_SPAN_TYPE)),
                "text": pa.array(texts, pa.string()),
            }
        )


def _classify_words(ranges: pa.StructArray, n_words: int) -> np.ndarray:
    """Label each word as 0 (not repeated), 1 (repeated but kept) or 2 (removed)."""
    start, end, is_copy = (
        column.to_numpy(zero_copy_only=False) for column in ranges.flatten()
    )

    def compute_coverage(selection: np.ndarray | slice) -> np.ndarray:
        start_counts, end_counts = (
            np.bincount(bounds[selection], minlength=n_words + 1)
            for bounds in (start, end)
        )
        return (np.cumsum(start_counts - end_counts)[:-1] > 0).astype(np.int8)

    return compute_coverage(slice(None)) + compute_coverage(is_copy)


def _states_to_spans(
    words: Words, row: int, states: np.ndarray
) -> list[tuple[int, int, bool]]:
    first_indices = np.flatnonzero((np.diff(states, prepend=0) != 0) & (states > 0))
    last_indices = np.flatnonzero((np.diff(states, append=0) != 0) & (states > 0))
    byte_bounds = [
        words.starts[words.offsets[row] + first_indices],
        words.ends[words.offsets[row] + last_indices],
    ]
    code_point_bounds = words.code_points(row, np.array(byte_bounds)).tolist()
    return list(zip(*code_point_bounds, (states[first_indices] > 1).tolist()))
