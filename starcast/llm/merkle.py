"""Merkle tree document fingerprints: equal roots mean equal texts, and differing nodes locate edits.

Sentences hash into paragraphs, paragraphs into sections and sections into the root. A paragraph
ends with a line feed. A section ends at a blank line or at a boundary chosen by the paragraph hash
(content-defined chunking), so an insertion affects only the section that contains it. Long sentences
are chunked the same way at word boundaries, so edits can also be located in unpunctuated text.
"""

import re
from collections.abc import Iterator
from hashlib import sha256
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, count, max_by

from starcast.llm.arrays import mix64, counts_to_offsets, ragged_indices, slices
from starcast.operators.skew import join_lookups
from starcast.storage import stage

LEVELS = ("sections", "paragraphs", "sentences")

_PARAGRAPH_PATTERN = re.compile(r"[^\n]+\n*|\n+")
_SENTENCE_PATTERN = re.compile(r"[^.!?。]+[.!?。]*\s*|[.!?。]+\s*")
_PARAGRAPHS_PER_SECTION = 4
_LONG_SENTENCE_CHARS = 200
_WORD_PATTERN = re.compile(r"\S{1,32}\s*|\s+")
_WORDS_PER_CHUNK = 8

_BRANCH_DTYPE = np.dtype([("hash", "S8"), ("chars", np.int32), ("children", np.int32)])
_BRANCHES_SCHEMA = "array<struct<hash: long, chars: int, children: int>>"
_TREE_SCHEMA = f"struct<root: string, {', '.join(f'{level}: {_BRANCHES_SCHEMA}' for level in LEVELS)}>"
_SPANS_SCHEMA = "array<struct<start: long, end: long>>"
_DIFF_SCHEMA = (
    f"struct<likeness: double, removed: {_SPANS_SCHEMA}, added: {_SPANS_SCHEMA}>"
)


def fingerprint_documents(documents: DataFrame) -> DataFrame:
    """Return each row's ``doc_id`` and Merkle ``tree``. Null and duplicate ids pass through."""
    return documents.select("doc_id", merkle_tree(col("text")).alias("tree"))


def find_exact_duplicates(trees: DataFrame) -> DataFrame:
    """Return each ``doc_id`` and ``root`` with its duplicate group's ``first_id`` and ``n_copies``."""
    roots = stage(trees.select("doc_id", "tree.root"), "roots")
    duplicate_groups = roots.groupBy("root").agg(
        F.min("doc_id").alias("first_id"), count("*").alias("n_copies")
    )
    return join_lookups(roots, (duplicate_groups, "root")).select(
        "doc_id", "root", "first_id", "n_copies"
    )


def diff_fingerprints(old: DataFrame, new: DataFrame) -> DataFrame:
    """Apply ``compare_trees`` to each ``doc_id`` that changed between two fingerprint tables.

    Null ids never match. Duplicate ids within a table resolve to the row with the largest root hash.
    """
    old, new = (
        trees.groupBy("doc_id").agg(max_by("tree", "tree.root").alias(name))
        for trees, name in ((old, "old"), (new, "new"))
    )
    changed = old.join(new, "doc_id").filter("old.root != new.root")
    diffs = changed.select(
        "doc_id", compare_trees(col("old"), col("new")).alias("change")
    )
    return diffs.select("doc_id", "change.*")


def merkle_tree(text: Column) -> Column:
    """Build a struct of the hex ``root`` hash and each level's nodes (hash, chars, children).

    Null text is treated as empty, which yields a root and no other nodes.
    """

    @arrow_udf(_TREE_SCHEMA)
    def build_trees_udf(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [_build_trees(texts[row_slice].to_pylist()) for row_slice in slices(texts)]
        )

    return build_trees_udf(text)


def compare_trees(old: Column, new: Column) -> Column:
    """Return a struct of ``likeness`` and the spans ``removed`` from ``old`` and ``added`` to ``new``.

    Only nodes with no match in the other tree are expanded. ``likeness`` is the fraction of both
    texts' code points covered by matching nodes: 1 for identical texts, including empty ones, and 0
    if no sentence is shared. Moved text counts as shared. Neither tree may be null.
    """

    @arrow_udf(_DIFF_SCHEMA)
    def compare_trees_udf(old_trees: pa.Array, new_trees: pa.Array) -> pa.Array:
        return _diff_tree_batch(old_trees, new_trees)

    return compare_trees_udf(old, new)


def compare_texts(text: Column, **versions: Column) -> Column:
    """Return a struct of the text's ``root`` and each named version's ``root`` and ``change``.

    Equivalent to ``merkle_tree`` followed by ``compare_trees``, but the trees stay local to the task.
    """
    version_fields = "".join(
        f", `{name}`: struct<root: string, change: {_DIFF_SCHEMA}>" for name in versions
    )
    field_names = ["root", *versions]

    def compare_batch(text_columns: list[pa.Array]) -> pa.Array:
        base_trees, *version_trees = (
            _build_trees(column.to_pylist()) for column in text_columns
        )
        changes = [
            pa.StructArray.from_arrays(
                [new.field("root"), _diff_tree_batch(base_trees, new)],
                ["root", "change"],
            )
            for new in version_trees
        ]
        return pa.StructArray.from_arrays(
            [base_trees.field("root"), *changes], field_names
        )

    @arrow_udf(f"struct<root: string{version_fields}>")
    def compare_texts_udf(base_texts: pa.Array, *version_texts: pa.Array) -> pa.Array:
        batches = (
            [texts[row_slice] for texts in (base_texts, *version_texts)]
            for row_slice in slices(base_texts)
        )
        return pa.concat_arrays([compare_batch(batch) for batch in batches])

    return compare_texts_udf(text, *versions.values())


def _build_trees(texts: list[str | None]) -> pa.StructArray:
    nodes = {level: [] for level in LEVELS}
    offsets = {level: [0] for level in LEVELS}
    roots = []
    for text in texts:
        roots.append(_append_tree(text or "", *nodes.values()))
        for level in LEVELS:
            offsets[level].append(len(nodes[level]))
    columns = [pa.array(roots, pa.string())]
    for level in LEVELS:
        records = np.array(nodes[level], _BRANCH_DTYPE)
        fields = [
            records["hash"].copy().view(np.int64),
            records["chars"],
            records["children"],
        ]
        node_structs = pa.StructArray.from_arrays(fields, _BRANCH_DTYPE.names)
        columns.append(pa.ListArray.from_arrays(offsets[level], node_structs))
    return pa.StructArray.from_arrays(columns, ["root", *LEVELS])


def _append_tree(text: str, sections: list, paragraphs: list, sentences: list) -> str:
    """Append a text's nodes to each level and return its root. Each level has its own hash prefix."""
    root_hasher = sha256(b"document")
    section_hasher = sha256(b"section")
    n_chars = 0
    n_children = 0
    for match in _PARAGRAPH_PATTERN.finditer(text):
        paragraph_hasher = sha256(b"paragraph")
        chunks = list(_split_sentences(match[0]))
        for chunk in chunks:
            leaf_digest = sha256(b"text" + chunk.encode()).digest()
            sentences.append((leaf_digest[:8], len(chunk), 0))
            paragraph_hasher.update(leaf_digest)
        paragraph_digest = paragraph_hasher.digest()
        paragraphs.append((paragraph_digest[:8], len(match[0]), len(chunks)))
        section_hasher.update(paragraph_digest)
        n_chars = n_chars + len(match[0])
        n_children = n_children + 1
        is_boundary = paragraph_digest[-1] % _PARAGRAPHS_PER_SECTION == 0
        if is_boundary or match[0].endswith("\n\n") or match.end() == len(text):
            sections.append((section_hasher.digest()[:8], n_chars, n_children))
            root_hasher.update(section_hasher.digest())
            section_hasher = sha256(b"section")
            n_chars = 0
            n_children = 0
    return root_hasher.hexdigest()


def _split_sentences(paragraph: str) -> Iterator[str]:
    """Yield a paragraph's sentences as tree leaves, splitting long ones into chunks."""
    for sentence in _SENTENCE_PATTERN.findall(paragraph):
        if len(sentence) <= _LONG_SENTENCE_CHARS:
            yield sentence
            continue
        start = 0
        for word in _WORD_PATTERN.finditer(sentence):
            is_boundary = crc32(word[0].encode()) % _WORDS_PER_CHUNK == 0
            if is_boundary or word.end() >= min(
                start + _LONG_SENTENCE_CHARS, len(sentence)
            ):
                yield sentence[start : word.end()]
                start = word.end()


class _Descent:
    """One tree level on one side of a batched diff. ``is_open`` marks the nodes still unmatched."""

    def __init__(self, trees: pa.StructArray, level: str, parent: "_Descent | None"):
        self.n_trees = len(trees)
        self.tree = pc.list_parent_indices(trees.field(level)).to_numpy()
        columns = trees.field(level).flatten().flatten()
        self.hash, self.chars, self.children = (column.to_numpy() for column in columns)
        self.is_open = (
            parent.is_open.repeat(parent.children) if parent else self.chars >= 0
        )

    def keys(self) -> np.ndarray:
        """Return a key per unmatched node. Duplicates are numbered so that each matches only once."""
        keys = mix64(self.hash.view(np.uint64) + self.tree.astype(np.uint64))[
            self.is_open
        ]
        order = np.argsort(keys, kind="stable")
        _, counts = np.unique(keys, return_counts=True)
        keys[order] += ragged_indices(counts)[1].astype(np.uint64)
        return keys

    def chars_by_tree(self, mask: np.ndarray | bool = True) -> np.ndarray:
        return np.bincount(self.tree, self.chars * mask, self.n_trees).astype(np.int64)

    def open_spans(self) -> pa.ListArray:
        ends = (
            np.cumsum(self.chars, dtype=np.int64)
            - counts_to_offsets(self.chars_by_tree())[self.tree]
        )
        masked_tree_ids = np.where(self.is_open, self.tree, -1)
        is_span_start = self.is_open & (np.diff(masked_tree_ids, prepend=-1) != 0)
        is_span_end = self.is_open & (np.diff(masked_tree_ids, append=-1) != 0)
        bounds = [(ends - self.chars)[is_span_start], ends[is_span_end]]
        offsets = counts_to_offsets(
            np.bincount(self.tree[is_span_start], minlength=self.n_trees)
        )
        spans = pa.StructArray.from_arrays(bounds, ["start", "end"])
        return pa.ListArray.from_arrays(offsets.astype(np.int32), spans)


def _diff_tree_batch(
    old_trees: pa.StructArray, new_trees: pa.StructArray
) -> pa.StructArray:
    old = new = None
    for level in LEVELS:
        old = _Descent(old_trees, level, old)
        new = _Descent(new_trees, level, new)
        old_keys, new_keys = old.keys(), new.keys()
        old.is_open[old.is_open] = ~np.isin(old_keys, new_keys, assume_unique=True)
        new.is_open[new.is_open] = ~np.isin(new_keys, old_keys, assume_unique=True)
    changed_chars = old.chars_by_tree(old.is_open) + new.chars_by_tree(new.is_open)
    similarity = 1 - changed_chars / (old.chars_by_tree() + new.chars_by_tree()).clip(1)
    columns = [similarity, old.open_spans(), new.open_spans()]
    return pa.StructArray.from_arrays(columns, ["likeness", "removed", "added"])
