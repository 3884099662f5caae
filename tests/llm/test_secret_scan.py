"""Tests for secret scanning. All keys and passwords in this module are synthetic."""

import math
import random
import re
import string
from collections import Counter
from hashlib import sha256

import pytest
from hypothesis import settings

from starcast.llm import jobs
from tests.llm.support import documents, edge_case_rows
from tests.support import assert_same_rows

ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
REFERENCE_PATTERNS = [
    ("assign", ASSIGNMENT_PATTERN, 2, 6),
    ("access", "AKIA[A-Z0-9]+", 0, 20),
    ("hex", "[0-9a-f]+", 0, 24),
]
BASE62 = string.ascii_letters + string.digits


def random_key(seed: int, alphabet: str = BASE62, length: int = 40) -> str:
    return "".join(random.Random(seed).choices(alphabet, k=length))


def test_known_secret_formats_match_regex_reference(spark, tmp_path):
    parts = [
        "token",
        "API_KEY",
        "ſecret",
        "=",
        " : ",
        '"',
        "é😀 ",
        "AKIA",
        "B7" * 4,
        "0a" * 6,
        "x",
    ]
    rows = [
        (i, "".join(random.Random(i).choices(parts, k=300))) for i in range(60)
    ] + edge_case_rows()
    expected = []
    for doc_id, text in rows:
        spans = sorted(
            (match.start(), pattern_index, f"{kind}:{match.start()}:{match.end()}")
            for pattern_index, (kind, pattern, group, min_length) in enumerate(
                REFERENCE_PATTERNS
            )
            for match in re.finditer(pattern, text or "")
            if len(match[group]) >= min_length
        )
        counts = Counter(pattern_index for _, pattern_index, _ in spans)
        digest = sha256(
            ",".join(span_key for *_, span_key in spans).encode()
        ).hexdigest()
        expected.append((doc_id, counts[0], counts[1], counts[2], digest))
    assert all(any(row[column] for row in expected) for column in (1, 2, 3))
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    assert_same_rows(jobs.secret_spans(spark, str(tmp_path)).drop("spans"), expected)
