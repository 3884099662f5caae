"""Helpers for building small synthetic test corpora."""

import random
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, lit

from tests.support import create_df

# Column names the operators use internally, for testing name collisions.
CLASHING_NAMES = (
    "text_hash score kept key line lines dropped original doc term position node label toxicity "
    "prefix tree secrets views length ids row cleaned count rejected_id"
).split()


def random_text(seed: int, n_words: int, vocab_size: int = 5_000) -> str:
    """Generate deterministic synthetic words, some with non-ASCII characters."""
    rng = random.Random(seed)
    syllables = ["ka", "lo", "mi", "ré", "su", "ta", "ven", "zor", "bi", "nu"]
    word_ids = (str(rng.randrange(vocab_size)) for _ in range(n_words))
    return " ".join(
        "".join(syllables[int(digit)] for digit in word_id) for word_id in word_ids
    )


def sentences(seed: int, count: int) -> str:
    return " ".join(
        f"{random_text(1_000 * seed + i, 8).capitalize()}." for i in range(count)
    )


def edge_case_rows() -> list[tuple]:
    """Return rows with null, empty, blank and very long texts, and null, duplicate and extreme IDs."""
    return [
        (9_001, None),
        (9_002, ""),
        (9_003, " \t\r\n\n"),
        (
            9_004,
            "\n".join(random_text(9_004 + line, 60) + "." for line in range(1_500)),
        ),
        (9_005, "É 😀\x00  x"),
        (9_006, random_text(20_001, 70)),
        (9_006, random_text(20_001, 70)),
        (9_006, random_text(20_002, 70)),
        (None, random_text(20_003, 70)),
        (None, None),
        (-(2**63), "lowest"),
        (2**63 - 1, "highest"),
    ]


def documents(spark: SparkSession, rows) -> DataFrame:
    """Load (doc_id, text) rows into up to three partitions, adding null metadata and colliding columns."""
    null_string = lit(None).cast("string")
    metadata_cols = {
        "lang": null_string,
        "source": null_string,
        "n_chars": length("text").cast("long"),
    }
    colliding_cols = dict.fromkeys(CLASHING_NAMES, lit("mine"))
    return (
        create_df(spark, rows, "doc_id long, text string")
        .withColumns(metadata_cols | colliding_cols)
        .coalesce(3)
    )


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text))
