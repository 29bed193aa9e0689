"""Small test corpora. All text is synthetic."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from auditloom.operators.frames import create_literal_table

DOCS_SCHEMA = "doc_id bigint, text string"

# Column names the operators use themselves, added to test inputs to catch name collisions.
CONFLICTING_COLUMN_NAMES = "row doc size score taken target kept shard node root n_lines n_removed draw first block floor".split()


def generate_text(seed: int, n_words: int, vocabulary: int = 5000) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n_words))


def replace_random_words(text: str, seed: int, n_replacements: int) -> str:
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), n_replacements):
        words[index] = f"other{rng.randrange(10**9)}"
    return " ".join(words)


def make_edge_case_docs() -> list[tuple]:
    """Return documents covering nulls, empty and long texts, duplicate rows and ids, and boundary ids."""
    return [
        (1, None),
        (2, ""),
        (3, " \t\r\n\x0b\x0c"),
        (4, "Word"),
        (5, "wORD"),
        (6, "Ünïcode stays 字 😀 \x00 ünïcode"),
        (7, generate_text(1, 40)),
        (7, generate_text(1, 40)),
        (8, generate_text(2, 40)),
        (8, generate_text(2, 20) + " " + generate_text(3, 60)),
        (None, generate_text(1, 40)),
        (None, generate_text(4, 40)),
        (None, None),
        (-(2**63), generate_text(5, 30)),
        (2**63 - 2, generate_text(5, 30)),
        (9, generate_text(6, 200_000)),
    ]


def table(
    spark: SparkSession, rows: list[tuple], schema: str = DOCS_SCHEMA
) -> DataFrame:
    """Create a three-partition DataFrame with extra columns that may collide with an operator's own."""
    return (
        create_literal_table(spark, rows, schema)
        .repartition(3)
        .withColumns(dict.fromkeys(CONFLICTING_COLUMN_NAMES, lit("x")))
    )
