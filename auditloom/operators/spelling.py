"""Fuzzy matching of strings at edit distance 1, without pairwise comparisons."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    explode,
    left,
    length,
    lit,
    sequence,
    substr,
)

from auditloom.functions.columns import as_column
from auditloom.functions.text import compact_key
from auditloom.session import shuffle_partitions

BLOCK_LENGTH = 64


def _split_into_blocks(df: DataFrame, block_length: int) -> DataFrame:
    """Split each string into blocks for wildcard matching, with the surrounding text as ``around``.

    A wildcard has ``width`` 1 if it replaces a character and 0 if inserted; blocks are sized to fit it.
    The surrounding text is compacted once per block to avoid copying long strings for every pattern.
    """
    text = col("text")
    width = col("width")
    start = col("start")
    last_position = length(text) - width
    surrounding_text = concat(
        left(text, start), substr(text, start + block_length + width)
    )
    return (
        df.withColumn("node", compact_key(text))
        .withColumn("width", explode(lit([0, 1])))
        .filter(last_position >= 0)
        .withColumn(
            "start", explode(sequence(lit(0), last_position, lit(block_length)))
        )
        .withColumns(
            {
                "block": substr(text, start + 1, block_length - 1 + width),
                "around": surrounding_text,
            }
        )
        .select(
            "node", "width", "start", "block", compact_key("around").alias("around")
        )
    )


def find_one_edit_links(
    df: DataFrame, column: str, block_length: int = BLOCK_LENGTH
) -> DataFrame:
    """Return edges connecting strings that differ by one insertion, deletion or substitution.

    A string of length n has 2n + 1 patterns: a wildcard replacing each character, and one in each
    gap. Two strings are one edit apart exactly when they share a pattern, and a pattern has at most
    one string per character of the alphabet. Linking each string only to the pattern's minimum node
    gives the same connected components as linking all pairs. Nodes are :func:`compact_key` values.
    """
    num_partitions = shuffle_partitions(df.sparkSession)
    block = col("block")
    width = col("width")
    offset = col("at")
    # Use a fixed partition count, since even a small input explodes into many patterns.
    distinct_df = (
        df.select(as_column(column).alias("text"))
        .repartition(num_partitions, "text")
        .distinct()
    )
    patterns_df = (
        _split_into_blocks(distinct_df, block_length)
        .withColumn("at", explode(sequence(lit(0), length(block) - width)))
        .withColumn(
            "rest", concat(left(block, offset), substr(block, offset + width + 1))
        )
    )
    min_node = F.min("node").over(Window.partitionBy("rest", "at", "start", "around"))
    return patterns_df.select("node", min_node.alias("other")).filter("node != other")
