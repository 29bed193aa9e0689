"""Weighted source mixing by Sainte-Lague apportionment, using only DataFrame operations.

The mix consists of blocks with a fixed word count. Blocks are allocated to sources by highest
quotient, then to each source's shards in the same way. Each shard fills its quota by reading its
documents in a seeded order, for multiple epochs if needed. Repeat counts within a shard therefore
differ by at most one, and at most one document per shard is truncated.

The number of shards scales with source size, so no task processes all of a large source. The sources
table is also distributed, since there may be one source per website.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import chain

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    call_function,
    ceil,
    col,
    count,
    create_map,
    explode,
    get,
    greatest,
    isnull,
    least,
    lit,
    pmod,
    regexp_count,
    sequence,
    split,
    struct,
    try_element_at,
    when,
    xxhash64,
    zeroifnull,
)

from auditloom.llm.apportionment import allocate_capped_shares, allocate_sainte_lague
from auditloom.llm.steps import store, stored_step, text_or_empty
from auditloom.operators.joins import enrich
from auditloom.operators.ordering import with_global_index

Weights = Mapping[str | None, float] | Sequence[float]

# In Java regexes, \s matches space and the ASCII control characters from tab to carriage return.
_WORD_PATTERN = r"\S+"
_WORD_END_PATTERN = r"(?<=\S)(?=\s)"


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    share: float = 1.0,
    max_repeats: int = 3,
    block_words: int = 16,
    docs_per_shard: int = 1000,
    seed: int = 0,
    carry: Sequence[str] = ("*",),
) -> DataFrame:
    """Compute how many words to sample from each document for a mix of ``share`` times the total word count.

    ``weights`` is either a mapping from source to weight, where missing sources default to 0, or a
    sequence assigned round-robin to the sources in code point order. Each source is capped at
    ``max_repeats`` times its size, and the excess is redistributed to the others by weight.

    Returns the ``carry`` columns of every row plus the word counts ``size``, ``source_size``, ``target``
    (per source) and ``taken``, replacing any columns with those names. The result is deterministic
    regardless of input partitioning. Null is treated as its own source and sorts last. Null or empty
    text has size 0. Every row counts as a document, including duplicates and rows with a null id.
    """
    sized = store(
        docs.select(
            struct(*carry).alias("row"),
            col("source").cast("string").alias("source"),
            regexp_count(text_or_empty(), lit(_WORD_PATTERN))
            .cast("bigint")
            .alias("size"),
            xxhash64(lit(seed), "doc_id", "text").alias("draw"),
        )
    )
    source_quotas = _compute_source_quotas(
        sized, weights, share, max_repeats, block_words
    )
    shard = struct(
        "source", pmod("draw", ceil(col("docs") / docs_per_shard)).alias("number")
    )
    sharded = enrich(
        sized, source_quotas, ["source"], spread_by=["draw"], counted_in="docs"
    ).withColumn("shard", shard)

    preceding_window = (
        Window.partitionBy("shard")
        .orderBy("draw")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    # A capped source contributes its full cap, even if that is not a whole number of blocks.
    allocated_words = when(
        col("target") < col("source_size") * max_repeats, col("blocks") * block_words
    )
    quota = least(allocated_words, col("shard_size") * max_repeats)
    epoch_size = greatest("shard_size", lit(1))
    remaining_words = greatest(
        quota % epoch_size - zeroifnull(F.sum("size").over(preceding_window)), lit(0)
    )
    sampled_words = call_function("div", quota, epoch_size) * col("size") + least(
        remaining_words, "size"
    )
    mixed = sharded.join(_compute_shard_quotas(sharded), "shard").withColumn(
        "taken", sampled_words
    )

    row = col("row")
    for name in ("size", "source_size", "target", "taken"):
        row = row.withField(name, col(name))
    return mixed.select(row.alias("row")).select("row.*")


def materialise_mix(mixed: DataFrame) -> DataFrame:
    """Expand the output of :func:`mix_sources` into one row per sampled copy of each document.

    For a partial copy, ``text`` is truncated after the last sampled word.
    """
    remaining_per_copy = sequence(col("taken"), lit(1), -col("size"))
    rows = mixed.filter("taken > 0").select(
        struct("*").alias("row"), explode(remaining_per_copy).alias("left")
    )
    text = col("row.text")
    num_words = least("left", "row.size")
    truncated_text = array_join(
        F.slice(split(text, _WORD_END_PATTERN), 1, num_words.cast("int")), ""
    )
    output_text = when(num_words < col("row.size"), truncated_text).otherwise(text)
    return rows.select(
        col("row")
        .withField("text", output_text)
        .withField("taken", num_words)
        .alias("row")
    ).select("row.*")


@stored_step
def _compute_source_quotas(
    sized: DataFrame, weights: Weights, share: float, max_repeats: int, block_words: int
) -> DataFrame:
    sources = store(
        sized.groupBy("source").agg(
            count("*").alias("docs"), F.sum("size").alias("source_size")
        )
    )
    word_budget = share * (sources.agg(F.sum("source_size")).first()[0] or 0)
    weighted = store(
        _with_weights(sources, weights).withColumn(
            "cap", col("source_size") * max_repeats
        )
    )
    targets = allocate_capped_shares(weighted, word_budget)
    num_blocks = (
        round((targets.agg(F.sum("target")).first()[0] or 0) + block_words // 2)
        // block_words
    )
    allocation_input = targets.withColumns(
        {"votes": col("target"), "house_seats": lit(num_blocks)}
    )
    allocations = allocate_sainte_lague(allocation_input, "source")
    return allocations.select(
        "source", "docs", "source_size", "target", col("seats").alias("house_seats")
    )


@stored_step
def _compute_shard_quotas(sharded: DataFrame) -> DataFrame:
    shards = sharded.groupBy("source", "shard", "house_seats").agg(
        F.sum("size").alias("votes")
    )
    allocations = allocate_sainte_lague(shards, "shard", house=["source"])
    return allocations.select(
        "shard", col("votes").alias("shard_size"), col("seats").alias("blocks")
    )


def _with_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    if isinstance(weights, Mapping):
        return sources.withColumn("weight", _weight_by_name(weights))
    round_robin_weight = get(
        lit([float(weight) for weight in weights]),
        (col("place") % len(weights)).cast("int"),
    )
    return (
        with_global_index(sources, ["source"], "place")
        .withColumn("weight", round_robin_weight)
        .drop("place")
    )


def _weight_by_name(weights: Mapping[str | None, float]) -> Column:
    map_entries = [
        (lit(name), lit(float(weight)))
        for name, weight in weights.items()
        if name is not None
    ]
    source_weight = try_element_at(
        create_map(*chain(*map_entries)).cast("map<string, double>"), "source"
    )
    return when(isnull("source"), float(weights.get(None, 0))).otherwise(
        zeroifnull(source_weight)
    )
