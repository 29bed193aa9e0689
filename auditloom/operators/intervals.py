"""Per-key interval containment counts that avoid a pairwise join.

Most keys have few inner intervals. These are collected into one small array per key, which each
outer row scans. Hot keys use a sweep-line algorithm that is also exact: containment is a 2D
dominance count on start and end, which sorting solves in O(n log n).
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    array_size,
    bit_get,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    lit,
    struct,
    when,
    zeroifnull,
)

from auditloom.functions.columns import null_as_false
from auditloom.operators.frames import union_all
from auditloom.operators.joins import enrich, null_safe_join
from auditloom.operators.ordering import slice_by_sort, with_preceding_aggregates
from auditloom.sources.folders import stage

MAX_LISTED_INTERVALS = 256

_SPAN_COLUMNS = ["key", "start", "end"]


def _with_running_aggregates(
    df: DataFrame, within: list[str], sort_key: Column, **aggregates
) -> DataFrame:
    """Add running aggregates per group, ordered by ``sort_key`` with ``turn`` as the tiebreaker."""
    order_by = [sort_key, "turn", "start", "end"]
    return with_preceding_aggregates(
        slice_by_sort(df, [*within, *order_by]), order_by, within=within, **aggregates
    )


def _union_with_tiebreaker(first_df: DataFrame, second_df: DataFrame) -> DataFrame:
    return union_all(
        df.withColumn("turn", lit(i)) for i, df in enumerate((first_df, second_df))
    )


def _count_covered_spans(
    outer_df: DataFrame, inner_df: DataFrame, num_bits: int
) -> DataFrame:
    """Sum the ``weight`` of the inner spans contained in each distinct outer span.

    When ranked by descending start, inner spans starting at or after an outer span have a lower
    rank. One rank is lower than another if, at exactly one bit, it has 0 where the other has 1 and
    all higher bits match. Each block sharing such a prefix then needs only a running sum by ``end``.
    """
    is_inner = col("turn") == 0
    spans_df = _union_with_tiebreaker(inner_df, outer_df).dropna(
        subset=["start", "end"]
    )
    ranked_df = _with_running_aggregates(
        spans_df, ["key"], -col("start"), sums={"rank": is_inner.cast("int")}
    )
    bit = col("bit")
    blocks_df = (
        ranked_df.withColumn("bit", explode(lit(list(range(num_bits)))))
        .filter(bit_get("rank", bit) == col("turn"))
        .select(
            *_SPAN_COLUMNS,
            "turn",
            "weight",
            bit,
            expr("shiftright(rank, bit + 1)").alias("block"),
        )
    )
    swept_df = _with_running_aggregates(
        blocks_df, ["key", "bit", "block"], col("end"), sums={"seen": col("weight")}
    )
    return (
        swept_df.filter(~is_inner)
        .groupBy(*_SPAN_COLUMNS)
        .agg(F.sum("seen").alias("swept_covered"))
    )


def _find_first_overrun(outer_df: DataFrame, inner_df: DataFrame) -> DataFrame:
    """For each distinct outer span, find the earliest start of an inner span with a later or null end."""
    spans_df = _union_with_tiebreaker(outer_df, inner_df.fillna({"end": 2**63 - 1}))
    negated_start = when(col("turn") == 1, -col("start"))
    swept_df = _with_running_aggregates(
        spans_df, ["key"], -col("end"), maxima={"earliness": negated_start}
    )
    return swept_df.filter("turn = 0").select(
        *_SPAN_COLUMNS, (-col("earliness")).alias("swept_start")
    )


def _sweep_hot_keys(
    outer_df: DataFrame, inner_df: DataFrame, hot_keys_df: DataFrame, max_count: int
) -> DataFrame:
    def stage_hot_spans(df: DataFrame) -> DataFrame:
        distinct_df = df.groupBy(*_SPAN_COLUMNS).agg(count("*").alias("weight"))
        return stage(
            enrich(distinct_df, hot_keys_df, ["key"], "left_semi", ["start", "end"])
        )

    outer_df = stage_hot_spans(outer_df.dropna(subset=["start", "end"])).drop("weight")
    inner_df = stage_hot_spans(inner_df)
    counts_df = _count_covered_spans(outer_df, inner_df, max_count.bit_length())
    return stage(
        null_safe_join(
            _find_first_overrun(outer_df, inner_df), counts_df, _SPAN_COLUMNS, "left"
        )
    )


def compute_interval_coverage(
    outer_df: DataFrame,
    inner_df: DataFrame,
    per_key: Mapping[str, Column] | None = None,
    max_listed: int = MAX_LISTED_INTERVALS,
) -> DataFrame:
    """Compute each outer interval's coverage of the inner intervals with its key, bounds inclusive.

    Both inputs have ``row_id``, ``key`` (matched null-safely) and bigint ``start`` and ``end``; an
    interval with a null bound covers nothing and is never covered. Adds ``inner_count``,
    ``covered_count``, ``first_uncovered_start`` and the ``per_key`` aggregates over ``inner_df``.
    """
    per_key = per_key or {}
    key_stats_df = stage(
        inner_df.groupBy("key").agg(
            count("*").alias("inner_count"),
            F.min("start").alias("earliest"),
            *(measure.alias(name) for name, measure in per_key.items()),
        )
    )
    max_count = key_stats_df.agg(F.max("inner_count")).first()[0] or 0
    is_hot_key = col("inner_count") > max_listed
    hot_keys_df = key_stats_df.filter(is_hot_key).select("key")
    non_hot_df = inner_df
    if max_count > max_listed:
        # Stage both inputs because they are read several times below.
        outer_df = stage(outer_df)
        inner_df = stage(inner_df)
        non_hot_df = enrich(inner_df, hot_keys_df, ["key"], "left_anti")
    span_arrays_df = non_hot_df.groupBy("key").agg(
        collect_list(struct("start", "end")).alias("spans")
    )
    joined_df = enrich(
        outer_df, null_safe_join(key_stats_df, span_arrays_df, ["key"], "left"), ["key"]
    )

    start, end = col("start"), col("end")
    uncovered_spans = F.filter(
        "spans", lambda span: ~null_as_false((start <= span.start) & (end >= span.end))
    )
    covered_count = col("inner_count") - array_size(uncovered_spans)
    first_uncovered = array_min(uncovered_spans.start)
    if max_count > max_listed:
        joined_df = enrich(
            joined_df,
            _sweep_hot_keys(outer_df, inner_df, hot_keys_df, max_count),
            _SPAN_COLUMNS,
        )
        can_cover_earliest = (start <= col("earliest")) & end.isNotNull()
        swept_start = when(can_cover_earliest, col("swept_start")).otherwise(
            col("earliest")
        )
        covered_count = when(is_hot_key, col("swept_covered")).otherwise(covered_count)
        first_uncovered = when(is_hot_key, swept_start).otherwise(first_uncovered)
    return joined_df.select(
        *outer_df.columns,
        zeroifnull("inner_count").alias("inner_count"),
        coalesce(covered_count, lit(0)).alias("covered_count"),
        first_uncovered.alias("first_uncovered_start"),
        *per_key,
    )
