"""Weighted allocation across any number of parties, using only DataFrame operations."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    sequence,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from auditloom.llm.steps import store
from auditloom.operators.joins import enrich
from auditloom.operators.ordering import slice_by_sort, with_preceding_aggregates


def allocate_capped_shares(parties_df: DataFrame, budget: float) -> DataFrame:
    """Add a ``target`` column that allocates ``budget`` in proportion to ``weight``, up to each ``cap``.

    Any excess over a cap is redistributed by weight until no party exceeds its cap (water-filling).
    Parties reach their caps in order of ``cap / weight``. Each position in that order gives a candidate
    rate, the remaining budget divided by the remaining weight, and the maximum is the final rate.
    """
    weighted_df = parties_df.filter("weight > 0").select(
        "weight", "cap", expr("cap / weight").alias("full_at")
    )
    total_weight = weighted_df.agg(F.sum("weight")).first()[0] or 0
    prefix_sums = {"caps_before": col("cap"), "weight_before": col("weight")}
    ordered_df = with_preceding_aggregates(
        slice_by_sort(weighted_df, ["full_at"]), ["full_at"], prefix_sums
    )
    rate = try_divide(budget - col("caps_before"), total_weight - col("weight_before"))
    max_rate = ordered_df.agg(F.max(rate)).first()[0] or 0.0
    return parties_df.withColumn(
        "target", least(col("weight") * max_rate, "cap").cast("double")
    )


def allocate_sainte_lague(
    parties_df: DataFrame, party_col: str, house: Sequence[str] = ()
) -> DataFrame:
    """Add a ``seats`` column allocated by the highest Sainte-Lague quotients, ``votes / (2 * seat - 1)``.

    Rows are grouped by the ``house`` columns, and each group allocates its ``house_seats``. Ties are
    broken by ``party_col`` ascending, nulls last. A group with no votes is allocated no seats.

    To avoid enumerating every quotient, each party's seat count is bounded first. With n parties, the
    lower bound is its rounded share of n/2 fewer seats, and the upper bound that of n/2 more seats.
    Only the seats between the bounds, a few per party, are ranked.
    """
    keys = [struct(lit(0), *house).alias("house"), col(party_col).alias("party")]
    keyed_df = store(
        parties_df.select(struct("*").alias("row"), *keys, "votes", "house_seats")
    )
    totals_df = keyed_df.groupBy("house").agg(
        F.sum("votes").alias("all_votes"), count("*").alias("parties")
    )
    vote_share = zeroifnull(try_divide("votes", "all_votes"))

    def compute_seat_bound(seat_offset: Column) -> Column:
        return greatest(
            floor(vote_share * (col("house_seats") + seat_offset) + 0.5), lit(0)
        )

    margin = col("parties") / 2 + 1
    bounds = {"sure": compute_seat_bound(-margin), "most": compute_seat_bound(margin)}
    bounded_df = enrich(
        keyed_df, totals_df, ["house"], spread_by=["party"], counted_in="parties"
    ).withColumns(bounds)

    # A party's guaranteed seats form one candidate row, which ranks ahead of all single-seat candidates.
    candidates_df = bounded_df.withColumn("seat", explode(sequence("sure", "most")))
    is_guaranteed = col("seat") == col("sure")
    quotient = when(is_guaranteed, float("inf")).otherwise(
        col("votes") / (2 * col("seat") - 1)
    )
    requested_seats = when(is_guaranteed, col("sure")).otherwise(1)
    candidates_df = store(
        candidates_df.withColumns({"lag": -quotient, "claimed": requested_seats})
    )
    sort_cols = ["house", "lag", "party"]
    ranked_df = with_preceding_aggregates(
        slice_by_sort(candidates_df, sort_cols),
        sort_cols,
        {"given": col("claimed")},
        within=["house"],
    )
    allocated_seats = when(col("given") < col("house_seats"), col("claimed")).otherwise(
        0
    )
    return (
        ranked_df.groupBy("row")
        .agg(F.sum(allocated_seats).alias("seats"))
        .select("row.*", "seats")
    )
