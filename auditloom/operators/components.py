"""Connected components using alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). It never
increases the edge count and in practice converges in a logarithmic number of iterations, even on long
chains. Each step is a per-node minimum and a salted join, so no task receives all neighbours of a
high-degree node.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    least,
    posexplode,
    when,
)

from auditloom.operators.joins import enrich
from auditloom.sources.folders import stage


def _get_min_neighbours(edges: DataFrame, join_key: str) -> DataFrame:
    return edges.groupBy(col("high").alias(join_key)).agg(F.min("low").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's lower endpoint with that endpoint's minimum neighbour, if smaller."""
    joined_df = enrich(
        edges, _get_min_neighbours(edges, "low"), ["low"], spread_by=["high"]
    )
    return joined_df.select("high", coalesce("lowest", "low").alias("low")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other smaller neighbours to its minimum neighbour."""
    joined_df = enrich(
        edges, _get_min_neighbours(edges, "high"), ["high"], spread_by=["low"]
    )
    new_high = when(col("low") == col("lowest"), col("high")).otherwise(col("low"))
    return joined_df.select(
        new_high.alias("high"), col("lowest").alias("low")
    ).distinct()


def _get_pending_steps(edges: DataFrame) -> list[Callable[[DataFrame], DataFrame]]:
    """Return the steps for the next iteration, or an empty list once the edges form stars.

    Small-star is skipped unless some node has at least two smaller neighbours.
    """
    endpoints = edges.select(posexplode(array("high", "low")).alias("end", "node"))
    degrees = endpoints.groupBy("node").agg(
        count_if(col("end") == 0).alias("lower"), count("*").alias("all")
    )
    max_smaller_neighbours = degrees.filter("all > 1").agg(F.max("lower")).first()[0]
    if not max_smaller_neighbours:
        return []
    return [_large_star] if max_smaller_neighbours == 1 else [_small_star, _large_star]


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Map each ``node`` connected to another node to the minimum node of its component, as ``root``.

    ``input_edges`` has two columns of the same orderable type. Edge direction and duplicates are ignored.
    """
    oriented_edges = input_edges.select(
        greatest(*input_edges.columns).alias("high"),
        least(*input_edges.columns).alias("low"),
    )
    edges = stage(oriented_edges.filter("high != low").distinct())
    while steps := _get_pending_steps(edges):
        for step in steps:
            edges = stage(step(edges))
    members = edges.select(col("high").alias("node"), col("low").alias("root"))
    roots = members.select(col("root").alias("node"), "root").distinct()
    return members.unionByName(roots)
