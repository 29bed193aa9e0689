"""Tests for skew-handling operators against brute-force Python implementations."""

from __future__ import annotations

from hashlib import sha256
from itertools import accumulate, combinations, product
from random import Random

import pytest
from pyspark.sql.functions import col, spark_partition_id

from auditloom.operators import joins, keys, ordering
from auditloom.operators.components import connected_components
from auditloom.operators.frames import create_literal_table
from auditloom.operators.intervals import compute_interval_coverage
from auditloom.operators.spelling import find_one_edit_links
from tests.support.compare import assert_same_rows, collect_sorted_rows


def generate_skewed_keys(count, seed):
    return Random(seed).choices(["hot", None, *"abcdefgh"], [8, 6, *[1] * 8], k=count)


def get_max_partition_share(df):
    sizes = [size for _, size in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


def find_connected_components(edges):
    """Return sorted (node, smallest node in its component) pairs, ignoring self-loops."""
    components = {}
    for a, b in edges:
        if a != b:
            merged = components.get(a, {a}) | components.get(b, {b})
            components |= dict.fromkeys(merged, merged)
    return sorted((node, min(component)) for node, component in components.items())


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_enrich_is_null_safe_when_hot_keys_exceed_limit(strained, monkeypatch, how):
    monkeypatch.setattr(joins, "MAX_BUSY_KEYS", 2)
    rows = list(enumerate(generate_skewed_keys(600, 1)))
    lookup = {"hot": 1, None: 2, "a": 3, "unused": 4}
    joined_df = joins.enrich(
        create_literal_table(strained, rows, "row_id bigint, key string"),
        create_literal_table(strained, lookup.items(), "key string, fact int"),
        ["key"],
        how,
    )
    expected = {
        "left": [(*row, lookup.get(row[1])) for row in rows],
        "inner": [(*row, lookup[row[1]]) for row in rows if row[1] in lookup],
        "left_semi": [row for row in rows if row[1] in lookup],
        "left_anti": [row for row in rows if row[1] not in lookup],
    }
    assert_same_rows(joined_df.collect(), expected[how])


def test_enrich_distributes_single_hot_key_across_partitions(strained):
    df = strained.range(3000).selectExpr("id AS row_id", "id div 5000 AS key")
    assert (
        get_max_partition_share(joins.enrich(df, df.groupBy("key").count(), ["key"]))
        < 0.7
    )


@pytest.mark.parametrize(
    ("left_rows", "right_rows"), [(200, 150), (3, 300), (300, 3), (40, 0)]
)
def test_lookup_join_returns_each_pair_exactly_once(
    strained, monkeypatch, left_rows, right_rows
):
    monkeypatch.setattr(joins, "ROWS_PER_TILE_SIDE", 1)
    left = list(enumerate(generate_skewed_keys(left_rows, 2)))
    right = list(enumerate(generate_skewed_keys(right_rows, 3)))
    joined_df = joins.lookup_join(
        create_literal_table(strained, left, "a bigint, a_key string"),
        create_literal_table(strained, right, "b bigint, b_key string"),
        ("a_key", "b_key"),
        ("a", "b"),
    )
    expected = [
        (a, b)
        for a, a_key in left
        for b in [b for b, b_key in right if b_key == a_key] or [None]
    ]
    assert_same_rows(joined_df.select("a", "b").collect(), expected)


def test_lookup_join_distributes_single_hot_key_across_partitions(strained):
    left_df, right_df = (
        strained.range(90).selectExpr(f"id AS {s}", f"id div 99 AS {s}_key")
        for s in "ab"
    )
    assert (
        get_max_partition_share(
            joins.lookup_join(left_df, right_df, ("a_key", "b_key"), ("a", "b"))
        )
        < 0.7
    )


def test_cardinality_check_raises_only_for_duplicate_keys_on_unique_side(spark):
    left_df = create_literal_table(spark, [["a"], [None], [None]], "key string")
    cardinality = keys.key_cardinality(left_df, left_df.distinct(), "key", "key")
    keys.require_cardinality(cardinality, "many_to_one")
    for relationship in ("one_to_one", "one_to_many"):
        with pytest.raises(keys.CardinalityError, match="None has 2 rows"):
            keys.require_cardinality(cardinality, relationship)


def test_row_numbers_are_contiguous_for_sparse_extreme_and_null_ids(strained):
    ids = [-(2**63), *range(-3, 200, 3), *range(2**62, 2**62 + 50), 2**63 - 1, None]
    shuffled_ids = Random(4).sample(ids, len(ids))
    df = create_literal_table(
        strained, ([row_id] for row_id in shuffled_ids), "row_id bigint"
    ).repartition(5)
    for numbered_df in (
        ordering.number_by_id(df, ["row_id"]),
        ordering.with_global_index(df, ["row_id"]),
    ):
        assert collect_sorted_rows(numbered_df, "sno", "row_id") == list(enumerate(ids))


@pytest.mark.parametrize("ids", [[], [7], [6, 4, 5], [7, 4, 5], [2**63 - 1, -(2**63)]])
def test_row_numbering_is_consistent_with_and_without_id_gaps(spark, ids):
    df = create_literal_table(spark, ([row_id] for row_id in ids), "row_id bigint")
    assert collect_sorted_rows(ordering.number_rows(df), "sno", "row_id") == list(
        enumerate(sorted(ids))
    )


def test_slice_size_is_bounded_when_all_rows_share_one_key(strained):
    sliced_df = ordering.slice_by_sort(
        strained.range(500).selectExpr("id div 999 AS key"), ["key"]
    )
    assert (
        max(
            size
            for _, size in sliced_df.groupBy(ordering.SLICE_COLUMN).count().collect()
        )
        == 2**ordering.SLICE_BITS
    )
    assert collect_sorted_rows(
        ordering.with_global_index(sliced_df.select("key"), ["key"]), "sno"
    ) == [(n,) for n in range(500)]


def test_running_aggregates_continue_across_slices_within_a_group(strained):
    rows = [
        (key, position, position * 7 % 11)
        for position, key in enumerate(generate_skewed_keys(400, 5))
    ]
    df = create_literal_table(strained, rows, "key string, at int, amount bigint")
    expected = []
    for key in {row[0] for row in rows}:
        _, positions, amounts = zip(*(row for row in rows if row[0] == key))
        expected += zip(
            positions, [0, *accumulate(amounts)], [None, *accumulate(amounts, max)]
        )
    for sliced_df in (
        ordering.slice_by_sort(df, ["key", "at"]),
        ordering.slice_by_id(df, "at"),
    ):
        assert sliced_df.select(ordering.SLICE_COLUMN).distinct().count() >= 3
        aggregates = {"total": col("amount")}, {"highest": col("amount")}
        running_df = ordering.with_preceding_aggregates(
            sliced_df, ["at"], *aggregates, within=["key"]
        )
        assert_same_rows(
            running_df.select("at", "total", "highest").collect(), expected
        )


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = Random(6)
    chain = rng.sample(range(400), 400)
    edges = [
        *zip(chain, chain[1:]),
        *((2000, n) for n in range(1000, 1300)),
        (5000, 5000),
    ]
    edges += [
        (rng.randrange(3000, 3300), rng.randrange(3000, 3300)) for _ in range(140)
    ]
    components_df = connected_components(
        create_literal_table(spark, edges + edges[:50], "a int, b int")
    )
    assert collect_sorted_rows(components_df) == find_connected_components(edges)


@pytest.mark.parametrize("block_length", [1, 2, 3, 64])
def test_one_edit_links_yield_same_components_as_pairwise_comparison(
    spark, block_length
):
    def is_one_edit_apart(a, b):
        a, b = sorted((a, b), key=len)
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b)) == 1
        return any(b[:n] + b[n + 1 :] == a for n in range(len(b)))

    words = [
        "".join(word) for size in (3, 4, 5) for word in product("aé🏅b", repeat=size)
    ]
    texts = [*Random(7).sample(words, 90), "", "a"]
    df = create_literal_table(spark, ([text] for text in texts), "text string")
    edges = find_one_edit_links(df, "text", block_length).collect()
    assert all(is_one_edit_apart(*edge) for edge in edges)
    assert find_connected_components(edges) == find_connected_components(
        pair for pair in combinations(texts, 2) if is_one_edit_apart(*pair)
    )


def test_long_strings_are_compared_without_truncation(spark):
    text = "".join(Random(11).choices("abcdefgh", k=30_000))
    texts = [
        text,
        text[:-1],
        text[:20_000] + "x" + text[20_001:],
        "x" + text[1:-1] + "xx",
    ]
    edges = find_one_edit_links(
        create_literal_table(spark, ([text] for text in texts), "text string"), "text"
    ).collect()
    assert {node for edge in edges for node in edge} == {
        sha256(t.encode()).hexdigest() for t in texts[:3]
    }


@pytest.mark.parametrize("max_listed", [0, 20, 1000])
def test_interval_coverage_matches_for_list_and_sort_strategies(spark, max_listed):
    rng = Random(8)

    def generate_intervals(count, seed):
        bounds = [None, *range(-6, 7)]
        return [
            (n, key, *rng.choices(bounds, k=2))
            for n, key in enumerate(generate_skewed_keys(count, seed))
        ]

    outer = generate_intervals(250, 9)
    inner = generate_intervals(300, 10)
    expected = []
    for row_id, key, start, end in outer:
        key_intervals = [interval[2:] for interval in inner if interval[1] == key]
        uncovered_starts = [
            s
            for s, e in key_intervals
            if None in (start, end, s, e) or s < start or e > end
        ]
        first_uncovered = min(
            (s for s in uncovered_starts if s is not None), default=None
        )
        expected.append(
            (
                row_id,
                len(key_intervals),
                len(key_intervals) - len(uncovered_starts),
                first_uncovered,
            )
        )
    schema = "row_id bigint, key string, start bigint, end bigint"
    input_dfs = (create_literal_table(spark, rows, schema) for rows in (outer, inner))
    coverage_df = compute_interval_coverage(*input_dfs, max_listed=max_listed)
    assert collect_sorted_rows(coverage_df.drop("key", "start", "end")) == expected
