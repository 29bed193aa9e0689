from __future__ import annotations

import random
from collections import Counter

import pytest

from auditloom.llm import jobs
from auditloom.llm.apportionment import allocate_sainte_lague
from auditloom.llm.mixing import mix_sources, materialise_mix
from auditloom.operators.frames import create_literal_table
from tests.llm import brute_force
from tests.llm.samples import make_edge_case_docs, generate_text, table
from tests.support.compare import assert_matches_reference_sql, collect_sorted_rows

DOCS_WITH_SOURCE_SCHEMA = "doc_id bigint, text string, source string"


def test_sainte_lague_matches_sequential_allocation(spark):
    rng = random.Random(0)
    cases = [
        ([53, 24, 23], 7),
        ([1, 1, 1], 2),
        ([0, 0], 5),
        ([9, 0], 0),
        ([10**6] + [1] * 40, 10**5),
    ]
    cases += [
        ([rng.randrange(50) for _ in range(1 + n % 9)], rng.randrange(300))
        for n in range(60)
    ]
    rows = [
        (case_id, party, n, seats)
        for case_id, (votes, seats) in enumerate(cases)
        for party, n in enumerate(votes)
    ]
    parties_df = create_literal_table(
        spark, rows, "house int, party int, votes bigint, house_seats bigint"
    )
    actual = collect_sorted_rows(
        allocate_sainte_lague(parties_df, "party", ["house"]), "house", "party", "seats"
    )
    assert [row[-1] for row in actual] == [
        n for case in cases for n in brute_force.apportion_sequentially(*case)
    ]


def test_handles_edge_cases_source_skew_and_upsampling_caps(strained):
    sources = [None, "", "Z", "a", "é", "￿", "😀"]
    docs = [
        (doc_id, text, sources[n % 7])
        for n, (doc_id, text) in enumerate(make_edge_case_docs())
    ]
    docs += [
        (100 + n, generate_text(n, 1 + n % 90), "hot" if n % 3 else sources[n % 5])
        for n in range(900)
    ]
    docs += [(2000, None, "wordless"), (2001, "two words", "tiny")]
    sizes = Counter()
    for _, text, source in docs:
        sizes[source] += len(brute_force.tokenize(text))
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {
        source: (5, 2, 1)[index % 3] for index, source in enumerate(sorted_sources)
    }
    targets = brute_force.compute_capped_targets(sizes, weights, sizes.total())

    mixed_df = mix_sources(
        table(strained, docs, DOCS_WITH_SOURCE_SCHEMA), (5, 2, 1), docs_per_shard=50
    )
    rows = mixed_df.collect()
    sampled_tokens = Counter()
    output_tokens = Counter()
    assert Counter((row.doc_id, row.text, row.source) for row in rows) == Counter(docs)
    for row in rows:
        assert (row.size, row.source_size) == (
            len(brute_force.tokenize(row.text)),
            sizes[row.source],
        )
        assert row.target == pytest.approx(targets[row.source])
        assert 0 <= row.taken <= 3 * row.size
        sampled_tokens[row.source] += row.taken
    assert (
        sampled_tokens == pytest.approx(targets, abs=16, rel=0.002)
        and sampled_tokens["tiny"] == 6
    )
    for row in materialise_mix(mixed_df).collect():
        assert any(
            text.startswith(row.text)
            for doc_id, text, _ in docs
            if text and doc_id == row.doc_id
        )
        output_tokens[row.source] += len(brute_force.tokenize(row.text))
    assert output_tokens == sampled_tokens


def test_downsampling_with_named_weights_is_deterministic(spark):
    docs_df = table(
        spark,
        [(n, generate_text(n, 32), ["a", "b", "c", None][n % 4]) for n in range(200)],
        DOCS_WITH_SOURCE_SCHEMA,
    )
    weights = {"a": 3, "b": 1, None: 1}
    mixed_df, rerun_df = (
        mix_sources(df, weights, share=0.25) for df in (docs_df, docs_df.repartition(7))
    )
    assert collect_sorted_rows(mixed_df.groupBy("source").sum("taken")) == [
        ("a", 960),
        ("b", 320),
        ("c", 0),
        (None, 320),
    ]
    assert collect_sorted_rows(rerun_df, "doc_id", "taken") == collect_sorted_rows(
        mixed_df, "doc_id", "taken"
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        materialise_mix(
            mix_sources(table(spark, [], DOCS_WITH_SOURCE_SCHEMA), (1,))
        ).count()
        == 0
    )


def test_job_matches_reference_sql_and_meets_targets(spark, sample_dir):
    mixed_df = jobs.source_mix(spark, sample_dir)
    assert_matches_reference_sql(
        mixed_df.drop("taken", "source"), "source_targets", sample_dir
    )
    for _, target, sampled_tokens in (
        mixed_df.groupBy("source", "target").sum("taken").collect()
    ):
        assert sampled_tokens == pytest.approx(target, abs=16)
