from __future__ import annotations

import pyarrow as pa
import pytest

from auditloom.llm import jobs
from auditloom.llm.minhash import drop_near_duplicates, find_near_duplicate_groups
from auditloom.llm.shingles import compute_min_max_signatures, compute_shingle_sets
from tests.llm import brute_force
from tests.llm.samples import (
    make_edge_case_docs,
    generate_text,
    replace_random_words,
    table,
)
from tests.support.compare import (
    assert_matches_reference_sql,
    assert_same_rows,
    collect_sorted_rows,
)


def make_numbered_words(start: int, count: int) -> str:
    return " ".join(f"n{n}" for n in range(start, start + count))


def test_min_max_similarity_estimate_is_unbiased_with_lower_variance_than_minhash():
    shingles, sizes = compute_shingle_sets(
        pa.array([make_numbered_words(0, 7), make_numbered_words(1, 7)]), 5
    )
    signature_a, signature_b = compute_min_max_signatures(
        shingles, sizes, 20_000, seed=0
    )
    min_matches, max_matches = (signature_a == signature_b).reshape(2, -1).astype(float)
    assert (min_matches.mean(), max_matches.mean()) == pytest.approx(
        (0.5, 0.5), abs=0.02
    )
    assert ((min_matches + max_matches) / 2).var() < 0.8 * min_matches.reshape(
        -1, 2
    ).mean(axis=1).var()


def test_handles_edge_cases_threshold_boundary_and_transitive_matches(strained):
    # A Jaccard similarity of 30/40 just meets the threshold; 29/40 does not.
    boundary_docs = [(20, make_numbered_words(0, 44)), (21, make_numbered_words(0, 34))]
    boundary_docs += [
        (22, make_numbered_words(100, 44)),
        (23, make_numbered_words(100, 33)),
    ]
    chained_docs = [
        (90 - n, make_numbered_words(1000 + 10 * n, 100)) for n in range(12)
    ]
    docs = make_edge_case_docs() + boundary_docs + chained_docs
    actual = find_near_duplicate_groups(table(strained, docs)).collect()
    assert_same_rows(actual, brute_force.near_duplicate_groups(docs))
    component_by_doc = {row.doc_id: row.component_id for row in actual}
    assert [component_by_doc[doc_id] for doc_id in (2, 5, 21, 23, 90)] == [
        2,
        4,
        20,
        23,
        79,
    ]


def test_finds_all_near_duplicates_in_large_lsh_buckets(strained):
    original = generate_text(0, 120)
    passage = generate_text(1, 100)
    copies = [original] * 40 + [
        replace_random_words(original, seed, seed % 6) for seed in range(120)
    ]
    overlapping_texts = [
        f"{passage} {generate_text(seed, 5 + seed % 40)}" for seed in range(200, 330)
    ]
    near_duplicates = [f"{text} one more" for text in overlapping_texts[::4]]
    docs = list(enumerate(copies + overlapping_texts + near_duplicates))
    expected = brute_force.near_duplicate_groups(docs)
    assert 50 < sum(is_kept for *_, is_kept in expected) < 200
    assert_same_rows(
        find_near_duplicate_groups(table(strained, docs)).collect(), expected
    )


def test_keeps_one_row_per_group_and_preserves_columns(spark):
    text = generate_text(0, 200)
    docs_df = table(
        spark,
        [
            (3, text),
            (3, text),
            (None, text),
            (4, replace_random_words(text, 0, 1)),
            (5, None),
            (6, None),
        ],
    )
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert collect_sorted_rows(deduped_df, "doc_id", "text") == [
        (3, text),
        (5, None),
        (6, None),
    ]


def test_empty_input_returns_no_groups(spark):
    assert find_near_duplicate_groups(table(spark, [])).count() == 0


def test_job_matches_reference_sql(spark, sample_dir):
    assert_matches_reference_sql(
        jobs.near_duplicates(spark, sample_dir), "near_duplicates", sample_dir
    )
