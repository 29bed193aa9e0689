from __future__ import annotations

import hashlib
import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import DataFrameWriter

from auditloom.llm import arrays, jobs, passages
from auditloom.llm.phrases import first_seen, parse_phrases, max_trigger_bytes
from auditloom.llm.steps import group_round_robin
from tests.llm import brute_force
from tests.llm.samples import make_edge_case_docs, generate_text, table
from tests.support.compare import assert_same_rows

small_alphabet_texts = st.lists(st.text("ab\x00", max_size=80), min_size=1, max_size=6)


def assert_matches_brute_force(spark, docs, min_length=50):
    cleaned = passages.remove_repeated_passages(
        table(spark, docs), min_length
    ).collect()
    actual = [
        (row.doc_id, row.n_bytes, bytes(row.kept), list(map(tuple, row.removed)))
        for row in cleaned
    ]
    assert_same_rows(actual, brute_force.deduplicate_passages(docs, min_length))
    return {doc_id: spans for doc_id, _, _, spans in actual}


@settings(deadline=None)
@given(small_alphabet_texts, st.integers(16, 21))
def test_phrases_cover_each_substring_once_and_masks_flag_first_occurrences(
    texts, length
):
    texts += [texts[0][3:] + texts[-1]]
    data, offsets = arrays.flatten_bytes(pa.array(texts))
    for _, phrases in parse_phrases(data, offsets, length):
        starts = [
            pos
            for start, end in zip(offsets, offsets[1:])
            for pos in range(start, end - length + 1)
        ]
        assert (
            arrays.concat_ranges(phrases.start, phrases.size - length + 1).tolist()
            == starts
        )
        contexts = [
            data[pos : pos + size].tobytes()
            for pos, size in zip(phrases.start, phrases.size)
        ]
        suffixes = {
            c[n : head + max_trigger_bytes(length)]
            for c, head in zip(contexts, phrases.head)
            for n in range(head)
        }
        assert not any(a != b and b.startswith(a) for a in suffixes for b in suffixes)
        if contexts:
            masks = first_seen(pa.array(contexts), phrases.head, phrases.row, length)
            for context, row, mask in zip(contexts, phrases.row, masks):
                substrings = [
                    context[n : n + length].decode()
                    for n in range(len(context) - length + 1)
                ]
                is_first = [
                    all(substring not in text for text in texts[:row])
                    for substring in substrings
                ]
                assert mask == np.dot(is_first, 1 << np.arange(len(substrings)))


def test_edge_case_docs_and_min_length_boundary(strained):
    shared_text = generate_text(10, 30)
    docs = [
        *make_edge_case_docs(),
        (20, shared_text),
        (21, f"<{shared_text[:50]}>"),
        (22, f"<{shared_text[60:109]}>"),
        (23, generate_text(11, 20) * 3),
        (24, shared_text[:30]),
        (25, shared_text[30:60]),
        (26, "é" * 40),
        (27, "è" + "é" * 25),
        (28, "start " + make_edge_case_docs()[-1][1][1000:]),
    ]
    spans = assert_matches_brute_force(strained, docs)
    assert [spans[n] for n in (20, 21, 22, 23, 25, 27)] == [
        [],
        [(1, 50)],
        [],
        [],
        [],
        [(2, 50)],
    ]


@pytest.mark.parametrize("length", [16, 128])
def test_hot_trigger_skew_handling_matches_brute_force(spark, monkeypatch, length):
    monkeypatch.setattr(passages, "HOT_SAMPLE", 1)
    monkeypatch.setattr(passages, "CONTEXTS_PER_SHARD", 12)
    rng = random.Random(0)
    passage = generate_text(0, 50)
    docs = [
        (
            n,
            f"{generate_text(n, 9, 3)}{passage[rng.randrange(90) :]}{generate_text(-n, 30, 2)}",
        )
        for n in range(60)
    ]
    assert_matches_brute_force(
        spark, [*docs, (60, "a" * 500), (61, "a" * 300), (None, passage)], length
    )


def test_shared_triggers_are_short_hashes_listed_once_per_distinct_text(spark):
    shared_text = generate_text(1, 40)
    docs_df = table(
        spark,
        [
            (1, shared_text),
            (2, shared_text),
            (3, f"{shared_text} and more"),
            (4, generate_text(2, 40)),
        ],
    )
    triggers_df = passages._find_shared_triggers(
        docs_df, np.array([], np.uint64), 50, 4
    )
    assert dict(triggers_df.dtypes)["list"] == "array<int>"
    first, second = (sorted(row.list) for row in triggers_df.collect())
    assert first == second == sorted(set(first))


def test_short_hash_collisions_do_not_affect_results(spark, monkeypatch):
    monkeypatch.setattr(
        passages, "_short_hash", lambda trigger: (trigger >> 58).astype(np.int32)
    )
    docs = [
        (n, f"{generate_text(n, 20)} {generate_text(n % 3, 15)}") for n in range(10, 20)
    ]
    assert_matches_brute_force(spark, [*make_edge_case_docs()[:-1], *docs])


def test_rare_trigger_phrases_are_not_shuffled_by_context(spark, monkeypatch, capsys):
    original_write = DataFrameWriter.parquet
    shuffled_row_counts = []

    def write_and_count(writer, path, **options):
        original_write(writer, path, **options)
        writer._df.explain()
        if "hashpartitioning(context" in capsys.readouterr().out:
            shuffled_row_counts.append(spark.read.parquet(path).count())

    monkeypatch.setattr(DataFrameWriter, "parquet", write_and_count)
    docs = [
        (n, f"{generate_text(n, 20)} {generate_text(1, 30)}") for n in range(10, 13)
    ]
    assert assert_matches_brute_force(spark, [*make_edge_case_docs()[:-1], *docs])[12]
    assert sum(shuffled_row_counts) == 0


def test_contexts_are_deduplicated_within_a_document():
    batch = pa.record_batch({"doc_id": [1], "text": ["a" * 5000], "is_copy": [False]})
    ((_, phrases),) = passages._parse_batch(batch, 50)
    batch = batch.append_column(
        "triggers", pa.array([passages._short_hash(phrases.trigger[:1])])
    )
    (contexts,) = passages._make_context_extractor(np.array([], np.uint64), 50)([batch])
    assert contexts.to_pylist() == [
        {"context": b"a" * 50, "head": 1, "hot_digest": None, "doc_id": 1}
    ]


def test_round_robin_grouping_uses_a_single_shuffle(spark, capsys):
    group_round_robin(spark.range(9), "id").applyInArrow(
        lambda group: group, "id int"
    ).explain()
    assert capsys.readouterr().out.count("Exchange") == 1


def test_empty_input_produces_no_rows(spark):
    assert_matches_brute_force(spark, [])


def test_job_matches_brute_force(spark, sample_dir, sample_rows):
    cleaned = brute_force.deduplicate_passages(
        sample_rows("documents", "doc_id", "text")
    )
    expected = [
        (
            doc_id,
            size,
            size - len(retained_bytes),
            len(spans),
            hashlib.sha256(retained_bytes).hexdigest(),
        )
        for doc_id, size, retained_bytes, spans in cleaned
    ]
    assert_same_rows(jobs.repeated_passages(spark, sample_dir).collect(), expected)
