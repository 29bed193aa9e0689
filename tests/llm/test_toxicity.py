from __future__ import annotations

import random

import numpy as np
import pytest

from auditloom.llm import jobs
from auditloom.llm.toxicity import (
    WINDOWS_PER_SPAN,
    WINDOW_WORDS,
    max_subarray_sums,
    max_span_density,
    train_toxicity,
)
from tests.llm.samples import make_edge_case_docs, generate_text, table

LABELS_SCHEMA = "doc_id bigint, toxic int"

# Made-up insults for the tests.
INSULTS = ["grobnik", "snurf", "blatherskite", "oaf", "zorgface"]


def generate_clean_text(seed: int, num_words: int = 150) -> str:
    return generate_text(seed, num_words, vocabulary=400)


def generate_toxic_text(seed: int, num_words: int = 150) -> str:
    rng = random.Random(seed)
    words = generate_clean_text(seed, num_words).split()
    for _ in range(max(2, num_words // 30)):
        words.insert(rng.randrange(num_words), rng.choice(INSULTS))
    return " ".join(words)


def examples() -> tuple[list[tuple], list[tuple]]:
    labels = [(n, int(n % 5 == 0)) for n in range(300)]
    return [
        (n, generate_toxic_text(n) if is_toxic else generate_clean_text(n))
        for n, is_toxic in labels
    ], labels


@pytest.fixture(scope="module")
def model(spark):
    docs, labels = examples()
    docs += [(300, None), (None, generate_toxic_text(0)), docs[0], (301, "unlabelled")]
    labels += [(300, 0), (None, 1), (301, None), (0, 0), (999, 1)]
    return train_toxicity(table(spark, docs), table(spark, labels, LABELS_SCHEMA))


def scores(spark, model, texts: list[str | None]) -> list[float]:
    return [
        row.score
        for row in model.score(table(spark, list(enumerate(texts))))
        .orderBy("doc_id")
        .collect()
    ]


def test_classifies_unseen_texts_correctly(spark, model):
    assert (
        max(
            scores(
                spark, model, [generate_clean_text(seed) for seed in range(1000, 1050)]
            )
        )
        < jobs.TOXICITY_THRESHOLD
    )
    assert (
        min(
            scores(
                spark, model, [generate_toxic_text(seed) for seed in range(1000, 1050)]
            )
        )
        >= jobs.TOXICITY_THRESHOLD
    )


def test_detects_uppercase_toxic_passage_at_end_of_long_text(spark, model):
    long_text = generate_clean_text(1, 300_000)
    clean_score, toxic_score = scores(
        spark, model, [long_text, f"{long_text} “{generate_toxic_text(2).upper()}”"]
    )
    assert clean_score < jobs.TOXICITY_THRESHOLD <= toxic_score


def test_single_insult_scores_higher_in_shorter_text(spark, model):
    short_score, long_score = scores(
        spark,
        model,
        [
            f"{INSULTS[0]} {generate_clean_text(1, num_words)}"
            for num_words in (31, 3000)
        ],
    )
    assert short_score > long_score


def test_window_scores_match_hand_computed_values():
    gains = np.array([6, -8, 4, -1, 6])
    assert max_subarray_sums(gains[:, None] - [0, 2, 7]).tolist() == [9, 4, 0]
    assert max_span_density(gains, 5 * WINDOW_WORDS) == 9 / 6
    assert max_span_density(np.array([6, *[0] * WINDOWS_PER_SPAN, 5]), 10_000) == 6 / (
        WINDOWS_PER_SPAN + 1
    )
    assert max_span_density(np.array([-3]), 0) == 0


def test_edge_case_docs_score_low_and_preserve_columns(spark, model):
    docs_df = table(spark, make_edge_case_docs())
    scored_df = model.score(docs_df)
    assert scored_df.columns == docs_df.columns
    assert [
        0 <= row.score < jobs.TOXICITY_THRESHOLD for row in scored_df.collect()
    ] == [True] * len(make_edge_case_docs())
    assert model.score(table(spark, [])).count() == 0


@pytest.mark.parametrize(
    ("labels", "expected"), [([], 0.1), ([(1, 0)], 0.05), ([(0, 1)], 0.55)]
)
def test_scores_are_constant_when_a_class_is_missing(spark, labels, expected):
    model = train_toxicity(
        table(spark, examples()[0]), table(spark, labels, LABELS_SCHEMA)
    )
    assert scores(spark, model, [None, generate_toxic_text(0)]) == pytest.approx(
        [expected] * 2
    )


def test_model_is_independent_of_partitioning(spark):
    docs, labels = examples()
    docs = table(spark, docs)
    labels = table(spark, labels, LABELS_SCHEMA)
    baseline_model = train_toxicity(docs, labels, max_examples=200)
    assert (
        train_toxicity(docs.repartition(5), labels.coalesce(1), max_examples=200)
        == baseline_model
    )


def test_job_has_high_precision_and_recall_on_held_out_labels(spark, sample_dir):
    larger_sample_dir = sample_dir.replace("sf0.01", "sf0.1")
    held_out_df = jobs.toxicity_scores(spark, larger_sample_dir).filter("held_out")
    rows = held_out_df.join(
        spark.read.parquet(f"{larger_sample_dir}/labels.parquet"), "doc_id"
    ).collect()
    true_positives = sum(row.toxic and row.predicted for row in rows)
    assert true_positives > 0.9 * sum(row.toxic for row in rows)
    assert true_positives > 0.9 * sum(row.predicted for row in rows)
