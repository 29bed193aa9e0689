from __future__ import annotations

import math
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from auditloom.llm import jobs, word_classes
from auditloom.llm.class_lm import score_texts, train_class_model
from auditloom.llm.word_classes import likelihood_gains
from tests.llm import brute_force
from tests.llm.samples import make_edge_case_docs, generate_text, table
from tests.support.compare import assert_matches_reference_sql, assert_same_rows

PARTS_OF_SPEECH = [
    [f"{tag}{n}" for n in range(6)] for tag in ("article", "adjective", "noun", "verb")
]


def generate_sentences(seed: int, n_sentences: int = 12) -> str:
    rng = random.Random(seed)
    return " ".join(
        rng.choice(words) for _ in range(n_sentences) for words in PARTS_OF_SPEECH
    )


@pytest.fixture(scope="module")
def grammar(spark):
    docs_df = table(spark, [(n, generate_sentences(n)) for n in range(60)])
    return train_class_model(docs_df, classes=9, own_units=64, ending_units=64)


def compute_word_probability(
    model, counts: Counter, prev_class: int, word: str
) -> tuple[int, float]:
    word_class = model.class_of_unit[model.frequent.look_up(pa.array([word]))[0][0]]
    emission = (counts[word] + 1) / model.class_totals()[word_class]
    return (
        word_class,
        model.transition_probabilities()[prev_class, word_class] * emission,
    )


def test_classes_separate_parts_of_speech(grammar):
    classes = [
        set(grammar.class_of_unit[grammar.frequent.look_up(pa.array(words))[0]])
        for words in PARTS_OF_SPEECH
    ]
    assert sum(map(len, classes)) == len(set().union(*classes))
    assert np.flatnonzero(grammar.class_of_unit == 0).tolist() == [0]


def test_classes_are_independent_of_partitioning_and_batch_sizes(
    strained, grammar, monkeypatch
):
    monkeypatch.setattr(word_classes, "_TOKENS_COUNTED_AT_ONCE", 500)
    monkeypatch.setattr(word_classes, "_TABLES_MERGED_AT_ONCE", 2)
    docs_df = table(
        strained, [(n, generate_sentences(n)) for n in range(60)]
    ).repartition(5)
    retrained = train_class_model(docs_df, classes=9, own_units=64, ending_units=64)
    assert (retrained.class_of_unit == grammar.class_of_unit).all() and (
        retrained.transitions == grammar.transitions
    ).all()


def test_word_order_affects_model_score_but_not_unigram_baseline(spark, grammar):
    text = generate_sentences(1000)
    scores_df = score_texts(
        table(spark, [(1, text), (2, " ".join(reversed(text.split())))]), grammar
    )
    original_row, reversed_row = scores_df.orderBy("doc_id").collect()
    assert original_row.unigram_score == pytest.approx(reversed_row.unigram_score)
    assert reversed_row.score < original_row.unigram_score < original_row.score
    assert original_row.perplexity == pytest.approx(6, rel=0.15)


def test_out_of_vocabulary_words_have_higher_perplexity(spark, grammar):
    scores_df = score_texts(
        table(spark, [(1, generate_sentences(1000)), (2, generate_text(0, 48))]),
        grammar,
    )
    in_vocab_row, oov_row = scores_df.orderBy("doc_id").collect()
    assert oov_row.perplexity > 10 * in_vocab_row.perplexity


def test_conditional_probabilities_sum_to_one_for_each_class(grammar):
    counts = Counter(dict(grammar.lexicon.collect()))
    for prev_class, transitions in enumerate(grammar.transition_probabilities()):
        in_vocab_mass = sum(
            compute_word_probability(grammar, counts, prev_class, word)[1]
            for word in counts
        )
        assert in_vocab_mass + transitions[0] + (transitions / grammar.class_totals())[
            1:
        ].sum() == pytest.approx(1)


def test_reassignment_gain_equals_log_likelihood_change():
    rng = np.random.default_rng(0)
    tokens = rng.integers(12, size=400)
    assignments = np.arange(12) % 4

    def compute_log_likelihood(classes: np.ndarray) -> float:
        bigram_counts = Counter(
            zip(classes[tokens], classes[np.roll(tokens, -1)])
        ).values()
        unigram_counts = Counter(classes[tokens]).values()
        return sum(n * math.log(n) for n in bigram_counts) - 2 * sum(
            n * math.log(n) for n in unigram_counts
        )

    with_singleton = np.where(np.arange(12) == 5, 4, assignments)
    counts = np.zeros((5, 5))
    np.add.at(counts, (with_singleton[tokens], with_singleton[np.roll(tokens, -1)]), 1)
    gains = likelihood_gains(counts[:4, :4], counts[4], counts[:, 4])
    expected = np.array(
        [
            compute_log_likelihood(
                np.where(with_singleton == 4, target, with_singleton)
            )
            for target in range(4)
        ]
    )
    assert gains - gains[0] == pytest.approx(expected - expected[0])


def test_join_based_scoring_is_exact_for_edge_cases(strained):
    docs = [
        *make_edge_case_docs()[:-1],
        (9, generate_sentences(0, 300) + " " + "x" * 5000),
    ]
    train_docs = docs[2:9] + docs[-1:]
    model = train_class_model(
        table(strained, train_docs), 4, 1, own_units=4, ending_units=8, shipped_words=10
    )
    scores = score_texts(table(strained, docs), model).collect()
    actual = [
        (row.doc_id, row.n_tokens, row.n_known, row.unigram_score) for row in scores
    ]
    assert_same_rows(actual, brute_force.compute_unigram_scores(train_docs, docs))

    counts = Counter(dict(model.lexicon.collect()))
    expected = []
    for doc_id, text in docs:
        prev_class, score = 0, 0.0
        for word in brute_force.tokenize(text):
            prev_class, probability = compute_word_probability(
                model, counts, prev_class, word.decode()
            )
            score += math.log10(probability)
        expected.append(
            (
                doc_id,
                score + math.log10(model.transition_probabilities()[prev_class, 0]),
            )
        )
    assert_same_rows([(row.doc_id, row.score) for row in scores], expected)


def test_model_trained_on_empty_corpus_scores_any_text(spark):
    model = train_class_model(table(spark, []), sweeps=1)
    assert score_texts(table(spark, []), model).count() == 0
    scores = score_texts(table(spark, make_edge_case_docs()), model).collect()
    assert max(row.n_tokens for row in scores) == 200_001
    assert all(
        row.n_known == 0 and row.unigram_score == 0 and -math.inf < row.score < 0
        for row in scores
    )


def test_job_matches_reference_sql_and_beats_unigram_baseline_on_held_out_docs(
    spark, sample_dir
):
    scores_df = jobs.language_model_scores(spark, sample_dir)
    assert_matches_reference_sql(
        scores_df.drop("score", "perplexity"), "unigram_baseline", sample_dir
    )
    held_out = scores_df.filter("held_out").collect()
    assert all(zlib.crc32(str(row.doc_id).encode()) % 7 == 2 for row in held_out)
    assert sum(row.score for row in held_out) > 0.92 * sum(
        row.base_score for row in held_out
    )
