"""Text scoring with a class-based bigram language model.

Following Brown et al., "Class-Based n-gram Models of Natural Language" (1992), a word's probability is
``P(class | previous class) * P(word | class)``.
Transitions use Witten-Bell interpolation. Emissions use add-one smoothing and reserve one count
per class for out-of-vocabulary words, so an unseen word is the least likely in its class.

Exact counts for the full vocabulary are stored in a table. For clustering, each of the most frequent
words is its own unit. The remaining words have too little context to cluster individually, so they are
grouped into units by suffix, which also assigns a class to out-of-vocabulary words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    log10,
    octet_length,
    zeroifnull,
)

from auditloom.llm import arrays
from auditloom.llm.steps import (
    select_id_and_text,
    store,
    store_with_unique_ids,
    stored_step,
)
from auditloom.llm.word_classes import cluster_units, sum_count_vectors

_TEXT_BYTES_PER_SLICE = 4 << 20
_SUFFIX_BYTES = 4
_MAX_BROADCAST_WORD_LENGTH = 48
_PARTIAL_SCORE_SCHEMA = "doc_id bigint, n_tokens bigint, n_known bigint, log_counts double, log_steps double, rare array<string>"


@dataclass(frozen=True)
class FrequentWords:
    """The most frequent words, in descending order of count. Sent to every task to avoid a shuffle."""

    words: pa.Array
    counts: np.ndarray
    own_units: int
    ending_units: int

    @property
    def units(self) -> int:
        return 1 + self.own_units + self.ending_units

    def look_up(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's clustering unit and count. The count is 0 for words outside the frequent set."""
        rank = pc.index_in(words, self.words).fill_null(len(self.words)).to_numpy()
        data, offsets = arrays.flatten_bytes(words)
        lengths = np.minimum(np.diff(offsets), _SUFFIX_BYTES)
        suffix_bucket = (
            arrays.hash_spans(data, offsets[1:] - lengths, lengths) % self.ending_units
        ).astype(np.int64)
        has_own_unit = rank < min(self.own_units, len(self.words))
        return (
            1 + np.where(has_own_unit, rank, self.own_units + suffix_bucket),
            np.append(self.counts, 0)[rank],
        )


@dataclass(frozen=True)
class ClassBigramModel:
    """Model fitted by :func:`train_class_model`. Class 0 marks the start and end of a text."""

    lexicon: DataFrame
    frequent: FrequentWords
    class_of_unit: np.ndarray
    transitions: np.ndarray
    words_per_class: np.ndarray

    @property
    def texts(self) -> int:
        return int(self.transitions[0].sum())

    @property
    def tokens(self) -> int:
        return int(self.transitions.sum())

    @property
    def distinct_tokens(self) -> int:
        return int(self.words_per_class.sum()) + (self.texts > 0)

    def transition_probabilities(self) -> np.ndarray:
        unigram_probs = (self.transitions.sum(axis=0) + 1) / (
            self.tokens + len(self.transitions)
        )
        n_successors = np.maximum((self.transitions > 0).sum(axis=1, keepdims=True), 1)
        return (self.transitions + n_successors * unigram_probs) / (
            self.transitions.sum(axis=1, keepdims=True) + n_successors
        )

    def class_totals(self) -> np.ndarray:
        """Return each class's denominator for add-one smoothed emission probabilities."""
        return self.transitions.sum(axis=0) + self.words_per_class + 1


def train_class_model(
    docs: DataFrame,
    classes: int = 64,
    sweeps: int = 3,
    own_units: int = 8192,
    ending_units: int = 8192,
    shipped_words: int = 1 << 18,
) -> ClassBigramModel:
    """Train a class-based bigram model in two passes over all texts in ``docs``.

    Texts are tokenised on ASCII whitespace, ASCII letters are lowercased, and each text gets one end token.
    Up to ``shipped_words`` words of at most 48 bytes are sent to every task; the rest are looked up with
    a join. An empty corpus produces a model with an empty vocabulary that still returns finite scores.
    """
    texts_df = select_id_and_text(docs).select("text")
    partial_counts_df = texts_df.mapInArrow(_count_words, "word string, n bigint")
    lexicon_df = store(partial_counts_df.groupBy("word").agg(F.sum("n").alias("n")))
    short_words_df = lexicon_df.filter(
        octet_length("word") <= _MAX_BROADCAST_WORD_LENGTH
    )
    top_words = short_words_df.orderBy(desc("n"), "word").limit(shipped_words).toArrow()
    frequent = FrequentWords(
        top_words["word"].combine_chunks(),
        top_words["n"].to_numpy(),
        own_units,
        ending_units,
    )

    def to_unit_ids(batches: arrays.Batches) -> Iterator[np.ndarray]:
        for batch in arrays.slice_batches(batches, _TEXT_BYTES_PER_SLICE):
            vocab, token_ids, lengths = _words(batch["text"])
            yield np.insert(
                frequent.look_up(vocab)[0][token_ids],
                arrays.lengths_to_offsets(lengths),
                0,
            )

    total_words = lexicon_df.agg(F.sum("n")).first()[0] or 0
    unit_to_class, transitions = cluster_units(
        texts_df, to_unit_ids, total_words, frequent.units, classes, sweeps
    )

    def count_by_class(batch: pa.RecordBatch) -> np.ndarray:
        return np.bincount(
            unit_to_class[frequent.look_up(batch["word"])[0]], minlength=classes
        )

    words_per_class = sum_count_vectors(
        lexicon_df.select("word"), count_by_class, classes
    )
    return ClassBigramModel(
        lexicon_df, frequent, unit_to_class, transitions, words_per_class
    )


@stored_step
def score_texts(docs: DataFrame, model: ClassBigramModel) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known``, ``score``, ``perplexity`` and ``unigram_score`` for each row.

    ``score`` is the log10 probability of the text, including its end token. ``unigram_score`` is the
    add-one smoothed unigram baseline. A null or empty text is scored as just the end token. Rows are
    scored independently, including duplicates and those with a null id. Other columns are ignored.

    Frequent words are scored map-side. Only rare words are joined to the lexicon, using a join that
    adaptive query execution can split if an unknown or very long word causes skew.
    """
    partial_scores_df = store_with_unique_ids(
        select_id_and_text(docs).mapInArrow(
            _make_partial_scorer(model), _PARTIAL_SCORE_SCHEMA
        ),
        "row",
    )
    rare_scores_df = (
        partial_scores_df.select("row", explode("rare").alias("word"))
        .join(model.lexicon, "word")
        .groupBy("row")
        .agg(
            count("*").alias("rare_known"),
            F.sum(log10(col("n") + 1)).alias("rare_log_counts"),
        )
    )
    log_counts = col("log_counts") + zeroifnull("rare_log_counts")
    score = log_counts + col("log_steps")
    log_unigram_denominator = float(np.log10(model.tokens + model.distinct_tokens + 1))
    return partial_scores_df.join(rare_scores_df, "row", "left").select(
        "doc_id",
        "n_tokens",
        (col("n_known") + zeroifnull("rare_known")).alias("n_known"),
        score.alias("score"),
        F.pow(10.0, -score / col("n_tokens")).alias("perplexity"),
        (log_counts - col("n_tokens") * log_unigram_denominator).alias("unigram_score"),
    )


def _words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Tokenise texts and return the vocabulary, each token's vocabulary index and the token count per text."""
    data, offsets = arrays.flatten_bytes(pc.ascii_lower(texts))
    is_word_byte = ~arrays.is_space(data)
    _, lengths, tokens_per_text = arrays.find_runs(is_word_byte, offsets)
    encoded_words = (
        arrays.to_binary_array(data[is_word_byte], lengths)
        .view(pa.string())
        .dictionary_encode()
    )
    return encoded_words.dictionary, encoded_words.indices.to_numpy(), tokens_per_text


def _count_words(batches: arrays.Batches) -> arrays.Batches:
    for batch in arrays.slice_batches(batches, _TEXT_BYTES_PER_SLICE):
        vocab, token_ids, _ = _words(batch["text"])
        yield pa.record_batch({"word": vocab, "n": np.bincount(token_ids)})


def _make_partial_scorer(model: ClassBigramModel):
    """Build a ``mapInArrow`` function that scores texts without rare-word counts and lists the rare words."""
    frequent = model.frequent
    unit_to_class = model.class_of_unit
    n_end_tokens = model.texts
    log_weights = np.log10(model.transition_probabilities() / model.class_totals())

    def score_batches(batches: arrays.Batches) -> arrays.Batches:
        for batch in arrays.slice_batches(batches, _TEXT_BYTES_PER_SLICE):
            vocab, token_ids, lengths = _words(batch["text"])
            unit_ids, counts = frequent.look_up(vocab)
            classes = unit_to_class[unit_ids][token_ids]
            rows = np.arange(batch.num_rows)
            class_seq = np.insert(classes, arrays.lengths_to_offsets(lengths), 0)
            transition_scores = np.bincount(
                np.repeat(rows, lengths + 1), log_weights[class_seq[:-1], class_seq[1:]]
            )
            token_rows = np.repeat(rows, lengths)
            is_rare = (counts == 0)[token_ids]
            n_rare = np.bincount(token_rows[is_rare], minlength=len(rows))
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_tokens": lengths + 1,
                    "n_known": lengths - n_rare + (n_end_tokens > 0),
                    "log_counts": np.bincount(
                        token_rows, np.log10(counts + 1)[token_ids], len(rows)
                    )
                    + np.log10(n_end_tokens + 1),
                    "log_steps": transition_scores,
                    "rare": arrays.to_list_array(
                        vocab.take(token_ids[is_rare]), n_rare
                    ),
                }
            )

    return score_batches
