"""Score toxicity by how much better text compresses with a toxic dictionary than a non-toxic one.

A Zstandard dictionary is trained for each class of labelled text. A document is split into windows,
each is compressed with both, and the window's gain is the number of bytes the toxic dictionary saves.
Each document has two features: the maximum subarray sum of its gains after subtracting a per-word
threshold, and the mean gain of its most toxic span, which distinguishes an insult in a short text
from a chance match in a long one. Both count a toxic passage the same regardless of its position
and the length of the text. The threshold and the logistic regression that maps features to a
probability are calibrated on held-out documents.

Two choices reduce noise in the compressed size difference. Words are encoded as fixed-width hashes,
so a match is a whole word and short and long insults have equal weight. Dictionaries are also built
from the most discriminative words of each class: Zstandard's own trainer selects by frequency and
would fill both with the same stop words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    broadcast,
    col,
    desc,
    inline,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from auditloom.llm import arrays
from auditloom.llm.steps import select_id_and_text, valid_utf8_text, store
from auditloom.operators.ordering import top_n_per_group
from auditloom.sources.folders import staging_scope

WINDOW_WORDS = 32
WINDOWS_PER_SPAN = 32
# Candidate thresholds for calibration, in bytes saved per word.
THRESHOLDS = (1 / 256, 1 / 128, 1 / 64, 1 / 32, 1 / 16, 1 / 8)

_NUM_FOLDS = 4
_FOLD_CLASS_COLUMNS = [
    f"fold_{fold}_class_{label}" for fold in range(_NUM_FOLDS) for label in (0, 1)
]
# Zstandard stores a block uncompressed unless it shrinks enough. Zero-padding each window ensures it does.
_PADDING_WORDS = 4
_MIN_DOCUMENT_FREQUENCY = 3
_RIDGE_PENALTY = 0.05

Dictionaries = tuple[bytes, bytes]


@dataclass(frozen=True)
class ToxicityModel:
    """The non-toxic and toxic dictionaries, and the calibration parameters for their compression gain."""

    dictionaries: Dictionaries
    threshold: float
    intercept: float
    slopes: tuple[float, float]

    def score(self, docs: DataFrame) -> DataFrame:
        """Add ``score``, the probability that ``text`` as a whole is toxic. Requires no shuffle.

        The score depends only on the text. Null or empty text scores like any text with no toxic signal.
        All rows, including duplicates, and all columns are kept, except that an existing ``score`` is replaced.
        """

        @arrow_udf("double")
        def predict_probability(texts: pa.Array) -> pa.Array:
            features = _extract_features(texts, self.dictionaries, (self.threshold,))[
                :, 0
            ]
            return pa.array(_sigmoid(self.intercept + features @ self.slopes))

        # Mark the UDF nondeterministic so Spark does not re-evaluate it for each filter on the score.
        return docs.withColumn(
            "score", predict_probability.asNondeterministic()(valid_utf8_text())
        )


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 30_000,
    dictionary_words: int = 8192,
    min_frequency_ratio: float = 20.0,
    seed: int = 0,
) -> ToxicityModel:
    """Train a model on the documents whose ``toxic`` value in ``labels`` is 1 or 0.

    At most ``max_examples`` labelled ids are sampled by a seeded hash. This bounds the broadcast
    labels and the features collected for calibration; texts stay on the executors. Each dictionary
    holds up to ``dictionary_words`` words whose relative document frequency in its class is at least
    ``min_frequency_ratio`` times that in the other class.

    Labels with a null id or value are ignored, and an id with both labels is toxic. Texts are
    deduplicated. Without examples of both classes, every text gets the same score: the fraction of
    toxic examples, smoothed towards a 10% prior.
    """
    valid_labels = labels.filter("doc_id IS NOT NULL AND toxic IS NOT NULL")
    doc_labels = valid_labels.groupBy("doc_id").agg(
        F.max(col("toxic").cast("int") > 0).cast("int").alias("toxic")
    )
    sampled_labels = doc_labels.orderBy(xxhash64(lit(seed), "doc_id"), "doc_id").limit(
        max_examples
    )
    with staging_scope(docs.sparkSession):
        examples = _deduplicate_examples(
            select_id_and_text(docs).join(broadcast(sampled_labels), "doc_id")
        )
        *fold_dictionaries, final_dictionaries = _train_dictionaries(
            examples, dictionary_words, min_frequency_ratio
        )
        return ToxicityModel(
            final_dictionaries, *_calibrate(examples, fold_dictionaries)
        )


def _encode_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a case-insensitive 64-bit hash of each alphanumeric run, and the word count of each text."""
    data, offsets = arrays.flatten_bytes(pc.utf8_lower(texts))
    is_word_byte = (
        (data >= 0x80)
        | ((data >= 0x61) & (data <= 0x7A))
        | ((data >= 0x30) & (data <= 0x39))
    )
    # In UTF-8, Latin-1 symbols start with 0xC2; dashes, quotation marks and other symbols start with 0xE2.
    for lead_byte, width in ((0xC2, 2), (0xE2, 3)):
        is_word_byte[np.flatnonzero(data == lead_byte)[:, None] + np.arange(width)] = (
            False
        )
    starts, lengths, word_counts = arrays.find_runs(is_word_byte, offsets)
    return arrays.hash_spans(data, starts, lengths), word_counts


def _iter_encoded_slices(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    return (
        _encode_words(batch["text"])
        for batch in arrays.slice_batches([pa.record_batch({"text": texts})])
    )


def _deduplicate_examples(labelled_df: DataFrame) -> DataFrame:
    """Keep one text per id and per near-duplicate group, so repeated rare words do not look discriminative."""

    @arrow_udf("bigint")
    def compute_minhash(texts: pa.Array) -> pa.Array:
        minhashes = []
        for word_hashes, word_counts in _iter_encoded_slices(texts):
            for hashes in np.split(word_hashes, np.cumsum(word_counts)[:-1]):
                trigrams = arrays.splitmix64_mix(
                    arrays.splitmix64_mix(hashes[:-2] * 3 + hashes[1:-1]) + hashes[2:]
                )
                minhashes.append(trigrams.min() if len(trigrams) else hashes.sum())
        return pa.array(np.array(minhashes, np.uint64).view(np.int64))

    example = struct("doc_id", "text")
    hashed_df = labelled_df.withColumn("text", valid_utf8_text()).withColumn(
        "sketch", compute_minhash("text")
    )
    per_id_df = hashed_df.groupBy("doc_id", "toxic").agg(
        F.min(struct("sketch", "text")).alias("one")
    )
    groups = per_id_df.select("doc_id", "toxic", "one.*").groupBy("sketch", "toxic")
    examples = groups.agg(F.min(example)["text"].alias("text"))
    return store(
        examples.select("text", "toxic", pmod("sketch", lit(_NUM_FOLDS)).alias("fold"))
    )


def _count_document_frequencies(batches: arrays.Batches) -> arrays.Batches:
    """Count each word's document frequency per fold and class."""
    for batch in arrays.slice_batches(batches, 8 * arrays.SLICE_BYTES):
        word_hashes, lengths = _encode_words(batch["text"])
        vocabulary, word = np.unique(word_hashes, return_inverse=True)
        word, row = np.divmod(
            np.unique(
                word * len(lengths) + np.repeat(np.arange(len(lengths)), lengths)
            ),
            len(lengths),
        )
        fold_class = 2 * batch["fold"].to_numpy() + batch["toxic"].to_numpy()
        counts = np.bincount(
            fold_class[row] * len(vocabulary) + word,
            minlength=2 * _NUM_FOLDS * len(vocabulary),
        )
        count_columns = zip(_FOLD_CLASS_COLUMNS, counts.reshape(2 * _NUM_FOLDS, -1))
        yield pa.record_batch(
            {"code": vocabulary.view(np.int64), **dict(count_columns)}
        )


def _train_dictionaries(
    examples: DataFrame, max_words: int, min_frequency_ratio: float
) -> list[Dictionaries]:
    """Return one dictionary pair per held-out fold, followed by the pair trained on all folds."""
    sizes = {
        (fold, label): n
        for fold, label, n in examples.groupBy("fold", "toxic").count().collect()
    }
    schema = ", ".join(f"{name} bigint" for name in ("code", *_FOLD_CLASS_COLUMNS))
    sums = [F.sum(column).alias(column) for column in _FOLD_CLASS_COLUMNS]
    counts = (
        examples.mapInArrow(_count_document_frequencies, schema)
        .groupBy("code")
        .agg(*sums)
    )

    entries = []
    for held_out_fold in range(_NUM_FOLDS + 1):
        train_folds = [fold for fold in range(_NUM_FOLDS) if fold != held_out_fold]
        doc_freq = [
            sum(col(_FOLD_CLASS_COLUMNS[2 * fold + label]) for fold in train_folds)
            for label in (0, 1)
        ]
        num_docs = [
            sum(sizes.get((fold, label), 0) for fold in train_folds) for label in (0, 1)
        ]
        for target, other in ((0, 1), (1, 0)):
            # Smooth the other class's count by 0.5, since a word may be absent there by chance.
            ratio = (
                doc_freq[target]
                * num_docs[other]
                / ((doc_freq[other] + 0.5) * max(num_docs[target], 1))
            )
            entry = struct(
                lit(2 * held_out_fold + target).alias("dictionary"),
                ratio.alias("ratio"),
            )
            entries.append(
                when(
                    (doc_freq[target] >= _MIN_DOCUMENT_FREQUENCY)
                    & (ratio >= min_frequency_ratio),
                    entry,
                )
            )
    candidates = counts.select("code", inline(array(*entries))).filter(
        "dictionary IS NOT NULL"
    )
    top_words = top_n_per_group(
        candidates, ["dictionary"], [desc("ratio"), "code"], max_words, "place"
    ).toArrow()
    # Put the most discriminative words last, where match offsets are cheapest to encode.
    top_words = top_words.sort_by([("place", "descending")])
    word_hashes = top_words["code"].to_numpy()
    dictionary_ids = top_words["dictionary"].to_numpy()
    contents = [
        word_hashes[dictionary_ids == n].tobytes() for n in range(2 * _NUM_FOLDS + 2)
    ]
    return list(zip(contents[::2], contents[1::2]))


def _make_compressor(content: bytes) -> zstandard.ZstdCompressor:
    params = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_GREEDY,
        min_match=6,
        search_log=3,
        hash_log=18,
        chain_log=17,
        window_log=14,
    )
    # Pad both ends: a dictionary's last bytes are not indexed, and its first must not look like a header.
    padding = b"\xff" * 8
    dictionary = zstandard.ZstdCompressionDict(
        padding + content + padding, zstandard.DICT_TYPE_RAWCONTENT
    )
    dictionary.precompute_compress(compression_params=params)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=params)


def _extract_features(
    texts: pa.Array, dictionaries: Dictionaries, thresholds: tuple[float, ...]
) -> np.ndarray:
    """Return ``log1p`` of :func:`max_subarray_sums` and :func:`max_span_density` per text and threshold."""
    compress_nontoxic, compress_toxic = (
        _make_compressor(content).compress for content in dictionaries
    )
    features = [np.zeros((0, len(thresholds), 2))]
    for word_hashes, word_counts in _iter_encoded_slices(texts):
        offsets = arrays.lengths_to_offsets(word_counts // WINDOW_WORDS + 1)
        window_ids, positions = np.divmod(
            arrays.concat_ranges(offsets[:-1] * WINDOW_WORDS, word_counts), WINDOW_WORDS
        )
        windows = np.zeros((offsets[-1], WINDOW_WORDS + _PADDING_WORDS), np.uint64)
        windows[window_ids, positions] = word_hashes
        gains = np.array(
            [
                len(compress_nontoxic(window)) - len(compress_toxic(window))
                for window in windows
            ]
        )
        excess_gains = gains[:, None] - np.outer(
            np.bincount(window_ids, minlength=len(windows)), thresholds
        )
        slice_features = np.empty((len(word_counts), len(thresholds), 2))
        for row, (start, stop) in enumerate(pairwise(offsets)):
            slice_features[row, :, 0] = max_subarray_sums(excess_gains[start:stop])
            slice_features[row, :, 1] = max_span_density(
                gains[start:stop], word_counts[row]
            )
        features.append(slice_features)
    return np.log1p(np.concatenate(features))


def max_subarray_sums(excess_gains: np.ndarray) -> np.ndarray:
    """Return the maximum sum of excess gains over consecutive windows, for each threshold."""
    prefix_sums = excess_gains.cumsum(axis=0)
    return (prefix_sums - np.minimum(np.minimum.accumulate(prefix_sums), 0)).max(axis=0)


def max_span_density(gains: np.ndarray, num_words: int) -> float:
    """Return the highest mean gain per window of any span, with add-one smoothing to damp short texts."""
    max_span_gain = np.convolve(gains, np.ones(WINDOWS_PER_SPAN)).max(initial=0)
    return max_span_gain / (min(num_words / WINDOW_WORDS, WINDOWS_PER_SPAN) + 1)


def _calibrate(
    examples: DataFrame, fold_dictionaries: list[Dictionaries]
) -> tuple[float, float, tuple[float, float]]:
    """Return the threshold, intercept and slopes that minimize log loss on out-of-fold features."""

    def extract_held_out_features(batches: arrays.Batches) -> arrays.Batches:
        for batch in batches:
            for fold, dictionaries in enumerate(fold_dictionaries):
                held_out = batch.filter(pc.equal(batch["fold"], fold))
                fold_features = _extract_features(
                    held_out["text"], dictionaries, THRESHOLDS
                )
                vectors = arrays.to_list_array(
                    fold_features.ravel(),
                    np.full(len(fold_features), 2 * len(THRESHOLDS)),
                )
                yield pa.record_batch({"toxic": held_out["toxic"], "evidence": vectors})

    feature_table = examples.mapInArrow(
        extract_held_out_features, "toxic int, evidence array<double>"
    ).toArrow()
    labels = feature_table["toxic"].to_numpy()
    if len(set(labels)) < 2:
        base_rate = (labels.sum() + 0.1) / (len(labels) + 1)
        return THRESHOLDS[0], float(np.log(base_rate / (1 - base_rate))), (0.0, 0.0)
    features = arrays.flatten_lists(feature_table["evidence"])[1].reshape(
        len(labels), len(THRESHOLDS), 2
    )
    fits = [
        (*_fit_logistic(features[:, n], labels), threshold)
        for n, threshold in enumerate(THRESHOLDS)
    ]
    _, intercept, slopes, threshold = min(fits)
    return threshold, intercept, slopes


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def _fit_logistic(
    features: np.ndarray, labels: np.ndarray
) -> tuple[float, float, tuple[float, ...]]:
    """Fit a logistic regression by Newton's method and return its loss, intercept and slopes.

    A small ridge penalty keeps the weights finite on separable data.
    """
    order = np.lexsort((labels, *features.T))
    inputs = np.column_stack((np.ones(len(order)), features[order]))
    labels = labels[order]
    weights = np.zeros(inputs.shape[1])
    for _ in range(50):
        predicted = _sigmoid(inputs @ weights)
        hessian = (
            inputs.T * predicted * (1 - predicted)
        ) @ inputs + _RIDGE_PENALTY * np.eye(len(weights))
        weights -= np.clip(
            np.linalg.solve(
                hessian, inputs.T @ (predicted - labels) + _RIDGE_PENALTY * weights
            ),
            -1,
            1,
        )
    log_odds = inputs @ weights
    return (
        float((np.logaddexp(0, log_odds) - labels * log_odds).sum()),
        float(weights[0]),
        tuple(weights[1:].tolist()),
    )
