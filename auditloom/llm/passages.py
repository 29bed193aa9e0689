"""Deduplicate passages across documents, using a suffix array built by prefix-free parsing.

Equal substrings end their first phrase at the same trigger, so the suffix array can be partitioned
by trigger into independent shards; see :mod:`auditloom.llm.phrases`.

1. Shuffle trigger hashes to find those that occur in multiple distinct texts. Text around any other
   trigger is never sorted, and neither are later exact duplicates of a whole text.
2. Deduplicate the phrases at shared triggers, keeping the earliest document for each. Most are
   deduplicated within their shard. Those at hot triggers are pre-aggregated, so a passage that is
   repeated a million times reaches its shard only once.
3. Sort the suffixes in each shard to find which of each document's substrings are first occurrences.
4. Parse the documents again and remove all other substrings at shared triggers. This avoids sending
   any data to the many duplicates of a passage.

Substrings are compared byte by byte. Hashes are only used for partitioning and to identify phrases
within a document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    broadcast,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    flatten,
    inline,
    isnotnull,
    lit,
    octet_length,
    pmod,
    sequence,
    sha2,
    struct,
    substring,
    xxhash64,
)

from auditloom.functions.columns import null_as_false
from auditloom.llm import arrays
from auditloom.llm.phrases import (
    ParsedPhrases,
    first_seen,
    parse_phrases,
    max_trigger_bytes,
)
from auditloom.llm.steps import (
    group_round_robin,
    select_id_and_text,
    compute_num_partitions,
    store,
    store_split,
    stored_step,
)
from auditloom.session import shuffle_partitions

TEXT_BYTES_PER_BUCKET = 8 << 20
CONTEXTS_PER_SHARD = 100_000
# A trigger is hot if it occurs at least HOT_COUNT times in a 1-in-HOT_SAMPLE sample of documents.
HOT_COUNT, HOT_SAMPLE = 8, 128
MAX_HOT_TRIGGERS = 1 << 20

_CONTEXT_SCHEMA = "context binary, head bigint, hot_digest bigint, doc_id bigint"
_FIRST_OCCURRENCE_SCHEMA = "doc_id bigint, digest bigint, first bigint"
_CLEANED_SCHEMA = "doc_id bigint, n_bytes bigint, kept binary, removed array<struct<start: bigint, length: bigint>>"


def remove_repeated_passages(docs: DataFrame, length: int = 50) -> DataFrame:
    """Remove every substring of ``length`` bytes that also occurs in a document with a smaller ``doc_id``.

    Returns ``doc_id``, ``n_bytes``, the ``kept`` bytes and the maximal ``removed`` spans. Texts are
    UTF-8, and a span may end mid-character. Substrings are matched against the original input and never
    cross documents. Those repeated only within one document are kept. ``length`` must be from 16 to 128.

    Each input row yields one output row. Null text is treated as empty. Rows with a null id are excluded
    from matching and kept intact. Rows that share an id are parts of one document and are not
    deduplicated against each other. Long texts are parsed in segments. Other columns are ignored.
    """
    if not 16 <= length <= 128:
        raise ValueError(f"length must be from 16 to 128, not {length}")
    texts = select_id_and_text(docs)
    texts_with_id = texts.filter("doc_id IS NOT NULL")
    hot = _find_hot_triggers(texts_with_id, length)
    return _join_annotations(
        texts, _build_annotations(texts_with_id, hot, length)
    ).mapInArrow(_make_passage_remover(hot, length), _CLEANED_SCHEMA)


def _join_annotations(texts: DataFrame, notes: DataFrame) -> DataFrame:
    """Join each text to its document's annotations, flagging duplicates of an earlier text as ``is_copy``."""
    is_copy = isnotnull("doc_id") & ~null_as_false(
        array_contains("originals", xxhash64("text"))
    )
    return (
        texts.join(notes, "doc_id", "left")
        .withColumn("is_copy", is_copy)
        .drop("originals")
    )


def _parse_batch(
    batch: pa.RecordBatch, length: int
) -> Iterator[tuple[int, ParsedPhrases]]:
    return parse_phrases(*arrays.flatten_bytes(batch["text"]), length)


def _find_hot_triggers(texts: DataFrame, length: int) -> np.ndarray:
    """Return the most frequent triggers in a sample, sorted. Handling them separately does not affect results."""

    def count_triggers(batches: arrays.Batches) -> arrays.Batches:
        for batch in arrays.slice_batches(batches):
            for _, phrases in _parse_batch(batch, length):
                triggers, counts = np.unique(
                    phrases.trigger.view(np.int64), return_counts=True
                )
                yield pa.record_batch({"trigger": triggers, "n": counts})

    sample_counts = texts.sample(1 / HOT_SAMPLE, seed=0).mapInArrow(
        count_triggers, "trigger bigint, n bigint"
    )
    frequent = (
        sample_counts.groupBy("trigger")
        .agg(F.sum("n").alias("n"))
        .filter(col("n") >= HOT_COUNT)
    )
    top_triggers = (
        frequent.orderBy(desc("n"), "trigger").limit(MAX_HOT_TRIGGERS).toArrow()
    )
    return np.sort(top_triggers["trigger"].to_numpy().view(np.uint64))


def _compute_num_groups(df: DataFrame, amount: int | None, per_group: int) -> int:
    """Return the number of groups needed for ``amount``, rounded up to a multiple of the task count."""
    num_tasks = shuffle_partitions(df.sparkSession)
    return num_tasks * compute_num_partitions(amount, per_group * num_tasks)


@stored_step
def _build_annotations(texts: DataFrame, hot: np.ndarray, length: int) -> DataFrame:
    """Extend :func:`_find_original_texts` with context ``digests`` and first-occurrence bitmasks (``first``)."""
    originals = _find_original_texts(texts, hot, length)
    contexts = _join_annotations(texts, originals).mapInArrow(
        _make_context_extractor(hot, length), _CONTEXT_SCHEMA
    )
    hot_df, cold_df = store_split(contexts, isnotnull("hot_digest"))
    hot_df = store(
        hot_df.groupBy("context", "head", "hot_digest").agg(
            F.min("doc_id").alias("doc_id")
        )
    )
    closing_trigger = substring(
        "context", col("head").cast("int") + 1, max_trigger_bytes(length)
    )
    hot_df, cold_df = (
        df.withColumn("trigger", xxhash64(closing_trigger)) for df in (hot_df, cold_df)
    )
    # These are a subset of the hot triggers, which bounds the broadcast size.
    context_counts = hot_df.groupBy("trigger").count()
    skewed_keys = broadcast(
        store(context_counts.filter(col("count") > CONTEXTS_PER_SHARD))
    )
    num_shards = _compute_num_groups(
        texts, cold_df.union(hot_df).count(), CONTEXTS_PER_SHARD
    )
    first_occurrences = _sort_shards(
        cold_df.unionByName(hot_df.join(skewed_keys, "trigger", "left_anti")),
        num_shards,
        length,
    )
    if not skewed_keys.isEmpty():
        first_occurrences = first_occurrences.union(
            _process_skewed_contexts(
                hot_df.join(skewed_keys, "trigger", "left_semi"), length
            )
        )
    per_document = _collect_per_document(
        first_occurrences, "doc_id", struct("digest", "first")
    )
    return originals.join(
        per_document.selectExpr("doc_id", "list.digest AS digests", "list.first"),
        "doc_id",
        "left",
    )


@stored_step
def _find_original_texts(texts: DataFrame, hot: np.ndarray, length: int) -> DataFrame:
    """Return hashes of the texts first seen in each document (``originals``) and their shared ``triggers``."""
    dedup_keys = [
        sha2("text", 256),
        xxhash64("text").alias("text_hash"),
        octet_length("text").alias("size"),
    ]
    text_counts = texts.groupBy(*dedup_keys).agg(
        F.min("doc_id").alias("doc_id"), count("*").alias("copies")
    )
    originals = store(
        text_counts.select("doc_id", "text_hash", expr("size * copies").alias("size"))
    )
    buckets = _compute_num_groups(
        texts, originals.agg(F.sum("size")).first()[0], TEXT_BYTES_PER_BUCKET
    )
    return (
        originals.join(
            _find_shared_triggers(texts, hot, length, buckets), "text_hash", "left"
        )
        .groupBy("doc_id")
        .agg(
            collect_list("text_hash").alias("originals"),
            flatten(collect_list("list")).alias("triggers"),
        )
    )


def _collect_per_document(df: DataFrame, key_col: str, value: Column) -> DataFrame:
    """Collect a ``list`` per document. Values are spread across partitions, so map-side aggregation won't help."""
    return (
        df.repartition(key_col).groupBy(key_col).agg(collect_list(value).alias("list"))
    )


def _short_hash(trigger: np.ndarray) -> np.ndarray:
    """Truncate trigger hashes to 32 bits for the shuffle. They need only differ within a bucket or document.

    A collision causes unshared phrases to be sorted, which does not affect results.
    """
    return (trigger >> 32).astype(np.int32)


def _find_shared_triggers(
    texts: DataFrame, hot: np.ndarray, length: int, buckets: int
) -> DataFrame:
    """Return a ``list`` per ``text_hash`` of triggers also in other texts. Hot ones are assumed shared and skipped."""

    def bucket_triggers(batches: arrays.Batches) -> arrays.Batches:
        for batch in arrays.slice_batches(batches):
            for _, phrases in _parse_batch(batch, length):
                is_cold = ~_isin_sorted(phrases.trigger, hot)
                trigger = phrases.trigger[is_cold]
                text_hash = batch["text_hash"].to_numpy()[phrases.row[is_cold]]
                bucket = (trigger % buckets).astype(np.min_scalar_type(buckets))
                yield arrays.group_into_lists(
                    "bucket", bucket, triggers=_short_hash(trigger), holders=text_hash
                )

    def find_shared(bucket: pa.Table) -> pa.Table:
        trigger, text_hash = (
            pc.list_flatten(bucket[name]).to_numpy() for name in ("triggers", "holders")
        )
        order = np.argsort(trigger)
        trigger = trigger[order]
        text_hash = text_hash[order]
        is_run_start = arrays.run_start_mask(trigger)
        is_new_pair = arrays.run_start_mask(trigger, text_hash)
        run_id = np.cumsum(is_run_start) - 1
        is_shared = is_new_pair & (np.bincount(run_id[is_new_pair]) > 1)[run_id]
        trigger = trigger[is_shared]
        text_hash = text_hash[is_shared]
        text_order = np.lexsort((trigger, text_hash))
        # Deduplicate the pairs so that copies of a text do not inflate its list.
        unique_idx = text_order[
            arrays.run_start_mask(text_hash[text_order], trigger[text_order])
        ]
        return pa.table(
            {"text_hash": text_hash[unique_idx], "trigger": trigger[unique_idx]}
        )

    hashed = texts.select("text", xxhash64("text").alias("text_hash"))
    bucketed = hashed.mapInArrow(
        bucket_triggers, "bucket bigint, triggers array<int>, holders array<bigint>"
    )
    shared = group_round_robin(bucketed, "bucket").applyInArrow(
        find_shared, "text_hash bigint, trigger int"
    )
    return _collect_per_document(shared, "text_hash", col("trigger"))


def _isin_sorted(values: np.ndarray, sorted_values: np.ndarray) -> np.ndarray:
    if not len(sorted_values):
        return np.zeros(len(values), bool)
    return sorted_values[np.searchsorted(sorted_values[:-1], values)] == values


def _find_in_row_lists(
    lists: pa.Array, row: np.ndarray, hashes: np.ndarray
) -> np.ndarray:
    """Return each hash's index in the flattened lists, or -1 if it is not in its own row's list."""
    element_rows, elements = arrays.flatten_lists(lists)
    element_keys = arrays.splitmix64_mix(
        element_rows.astype(np.uint64)
    ) ^ elements.astype(np.uint64)
    lookup_keys = arrays.splitmix64_mix(row.astype(np.uint64)) ^ hashes.astype(
        np.uint64
    )
    return pc.index_in(lookup_keys, pa.array(element_keys)).fill_null(-1).to_numpy()


def _parse_at_shared_triggers(
    batch: pa.RecordBatch, hot: np.ndarray, length: int
) -> Iterator[tuple[int, ParsedPhrases]]:
    is_original = pc.and_not(batch["doc_id"].is_valid(), batch["is_copy"]).to_numpy(
        zero_copy_only=False
    )
    for base, phrases in _parse_batch(batch, length):
        is_shared = (
            _find_in_row_lists(
                batch["triggers"], phrases.row, _short_hash(phrases.trigger)
            )
            >= 0
        )
        yield base, phrases.only(
            is_original[phrases.row] & (is_shared | _isin_sorted(phrases.trigger, hot))
        )


def _deduplicate_contexts(contexts: pa.Table) -> pa.Table:
    """Deduplicate contexts, keeping the smallest ``doc_id`` for each."""
    grouped = contexts.group_by(
        [name for name in contexts.column_names if name != "doc_id"], use_threads=False
    )
    return grouped.aggregate([("doc_id", "min")]).rename_columns(
        {"doc_id_min": "doc_id"}
    )


def _make_context_extractor(hot: np.ndarray, length: int):
    def extract_contexts(batches: arrays.Batches) -> arrays.Batches:
        for batch in arrays.slice_batches(batches):
            for _, phrases in _parse_at_shared_triggers(batch, hot, length):
                contexts = pa.table(
                    {
                        "context": arrays.to_binary_array(
                            phrases.data[
                                arrays.concat_ranges(phrases.start, phrases.size)
                            ],
                            phrases.size,
                        ),
                        "head": phrases.head,
                        "hot_digest": pa.array(
                            phrases.digests().view(np.int64),
                            mask=~_isin_sorted(phrases.trigger, hot),
                        ),
                        "doc_id": batch["doc_id"].take(phrases.row),
                    }
                )
                # Sampling may miss a long, repetitive text whose duplicate contexts would overload one shard.
                yield from _deduplicate_contexts(contexts).to_batches()

    return extract_contexts


def _sort_shards(contexts: DataFrame, num_shards: int, length: int) -> DataFrame:
    def find_first_occurrences(shard: pa.Table) -> pa.Table:
        shard = _deduplicate_contexts(shard)
        shard_contexts = shard["context"].combine_chunks()
        doc_id = shard["doc_id"].to_numpy()
        first_masks = first_seen(
            shard_contexts, shard["head"].to_numpy(), doc_id, length
        )
        data, offsets = arrays.flatten_bytes(shard_contexts)
        digest = arrays.hash_spans(data, offsets[:-1], np.diff(offsets)).view(np.int64)
        has_first = first_masks != 0
        return pa.table(
            {
                "doc_id": doc_id[has_first],
                "digest": digest[has_first],
                "first": first_masks[has_first],
            }
        )

    sharded = contexts.select(
        "context", "head", "doc_id", pmod("trigger", lit(num_shards)).alias("shard")
    )
    return group_round_robin(sharded, "shard").applyInArrow(
        find_first_occurrences, _FIRST_OCCURRENCE_SCHEMA
    )


def _process_skewed_contexts(contexts: DataFrame, length: int) -> DataFrame:
    """Find first occurrences by grouping substrings in Spark, for triggers with too many contexts for a shard."""
    offsets = explode(sequence(lit(0), F.length("context") - length))
    substrings = contexts.withColumn("offset", offsets).select(
        substring("context", col("offset") + 1, length).alias("string"),
        "doc_id",
        struct("hot_digest", expr("shiftleft(1L, offset)").alias("bit")).alias("claim"),
    )
    per_document = substrings.groupBy("string", "doc_id").agg(
        collect_list("claim").alias("claims")
    )
    earliest = per_document.groupBy("string").agg(
        F.min(struct("doc_id", "claims")).alias("earliest")
    )
    return earliest.select("earliest.doc_id", inline("earliest.claims"))


def _make_passage_remover(hot: np.ndarray, length: int):
    def find_duplicate_starts(
        batch: pa.RecordBatch, phrases: ParsedPhrases
    ) -> np.ndarray:
        """Return the start offsets of substrings that also occur in an earlier document."""
        digest_rows, digests = arrays.flatten_lists(batch["digests"])
        # A context's bitmask may be split across entries. The last element is a sentinel for contexts with none.
        first_masks = np.zeros(len(digests) + 1, np.int64)
        digest_idx = _find_in_row_lists(
            batch["digests"], digest_rows, digests.view(np.uint64)
        )
        np.bitwise_or.at(
            first_masks, digest_idx, arrays.flatten_lists(batch["first"])[1]
        )
        context_masks = first_masks[
            _find_in_row_lists(batch["digests"], phrases.row, phrases.digests())
        ]
        counts = phrases.size - length + 1
        starts = arrays.concat_ranges(phrases.start, counts)
        return starts[
            (
                np.repeat(context_masks, counts)
                >> (starts - np.repeat(phrases.start, counts))
            )
            & 1
            == 0
        ]

    def remove_passages(batches: arrays.Batches) -> arrays.Batches:
        for batch in arrays.slice_batches(batches):
            data, offsets = arrays.flatten_bytes(batch["text"])
            is_duplicate = np.zeros(len(data), bool)
            for base, phrases in _parse_at_shared_triggers(batch, hot, length):
                is_duplicate[base + find_duplicate_starts(batch, phrases)] = True
            marked_width = 1
            while marked_width < length:
                step = min(marked_width, length - marked_width)
                is_duplicate[step:] |= is_duplicate[:-step].copy()
                marked_width += step
            sizes = np.diff(offsets)
            is_duplicate |= np.repeat(
                batch["is_copy"].to_numpy(zero_copy_only=False) & (sizes >= length),
                sizes,
            )
            starts, lengths, span_counts = arrays.find_runs(is_duplicate, offsets)
            row = np.repeat(np.arange(batch.num_rows), span_counts)
            removed_spans = pa.StructArray.from_arrays(
                [starts - offsets[row], lengths], ["start", "length"]
            )
            removed_bytes = np.bincount(row, lengths, batch.num_rows).astype(np.int64)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_bytes": sizes,
                    "kept": arrays.to_binary_array(
                        data[~is_duplicate], sizes - removed_bytes
                    ),
                    "removed": arrays.to_list_array(removed_spans, span_counts),
                }
            )

    return remove_passages
