"""Pack tokenised documents into training sequences with harmonic bin packing.

The algorithm is from Lee and Lee, "A Simple On-Line Bin-Packing Algorithm" (1985). A chunk that fits
``k`` times into a sequence is in size class ``k``, and a sequence holds exactly ``k`` chunks of one class.
Placements are independent, so any number of workers can fill sequences in parallel.

Packing whole documents this way can leave up to half of a sequence empty. Documents are therefore
split until each chunk nearly fills the slot of its size class.
"""

from __future__ import annotations

import os
from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    broadcast,
    col,
    collect_list,
    concat,
    explode,
    expr,
    lit,
    pmod,
    row_number,
    rpad,
    sequence,
    struct,
    xxhash64,
)

from auditloom.llm.arrays import Batches, to_binary_array, slice_batches
from auditloom.llm.steps import (
    select_id_and_text,
    compute_num_partitions,
    valid_utf8_text,
    store,
    store_with_unique_ids,
)
from auditloom.llm.token_ids import BatchEncoder
from auditloom.operators.frames import create_literal_table
from auditloom.operators.joins import enrich

TOKEN_ID_BYTES = 4

_CHUNK_SCHEMA = "doc_id bigint, start bigint, length bigint, doc_tokens bigint, per_sequence bigint, ids binary"
_TEXT_BYTES_PER_SLICE = 4 << 20


@dataclass(frozen=True)
class HarmonicClasses:
    """Size classes for sequences of ``capacity`` tokens, with at most ``slack`` unused tokens per slot."""

    capacity: int = 1024
    slack: int = 16

    def slots(self) -> list[int]:
        """Return slot lengths in ascending order, omitting those a larger slot covers within ``slack``."""
        slots = [self.capacity]
        candidate_slots = sorted(
            {self.capacity // k for k in range(2, self.capacity + 1)}, reverse=True
        )
        for slot, next_smaller in zip(candidate_slots, [*candidate_slots[1:], 0]):
            if slots[-1] - (next_smaller + 1) > self.slack:
                slots.append(slot)
        return slots[::-1]

    def cut(self, num_tokens: int, slots: list[int]) -> Iterator[tuple[int, int, int]]:
        """Yield the start, length and size class of each chunk of a document."""
        start = 0
        while start < num_tokens:
            length = min(num_tokens - start, self.capacity)
            slot_idx = bisect_left(slots, length)
            if slots[slot_idx] - length > self.slack:
                slot_idx -= 1
                length = slots[slot_idx]
            yield start, length, self.capacity // slots[slot_idx]
            start += length


def get_default_tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def tokenize_and_chunk(
    docs: DataFrame,
    tokenizer_file: str | None = None,
    size_classes: HarmonicClasses = HarmonicClasses(),
    eos_id: int = 0,
) -> DataFrame:
    """Tokenise each document, append ``eos_id`` and split it into chunks, without a shuffle.

    Returns ``doc_id``, ``start``, ``length``, ``doc_tokens``, the chunk's size class as ``per_sequence``,
    and its ``ids`` as little-endian unsigned 32-bit integers. ``tokenizer_file`` is a JSON file for
    the ``tokenizers`` library. Its contents are serialised with the tasks, so executors need no local copy.

    A null or empty text yields only the EOS token, and a long text yields multiple chunks. Every row is
    treated as a document, including duplicates and rows with a null id. Other columns are ignored.
    """
    tokenizer_json = Path(tokenizer_file or get_default_tokenizer_path()).read_text(
        encoding="utf-8"
    )
    slots = size_classes.slots()

    def tokenize_batches(batches: Batches) -> Batches:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        encoder = None
        for batch in slice_batches(batches, _TEXT_BYTES_PER_SLICE):
            encoder = encoder or BatchEncoder(tokenizer_json)
            ids, offsets = encoder.encode(batch["text"])
            ids, token_counts = (
                np.insert(ids, offsets[1:], eos_id).astype("<u4"),
                np.diff(offsets) + 1,
            )
            chunks = [
                (row, *chunk)
                for row, n in enumerate(token_counts.tolist())
                for chunk in size_classes.cut(n, slots)
            ]
            row, start, length, per_sequence = np.array(chunks, np.int64).T
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(row),
                    "start": start,
                    "length": length,
                    "doc_tokens": token_counts[row].astype(np.int64),
                    "per_sequence": per_sequence,
                    "ids": to_binary_array(ids, length * TOKEN_ID_BYTES),
                }
            )

    return (
        select_id_and_text(docs)
        .withColumn("text", valid_utf8_text())
        .mapInArrow(tokenize_batches, _CHUNK_SCHEMA)
    )


def pack_sequences(
    chunks: DataFrame, pieces_per_worker: int = 50_000, seed: int = 0
) -> DataFrame:
    """Assign each chunk a ``sequence_id`` (unique but not consecutive) and an ``offset`` in that sequence.

    ``chunks`` comes from :func:`tokenize_and_chunk`. Extra columns pass through one shuffle, so drop
    ``ids`` or reduce them to a digest if only the packing plan is needed. Workers are allocated to each size
    class by chunk count, and each leaves at most one sequence partly filled. Chunks are partitioned and
    ordered by a seeded hash, so results are deterministic. Duplicate chunks get separate sort keys, so
    they rarely share a sequence.
    """
    chunk_hash = xxhash64(lit(seed), *chunks.columns).alias("draw")
    chunks = store_with_unique_ids(
        chunks.select(struct("*").alias("piece"), "per_sequence", chunk_hash), "number"
    )
    allocations, num_workers = [], 0
    # Safe to collect: there is one row per size class, which is fewer than the tokens in a sequence.
    for per_sequence, num_chunks in sorted(
        chunks.groupBy("per_sequence").count().collect()
    ):
        allocations.append(
            (
                per_sequence,
                num_workers,
                compute_num_partitions(num_chunks, pieces_per_worker),
            )
        )
        num_workers += allocations[-1][-1]
    allocations_df = create_literal_table(
        chunks.sparkSession,
        allocations,
        "per_sequence bigint, first bigint, workers bigint",
    )

    partitioned = (
        _salt_duplicate_chunks(chunks, pieces_per_worker)
        .join(broadcast(allocations_df), "per_sequence")
        .withColumn("worker", col("first") + pmod("draw", "workers"))
        .repartition("worker")
        .withColumn(
            "copy",
            row_number().over(
                Window.partitionBy("worker", "draw").orderBy("piece.doc_id")
            ),
        )
    )
    worker_window = Window.partitionBy("worker").orderBy(xxhash64("draw", "copy"))
    ranked = partitioned.withColumn("turn", row_number().over(worker_window) - 1)
    binned = ranked.withColumn("bin", expr("turn div per_sequence"))
    cumulative_length = F.sum("piece.length").over(
        Window.partitionBy("worker", "bin").orderBy("turn")
    )
    packed_chunk = (
        col("piece")
        .withField("sequence_id", col("bin") * num_workers + col("worker"))
        .withField("offset", cumulative_length - col("piece.length"))
    )
    return binned.select(packed_chunk.alias("piece")).select("piece.*")


def _salt_duplicate_chunks(chunks: DataFrame, max_copies: int) -> DataFrame:
    """Salt the hashes of chunks that occur more than ``max_copies`` times, to avoid overloading one worker."""
    skewed_keys = store(
        chunks.groupBy("draw").count().filter(col("count") > max_copies)
    )
    if skewed_keys.isEmpty():
        return chunks
    skewed, unskewed = (
        enrich(chunks, skewed_keys, ["draw"], how, ["number"], "count").drop("number")
        for how in ("left_semi", "left_anti")
    )
    numbered = (
        skewed.groupBy(skewed.columns)
        .count()
        .withColumn("copy", explode(sequence(lit(1), "count")))
    )
    return unskewed.unionByName(
        numbered.withColumn("draw", xxhash64("draw", "copy")).select(unskewed.columns)
    )


def assemble_sequences(
    packed_chunks: DataFrame, capacity: int = 1024, pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence, with its ``ids`` padded to ``capacity`` and its chunk ``lengths``."""
    sorted_chunks = array_sort(collect_list(struct("offset", "length", "ids")))
    sequences = packed_chunks.groupBy("sequence_id").agg(sorted_chunks.alias("pieces"))
    concatenated_ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    padded_ids = rpad(
        concatenated_ids,
        capacity * TOKEN_ID_BYTES,
        lit(pad_id.to_bytes(TOKEN_ID_BYTES, "little")),
    )
    return sequences.select(
        "sequence_id", padded_ids.alias("ids"), col("pieces.length").alias("lengths")
    )
