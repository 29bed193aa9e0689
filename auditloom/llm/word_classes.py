"""Exchange clustering: assign words to classes to maximize the likelihood of a class bigram model.

Each word is removed from its class and assigned to the one with the highest likelihood gain (Martin,
Liermann and Ney, "Algorithms for Bigram and Trigram Word Clustering", 1998). As in Uszkoreit and
Brants, "Distributed Word Clustering for Large Scale Class-Based Language Modeling" (2008), tasks do
this in parallel for a subset of the words, after which the class transition counts are recomputed.
The few words frequent enough to shift a class on their own would undo each other's moves in
parallel, so they are reassigned sequentially. Results do not depend on how the corpus is partitioned.

Words are represented as integer ids called units. Unit 0 is the text boundary and the only member of class 0.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id

from auditloom.llm import arrays
from auditloom.llm.steps import group_round_robin, compute_num_partitions, store
from auditloom.sources.folders import staging_scope

UnitEncoder = Callable[[arrays.Batches], Iterator[np.ndarray]]

_NEIGHBOUR_SCHEMA = (
    "unit bigint, neighbours array<int>, counts array<bigint>, size bigint"
)
_TOKENS_COUNTED_AT_ONCE = 1 << 22
_UNITS_PER_BLOCK = 32
_TABLES_MERGED_AT_ONCE = 512
_PARTS = 2
# A unit is a heavy hitter if its size exceeds this fraction of the average class size, so few qualify.
_HEAVY_SHARE = 1 / 8


def cluster_units(
    texts: DataFrame,
    encode_units: UnitEncoder,
    num_tokens: int,
    num_units: int,
    classes: int,
    sweeps: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the class of every unit and the matrix of class transition counts.

    ``encode_units`` converts batches of ``texts`` to unit sequences that start and end with a boundary,
    about ``num_tokens`` units in total. The corpus is read once. Later steps use a table of at most
    ``num_units`` squared counts, and the driver collects one class per unit and one count per class pair.
    """
    assignments = np.concatenate(([0], 1 + np.arange(num_units - 1) % (classes - 1)))
    with staging_scope(texts.sparkSession):
        neighbours = _count_neighbours(texts, encode_units, num_tokens, num_units)
        transitions = _count_transitions(neighbours, assignments, classes)
        words_df = neighbours.filter("unit > 0")
        is_heavy = col("size") > _HEAVY_SHARE * transitions.sum() / classes
        heavy_df = words_df.filter(is_heavy).coalesce(1).sortWithinPartitions("unit")
        light_dfs = [
            words_df.filter(~is_heavy & (col("unit") % _PARTS == part))
            for part in range(_PARTS)
        ]
        for subset_df in [heavy_df, *light_dfs] * sweeps:
            new_assignments = _run_exchange_step(
                subset_df, assignments, transitions, in_turn=subset_df is heavy_df
            )
            if (new_assignments != assignments).any():
                assignments, transitions = new_assignments, _count_transitions(
                    neighbours, new_assignments, classes
                )
    return assignments, transitions


def sum_count_vectors(
    df: DataFrame, count_fn: Callable[[pa.RecordBatch], np.ndarray], size: int
) -> np.ndarray:
    """Apply ``count_fn`` to each batch and sum the resulting count vectors of length ``size``."""

    def sum_partition(batches: arrays.Batches) -> arrays.Batches:
        total = sum(map(count_fn, batches), np.zeros(size)).astype(np.int64)
        yield pa.record_batch({"cell": np.flatnonzero(total), "n": total[total != 0]})

    sums = (
        df.mapInArrow(sum_partition, "cell bigint, n bigint")
        .groupBy("cell")
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )
    return np.bincount(sums["cell"].to_numpy(), sums["n"].to_numpy(), size).astype(
        float
    )


def _count_bigrams(
    sequences: Iterator[np.ndarray], num_units: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield bigrams, each packed into one integer, and their counts in chunks of a few million tokens."""
    buffer = []
    for sequence in sequences:
        buffer.append(
            (sequence[:-1] * num_units + sequence[1:]).astype(
                np.min_scalar_type(num_units**2)
            )
        )
        if sum(map(len, buffer)) >= _TOKENS_COUNTED_AT_ONCE:
            yield np.unique(np.concatenate(buffer), return_counts=True)
            buffer = []
    if buffer:
        yield np.unique(np.concatenate(buffer), return_counts=True)


def _count_neighbours(
    texts: DataFrame, encode_units: UnitEncoder, num_tokens: int, num_units: int
) -> DataFrame:
    """Return ``neighbours`` and ``counts`` per ``unit``. Successor n is encoded as 2n, predecessor n as 2n + 1."""
    num_blocks = -(-num_units // _UNITS_PER_BLOCK)
    row_width = 2 * num_units

    def count_partition(batches: arrays.Batches) -> arrays.Batches:
        for bigrams, counts in _count_bigrams(encode_units(batches), num_units):
            left, right = (
                part.astype(np.int32) for part in np.divmod(bigrams, num_units)
            )
            for unit, neighbour in ((left, 2 * right), (right, 2 * left + 1)):
                block = (unit % num_blocks).astype(np.min_scalar_type(num_blocks))
                cells = unit // num_blocks * row_width + neighbour
                yield arrays.group_into_lists(
                    "block", block, cells=cells, counts=counts.astype(np.int32)
                )

    def merge_counts(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        total = np.zeros(_UNITS_PER_BLOCK * row_width, np.int64)
        for batch in batches:
            np.add.at(
                total,
                batch["cells"].flatten(),
                batch["counts"].flatten().cast(pa.int64()),
            )
        cells = np.flatnonzero(total).astype(np.int32)
        yield arrays.group_into_lists(
            "block",
            np.full(len(cells), key[0].as_py()),
            cells=cells,
            counts=total[cells],
        )

    def aggregate_by_unit(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        (merged,) = merge_counts(key, batches)
        row_ids, neighbour = np.divmod(merged["cells"].flatten().to_numpy(), row_width)
        counts = merged["counts"].flatten().to_numpy()
        rows = arrays.group_into_lists(
            "unit",
            row_ids * num_blocks + key[0].as_py(),
            neighbours=neighbour,
            counts=counts,
        )
        yield rows.append_column(
            "size",
            np.add.reduceat(counts, np.flatnonzero(arrays.run_start_mask(row_ids))),
        )

    counts_df = texts.mapInArrow(
        count_partition, "block bigint, cells array<int>, counts array<int>"
    )
    # The number of blocks is limited, so merge a large corpus's partial counts with a salted tree aggregation.
    num_partials = compute_num_partitions(num_tokens, _TOKENS_COUNTED_AT_ONCE)
    while (
        num_partials := compute_num_partitions(num_partials, _TABLES_MERGED_AT_ONCE)
    ) > 1:
        salted = counts_df.withColumn(
            "salt", spark_partition_id() % num_partials
        ).groupBy("block", "salt")
        counts_df = salted.applyInArrow(
            merge_counts, "block bigint, cells array<int>, counts array<bigint>"
        )
    return store(
        group_round_robin(counts_df, "block").applyInArrow(
            aggregate_by_unit, _NEIGHBOUR_SCHEMA
        )
    )


def _rows(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    return zip(
        *(
            batch[name].to_numpy(zero_copy_only=False)
            for name in ("unit", "neighbours", "counts")
        )
    )


def _count_neighbours_by_class(
    neighbours: np.ndarray, counts: np.ndarray, assignments: np.ndarray, classes: int
) -> np.ndarray:
    """Return a unit's successor and predecessor counts by class."""
    return (
        np.bincount(
            2 * assignments[neighbours >> 1] + (neighbours & 1), counts, 2 * classes
        )
        .reshape(-1, 2)
        .T
    )


def _count_transitions(
    neighbours: DataFrame, assignments: np.ndarray, classes: int
) -> np.ndarray:
    def count_batch(batch: pa.RecordBatch) -> np.ndarray:
        total = np.zeros((classes, classes))
        for unit, *neighbour_counts in _rows(batch):
            total[assignments[unit]] += _count_neighbours_by_class(
                *neighbour_counts, assignments, classes
            )[0]
        return total.ravel()

    return sum_count_vectors(neighbours, count_batch, classes**2).reshape(
        classes, classes
    )


def _run_exchange_step(
    neighbours: DataFrame,
    assignments: np.ndarray,
    transitions: np.ndarray,
    in_turn: bool,
) -> np.ndarray:
    """Reassign each unit to its best class: sequentially if ``in_turn``, otherwise independently."""

    def reassign_units(batches: arrays.Batches) -> arrays.Batches:
        local_assignments = assignments.copy()
        local_transitions = transitions.copy()
        classes = len(transitions)
        for batch in batches:
            best_classes = np.zeros(batch.num_rows, np.int64)
            for row, (unit, *neighbour_counts) in enumerate(_rows(batch)):
                # Temporarily put the unit in a singleton class, indexed after all the others.
                original_class, local_assignments[unit] = (
                    local_assignments[unit],
                    classes,
                )
                after, before = _count_neighbours_by_class(
                    *neighbour_counts, local_assignments, classes + 1
                )
                _update_transitions(local_transitions, original_class, -after, -before)
                best_classes[row] = 1 + np.argmax(
                    likelihood_gains(local_transitions, after, before)[1:]
                )
                local_assignments[unit] = (
                    best_classes[row] if in_turn else original_class
                )
                _update_transitions(
                    local_transitions, local_assignments[unit], after, before
                )
            yield pa.record_batch({"unit": batch["unit"], "class": best_classes})

    updates = neighbours.mapInArrow(
        reassign_units, "unit bigint, class bigint"
    ).toArrow()
    new_assignments = assignments.copy()
    new_assignments[updates["unit"].to_numpy()] = updates["class"].to_numpy()
    return new_assignments


def _update_transitions(
    transitions: np.ndarray, class_id: int, after: np.ndarray, before: np.ndarray
) -> None:
    transitions[class_id, :] += after[:-1]
    transitions[:, class_id] += before[:-1]
    transitions[class_id, class_id] += after[-1]


def _n_log_n_delta(counts: np.ndarray, increments: np.ndarray) -> np.ndarray:
    """Return the change in ``n log n`` when ``increments`` is added to ``counts``."""
    new_counts = counts + increments
    return new_counts * np.log(np.maximum(new_counts, 1)) - counts * np.log(
        np.maximum(counts, 1)
    )


def likelihood_gains(
    transitions: np.ndarray, after: np.ndarray, before: np.ndarray
) -> np.ndarray:
    """Return the log-likelihood gain, up to a constant, of adding an unassigned unit to each class.

    ``after`` and ``before`` count the unit's neighbours by class; their last element counts self-transitions.
    """
    self_count = after[-1]
    after = after[:-1]
    before = before[:-1]
    successors = np.flatnonzero(after)
    predecessors = np.flatnonzero(before)
    diagonal = transitions.diagonal()
    return (
        _n_log_n_delta(transitions[:, successors], after[successors]).sum(axis=1)
        + _n_log_n_delta(transitions[predecessors].T, before[predecessors]).sum(axis=1)
        + _n_log_n_delta(diagonal + after, before + self_count)
        - _n_log_n_delta(diagonal, before)
        - 2 * _n_log_n_delta(transitions.sum(axis=1) + before, after.sum() + self_count)
    )
