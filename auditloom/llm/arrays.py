"""Executor-side helpers that corpus operators use to process Arrow text batches as flat NumPy arrays."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

Batches = Iterable[pa.RecordBatch]

SLICE_BYTES = 1 << 20

_MAX_VECTORISED_SPAN_BYTES = 128
_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def slice_batches(
    batches: Batches, max_bytes: int = SLICE_BYTES, column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices with at most ``max_bytes`` of text. An oversized row gets its own slice."""
    for batch in batches:
        offsets = lengths_to_offsets(pc.binary_length(batch[column]).to_numpy())
        start = 0
        while start < batch.num_rows:
            stop = max(
                start + 1,
                int(np.searchsorted(offsets, offsets[start] + max_bytes, "right")) - 1,
            )
            yield batch.slice(start, stop - start)
            start = stop


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert consecutive run lengths to start offsets, followed by the final end offset."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of all the given ranges."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_start_mask(*keys: np.ndarray) -> np.ndarray:
    """Return a mask that is true at the first element and wherever any key differs from its previous value."""
    is_run_start = np.ones(len(keys[0]), bool)
    is_run_start[1:] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return is_run_start


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and boundary offsets of an array of non-null strings."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def flatten_lists(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and value of every element in a list column."""
    lengths = pc.list_value_length(lists).fill_null(0).to_numpy()
    return np.repeat(np.arange(len(lists)), lengths), pc.list_flatten(lists).to_numpy()


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(
        lengths_to_offsets(lengths).astype(np.int32), values
    )


def group_into_lists(
    key_name: str, key: np.ndarray, **columns: np.ndarray
) -> pa.RecordBatch:
    """Group values into one row of lists per key, which is much cheaper to shuffle than one row per element."""
    order = np.argsort(key, kind="stable")
    group_starts = np.flatnonzero(run_start_mask(key[order]))
    group_sizes = np.diff(group_starts, append=len(key))
    list_columns = {
        column: to_list_array(values[order], group_sizes)
        for column, values in columns.items()
    }
    return pa.record_batch(
        {key_name: key[order[group_starts]].astype(np.int64), **list_columns}
    )


def to_binary_array(data: np.ndarray, lengths: np.ndarray) -> pa.Array:
    buffers = [
        None,
        pa.py_buffer(lengths_to_offsets(lengths).astype(np.int32)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.binary(), len(lengths), buffers)


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of ASCII whitespace bytes: space, and tab through carriage return."""
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


def find_runs(
    mask: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the starts and lengths of maximal true runs within each text, and the run count per text."""
    continues_run = np.zeros(len(mask) + 1, bool)
    continues_run[1:-1] = mask[1:] & mask[:-1]
    continues_run[offsets] = False
    starts = np.flatnonzero(mask & ~continues_run[:-1])
    lengths = np.flatnonzero(mask & ~continues_run[1:]) + 1 - starts
    return starts, lengths, np.diff(np.searchsorted(starts, offsets))


def splitmix64_mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective bit mixer for 64-bit integers."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each byte span, processing eight bytes at a time."""
    padded = np.concatenate((data, np.zeros(8, np.uint8)))
    uint64_view = np.ndarray(len(data) + 1, "<u8", padded, strides=1)
    hashes = splitmix64_mix(lengths.astype(np.uint64) + 1)
    active_spans = np.flatnonzero(lengths <= _MAX_VECTORISED_SPAN_BYTES)
    offset = 0
    while len(active_spans):
        remaining_bytes = lengths[active_spans] - offset
        chunks = (
            uint64_view[starts[active_spans] + offset]
            & _LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
        )
        hashes[active_spans] = splitmix64_mix(hashes[active_spans] ^ chunks)
        active_spans = active_spans[remaining_bytes > 8]
        offset = offset + 8
    for span in np.flatnonzero(lengths > _MAX_VECTORISED_SPAN_BYTES):
        hashes[span] = xxhash.xxh3_64_intdigest(
            data[starts[span] : starts[span] + lengths[span]]
        )
    return hashes
