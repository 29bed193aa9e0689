"""Shingle sets and their min-max signatures, for use inside tasks."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from auditloom.llm import arrays


def compute_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The sorted 64-bit hashes of each text's distinct shingles, end to end, and how many each has.

    Words are split at ASCII white space, with A to Z in lower case. A text of fewer than ``width``
    words is one shingle, and a text without words has none.
    """
    data, offsets = arrays.flatten_bytes(pc.ascii_lower(texts))
    starts, lengths, words = arrays.find_runs(~arrays.is_space(data), offsets)
    # Blanks after each text fill up the shingle of a short one, and keep it out of the next.
    firsts = arrays.lengths_to_offsets(words + width)
    hashes = np.zeros(firsts[-1] + width, np.uint64)
    hashes[arrays.concat_ranges(firsts[:-1], words)] = arrays.hash_spans(
        data, starts, lengths
    )
    shingles = np.zeros(firsts[-1], np.uint64)
    for place in range(width):
        shingles = arrays.splitmix64_mix(
            shingles + hashes[place : place + len(shingles)]
        )

    counts = np.maximum(words - width + 1, np.minimum(words, 1))
    for first, count in zip(firsts.tolist(), counts.tolist()):
        shingles[first : first + count].sort()
    shingles = shingles[arrays.concat_ranges(firsts[:-1], counts)]
    row = np.repeat(np.arange(len(texts)), counts)
    is_new = arrays.run_start_mask(row, shingles)
    return shingles[is_new], np.bincount(row[is_new], minlength=len(texts))


def compute_min_max_signatures(
    shingles: np.ndarray, sizes: np.ndarray, permutations: int, seed: int
) -> np.ndarray:
    """Per set, its least value under each permutation and then its greatest; zeros if it is empty.

    Either agrees between two sets with a probability equal to their Jaccard similarity. So one
    permutation gives two estimates, and they are negatively correlated, which lowers the variance
    (Ji, Li, Yan, Tian and Zhang, "Min-Max Hash for Jaccard Similarity", 2013).
    """
    signatures = np.zeros((len(sizes), 2 * permutations), np.uint32)
    filled = np.flatnonzero(sizes)
    firsts = arrays.lengths_to_offsets(sizes)[filled]
    values = shingles.astype(np.uint32)
    factors = arrays.splitmix64_mix(
        np.arange(1, permutations + 1, dtype=np.uint64) + (seed << 32)
    ).astype(np.uint32)
    permuted = np.empty_like(values)
    for n, factor in enumerate(factors | 1):
        np.multiply(values, factor, out=permuted)
        signatures[filled, n] = np.minimum.reduceat(permuted, firsts)
        signatures[filled, permutations + n] = np.maximum.reduceat(permuted, firsts)
    return signatures


def compute_band_keys(
    signatures: np.ndarray, bands: int, values_per_band: int
) -> np.ndarray:
    """One hash per band of consecutive signature values. Different bands share no keys."""
    banded = signatures[:, : bands * values_per_band].reshape(
        len(signatures), bands, values_per_band
    )
    keys = arrays.splitmix64_mix(np.arange(1, bands + 1, dtype=np.uint64))
    for place in range(values_per_band):
        keys = arrays.splitmix64_mix(keys + banded[:, :, place])
    return keys
