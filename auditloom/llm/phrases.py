"""Prefix-free parsing of text, and suffix sorting on top of it, for use inside tasks.

The method is from Boucher et al., "Prefix-Free Parsing for Building Big BWTs" (2019). Some windows of
the text are triggers, and a phrase runs from the start of one trigger to the end of the next. No
suffix of a phrase that is longer than a trigger is a prefix of another. So suffixes of the text are
ordered by their phrase suffix first, and then by the suffix of the parse that follows it.

A window is a trigger if the least of the rolling hashes inside it is its first or its last (Edgar,
"Syncmers Are More Sensitive Than Minimizers", 2021). Unlike a test for divisibility, that bounds the
length of a phrase, so that every string of the length sought holds a whole trigger.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from auditloom.llm import arrays

_HASHED_BYTES = 4


def max_trigger_bytes(length: int) -> int:
    """The widest trigger of which every string of ``length`` bytes holds one after its first byte."""
    return (length + _HASHED_BYTES) // 2


@dataclass(frozen=True)
class ParsedPhrases:
    """Occurrences of phrases in ``data``, each with as much of the following parse as its strings reach.

    Such a context starts at ``start`` and has ``size`` bytes, in the text numbered ``row``. Its closing
    trigger comes after ``head`` bytes. Every string of a text starts in the head of exactly one context.
    """

    data: np.ndarray
    row: np.ndarray
    start: np.ndarray
    head: np.ndarray
    size: np.ndarray
    trigger: np.ndarray

    def only(self, chosen: np.ndarray) -> ParsedPhrases:
        fields = (self.row, self.start, self.head, self.size, self.trigger)
        return ParsedPhrases(self.data, *(field[chosen] for field in fields))

    def digests(self) -> np.ndarray:
        return arrays.hash_spans(self.data, self.start, self.size)


def parse_phrases(
    data: np.ndarray, offsets: np.ndarray, length: int
) -> Iterator[tuple[int, ParsedPhrases]]:
    """Parse the texts of a slice. A very long one comes in overlapping stretches, each with its offset."""
    window = max_trigger_bytes(length)
    for base in range(0, len(data) - length + 1, arrays.SLICE_BYTES):
        stretch = data[base : base + arrays.SLICE_BYTES + length - 1]
        bounds = np.clip(offsets - base, 0, len(stretch))
        at = _find_triggers(stretch, window)
        row = np.repeat(
            np.arange(len(bounds) - 1), np.diff(np.searchsorted(at, bounds))
        )
        start = np.maximum(np.concatenate(([0], at[:-1])), bounds[row])
        size = np.minimum(at - 1 + length, bounds[row + 1]) - start
        whole = (size >= length) & (at + window <= bounds[row + 1])
        at = at[whole]
        row = row[whole]
        start = start[whole]
        size = size[whole]
        yield base, ParsedPhrases(
            stretch, row, start, at - start, size, _hash_windows(stretch, at, window)
        )


def _find_triggers(data: np.ndarray, window: int) -> np.ndarray:
    rolling = np.ndarray(
        len(data) - _HASHED_BYTES + 1, "<u4", data, strides=1
    ) * np.uint32(0x9E3779B1)
    rolling ^= rolling >> 15
    rolling *= np.uint32(0x85EBCA6B)
    inside = window - _HASHED_BYTES + 1
    least = rolling
    covered = 1
    while covered < inside:
        step = min(covered, inside - covered)
        least = np.minimum(least[:-step], least[step:])
        covered = covered + step
    return np.flatnonzero(
        (rolling[: len(least)] == least) | (rolling[inside - 1 :] == least)
    )


def _hash_windows(data: np.ndarray, starts: np.ndarray, window: int) -> np.ndarray:
    eights = np.ndarray(len(data) - 7, "<u8", data, strides=1)
    hashes = np.zeros(len(starts), np.uint64)
    for offset in (*range(0, window - 8, 8), window - 8):
        hashes = arrays.splitmix64_mix(hashes ^ eights[starts + offset])
    return hashes


def first_seen(
    contexts: pa.Array, head: np.ndarray, doc_id: np.ndarray, length: int
) -> np.ndarray:
    """Per context, bit n tells that no context of a smaller ``doc_id`` has its string at offset n.

    All contexts that end in the same trigger must be present. The dictionary's suffixes are ranked
    from the trigger leftwards, each length from the one before. The parse's suffixes are ranked once.
    Ordering by both ranks gives the suffix array of the corpus to a depth of ``length``, in which equal
    strings are neighbours. Phrase suffixes of different lengths never tie, so each is done by itself.
    """
    window = max_trigger_bytes(length)
    data, offsets = arrays.flatten_bytes(contexts)
    start, size = offsets[:-1], np.diff(offsets)
    phrases = arrays.to_binary_array(
        data[arrays.concat_ranges(start, head + window)], head + window
    ).dictionary_encode()
    phrase = phrases.indices.to_numpy()
    dictionary, bounds = arrays.flatten_bytes(phrases.dictionary)
    suffix_rank, _ = _rank_spans(
        dictionary, bounds[1:] - window, np.full(len(bounds) - 1, window), window
    )
    parse_rank, common = _rank_spans(
        data, start + head + window, size - head - window, length - window - 1
    )

    seen_first = np.zeros(len(contexts), np.int64)
    for back in range(1, head.max(initial=0) + 1):
        longer = np.flatnonzero(np.diff(bounds) >= window + back)
        leading = dictionary[bounds[longer + 1] - window - back].astype(np.int64)
        suffix_rank[longer] = np.unique(
            (leading << 32) | suffix_rank[longer], return_inverse=True
        )[1]

        order = np.flatnonzero((head >= back) & (head - back + length <= size))
        order = order[
            np.argsort((suffix_rank[phrase[order]] << 32) | parse_rank[order])
        ]
        agreeing = np.cumsum(common < length - window - back)[parse_rank[order]]
        opens = arrays.run_start_mask(suffix_rank[phrase[order]], agreeing)
        earliest = np.minimum.reduceat(doc_id[order], np.flatnonzero(opens))[
            np.cumsum(opens) - 1
        ]
        winners = order[doc_id[order] == earliest]
        seen_first[winners] |= 1 << (head[winners] - back)
    return seen_first


def _rank_spans(
    data: np.ndarray, starts: np.ndarray, sizes: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """The rank of each span among the distinct ones, and how many bytes each rank shares with the one before."""
    spans = sliding_window_view(
        np.concatenate((data, np.zeros(width, np.uint8))), width
    )[starts]
    spans[np.arange(width) >= sizes[:, None]] = 0
    distinct, rank = np.unique(spans.view(f"S{width}").ravel(), return_inverse=True)
    distinct = distinct.view(np.uint8).reshape(-1, width)
    return rank, np.concatenate(([0], (distinct[1:] != distinct[:-1]).argmax(axis=1)))
