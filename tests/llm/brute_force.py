"""Brute-force reference implementations of the corpus operators."""

from __future__ import annotations

import heapq
import math
import re
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations

import numpy as np

Docs = list[tuple[int | None, str | None]]


def tokenize(text: str | None) -> list[bytes]:
    return (text or "").encode().lower().split()


def compute_unigram_scores(train_docs: Docs, docs: Docs) -> list[tuple]:
    """Return each document's id, token count, in-vocabulary count and add-one smoothed unigram score."""
    counts = Counter(
        token for _, text in train_docs for token in (*tokenize(text), "end")
    )
    total = counts.total() + len(counts) + 1
    freqs_by_doc = [
        (doc_id, [counts[token] for token in (*tokenize(text), "end")])
        for doc_id, text in docs
    ]
    return [
        (
            doc_id,
            len(freqs),
            sum(map(bool, freqs)),
            math.fsum(math.log10((n + 1) / total) for n in freqs),
        )
        for doc_id, freqs in freqs_by_doc
    ]


def get_shingles(text: str | None) -> set[tuple]:
    words = tokenize(text)
    return (
        {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}
        if words
        else set()
    )


def near_duplicate_groups(docs: Docs) -> list[tuple]:
    """Return each document's id, shingle count, connected component id and whether it is kept."""
    shingle_sets = [get_shingles(text) for _, text in docs]
    inverted_index = defaultdict(list)
    for row, shingles in enumerate(shingle_sets):
        for shingle in shingles:
            inverted_index[shingle].append(row)
    groups = [{row} for row in range(len(docs))]
    for (a, b), overlap in Counter(
        pair for rows in inverted_index.values() for pair in combinations(rows, 2)
    ).items():
        if groups[a] is not groups[b] and 100 * overlap >= 75 * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        ):
            merged = groups[a] | groups[b]
            for row in merged:
                groups[row] = merged
    ids = [doc_id for doc_id, _ in docs]
    min_ids = [
        min((ids[row] for row in group if ids[row] is not None), default=None)
        for group in groups
    ]
    return [
        (doc_id, len(shingles), min_id, doc_id == min_id)
        for doc_id, shingles, min_id in zip(ids, shingle_sets, min_ids)
    ]


def deduplicate_passages(docs: Docs, min_length: int = 50) -> list[tuple]:
    """Return each document's id, size in bytes, retained bytes and removed spans."""
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in docs]
    first_doc_ids: dict[bytes, int] = {}
    for doc_id, data in sorted(doc for doc in encoded if doc[0] is not None):
        for start in range(len(data) - min_length + 1):
            first_doc_ids.setdefault(data[start : start + min_length], doc_id)
    results = []
    for doc_id, data in encoded:
        drop_mask = bytearray(len(data))
        for start in range(len(data) - min_length + 1):
            if (
                doc_id is not None
                and first_doc_ids[data[start : start + min_length]] < doc_id
            ):
                drop_mask[start : start + min_length] = b"x" * min_length
        spans = [(run.start(), len(run[0])) for run in re.finditer(b"x+", drop_mask)]
        results.append(
            (
                doc_id,
                len(data),
                bytes(byte for byte, dropped in zip(data, drop_mask) if not dropped),
                spans,
            )
        )
    return results


def is_within_edit_distance(a: str, b: str, max_edits: int) -> bool:
    if a == b or not max_edits or abs(len(a) - len(b)) > max_edits:
        return a == b
    prefix_len = next(
        (n for n, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b))
    )
    return any(
        is_within_edit_distance(a[prefix_len + i :], b[prefix_len + j :], max_edits - 1)
        for i, j in ((1, 1), (0, 1), (1, 0))
    )


def deduplicate_lines(docs: Docs, max_edits: int) -> list[tuple]:
    """Return each document's id, deduplicated text, line count and removed count. Ids must be unique."""
    seen_by_length, results = defaultdict(set), []
    for doc_id, text in sorted(docs):
        kept_lines, n_lines, n_removed = [], 0, 0
        for line in text.split("\n"):
            if tokenize(line):
                candidates = (
                    other
                    for n in range(-max_edits, max_edits + 1)
                    for other in seen_by_length[len(line) + n]
                )
                is_duplicate = any(
                    is_within_edit_distance(line, other, max_edits)
                    for other in candidates
                )
                seen_by_length[len(line)].add(line)
                n_lines = n_lines + 1
                n_removed = n_removed + is_duplicate
                if is_duplicate:
                    continue
            kept_lines.append(line)
        results.append((doc_id, "\n".join(kept_lines), n_lines, n_removed))
    return results


def top_k(vectors: dict[int, np.ndarray], query_ids: list[int], k: int) -> list[tuple]:
    """Return (query id, rank, neighbour id, inner product) for each query's top ``k`` neighbours."""
    ids = np.array(list(vectors))
    matrix = np.array(list(vectors.values()))
    results = []
    for query_id in query_ids:
        scores = (matrix * vectors[query_id]).sum(axis=1)
        top_rows = [
            row for row in np.lexsort((ids, -scores))[: k + 1] if ids[row] != query_id
        ][:k]
        results += [
            (query_id, rank, ids[row].item(), scores[row].item())
            for rank, row in enumerate(top_rows, 1)
        ]
    return results


def compute_capped_targets(
    sizes: dict, weights: dict, budget: float, max_repeats: int = 3
) -> dict:
    targets, caps = {}, {source: max_repeats * size for source, size in sizes.items()}
    while unallocated := [source for source in sizes if source not in targets]:
        rate = (budget - sum(targets.values())) / (
            sum(weights[source] for source in unallocated) or 1
        )
        capped = {
            source: caps[source]
            for source in unallocated
            if rate * weights[source] > caps[source]
        }
        targets |= capped or {source: rate * weights[source] for source in unallocated}
    return targets


def apportion_sequentially(votes: list[int], total_seats: int) -> list[int]:
    allocations = [0] * len(votes)
    heap = sorted(
        (-Fraction(count), party) for party, count in enumerate(votes) if count
    )
    for _ in range(total_seats if heap else 0):
        _, party = heapq.heappop(heap)
        allocations[party] += 1
        heapq.heappush(
            heap, (-Fraction(votes[party], 2 * allocations[party] + 1), party)
        )
    return allocations
