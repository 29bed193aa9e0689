"""Building and searching one shard's neighbour graph, for use inside tasks.

The graph is that of Subramanya et al., "DiskANN" (2019), built in batches of growing size as in
Manohar et al., "ParlayANN" (2024). All searches of a batch advance in step, as array operations.

Points have unit length, so that a higher product means a shorter distance. The last row of ``points``
is all zeros and stands for no point: it fills the unused places in lists of neighbours.
"""

from __future__ import annotations

import numpy as np

from auditloom.llm import arrays

_BATCH_SIZE = 256
_EXPANDED_PER_STEP = 4


def map_to_unit_sphere(vectors: np.ndarray) -> np.ndarray:
    """Scale vectors into the unit ball and add the component that brings each to length 1.

    A query with 0 in that place is then nearest to the vector with which it has the largest inner
    product (Bachrach et al., "Speeding Up the Xbox Recommender System", 2014).
    """
    scaled = vectors / np.abs(vectors).max()
    scaled /= np.linalg.norm(scaled, axis=1).max()
    rest = np.sqrt(np.maximum(1 - (scaled**2).sum(axis=1), 0))
    return np.vstack(
        (np.column_stack((rest, scaled)), np.zeros(scaled.shape[1] + 1))
    ).astype(np.float32)


def _compute_similarity(
    points: np.ndarray, queries: np.ndarray, nodes: np.ndarray
) -> np.ndarray:
    products = np.matmul(points[nodes], queries[:, :, None])[:, :, 0]
    return np.where(nodes < len(points) - 1, products, -np.inf)


def _top_k_indices(nearness: np.ndarray, count: int) -> np.ndarray:
    """The columns of each row's ``count`` highest values, in no order."""
    return np.argpartition(nearness, -count, axis=1)[:, -count:]


def _deduplicate_nodes(nodes: np.ndarray, nothing: int) -> np.ndarray:
    nodes = np.sort(nodes, axis=1)
    nodes[:, 1:][nodes[:, 1:] == nodes[:, :-1]] = nothing
    return nodes


def beam_search(
    points: np.ndarray, graph: np.ndarray, queries: np.ndarray, entries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Per query, as many near nodes as there are ``entries``, and all nodes expanded on the way."""
    nothing = len(points) - 1
    rows = np.arange(len(queries))[:, None]
    seen = np.zeros((len(queries), len(points)), bool)
    seen[:, entries] = seen[:, nothing] = True
    beam, nearness = np.tile(entries, (len(queries), 1)), queries @ points[entries].T
    waiting, expanded = nearness.copy(), []
    while (waiting > -np.inf).any():
        places = _top_k_indices(waiting, min(_EXPANDED_PER_STEP, len(entries)))
        expanded.append(
            np.where(waiting[rows, places] > -np.inf, beam[rows, places], nothing)
        )
        waiting[rows, places] = -np.inf
        met = _deduplicate_nodes(graph[expanded[-1]].reshape(len(queries), -1), nothing)
        met = np.sort(np.where(seen[rows, met], nothing, met), axis=1)
        met = met[:, : (met < nothing).sum(axis=1).max()]
        seen[rows, met] = True
        found = _compute_similarity(points, queries, met)
        kept = _top_k_indices(np.hstack((nearness, found)), len(entries))
        beam = np.hstack((beam, met))[rows, kept]
        nearness, waiting = (
            np.hstack((old, found))[rows, kept] for old in (nearness, waiting)
        )
    return beam, np.hstack(expanded)


def robust_prune(
    points: np.ndarray,
    nodes: np.ndarray,
    candidates: np.ndarray,
    degree: int,
    alpha: float,
) -> np.ndarray:
    """Up to ``degree`` diverse neighbours for each node.

    The nearest candidate is taken, and rules out those that are nearer to it than to the node. When none
    is left, the rule is relaxed: a candidate is out only if a neighbour is ``alpha`` times nearer.
    """
    nothing = len(points) - 1
    rows = np.arange(len(nodes))
    candidates = _deduplicate_nodes(
        np.where(candidates == nodes[:, None], nothing, candidates), nothing
    )
    # Between unit vectors, half the squared distance is one minus the product.
    distance = 1 - _compute_similarity(points, points[nodes], candidates)
    around = points[candidates]
    between = 1 - np.matmul(around, around.transpose(0, 2, 1))
    to_chosen = np.full(distance.shape, np.inf, np.float32)
    chosen = np.full((len(nodes), degree), nothing)
    for place in range(degree):
        strict = to_chosen > distance
        allowed = np.where(
            strict.any(axis=1, keepdims=True), strict, alpha**2 * to_chosen > distance
        )
        pick = np.where(allowed, distance, np.inf).argmin(axis=1)
        chosen[:, place] = np.where(
            allowed[rows, pick], candidates[rows, pick], nothing
        )
        distance[rows, pick] = np.inf
        np.minimum(to_chosen, between[rows, pick], out=to_chosen)
    return chosen


def build_graph(points: np.ndarray, degree: int, beam: int, alpha: float) -> np.ndarray:
    """The neighbours of every point, inserting the points in their order, which should be random.

    A list has room for half as many again as ``degree``, so that not every edge back forces a pruning.
    """
    nothing = len(points) - 1
    graph = np.full((len(points), degree + degree // 2), nothing, np.int32)
    done = 1
    while done < nothing:
        nodes = np.arange(done, min(2 * done, done + _BATCH_SIZE, nothing))
        _, expanded = beam_search(
            points, graph, points[nodes], np.arange(min(done, beam))
        )
        graph[nodes, :degree] = robust_prune(points, nodes, expanded, degree, alpha)
        _add_reverse_edges(points, graph, nodes, degree, alpha)
        done += len(nodes)
    return graph


def _add_reverse_edges(
    points: np.ndarray, graph: np.ndarray, nodes: np.ndarray, degree: int, alpha: float
) -> None:
    nothing, room = len(points) - 1, graph.shape[1]
    row, column = np.nonzero(graph[nodes] < nothing)
    order = np.argsort(graph[nodes[row], column], kind="stable")
    targets, counts = np.unique(graph[nodes[row], column], return_counts=True)
    offered = np.full((len(targets), counts.max()), nothing)
    offered[
        np.repeat(np.arange(len(targets)), counts), arrays.concat_ranges(0, counts)
    ] = nodes[row[order]]
    lists = np.sort(np.hstack((graph[targets], offered)), axis=1)
    graph[targets] = lists[:, :room]
    full = np.flatnonzero(lists[:, room] < nothing)
    for part in np.array_split(full, len(full) * lists.shape[1] ** 2 // (1 << 22) + 1):
        graph[targets[part]] = nothing
        graph[targets[part], :degree] = robust_prune(
            points, targets[part], lists[part], degree, alpha
        )


def search_graph(
    points: np.ndarray, graph: np.ndarray, queries: np.ndarray, beam: int
) -> np.ndarray:
    """Near nodes for each query. Searches start at the first points and at the longest vectors."""
    longest = np.argsort(points[:-1, 0], kind="stable")[: beam // 2]
    entries = np.concatenate(
        (longest, np.setdiff1d(np.arange(min(beam, len(points) - 1)), longest))
    )[:beam]
    directions = queries / np.abs(queries).max(axis=1, keepdims=True)
    lifted = np.column_stack((np.zeros(len(queries)), directions)).astype(np.float32)
    parts = np.array_split(lifted, -(-len(queries) // _BATCH_SIZE))
    return np.vstack([beam_search(points, graph, part, entries)[0] for part in parts])
