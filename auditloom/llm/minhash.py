"""Near-duplicate document detection using locality-sensitive hashing (LSH) of min-max hash signatures.

1. All documents with the same shingle set are collapsed into one node.
2. Nodes that match on a band share a bucket. Each is compared only with the bucket's centre, using
   full shingle sets, so a bucket of n nodes takes O(n) comparisons instead of O(n^2).
3. If a bucket's other members still span multiple components, edges may be missing. Those members
   go through an exact prefix filter that only generates cross-component pairs.

Bucket sizes are not capped, every edge is verified, and groups are found by distributed connected components.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    first,
    row_number,
    size,
    struct,
    to_json,
    xxhash64,
)

from auditloom.llm import arrays
from auditloom.llm.shingles import (
    compute_band_keys,
    compute_min_max_signatures,
    compute_shingle_sets,
)
from auditloom.llm.steps import (
    with_shuffle_hash_hint,
    document_key,
    select_id_and_text,
    store,
    store_with_unique_ids,
    stored_step,
)
from auditloom.operators.components import connected_components
from auditloom.operators.joins import enrich, lookup_join
from auditloom.operators.ordering import top_n_per_group

_SIGNATURE_SCHEMA = """doc_id bigint, doc struct<id: bigint, text_hash: bigint>, n_shingles bigint, digest binary,
    buckets array<bigint>"""


@dataclass(frozen=True)
class SimilarityConfig:
    """LSH settings. Documents match when their shingle sets have a Jaccard similarity of at least ``percent``.

    Each shingle has ``shingle_words`` words. With the default bands, the chance that a pair shares no
    bucket is about 1 in 200,000 at 75% similarity and 1 in 20 million at 80%. A lower ``percent``
    needs more or shorter bands.
    """

    percent: int = 75
    shingle_words: int = 5
    bands: int = 32
    values_per_band: int = 4
    seed: int = 0


def find_near_duplicate_groups(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and a ``kept`` flag for each row.

    The component id is the smallest ``doc_id`` in the connected component, and the row with that id is
    kept. Text that is null or has no words never matches. Matching uses only the text, so each row gets
    its own result even if its id is duplicated. Null ids sort last: null becomes the component id, and
    its row is kept, only if the component has no other id. Other columns are ignored.
    """
    grouped = _assign_duplicate_groups(select_id_and_text(docs), similarity)
    component_id = col("leader.doc_id")
    return grouped.select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return exactly one row per group from :func:`find_near_duplicate_groups`, with all its columns.

    If multiple rows share the group's smallest id, ties are broken by content hash.
    """
    canonical_docs = _assign_duplicate_groups(
        select_id_and_text(docs), similarity
    ).filter("doc = leader.doc")
    canonical_docs = store(canonical_docs.groupBy("doc").agg(count("*").alias("rows")))
    rows = docs.select(document_key().alias("doc"), struct("*").alias("row"))
    deduplicated = rows.join(with_shuffle_hash_hint(canonical_docs), "doc", "left_semi")
    if not canonical_docs.filter("rows > 1").isEmpty():
        deduplicated = top_n_per_group(
            deduplicated, ["doc"], [xxhash64(to_json("row"))], 1, "place"
        )
    return deduplicated.select("row.*")


@stored_step
def _assign_duplicate_groups(
    texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Label each row with its group's canonical document in the ``leader`` column."""
    texts = texts.withColumn("doc", document_key())
    signatures = store(
        texts.mapInArrow(_make_signature_mapper(similarity), _SIGNATURE_SCHEMA)
    )
    doc_ref = struct("doc", "doc_id")
    by_digest = signatures.filter("n_shingles > 0").groupBy("digest")
    nodes = by_digest.agg(
        F.min(doc_ref).alias("first"),
        first("buckets").alias("buckets"),
        count("*").alias("rows"),
    )
    nodes = store_with_unique_ids(nodes, "node")

    node_roots = store(
        _with_root(nodes.drop("buckets"), _find_components(nodes, texts, similarity))
    )
    canonical_docs = node_roots.groupBy("root").agg(
        F.min("first").alias("leader"), count("*").alias("nodes")
    )
    node_groups = enrich(
        node_roots, canonical_docs, ["root"], spread_by=["node"], counted_in="nodes"
    )
    rows = enrich(
        signatures,
        node_groups.select("digest", "leader", "rows"),
        ["digest"],
        spread_by=["doc"],
        counted_in="rows",
    )
    return rows.select(
        "doc_id", "doc", "n_shingles", coalesce("leader", doc_ref).alias("leader")
    )


def _make_signature_mapper(similarity: SimilarityConfig):
    bands = similarity.bands
    band_size = similarity.values_per_band

    def compute_signatures(batches: arrays.Batches) -> arrays.Batches:
        for batch in arrays.slice_batches(batches):
            shingles, sizes = compute_shingle_sets(
                batch["text"], similarity.shingle_words
            )
            signatures = compute_min_max_signatures(
                shingles, sizes, (bands * band_size + 1) // 2, similarity.seed
            )
            band_keys = compute_band_keys(signatures, bands, band_size).view(np.int64)
            sets = zip(
                np.split(shingles, np.cumsum(sizes)[:-1]),
                batch["doc"].field("id").to_numpy(),
            )
            # Key empty sets by document id to avoid skew from all of them sharing one join key.
            digests = [
                xxhash.xxh3_128_digest(hashes) if len(hashes) else doc_id.tobytes()
                for hashes, doc_id in sets
            ]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "doc": batch["doc"],
                    "n_shingles": sizes,
                    "digest": pa.array(digests, pa.binary()),
                    "buckets": arrays.to_list_array(
                        band_keys.ravel(), np.full(len(sizes), bands)
                    ),
                }
            )

    return compute_signatures


def _with_root(nodes: DataFrame, components: DataFrame) -> DataFrame:
    return nodes.join(components, "node", "left").withColumn(
        "root", coalesce("root", "node")
    )


@stored_step
def _find_components(
    nodes: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the component ``root`` of every ``node`` with at least one edge."""
    members = _get_bucket_members(nodes)
    candidates = nodes.join(members, "node", "left_semi").select("node", "first.doc")
    sets = _compute_shingle_sets(
        texts.join(with_shuffle_hash_hint(store(candidates)), "doc"),
        similarity.shingle_words,
    )
    centre_pairs = _pair_with_bucket_centres(members)
    edges = _verify_candidate_pairs(
        centre_pairs.select("node", "other").distinct(), sets, similarity.percent
    )
    components = store(connected_components(edges))

    member_roots = store(
        _with_root(centre_pairs.filter("size > 2").select("bucket", "node"), components)
    )
    buckets = member_roots.groupBy("bucket").agg(
        count("*").alias("size"), (F.min("root") < F.max("root")).alias("is_open")
    )
    unresolved = enrich(
        member_roots,
        buckets.filter("is_open"),
        ["bucket"],
        "left_semi",
        ["node"],
        "size",
    )
    unresolved = store(
        sets.join(
            with_shuffle_hash_hint(unresolved.select("node", "root").distinct()), "node"
        )
    )
    if unresolved.isEmpty():
        return components
    new_edges = _verify_candidate_pairs(
        _find_cross_component_pairs(unresolved, similarity.percent),
        unresolved,
        similarity.percent,
    )
    return (
        components
        if new_edges.isEmpty()
        else connected_components(components.union(new_edges))
    )


@stored_step
def _get_bucket_members(nodes: DataFrame) -> DataFrame:
    """Return ``node``, ``bucket`` and bucket ``size`` for buckets with more than one node."""
    entries = nodes.select("node", explode("buckets").alias("bucket"))
    shared_buckets = (
        entries.groupBy("bucket").agg(count("*").alias("size")).filter("size > 1")
    )
    return enrich(
        entries, shared_buckets, ["bucket"], "inner", ["node"], counted_in="size"
    )


def _compute_shingle_sets(texts: DataFrame, shingle_words: int) -> DataFrame:
    """Recompute the candidates' shingle sets. Storing them for all documents would take more space than the text."""

    def shingle_batches(batches: arrays.Batches) -> arrays.Batches:
        for batch in arrays.slice_batches(_deduplicate_batches(batches)):
            shingles, sizes = compute_shingle_sets(batch["text"], shingle_words)
            yield pa.record_batch(
                {
                    "node": batch["node"],
                    "shingles": arrays.to_list_array(shingles.view(np.int64), sizes),
                }
            )

    return store(
        texts.select("node", "text").mapInArrow(
            shingle_batches, "node bigint, shingles array<bigint>"
        )
    )


def _deduplicate_batches(batches: arrays.Batches) -> arrays.Batches:
    """Deduplicate rows by ``node`` within a partition.

    The join colocates duplicates. If a partition is split, any remaining duplicate sets are harmless.
    """
    seen = np.zeros(0, np.int64)
    for batch in batches:
        nodes, first_indices = np.unique(batch["node"], return_index=True)
        yield batch.take(first_indices[~np.isin(nodes, seen)])
        seen = np.union1d(seen, nodes)


@stored_step
def _pair_with_bucket_centres(members: DataFrame) -> DataFrame:
    """Pair each non-centre member of a bucket with the bucket's centre, returned as ``other``.

    The centre is the member with the largest total bucket size, a proxy for similarity to the rest.
    """
    centrality = F.sum("size").over(Window.partitionBy("node"))
    ranked = members.select(
        "bucket", "size", struct(centrality.alias("company"), "node").alias("standing")
    )
    centres = ranked.groupBy("bucket", "size").agg(
        F.max("standing")["node"].alias("other")
    )
    pairs = enrich(
        members.drop("size"), centres, ["bucket"], "inner", ["node"], counted_in="size"
    )
    return pairs.filter("node != other")


@stored_step
def _verify_candidate_pairs(
    pairs: DataFrame, sets: DataFrame, percent: int
) -> DataFrame:
    """Return the (``node``, ``other``) pairs whose exact Jaccard similarity is at least ``percent``."""
    pairs = store(pairs)
    pair_counts = with_shuffle_hash_hint(
        pairs.groupBy("other").agg(count("*").alias("pairs"))
    )
    other_sets = sets.select(
        col("node").alias("other"), col("shingles").alias("others")
    ).join(pair_counts, "other")
    node_sets = sets.select("node", "shingles").join(
        with_shuffle_hash_hint(pairs), "node"
    )
    joined = enrich(
        node_sets, other_sets, ["other"], "inner", ["node"], counted_in="pairs"
    )
    intersection_size = size(array_intersect("shingles", "others")).cast("bigint")
    total_size = size("shingles").cast("bigint") + size("others")
    return joined.filter(
        (100 + percent) * intersection_size >= percent * total_size
    ).select("node", "other")


def _find_cross_component_pairs(sets: DataFrame, percent: int) -> DataFrame:
    """Return all candidate pairs with different ``root`` values that pass the prefix and positional filters.

    Shingles are ordered by ascending frequency. The overlap of two sets is bounded by the number of
    shingles remaining in either, counting from their first shared shingle (Xiao, Wang, Lin and Yu,
    "Efficient Similarity Joins for Near Duplicate Detection", 2008). Documents that only share a common
    passage therefore produce no pairs. To handle skew, the pairs for a shingle that occurs in a large
    group are split into tiles and distributed across tasks.
    """
    postings = sets.select(
        "node",
        "root",
        size("shingles").alias("size"),
        explode("shingles").alias("shingle"),
    )
    shingle_stats = postings.groupBy("shingle").agg(
        count("*").alias("holders"), (F.min("root") < F.max("root")).alias("crosses")
    )
    shared_postings = enrich(
        postings,
        shingle_stats.filter("crosses"),
        ["shingle"],
        "inner",
        ["node"],
        counted_in="holders",
    )
    num_remaining = (
        row_number()
        .over(Window.partitionBy("node").orderBy(desc("holders"), "shingle"))
        .cast("bigint")
    )
    prefixes = shared_postings.withColumn("left", num_remaining).filter(
        f"100 * left >= {percent} * bigint(size)"
    )
    # Size of the largest set that could still meet the similarity threshold from this position.
    max_match_size = expr(f"left * {100 + percent} div {percent} - size")
    prefixes = store(
        prefixes.select(
            "shingle", "node", "root", "size", max_match_size.alias("reach")
        )
    )

    size_bounds = [F.min("size").alias("size"), F.max("reach").alias("reach")]
    per_group = prefixes.groupBy("shingle", "root").agg(
        count("*").alias("holders"), *size_bounds
    )
    per_shingle = per_group.groupBy("shingle").agg(
        F.sum("holders").alias("holders"),
        F.max(struct("holders", "root"))["root"].alias("largest_group"),
        F.min("size").alias("least_size"),
        F.max("reach").alias("most_reach"),
    )
    candidate_shingles = per_shingle.filter("least_size <= most_reach")
    entries = enrich(
        prefixes,
        candidate_shingles,
        ["shingle"],
        "inner",
        ["node"],
        counted_in="holders",
    )
    entries = entries.filter("reach >= least_size AND size <= most_reach")
    entries = store(entries.select(*prefixes.columns, "largest_group"))
    # Exclude each shingle's largest group from one side so its members are never paired with each other.
    other_entries = entries.filter("root != largest_group").select(
        [col(c).alias(f"other_{c}") for c in prefixes.columns]
    )
    pairs = lookup_join(
        other_entries, entries, ("other_shingle", "shingle"), ("other_node", "node")
    )
    pair_filter = "(root = largest_group OR other_root < root) AND other_size <= reach AND size <= other_reach"
    return (
        pairs.filter(pair_filter)
        .select("node", col("other_node").alias("other"))
        .distinct()
    )
