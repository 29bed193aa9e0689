"""Fuzzy line deduplication using only DataFrame operations.

Two lines are within ``k`` edits if and only if they can be aligned so that deleting ``k`` alignment
columns makes them equal. In each such column, a line has either a character or a gap. A line's
variants are the results of deleting ``k`` columns, and the variant hash is the join key
(Bocek, Hunt and Stiller, "Fast Similarity Search in Large Dictionaries", 2007). The hash includes the
deleted positions, so all lines that share a variant are within the edit threshold of each other and
each only needs to be verified against the earliest.

A corpus has more variants than characters, and almost none of them match. The search therefore runs
coarse to fine: it first deletes whole blocks of columns, then subdivides only the blocks whose
deletion produces a match, down to single columns. This loses no matches, because lines that are
equal outside a column are also equal outside any block containing it.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate, combinations_with_replacement, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    array_size,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    greatest,
    inline,
    least,
    left,
    length,
    levenshtein,
    lit,
    posexplode,
    right,
    sequence,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from auditloom.functions.columns import all_of
from auditloom.llm.steps import (
    with_shuffle_hash_hint,
    document_key,
    store,
    store_with_unique_ids,
    stored_step,
)
from auditloom.operators.frames import union_all
from auditloom.operators.joins import enrich

_PARTS_PER_BLOCK = 16


def dedup_lines(docs: DataFrame, max_edits: int = 1) -> DataFrame:
    """Remove every line of ``text`` that is within ``max_edits`` character edits of an earlier line.

    Lines are split on line feeds and ordered by ``doc_id``, then by line number. They are compared
    against all earlier input lines, including removed ones. Blank lines are always kept. Cost grows
    steeply with ``max_edits``, so only 0, 1 and 2 are practical.

    Preserves the input columns and adds ``n_lines`` (the non-blank line count) and ``n_removed``,
    replacing any columns with those names. Null text stays null. Null ids sort last, and different
    texts with the same id are ordered by hash. Rows with the same id and text are treated as one
    document and all get the same result. There is no limit on line length.
    """
    rows = docs.select(document_key().alias("doc"), struct("*").alias("row"))
    texts = rows.select("doc", col("row.text").cast("string").alias("text"))
    joined = rows.join(
        with_shuffle_hash_hint(_get_retained_line_numbers(texts, max_edits)),
        "doc",
        "left",
    )
    kept_indices = coalesce("kept", array())

    def rebuild_row(lines: Column) -> Column:
        blank_indices = array_compact(
            transform(lines, lambda line, index: when(~_is_non_blank(line), index))
        )
        text = array_join(
            transform(
                sort_array(concat(kept_indices, blank_indices)), lambda n: lines[n]
            ),
            "\n",
        )
        n_lines = zeroifnull(array_size(lines) - array_size(blank_indices)).cast(
            "bigint"
        )
        return (
            col("row")
            .withField("text", text)
            .withField("n_lines", n_lines)
            .withField("n_removed", n_lines - array_size(kept_indices))
        )

    # Wrap in a single-element array so Spark splits each text once instead of once per reference.
    return joined.select(inline(transform(array(split("row.text", "\n")), rebuild_row)))


def _is_non_blank(line: Column) -> Column:
    return line.rlike(r"\S")


@stored_step
def _get_retained_line_numbers(texts: DataFrame, max_edits: int) -> DataFrame:
    """Return the line numbers to keep per document, which avoids joining back to every copy of a common line."""
    firsts = _get_first_occurrences(texts, max_edits)
    if max_edits:
        firsts = firsts.join(
            _find_near_duplicate_lines(firsts, texts, max_edits), "line_id", "left_anti"
        )
    return firsts.groupBy(col("place.doc").alias("doc")).agg(
        collect_list("place.number").alias("kept")
    )


def _get_first_occurrences(texts: DataFrame, max_edits: int) -> DataFrame:
    """Return the first position and coarsest variant hashes of each distinct line, without its text."""
    lines = texts.select("doc", posexplode(split("text", "\n")).alias("number", "line"))
    lines = lines.filter(_is_non_blank(col("line"))).withColumn(
        "length", length("line")
    )
    variants = {
        f"variant_{n}": _hash_variant(pattern, max_edits)
        for n, pattern in enumerate(_coarsest_deletion_patterns(max_edits))
    }
    hashed = lines.withColumns({"digest": xxhash64("line"), **variants})
    firsts = hashed.groupBy("digest", "length", *variants).agg(
        F.min(struct("doc", "number")).alias("place")
    )
    return store_with_unique_ids(firsts.drop("digest"), "line_id")


def _build_deletion_pattern(
    num_columns: Column, width: Column, starts: Sequence[Column], gaps: Sequence[Column]
) -> Column:
    """Build a struct describing the blocks to delete from a line aligned to ``num_columns`` columns.

    Each edit falls in a block of ``width`` columns beginning at its entry in ``starts``. ``gaps`` holds
    the line's cumulative number of alignment gaps up to and including each edit.
    """
    return struct(
        num_columns.alias("columns"),
        width.alias("width"),
        *(start.alias(f"start_{n}") for n, start in enumerate(starts)),
        *(gap.alias(f"gaps_{n}") for n, gap in enumerate(gaps)),
    )


def _get_edit_fields(pattern: Column, prefix: str, edits: int) -> list[Column]:
    return [pattern[f"{prefix}_{n}"] for n in range(edits)]


def _coarsest_deletion_patterns(edits: int) -> list[Column]:
    """Return the deletion patterns over ``edits + 1`` blocks, so at least one block remains to compare."""
    patterns = []
    for has_gap in product((0, 1), repeat=edits):
        num_columns = col("length") + sum(has_gap)
        width = ceil(num_columns / (edits + 1)).cast("int")
        gaps = [lit(count) for count in accumulate(has_gap)]
        for blocks in combinations_with_replacement(range(edits + 1), edits):
            patterns.append(
                _build_deletion_pattern(
                    num_columns, width, [block * width for block in blocks], gaps
                )
            )
    return patterns


def _hash_variant(pattern: Column, edits: int) -> Column:
    """Hash the positions of the deleted blocks together with the remaining segments of ``line``."""
    starts = _get_edit_fields(pattern, "start", edits)
    segment_starts = [lit(0), *(start + pattern["width"] for start in starts)]
    segment_ends = [*starts, pattern["columns"]]
    gaps = [lit(0), *_get_edit_fields(pattern, "gaps", edits)]
    segments = [
        substring("line", pos - gap + 1, end - pos)
        for pos, end, gap in zip(segment_starts, segment_ends, gaps)
    ]
    return xxhash64(pattern["columns"], pattern["width"], *starts, *segments)


def _filter_shared_variants(variants: DataFrame) -> DataFrame:
    """Keep rows whose ``variant`` occurs in more than one line."""
    variant_stats = variants.groupBy("variant").agg(
        F.count("*").alias("lines"),
        (F.min("line_id") < F.max("line_id")).alias("is_shared"),
    )
    shared = variant_stats.filter("is_shared").drop("is_shared")
    return enrich(
        variants, shared, ["variant"], "left_semi", ["line_id"], counted_in="lines"
    )


def _refine_candidates(candidates: DataFrame, edits: int) -> DataFrame:
    """Subdivide the deleted blocks and hash every variant that deletes one part of each block."""
    pattern = col("cut")
    width = ceil(pattern["width"] / _PARTS_PER_BLOCK).cast("int")
    for n, start in enumerate(_get_edit_fields(pattern, "start", edits)):
        last_column = greatest(
            least(start + pattern["width"], pattern["columns"]) - 1, start
        )
        candidates = candidates.withColumn(
            f"part_{n}", explode(sequence(start, last_column, width))
        )
    parts = [col(f"part_{n}") for n in range(edits)]
    # Multiple edits can share a block, but not a single column.
    min_spacing = (width == 1).cast("int")
    is_ordered = all_of(
        part + min_spacing <= next_part
        for part, next_part in zip(parts, [*parts[1:], pattern["columns"]])
    )
    refined_pattern = _build_deletion_pattern(
        pattern["columns"], width, parts, _get_edit_fields(pattern, "gaps", edits)
    )
    refined = candidates.filter(is_ordered).select(
        "line_id", "line", refined_pattern.alias("cut")
    )
    return refined.select(
        "line_id", "cut", _hash_variant(pattern, edits).alias("variant")
    )


@stored_step
def _find_candidates(firsts: DataFrame, edits: int) -> DataFrame:
    """Return the line ids and deletion patterns whose coarsest variants match another line."""
    patterns = _coarsest_deletion_patterns(edits)
    hashes = array(*(f"variant_{n}" for n in range(len(patterns))))
    variants = firsts.select(
        "line_id", "length", posexplode(hashes).alias("choice", "variant")
    )
    return _filter_shared_variants(variants).select(
        "line_id", array(*patterns)[col("choice")].alias("cut")
    )


def _with_line_text(firsts: DataFrame, texts: DataFrame) -> DataFrame:
    """Look up the ``line`` text at the position given by ``place``."""
    positions_by_doc = firsts.groupBy(col("place.doc").alias("doc")).agg(
        collect_list(struct("line_id", "place")).alias("wanted")
    )

    def attach_text(lines: Column) -> Column:
        return transform(
            "wanted",
            lambda entry: entry.withField("line", lines[entry["place"]["number"]]),
        )

    selected_lines = transform(array(split("text", "\n")), attach_text)[0]
    return (
        texts.join(with_shuffle_hash_hint(store(positions_by_doc)), "doc")
        .select(inline(selected_lines))
        .distinct()
    )


@stored_step
def _find_near_duplicate_lines(
    firsts: DataFrame, texts: DataFrame, edits: int
) -> DataFrame:
    """Return the ``line_id`` of each distinct line within the edit threshold of an earlier line."""
    candidates = _find_candidates(firsts, edits)
    lines = store(
        _with_line_text(firsts.join(candidates, "line_id", "left_semi"), texts)
    )
    matches = []
    while not matches or not candidates.isEmpty():
        shared = store(
            _filter_shared_variants(
                store(_refine_candidates(candidates.join(lines, "line_id"), edits))
            )
        )
        matches.append(shared.filter("cut.width = 1"))
        candidates = shared.filter("cut.width > 1")

    variants = store(union_all(matches).join(lines, "line_id"))
    earliest = variants.groupBy("variant").agg(
        F.min(struct("place", "line")).alias("earliest"), F.count("*").alias("lines")
    )
    pairs = enrich(
        variants, earliest, ["variant"], "inner", ["line_id"], counted_in="lines"
    )
    is_later = col("place") > col("earliest.place")
    return pairs.filter(
        is_later & _within_edit_distance(col("line"), col("earliest.line"), edits)
    ).select("line_id")


def _within_edit_distance(line: Column, other: Column, edits: int) -> Column:
    """Check the exact edit distance. Levenshtein is quadratic, so the prefix and suffix are compared directly."""
    pattern = col("cut")
    prefix_len = pattern["start_0"]
    suffix_len = pattern["columns"] - pattern[f"start_{edits - 1}"] - 1
    middles = [
        substring(text, prefix_len + 1, length(text) - prefix_len - suffix_len)
        for text in (line, other)
    ]
    ends_match = (left(line, prefix_len) == left(other, prefix_len)) & (
        right(line, suffix_len) == right(other, suffix_len)
    )
    return ends_match & (levenshtein(*middles, edits) >= 0)
