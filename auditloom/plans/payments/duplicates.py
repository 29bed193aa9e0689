"""Classify duplicate invoice lines and detect double payments that deduplication misses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    col,
    count,
    count_distinct,
    count_if,
    dense_rank,
    explode,
    lag,
    least,
    lit,
    struct,
    when,
)

from auditloom.functions.columns import ColumnOrName
from auditloom.functions.dates import MICROS_PER_HOUR, epoch_micros
from auditloom.functions.text import compact_key
from auditloom.operators.frames import union_all
from auditloom.operators.joins import enrich, split_hot_keys
from auditloom.operators.keys import dedupe_rows
from auditloom.operators.ordering import slice_by_sort, with_preceding_aggregates
from auditloom.plans.payments.audit import (
    PAYMENT_DATES,
    PAYMENT_FIELDS,
    PAYMENT_KEY,
    with_delay,
)
from auditloom.sources.sheets import VENDOR_PAYMENTS
from auditloom.sources.tables import read_sheet

MATCH_WINDOW_HOURS = 168

_CHARGE_KEY = ["name_1", "line_amount"]

# Columns that can differ between invoice lines with the same payment key.
_LINE = [*PAYMENT_DATES, "line_amount", "item_text"]


def _count_with_window(lines: DataFrame) -> DataFrame:
    """Compute counts per multi-line payment in one shuffle. Sorting makes duplicate lines adjacent."""
    ordered_window = Window.partitionBy(*PAYMENT_KEY).orderBy(*_LINE)
    unbounded_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    dates = struct(*PAYMENT_DATES)
    ranked = lines.select(
        "row_id",
        *PAYMENT_KEY,
        count("*").over(unbounded_window).alias("lines"),
        dense_rank().over(ordered_window).alias("line_rank"),
        (~dates.eqNullSafe(lag(dates).over(ordered_window))).alias("has_new_dates"),
    )
    return dedupe_rows(
        ranked.filter("lines > 1"),
        PAYMENT_KEY,
        measures={
            "line_count": count("*"),
            "distinct_lines": F.max("line_rank").cast("bigint"),
            "date_pairs": count_if("has_new_dates"),
        },
    )


def _count_with_staged_aggregation(lines: DataFrame) -> DataFrame:
    """Compute counts for skewed keys in stages. Costs three shuffles, but spreads each payment across tasks."""
    distinct_lines = dedupe_rows(
        lines, [*PAYMENT_KEY, *_LINE], measures={"copies": count("*")}
    )
    return dedupe_rows(
        distinct_lines,
        PAYMENT_KEY,
        measures={
            "line_count": F.sum("copies"),
            "distinct_lines": count("*"),
            "date_pairs": count_distinct(struct(*PAYMENT_DATES)),
        },
    )


def summarize_duplicate_groups(lines: DataFrame) -> DataFrame:
    """Return line counts and the duplicate kind for each multi-line payment."""
    prepared = with_delay(lines).withColumn("item_text", compact_key("item_text"))
    # A payment key can only be hot if its stored fields are, and counting those avoids computing the delay.
    hot_key_lines, regular_lines = split_hot_keys(prepared, PAYMENT_FIELDS)
    payments = union_all(
        [
            _count_with_window(regular_lines),
            _count_with_staged_aggregation(hot_key_lines),
        ]
    )
    kind = (
        when(col("distinct_lines") == 1, "copies")
        .when(col("date_pairs") > 1, "separate_invoices")
        .otherwise("invoice_lines")
    )
    return payments.filter("line_count > 1").drop(*PAYMENT_KEY).withColumn("kind", kind)


def duplicate_payment_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each duplicate group as copies, lines of one invoice, or separate invoices.

    Returns one row per multi-line payment. ``kind`` is ``copies`` if all lines are identical,
    ``separate_invoices`` if they have the same delay but different dates, and ``invoice_lines``
    otherwise.
    """
    return summarize_duplicate_groups(read_sheet(spark, data_dir, VENDOR_PAYMENTS))


def _find_repeated_charges(lines: DataFrame) -> DataFrame:
    """Return lines whose vendor and amount occur in multiple purchase orders; ``charge`` is the group ID."""
    eligible_lines = lines.dropna(
        subset=[*_CHARGE_KEY, "purchase_order", "invoice_date"]
    ).filter("line_amount > 0")
    charges = eligible_lines.groupBy(*_CHARGE_KEY).agg(
        F.min("row_id").alias("charge"),
        (F.min("purchase_order") < F.max("purchase_order")).alias("repeated"),
    )
    repeated_charges = charges.filter("repeated").drop("repeated")
    return enrich(eligible_lines, repeated_charges, _CHARGE_KEY, "inner").select(
        "charge",
        "row_id",
        "purchase_order",
        epoch_micros("invoice_date").alias("invoiced"),
    )


def _build_window_markers(charges: DataFrame, window_micros: int) -> DataFrame:
    """Emit four markers per line: the start and end of its lookback window on two timelines.

    One timeline covers all lines of the charge, the other only those with the same purchase order.
    """
    exploded_flag = explode(lit([False, True]))
    markers = charges.withColumn("own_order", exploded_flag).withColumn(
        "is_line", exploded_flag
    )
    return markers.select(
        "charge",
        "own_order",
        "purchase_order",
        (col("invoiced") - when(col("is_line"), 0).otherwise(window_micros)).alias(
            "at"
        ),
        "is_line",
        "row_id",
    )


def _compute_match_count_deltas(
    markers: DataFrame, sort_keys: list[ColumnOrName]
) -> DataFrame:
    """Compute each marker's signed contribution to its line's ``match_count``.

    A prefix sum counts the lines before each marker. The match count is the number of lines between
    the start and end markers on the charge timeline, minus that on the purchase order timeline.
    """
    prefix_sums = with_preceding_aggregates(
        markers, sort_keys, {"lines": col("is_line").cast("int")}
    )
    sign = when(col("is_line") == col("own_order"), -1).otherwise(1)
    return prefix_sums.select("row_id", (sign * col("lines")).alias("match_count"))


def _find_nearest_matches(markers: DataFrame) -> DataFrame:
    """Return each line's ``nearest_row_id``, which is only meaningful if the line has a match.

    Uses the latest preceding line (``leader``) unless it has the same purchase order. In that case,
    falls back to ``runner_up``: the latest preceding line outranked by one from a different order.
    """
    sort_keys = ["charge", "at", "row_id"]
    # Invert the ID so that timestamp ties resolve to the lowest row_id.
    rank_key = struct(
        "charge", "at", bitwise_not("row_id").alias("not_id"), "purchase_order"
    )
    leader = col("leader")
    has_different_order = leader.purchase_order != col("purchase_order")
    with_leader = with_preceding_aggregates(
        markers.filter("is_line AND NOT own_order"),
        sort_keys,
        maxima={"leader": rank_key},
    )
    ranked = with_preceding_aggregates(
        with_leader,
        sort_keys,
        maxima={"runner_up": when(has_different_order, least(rank_key, leader))},
    )
    nearest = when(has_different_order, leader).otherwise(col("runner_up"))
    return ranked.select("row_id", bitwise_not(nearest.not_id).alias("nearest_row_id"))


def find_earlier_matches(
    lines: DataFrame, window_hours: int = MATCH_WINDOW_HOURS
) -> DataFrame:
    """Match each line to earlier lines with the same vendor and amount but a different purchase order.

    Avoids a pairwise self-join: the window markers are sorted once, and both the match count and the
    nearest match are computed as running aggregates.
    """
    timeline_key = when(col("own_order"), col("purchase_order"))
    sort_keys = ["charge", timeline_key, "at", "is_line", "row_id"]
    markers = slice_by_sort(
        _build_window_markers(
            _find_repeated_charges(lines), window_hours * MICROS_PER_HOUR
        ),
        sort_keys,
    )
    partial_results = union_all(
        [
            _compute_match_count_deltas(markers, sort_keys),
            _find_nearest_matches(markers),
        ]
    )
    matches = partial_results.groupBy("row_id").agg(
        F.sum("match_count").alias("match_count"),
        F.max("nearest_row_id").alias("nearest_row_id"),
    )
    return matches.filter("match_count > 0")


def suspected_double_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find lines with the same vendor and amount within a week, under a different purchase order.

    Returns one row per invoice line with earlier matches. ``nearest_row_id`` is the latest match, with
    ties broken by lowest ID. Credit notes are excluded.
    """
    return find_earlier_matches(read_sheet(spark, data_dir, VENDOR_PAYMENTS))
