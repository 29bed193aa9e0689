"""Diagnostic jobs for error patterns in player registrations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_prepend,
    col,
    collect_list,
    count,
    explode,
    inline,
    lit,
    map_from_entries,
    struct,
    when,
)

from auditloom.functions.cells import PLACEHOLDER
from auditloom.operators.joins import enrich
from auditloom.operators.rules import Suite
from auditloom.plans.players.audit import player_suite
from auditloom.sources.sheets import PLAYERS
from auditloom.sources.tables import read_sheet

TRANSLATED_FIELDS = ("sport", "classification")


def compute_failure_cooccurrence(df: DataFrame, suite: Suite) -> DataFrame:
    """Compute counts, overlap and lift for each pair of rules that fail on the same row.

    Rows are first counted by their set of failed rules, so the table is scanned once and only the
    distinct sets are exploded. A synthetic rule 0, which every row fails, puts the total row count
    and the per-rule counts in the same co-occurrence matrix.
    """
    patterns = df.groupBy(suite.broken_numbers(df).alias("broken")).count()
    rule_numbers = array_prepend("broken", 0)
    pair_counts = (
        patterns.withColumn("a", explode(rule_numbers))
        .withColumn("b", explode(F.filter(rule_numbers, lambda b: b >= col("a"))))
        .groupBy("a", "b")
        .agg(F.sum("count").alias("rows_both"))
    )
    rule_count_entry = when(col("a") == 0, struct("b", "rows_both"))
    matrix = pair_counts.agg(
        map_from_entries(collect_list(rule_count_entry)).alias("own"),
        collect_list(struct("a", "b", "rows_both")).alias("entries"),
    )
    rule_counts = col("own")
    rows_both = col("rows_both")
    rows_a = rule_counts[col("a")]
    rows_b = rule_counts[col("b")]
    return (
        matrix.select("own", inline("entries"))
        .filter("0 < a AND a < b")
        .select(
            suite.rule_id_of("a").alias("rule_a"),
            suite.rule_id_of("b").alias("rule_b"),
            rows_a.alias("rows_a"),
            rows_b.alias("rows_b"),
            rows_both,
            (rows_both / (rows_a + rows_b - rows_both)).alias("overlap"),
            (
                rows_both.cast("double")
                * rule_counts[0]
                / (rows_a.cast("double") * rows_b)
            ).alias("lift"),
        )
    )


def rule_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find player rules that fail together, for example when a section of a form is skipped.

    ``overlap`` is the Jaccard index: the share of rows failing either rule that fail both. ``lift`` is
    the ratio of observed co-occurrences to those expected if the rules were independent.
    """
    return compute_failure_cooccurrence(
        read_sheet(spark, data_dir, PLAYERS), player_suite()
    )


def find_translation_mismatches(players: DataFrame) -> DataFrame:
    """Return Arabic values that differ from the most frequent translation of their English value."""
    fields = [
        struct(
            lit(field).alias("field"),
            col(f"player_{field}_en").alias("english"),
            col(f"player_{field}_ar").alias("found_arabic"),
        )
        for field in TRANSLATED_FIELDS
    ]
    is_populated = (col("english") != PLACEHOLDER) & (
        col("found_arabic") != PLACEHOLDER
    )
    translations = players.select("row_id", inline(array(*fields))).filter(is_populated)
    counts = translations.groupBy("field", "english", "found_arabic").count()
    most_frequent = F.min(struct(-col("count"), "found_arabic")).found_arabic
    expected_translations = counts.groupBy("field", "english").agg(
        most_frequent.alias("expected_arabic"),
        (F.max("count") / F.sum("count")).alias("support"),
        count("*").alias("variants"),
    )
    conflicts = expected_translations.filter("variants > 1").drop("variants")
    joined = enrich(translations, conflicts, ["field", "english"], "inner")
    return joined.filter("found_arabic != expected_arabic")


def translation_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find players whose Arabic sport or classification is inconsistent with the English value.

    ``expected_arabic`` is the most frequent translation of the English value, and ``support`` is its
    share of that value's rows. Missing values and placeholders are excluded.
    """
    return find_translation_mismatches(read_sheet(spark, data_dir, PLAYERS))
