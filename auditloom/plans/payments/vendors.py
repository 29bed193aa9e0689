"""Rank vendors by audit failures and cluster vendor names with fuzzy matching."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    desc,
    length,
    posexplode,
    struct,
    when,
)

from auditloom.functions.text import compact_key, name_form
from auditloom.operators.components import connected_components
from auditloom.operators.joins import enrich
from auditloom.operators.ordering import top_n_per_group
from auditloom.operators.spelling import find_one_edit_links
from auditloom.plans.payments.audit import PAYMENT_AUDIT, payment_suite
from auditloom.sources.folders import stage
from auditloom.sources.sheets import VENDOR_PAYMENTS
from auditloom.sources.tables import read_sheet

# Shorter names that differ by one character are too often different vendors.
MIN_FUZZY_MATCH_LENGTH = 8


def rank_vendors_by_failures(findings: DataFrame, limit: int) -> DataFrame:
    """Return the top ``limit`` vendors by failing payment count, per year and rule."""
    suite = payment_suite()
    failure_aggs = [
        count_if(col("rule_no") == rule_no) for rule_no, _ in enumerate(suite.rules, 1)
    ]
    vendor_counts = (
        findings.dropna(subset=["name_1", "payment_year"])
        .groupBy("payment_year", "name_1")
        .agg(count("*").alias("payments"), array(*failure_aggs).alias("failures"))
    )
    vendor_failures = stage(
        vendor_counts.select(
            "*", posexplode("failures").alias("position", "failed_payments")
        )
        .filter("failed_payments > 0")
        .withColumn("rule_id", suite.rule_id_of(col("position") + 1))
        .drop("failures", "position")
    )
    group_keys = ["payment_year", "rule_id"]
    totals = vendor_failures.groupBy(*group_keys).agg(
        F.sum("failed_payments").alias("total")
    )
    top_vendors = top_n_per_group(
        vendor_failures, group_keys, [desc("failed_payments"), "name_1"], limit, "place"
    )
    failure_share = (col("failed_payments") / col("total")).alias("failure_share")
    return top_vendors.join(totals, group_keys).select(
        *group_keys, "place", "name_1", "failed_payments", "payments", failure_share
    )


def worst_vendors_per_rule(
    spark: SparkSession, data_dir: str, limit: int = 10
) -> DataFrame:
    """List the vendors with the most failing payments for each year and rule.

    ``payments`` is the vendor's payment count for the year, and ``failure_share`` is its fraction of
    the rule's failures across all vendors with a non-null name.
    """
    findings = PAYMENT_AUDIT.findings(read_sheet(spark, data_dir, VENDOR_PAYMENTS))
    return rank_vendors_by_failures(findings, limit)


def cluster_vendor_names(lines: DataFrame) -> DataFrame:
    """Map each vendor name to a canonical name, the most frequent variant in its cluster.

    Names are linked if their normalized alphanumeric forms are equal, or are long enough and at edit
    distance 1. Clusters are the connected components of the resulting graph.
    """
    name_counts = (
        lines.dropna(subset="name_1")
        .groupBy("name_1")
        .agg(count("*").alias("row_count"))
    )
    names = stage(name_counts.withColumn("form", name_form("name_1")))
    fuzzy_candidates = names.filter(length("form") >= MIN_FUZZY_MATCH_LENGTH)
    components = connected_components(find_one_edit_links(fuzzy_candidates, "form"))

    with_component = enrich(
        names.withColumn("node", compact_key("form")),
        components,
        ["node"],
        "left",
        ["name_1"],
    )
    # A name with no letters or digits is its own cluster key, which cannot collide with a normalized name.
    cluster_key = when(col("form") == "", col("name_1")).otherwise(
        coalesce("root", "node")
    )
    members = stage(
        with_component.select("name_1", "row_count", cluster_key.alias("group"))
    )
    canonical_names = members.groupBy("group").agg(
        F.min(struct(-col("row_count"), "name_1")).name_1.alias("standard_name"),
        count("*").alias("group_names"),
    )
    return enrich(members, canonical_names, ["group"], spread_by=["name_1"]).drop(
        "group"
    )


def vendor_name_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group vendor name variants that exact matching misses under one canonical name.

    Returns one row per name. Names match if they differ only in ASCII case and punctuation, or by a
    single typo in a long name. Matching is transitive, and ``standard_name`` is the most frequent
    variant.
    """
    return cluster_vendor_names(read_sheet(spark, data_dir, VENDOR_PAYMENTS))
