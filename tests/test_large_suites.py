"""Tests for large rule suites and for very large or very small numeric values."""

from __future__ import annotations

from pyspark.sql.functions import col

from auditloom import Rule, Suite, checks
from auditloom.operators.frames import create_literal_table
from auditloom.plans.overview.declared_rules import run_declared_rules
from auditloom.plans.players.diagnostics import compute_failure_cooccurrence
from tests.support.compare import collect_sorted_rows
from tests.support.tables import make_sheet_rows


def test_thousands_of_declared_rules_are_all_evaluated(spark, tables, out):
    base_rule = {
        "target_table": "trial_balance",
        "target_column": "company_code",
        "message": "Too low",
    }
    rules = [
        base_rule
        | {"rule_id": n, "kind": "other" if n % 10 else "at_least", "argument": str(n)}
        for n in range(2001)
    ]
    data_dir = tables(
        declared_rules=rules, trial_balance=make_sheet_rows("trial_balance", {})
    )
    expected = [
        (n, "error" if n % 10 else "failed" if n > 1010 else "passed")
        for n in range(2001)
    ]
    assert (
        collect_sorted_rows(
            run_declared_rules(spark, data_dir, out), "rule_id", "status"
        )
        == expected
    )
    assert spark.read.parquet(f"{out}/declared_rule_failures").count() == 99


def test_failure_cooccurrence_supports_more_than_64_rules(spark):
    suite = Suite(
        "wide", [Rule(f"R{n}", "Too high", col("id") < 70 - n) for n in range(70)]
    )
    cooccurrence_df = compute_failure_cooccurrence(spark.range(3), suite)
    assert collect_sorted_rows(cooccurrence_df, "rule_a", "rule_b", "rows_both") == [
        ("R68", "R69", 1)
    ]


def test_zero_sum_check_handles_doubles_rendered_in_scientific_notation(spark):
    doubles_df = create_literal_table(
        spark, [(1e7, -1e7), (0.0005, -0.0005), (1e7, 1.0)], "a double, b double"
    )
    strings_df = create_literal_table(
        spark, [("1e7", "-1e7"), ("2", "-2.0")], "a string, b string"
    )
    actual = [
        [row[0] for row in df.select(checks.sum_not_zero("ab")).collect()]
        for df in (doubles_df, strings_df)
    ]
    assert actual == [[False, False, True], [True, False]]
