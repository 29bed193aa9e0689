"""Tests for physical plan properties that determine performance at scale."""

from __future__ import annotations

import re

import pytest

from auditloom.catalog import discover_jobs
from auditloom.operators import joins, validation
from auditloom.plans.ledger.audit import ledger_suite
from auditloom.plans.payroll.audit import build_payroll_units
from auditloom.plans.players.contracts import CONTRACT_AUDIT
from auditloom.sources.sheets import PAYROLL, TRIAL_BALANCE
from auditloom.sources.tables import read_sheet


@pytest.fixture
def plan_of(capsys):
    def capture_plan(df, mode="formatted"):
        df.explain(mode)
        return capsys.readouterr().out

    return capture_plan


def nodes(plan):
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


def get_scanned_columns(plan):
    return [
        re.findall(r"(\w+):", schema)
        for schema in re.findall(r"ReadSchema: struct<(.*)>", plan)
    ]


@pytest.mark.parametrize(
    "operator",
    [validation.annotate_all, validation.annotate_first, validation.row_failures],
)
def test_rules_run_in_single_codegen_stage(spark, sample_dir, plan_of, operator):
    report_df = operator(read_sheet(spark, sample_dir, TRIAL_BALANCE), ledger_suite())
    plan_lines = plan_of(report_df, "simple").strip().splitlines()[1:]
    assert (
        all("*(1)" in line for line in plan_lines[:-1]) and "FileScan" in plan_lines[-1]
    )


@pytest.mark.parametrize(
    "name",
    [
        "events_error_summary",
        "ledger_error_summary",
        "rule_cooccurrence",
        "hidden_ledger_errors",
    ],
)
def test_summaries_scan_once_without_python_udfs_windows_or_joins(
    spark, sample_dir, plan_of, name
):
    plan_nodes = nodes(plan_of(discover_jobs()[name](spark, sample_dir)))
    assert plan_nodes.count("Scan") == 1
    assert not [
        node
        for node in plan_nodes
        if re.search("Python|Arrow|Pandas|Window|Join", node)
    ]


def test_payment_audit_prunes_unused_columns(spark, sample_dir, plan_of):
    (scanned_columns,) = get_scanned_columns(
        plan_of(discover_jobs()["payments_error_summary"](spark, sample_dir))
    )
    assert "item_text" not in scanned_columns and "line_amount" not in scanned_columns


def test_workbook_subject_filter_is_pushed_down(spark, sample_dir, plan_of):
    assert "EqualTo(subject,trial_balance)" in plan_of(
        discover_jobs()["workbook_column_contract"](spark, sample_dir)
    )


def test_sample_limit_is_applied_before_shuffle(spark, sample_dir, plan_of):
    assert "row_number(), 20, Partial" in plan_of(
        discover_jobs()["sample_failure_examples"](spark, sample_dir)
    )


def test_large_payroll_broadcasts_only_bounded_hot_key_list(
    strained, sample_dir, plan_of
):
    plan_lines = plan_of(
        build_payroll_units(read_sheet(strained, sample_dir, PAYROLL)), "simple"
    ).splitlines()
    broadcast_inputs = [
        child
        for line, child in zip(plan_lines, plan_lines[1:])
        if "BroadcastExchange" in line
    ]
    assert broadcast_inputs and all(
        "TakeOrderedAndProject(limit=" in line for line in broadcast_inputs
    )


def test_large_payroll_is_scanned_once_after_counting_accounts(
    strained, sample_dir, plan_of
):
    plan = plan_of(build_payroll_units(read_sheet(strained, sample_dir, PAYROLL)))
    assert plan.count("/payroll.parquet") == 1


def test_wide_player_rows_are_scanned_and_shuffled_once(strained, sample_dir, plan_of):
    plan = plan_of(CONTRACT_AUDIT.report(*CONTRACT_AUDIT.read(strained, sample_dir)))
    shuffle_inputs = re.findall(r"^\(\d+\) Exchange\nInput.*", plan, re.MULTILINE)
    assert sum("player_gender" in columns for columns in shuffle_inputs) == 1
    assert sum("player_gender" in columns for columns in get_scanned_columns(plan)) == 1
    assert plan.count("/players.parquet") == 3


def test_lookup_join_reuses_tile_partitioning(strained, plan_of):
    left_df, right_df = (
        strained.range(9).selectExpr(f"id AS {side}", f"string(id) AS {side}_key")
        for side in "ab"
    )
    plan = plan_of(
        joins.lookup_join(left_df, right_df, ("a_key", "b_key"), ("a", "b")), "simple"
    )
    assert plan.count("Exchange hashpartitioning(_tile") == 2
    assert "hashpartitioning(cast" not in plan
