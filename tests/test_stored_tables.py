"""Tests for the output tables that jobs write in addition to their returned result."""

from __future__ import annotations

from datetime import date
from pathlib import Path

import pytest
from pyspark.sql.functions import col

from auditloom import custom_row_rule, custom_table_rule
from auditloom.operators.keys import CardinalityError
from auditloom.plans.ledger.diagnostics import (
    custom_rule_books_balance,
    evaluate_balance_rule,
)
from auditloom.plans.ledger.exports import load_ledger_exports
from auditloom.plans.ledger.submissions import publish_ledger_submissions
from auditloom.plans.overview.declared_rules import run_declared_rules
from auditloom.plans.payroll.accounts import custom_rule_iban_checksum
from auditloom.plans.payroll.audit import PAYROLL_AUDIT
from auditloom.plans.payroll.dates import repair_payroll_dates
from auditloom.plans.payroll.quarantine import quarantine_payroll_rows
from auditloom.plans.players.contracts import check_join_cardinality
from auditloom.plans.players.reports import (
    export_report_csv,
    rebuild_report,
    report_from_stored_failures,
)
from auditloom.plans.profiling.columns import clean_missing_tokens, column_profile
from auditloom.plans.profiling.learned_rules import count_violations, learn_column_rules
from auditloom.sources.sheets import PAYROLL, PLAYERS, SHEETS, TRIAL_BALANCE
from auditloom.sources.tables import read_sheet, read_table
from tests.support.compare import collect_sorted_rows
from tests.support.stops import list_files, stopping_at
from tests.support.tables import TABLE_SCHEMAS, make_sheet_rows

JANUARY = date(2024, 1, 1)
FEBRUARY = date(2024, 2, 1)


def test_clean_payroll_table_passes_second_audit(spark, awkward_dir, out):
    routed_df = quarantine_payroll_rows(spark, awkward_dir, out)
    clean_df = spark.read.parquet(f"{out}/routed_payroll/destination=clean")
    quarantine_df = spark.read.parquet(f"{out}/routed_payroll/destination=quarantine")
    assert set(clean_df.columns) >= set(TABLE_SCHEMAS["payroll"])
    assert clean_df.count() > 0 and PAYROLL_AUDIT.summary(clean_df).isEmpty()
    assert quarantine_df.filter(
        "size(errors) = 0 OR size(errors) != size(failed_rules)"
    ).isEmpty()
    assert (
        clean_df.count() + quarantine_df.count()
        == routed_df.filter("destination != 'dropped'").count()
    )


def test_cleaning_is_idempotent_and_preserves_schema_and_row_count(
    spark, awkward_dir, out
):
    assert not clean_missing_tokens(spark, awkward_dir, out).isEmpty()
    for name in SHEETS:
        original_df, cleaned_df = (
            read_table(spark, data_dir, name)
            for data_dir in (awkward_dir, f"{out}/cleaned")
        )
        assert (cleaned_df.schema, cleaned_df.count()) == (
            original_df.schema,
            original_df.count(),
        )
    assert clean_missing_tokens(spark, f"{out}/cleaned").isEmpty()


def test_payroll_date_repair_preserves_unparseable_values(spark, tables, out):
    expected_dates = {
        "5/1/2024": "2024-01-05",
        " ٢٠٢٤.١.٥\n": "2024-01-05",
        "45296": "2024-01-05",
        "1850-01-05": "1850-01-05",
        "1/13/2024": "1/13/2024",
    }
    payroll = make_sheet_rows(
        "payroll", *({"joining_date": raw_date} for raw_date in expected_dates)
    )
    repair_payroll_dates(spark, tables(payroll=payroll), out)
    repaired_df = spark.read.parquet(f"{out}/repaired_payroll")
    assert repaired_df.columns == list(TABLE_SCHEMAS["payroll"])
    assert collect_sorted_rows(repaired_df, "row_id", "joining_date") == list(
        enumerate(expected_dates.values())
    )


def test_quarantined_lines_preserve_raw_text(spark, tables, out):
    texts = [
        "header",
        '1010,"Cash, ""petty""",Asset,0,1.5,N/A,""',
        "1010,Cash,Asset,0.5,1,1,1",
        "End",
    ]
    lines = [
        {"file_id": 1, "line_no": n, "line_text": text}
        for n, text in enumerate(texts, 1)
    ]
    load_ledger_exports(spark, tables(ledger_exports=lines), out)
    loaded_df = spark.read.parquet(f"{out}/ledger_lines/destination=loaded")
    values = collect_sorted_rows(
        loaded_df, "account_name", "debit_balance", "credit_balance"
    )
    assert values == [('Cash, "petty"', 1.5, None)]
    quarantine_df = spark.read.parquet(f"{out}/ledger_lines/destination=quarantine")
    assert collect_sorted_rows(quarantine_df, "line_no", "status", "line_text") == [
        (3, "bad_value", texts[2]),
        (4, "bad_shape", texts[3]),
    ]


def test_export_partitions_by_rule_and_removes_stale_partitions(spark, tables, out):
    export_report_csv(
        spark, tables(players=make_sheet_rows("players", {"player_bmi": "DNP"})), out
    )
    export_report_csv(
        spark,
        tables(players=make_sheet_rows("players", {}, {"player_gender": "DNP"})),
        out,
    )
    partitions = {file.parent.name for file in Path(out).rglob("*.csv")}
    assert partitions == {"rule=passed", "rule=PL2"}


def test_stored_failures_must_match_source_rows_one_to_one(spark, tables, out):
    data_dir = tables(
        players=make_sheet_rows(
            "players", {}, {"player_sport_ar": "DNP", "player_gender": "DNP"}
        )
    )
    report_from_stored_failures(spark, data_dir, out)
    players_df = read_sheet(spark, data_dir, PLAYERS)
    failures_df = spark.read.parquet(f"{out}/player_failures")
    report_df = rebuild_report(
        players_df.select("row_id"), failures_df.union(failures_df)
    )
    assert collect_sorted_rows(report_df, "rule_id", "failure_count") == [
        ("PL2", 2),
        (None, 0),
    ]
    for mismatched_df in (
        players_df.union(players_df),
        players_df.filter("row_id = 0"),
    ):
        with pytest.raises(CardinalityError):
            rebuild_report(mismatched_df, failures_df)


def test_player_event_join_fails_one_to_one_cardinality_check(spark, sample_dir):
    with pytest.raises(CardinalityError, match="Expected one_to_one"):
        check_join_cardinality(spark, sample_dir, expect="one_to_one")


def test_rerun_overwrites_only_target_partition_even_with_empty_output(
    spark, tables, out
):
    def write_ledger(failure_count):
        february_rows = [
            {"fiscal_period": FEBRUARY, "starting_balance": int(n < failure_count)}
            for n in range(10)
        ]
        return tables(
            trial_balance=make_sheet_rows("trial_balance", {}, *february_rows)
        )

    def count_by_period(name):
        return collect_sorted_rows(
            spark.read.parquet(f"{out}/submissions/{name}")
            .groupBy("fiscal_period")
            .count()
        )

    publish_ledger_submissions(spark, write_ledger(1), out)
    assert count_by_period("published") == [(JANUARY, 1), (FEBRUARY, 9)]
    assert count_by_period("set_aside") == [(FEBRUARY, 1)]
    january_files = list_files(f"{out}/submissions/published/fiscal_period={JANUARY}")
    rerun_df = publish_ledger_submissions(spark, write_ledger(2), out, period=FEBRUARY)
    assert collect_sorted_rows(rerun_df) == [(1010, FEBRUARY, 10, 2, "held", 0)]
    assert count_by_period("published") == [(JANUARY, 1)]
    assert count_by_period("set_aside") == [(FEBRUARY, 10)]
    assert (
        list_files(f"{out}/submissions/published/fiscal_period={JANUARY}")
        == january_files
    )


def test_audit_is_recorded_before_publishing(spark, tables, out):
    with stopping_at("set_aside"):
        publish_ledger_submissions(
            spark, tables(trial_balance=make_sheet_rows("trial_balance", {})), out
        )
    assert {table.name for table in Path(out, "submissions").iterdir()} == {
        "decisions",
        "set_aside",
    }


def test_supports_custom_rules_messages_and_grouping_columns(spark, tables):
    balances = [
        {"ending_balance": amount} for amount in (0.125, -0.135, 0.1, 0.2, -0.29)
    ]
    payroll = make_sheet_rows("payroll", {"iban": "ZZ971000000013126700505"})
    data_dir = tables(
        trial_balance=make_sheet_rows("trial_balance", *balances), payroll=payroll
    )
    assert collect_sorted_rows(
        custom_rule_books_balance(spark, data_dir), "net_cents", "status"
    ) == [(0, "passed")]
    amount_rule = custom_table_rule("LARGE", "max(cents) >= 20", "too large")
    result_df = evaluate_balance_rule(
        read_sheet(spark, data_dir, TRIAL_BALANCE), amount_rule, ["account_type"]
    )
    assert collect_sorted_rows(result_df, "account_type", "status", "error") == [
        ("Asset", "failed", "too large")
    ]
    iban_rule = custom_row_rule(
        "HOME", ~col("iban").startswith("AE"), "foreign account"
    )
    assert collect_sorted_rows(
        custom_rule_iban_checksum(spark, data_dir, iban_rule), "reason"
    ) == [("foreign account",)]


def test_declared_bounds_are_exact_and_failures_are_stored(spark, tables, out):
    base_rule = {
        "target_table": "trial_balance",
        "target_column": "gl_account",
        "message": "out of range",
    }
    rules = [
        base_rule | {"rule_id": 1, "kind": "at_most", "argument": str(2**62)},
        base_rule | {"rule_id": 2, "kind": "at_least", "argument": f"{2**62}.5"},
    ]
    ledger = make_sheet_rows(
        "trial_balance", {"gl_account": 2**62}, {"gl_account": 2**62 + 1}
    )
    statuses_df = run_declared_rules(
        spark, tables(trial_balance=ledger, declared_rules=rules), out
    )
    assert collect_sorted_rows(statuses_df) == [
        (1, "failed", 2, 1),
        (2, "failed", 2, 1),
    ]
    assert collect_sorted_rows(spark.read.parquet(f"{out}/declared_rule_failures")) == [
        ("trial_balance", 0, 2, "out of range"),
        ("trial_balance", 1, 1, "out of range"),
    ]


def test_declared_rule_on_missing_table_does_not_block_other_rules(spark, tables):
    rules = [
        {
            "rule_id": n,
            "target_table": name,
            "kind": "present",
            "target_column": "row_id",
            "message": "no id",
        }
        for n, name in enumerate(["payroll", "players"])
    ]
    data_dir = tables(declared_rules=rules)
    Path(data_dir, "payroll.parquet").unlink()
    assert collect_sorted_rows(run_declared_rules(spark, data_dir)) == [
        (0, "error", None, None),
        (1, "passed", 0, 0),
    ]


def test_learned_rules_validate_new_data_without_history(spark, tables, out):
    historical_rows = make_sheet_rows(
        "payroll", *({"over_time": float(n)} for n in range(1, 2001))
    )
    learn_column_rules(spark, tables(payroll=historical_rows), out)
    amounts = [{"over_time": amount} for amount in (1.9, 2.0, 1998.0, 1998.1, None)]
    new_rows = make_sheet_rows("payroll", *amounts, {"iban": "ZZ2", "over_time": 50.0})
    new_tables = {PAYROLL: read_sheet(spark, tables(payroll=new_rows), PAYROLL)}
    rules_df = spark.read.parquet(f"{out}/learned_rules")
    violations_df = count_violations(rules_df, new_tables).filter(
        "later_violations > 0"
    )
    assert collect_sorted_rows(
        violations_df, "column_name", "kind", "later_violations"
    ) == [
        ("iban", "allowed", 1),
        ("over_time", "range", 2),
        ("over_time", "required", 1),
    ]


def test_profile_distinguishes_large_integers_but_not_signed_zeros(spark, tables):
    rows = [
        {"gl_account": 2**62, "debit_balance": 0.0},
        {"gl_account": 2**62 + 1, "debit_balance": -0.0},
    ]
    profile_df = column_profile(
        spark, tables(trial_balance=make_sheet_rows("trial_balance", *rows))
    )
    distinct_counts = dict(
        collect_sorted_rows(profile_df, "column_name", "distinct_count")
    )
    assert (distinct_counts["gl_account"], distinct_counts["debit_balance"]) == (2, 1)
