"""Tests for audit outputs and for how audit runs handle invalid inputs and interruptions."""

from __future__ import annotations

import csv
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql import DataFrameWriter

from auditloom import cli
from auditloom.catalog import discover_jobs
from auditloom.plans.audit import AuditError
from auditloom.plans.events.audit import audit_events
from auditloom.plans.ledger.audit import LEDGER_AUDIT
from auditloom.plans.overview.audits import (
    AUDITS,
    audit_all_subjects,
    run_audits,
    suite_status,
)
from auditloom.plans.payroll.audit import PAYROLL_AUDIT
from auditloom.sources.sheets import PAYROLL, SHEETS, VENDOR_PAYMENTS
from tests.support.compare import collect_sorted_rows
from tests.support.stops import list_files, stopping_at
from tests.support.tables import (
    BLANK_ROW,
    TABLE_SCHEMAS,
    make_arrow_table,
    make_sheet_rows,
)
from tests.support.xlsx import make_sheet_workbook


def valid_tables():
    return {name: make_arrow_table(name, make_sheet_rows(name, {})) for name in SHEETS}


def test_audit_overwrites_report_summary_request_and_verdict(spark, tables, out):
    audit_events(
        spark,
        tables(
            sport_events=make_sheet_rows("sport_events", *[{"event_type": "DNP"}] * 5)
        ),
        out,
    )
    events = make_sheet_rows(
        "sport_events", {}, {"event_name": "DNP", "event_venue": "DNP"}
    )
    audit_events(spark, tables(sport_events=events), out)

    def read_output(name):
        return spark.read.parquet(f"{out}/audit_events/{name}")

    assert set(read_output("report").columns) >= {
        *TABLE_SCHEMAS["sport_events"],
        "error",
    }
    assert collect_sorted_rows(read_output("summary"), "error", "error_count") == [
        ("Missing event name", 1),
        ("Missing event venue", 1),
    ]
    assert read_output("request").first().user_message == (
        "Analyze the data in Missing event name: 1\nMissing event venue: 1 and generate insights."
    )
    assert collect_sorted_rows(read_output("verdict")) == [
        ("audit_events", "failed", 2, 1, 3, None)
    ]


@pytest.mark.parametrize("name", ["audit_payroll", "audit_trial_balance"])
def test_report_is_read_once_for_summary_request_and_verdict(
    spark, tables, out, monkeypatch, name
):
    dataframe_cls = type(spark.range(0))
    evaluated_dfs = []
    original_write = DataFrameWriter.parquet
    original_collect = dataframe_cls.collect

    def spy_write(writer, path, **options):
        evaluated_dfs.append(writer._df)
        original_write(writer, path, **options)

    def spy_collect(df):
        evaluated_dfs.append(df)
        return original_collect(df)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_write)
    monkeypatch.setattr(dataframe_cls, "collect", spy_collect)
    AUDITS[name].run(spark, tables(**valid_tables()), out)
    assert (
        sum(
            any(f"{name}/report/" in path for path in df.inputFiles())
            for df in evaluated_dfs
        )
        == 1
    )


def test_input_rows_report_lines_and_employees_are_counted_separately(
    spark, tables, out
):
    # The account numbers are synthetic.
    rows = make_sheet_rows(
        "payroll",
        {},
        {"iban": "ZZ2", "phone_number": None},
        {"empl_id": None, "iban": None},
        BLANK_ROW,
    )
    result = PAYROLL_AUDIT.run(spark, tables(payroll=[*rows, rows[1]]), out)
    assert collect_sorted_rows(result.summary, "error", "error_count") == [
        ("IBAN should not be empty.", 1),
        ("One employee cannot have more than one account.", 1),
        ("Phone number should not be empty.", 2),
    ]
    assert collect_sorted_rows(result.verdict) == [
        ("audit_payroll", "failed", 5, 4, 7, None)
    ]


def test_empty_table_passes_with_zero_counts_and_no_request(spark, empty_dir, out):
    result = PAYROLL_AUDIT.run(spark, empty_dir, out)
    assert collect_sorted_rows(result.verdict) == [
        ("audit_payroll", "passed", 0, 0, 0, None)
    ]
    assert (
        result.summary.isEmpty()
        and spark.read.parquet(f"{out}/audit_payroll/request").isEmpty()
    )


def test_valid_input_passes_with_full_reports_and_empty_summaries(spark, tables, out):
    verdicts_df = audit_all_subjects(spark, tables(**valid_tables()), out)
    assert collect_sorted_rows(verdicts_df) == [
        (name, "passed", 1, 0, 1) for name in sorted(AUDITS)
    ]
    assert all(spark.read.parquet(f"{out}/{name}/summary").isEmpty() for name in AUDITS)


def test_table_level_rule_fails_ledger_audit_without_row_failures(spark, tables, out):
    result = LEDGER_AUDIT.run(
        spark,
        tables(trial_balance=make_sheet_rows("trial_balance", {}, BLANK_ROW)),
        out,
    )
    assert collect_sorted_rows(result.verdict, "status", "failed_units") == [
        ("failed", 0)
    ]
    statuses = dict(
        collect_sorted_rows(
            spark.read.parquet(f"{out}/audit_trial_balance/checks"), "check", "status"
        )
    )
    assert (statuses["FI2"], statuses["FI4"], statuses["debit_balance"]) == (
        "failed",
        "failed",
        "has_missing",
    )


def test_column_type_mismatch_fails_ledger_audit(spark, tables, out):
    ledger = valid_tables()["trial_balance"].set_column(
        1, "company_code", pa.array(["1010"])
    )
    result = LEDGER_AUDIT.run(spark, tables(trial_balance=ledger), out)
    assert collect_sorted_rows(result.verdict, "status", "failed_units") == [
        ("failed", 0)
    ]
    checks_df = spark.read.parquet(f"{out}/audit_trial_balance/checks").filter(
        "status != 'passed'"
    )
    assert collect_sorted_rows(checks_df, "check", "actual_type", "status") == [
        ("company_code", "string", "wrong_type")
    ]


def test_audit_with_missing_column_records_reason_and_raises(spark, tables, out):
    events = valid_tables()["sport_events"].drop_columns("event_venue")
    with pytest.raises(AuditError, match="no column event_venue"):
        audit_events(spark, tables(sport_events=events), out)
    verdict = spark.read.parquet(f"{out}/audit_events/verdict").first()
    assert (verdict.status, verdict.reason) == (
        "error",
        "sport_events has no column event_venue",
    )


def test_run_continues_after_invalid_inputs_and_retries_them_on_rerun(
    spark, tables, out
):
    invalid_dir = tables(
        **valid_tables() | {"payroll": valid_tables()["payroll"].drop_columns("iban")}
    )
    # Deliberately corrupted for the test.
    Path(invalid_dir, "vendor_payments.parquet").write_bytes(b"not a table")
    audit_names = ["audit_payroll", "audit_players", "audit_vendor_payments"]
    first_statuses = collect_sorted_rows(
        run_audits(spark, invalid_dir, out, audit_names), "audit_name", "status"
    )
    assert first_statuses == list(zip(audit_names, ["error", "passed", "error"]))
    assert (
        collect_sorted_rows(
            run_audits(spark, tables(**valid_tables()), out, audit_names), "status"
        )
        == [("passed",)] * 3
    )


@pytest.mark.parametrize("stop", ["audit_payroll/report", "audit_payroll/finished"])
def test_interrupted_run_resumes_without_repeating_completed_audits(
    spark, tables, out, stop
):
    data_dir = tables(
        **valid_tables() | {"payroll": make_sheet_rows("payroll", {}, {"iban": None})}
    )
    audit_names = ["audit_players", "audit_payroll"]
    with stopping_at(stop):
        audit_all_subjects(spark, data_dir, out, audit_names)
    files_before = list_files(f"{out}/audit_players")
    assert collect_sorted_rows(
        audit_all_subjects(spark, data_dir, out, audit_names)
    ) == [
        ("audit_payroll", "failed", 2, 1, 2),
        ("audit_players", "passed", 1, 0, 1),
    ]
    assert files_before and list_files(f"{out}/audit_players") == files_before
    assert spark.read.parquet(f"{out}/audit_payroll/report").count() == 2


def test_changed_input_is_reaudited_and_error_clears_stale_findings(spark, tables, out):
    def run(**overrides):
        data_dir = tables(**valid_tables() | overrides)
        verdicts_df = run_audits(
            spark, data_dir, out, ["audit_events", "audit_players"]
        )
        return collect_sorted_rows(verdicts_df, "audit_name", "status", "reused")

    run(players=make_sheet_rows("players", {"player_age": None, "player_dob": "DNP"}))
    files_before = list_files(f"{out}/audit_events")
    # Same values, IDs and timestamps as before, but with two values swapped between columns.
    assert run(
        players=make_sheet_rows("players", {"player_age": "DNP", "player_dob": None})
    ) == [
        ("audit_events", "passed", True),
        ("audit_players", "failed", False),
    ]
    assert collect_sorted_rows(
        spark.read.parquet(f"{out}/audit_players/summary"), "error"
    ) == [("Missing player age",)]
    assert run(players=valid_tables()["players"].drop_columns("player_age"))[1] == (
        "audit_players",
        "error",
        False,
    )
    assert all(
        spark.read.parquet(f"{out}/audit_players/{name}").isEmpty()
        for name in ("report", "summary", "request")
    )
    assert list_files(f"{out}/audit_events") == files_before


def test_standalone_audit_between_runs_invalidates_stored_result(spark, tables, out):
    valid_dir = tables(**valid_tables())
    audit_all_subjects(spark, valid_dir, out, ["audit_events"])
    audit_events(spark, tables(), out)
    assert collect_sorted_rows(
        run_audits(spark, valid_dir, out, ["audit_events"]), "checked_units", "reused"
    ) == [(1, False)]


def test_cli_accepts_custom_table_and_report_paths(spark, tmp_path, out):
    rows = make_sheet_rows("payroll", {"empl_id": 9}, {"iban": None}, {"empl_id": 0})
    csv_rows = [
        PAYROLL.columns,
        *([row[name] for name in PAYROLL.columns] for row in rows),
    ]
    with open(tmp_path / "HR 2024.CSV", "w", newline="", encoding="utf-8") as file:
        csv.writer(file).writerows(csv_rows)
    payments = make_sheet_workbook(
        make_sheet_rows("vendor_payments", {}, BLANK_ROW, {"payt": None}),
        VENDOR_PAYMENTS.columns,
    )
    (tmp_path / "bills").mkdir()
    (tmp_path / "bills" / "june.xlsx").write_bytes(payments)
    command = [
        "audit",
        "--output",
        out,
        "--only",
        "audit_payroll",
        "audit_vendor_payments",
    ]
    command += [
        "--table",
        f"payroll={tmp_path}/HR 2024.CSV",
        "--table",
        f"vendor_payments={tmp_path}/bills",
    ]
    assert cli.main([*command, "--report", f"audit_payroll={tmp_path}/findings"]) == 3
    report_paths = (f"{tmp_path}/findings", f"{out}/audit_vendor_payments/report")
    failures = [
        spark.read.parquet(path).dropna(subset="error").first() for path in report_paths
    ]
    assert [(Path(row.file_name).name, row.row_no) for row in failures] == [
        ("HR%202024.CSV", 1),
        ("june.xlsx", 2),
    ]


def test_report_does_not_overwrite_unrelated_files(spark, tables, out):
    data_dir = tables(**valid_tables())
    with pytest.raises(ValueError, match="would be lost"):
        run_audits(spark, data_dir, out, report_paths={"audit_events": data_dir})


def test_only_rules_with_missing_columns_have_error_status(spark, tables):
    missing_columns = {
        "sport_events": ["event_end_date"],
        "payroll": ["match_fee", "iban"],
        "players": ["player_bmi"],
        "trial_balance": ["company_code"],
        "vendor_payments": ["invoice_date"],
    }
    data_dir = tables(
        **{
            name: table.drop_columns(missing_columns[name])
            for name, table in valid_tables().items()
        }
    )
    statuses = dict(
        collect_sorted_rows(suite_status(spark, data_dir), "rule_id", "status")
    )
    error_rule_ids = {
        "EV7",
        "CT1",
        "HR1",
        "HR6",
        "HR10",
        "PL15",
        "FI1",
        "FI2",
        "PR1",
        "PR2",
        "PR3",
    }
    assert len(statuses) == 57
    assert statuses == {
        rule_id: "error" if rule_id in error_rule_ids else "passed"
        for rule_id in statuses
    }


@pytest.mark.parametrize(
    ("row", "code"), [({}, 0), ({"player_age": "DNP"}, 3), (None, 4)]
)
def test_cli_exit_code_reflects_verdict(spark, tables, tmp_path, out, row, code):
    data_dir = (
        str(tmp_path)
        if row is None
        else tables(players=make_sheet_rows("players", row))
    )
    assert (
        cli.main(
            ["audit", "--input", data_dir, "--output", out, "--only", "audit_players"]
        )
        == code
    )


def test_cli_audit_with_client_generates_insights(spark, tables, out, capsys):
    data_dir = tables(players=make_sheet_rows("players", {"player_age": "DNP"}))
    command = [
        "audit",
        "--input",
        data_dir,
        "--output",
        out,
        "--only",
        "audit_players",
        "audit_events",
    ]
    client = "auditloom.plans.insights.offline_clients:LargestErrorsClient"
    assert cli.main([*command, "--client", client]) == 3
    assert "- Missing player age (1, 100%)" in capsys.readouterr().out
    assert collect_sorted_rows(
        spark.read.parquet(f"{out}/audit_insights"), "audit_name"
    ) == [("audit_players",)]


def test_cli_run_applies_and_validates_job_settings(spark, sample_dir, out, capsys):
    path_args = ["--input", sample_dir, "--output", out]
    assert (
        cli.main(
            [
                "run",
                "worst_vendors_per_rule",
                *path_args,
                "--set",
                "limit=2",
                "--format",
                "csv",
            ]
        )
        == 0
    )
    result_df = spark.read.csv(f"{out}/results/worst_vendors_per_rule", header=True)
    assert {rank for (rank,) in collect_sorted_rows(result_df, "place")} == {"1", "2"}
    for invalid_setting, expected_error in (
        ("limit=two", "cannot use 'two'"),
        ("size=2", "it takes limit"),
    ):
        with pytest.raises(SystemExit):
            cli.main(
                ["run", "worst_vendors_per_rule", *path_args, "--set", invalid_setting]
            )
        assert expected_error in capsys.readouterr().err


def test_cli_list_prints_every_job(capsys):
    cli.main(["list"])
    assert [
        line.partition(": ")[0] for line in capsys.readouterr().out.splitlines()
    ] == list(discover_jobs())
