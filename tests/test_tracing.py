"""Lineage tests: failures trace to their source file and line, and trusted payroll records every row's outcome."""

from __future__ import annotations

from datetime import date, datetime

from auditloom.plans.payroll.audit import PAYROLL_AUDIT
from auditloom.plans.payroll.trusted import build_trusted_payroll
from auditloom.plans.workbooks.tracing import trace_failures_to_files
from auditloom.sources.sheets import SHEETS
from tests.support.compare import collect_sorted_rows
from tests.support.tables import BLANK_ROW, TABLE_SCHEMAS, make_sheet_rows
from tests.support.xlsx import make_workbook_record, make_sheet_workbook
from tests.test_incremental import make_fix


def make_subject_workbook(subject, *overrides):
    return make_sheet_workbook(
        make_sheet_rows(subject, *overrides), SHEETS[subject].columns
    )


def test_files_with_same_subject_are_audited_as_one_table(strained, tables, out):
    workbooks = [
        make_workbook_record(
            1,
            make_subject_workbook("payroll", {"phone_number": None}),
            "payroll",
            "north",
        ),
        make_workbook_record(
            2, make_subject_workbook("payroll", BLANK_ROW, {}), "payroll", "north"
        ),
        make_workbook_record(3, b"", "payroll", "north"),
        make_workbook_record(
            4,
            make_subject_workbook("payroll", {"iban": "ZZ2", "email_address": None}),
            "payroll",
            "south",
        ),
        make_workbook_record(
            5,
            make_subject_workbook("vendor_payments", {}, {"payt": None}),
            "vendor_payments",
            "may",
        ),
        make_workbook_record(
            6,
            make_subject_workbook("vendor_payments", {"payt": None}),
            "vendor_payments",
            "june",
        ),
        make_workbook_record(
            7,
            make_subject_workbook("trial_balance", {"company_code": 1}),
            name="ledger",
        ),
        make_workbook_record(
            8,
            make_sheet_workbook([{"account_type": "Asset"}], ("account_type",)),
            name="ledger",
        ),
    ]
    lines = [
        "header",
        "cut off",
        "",
        "5,Cash,Asset,1,0,0,0",
        "1010,Cash,Asset,x,0,0,0",
        "1010,Cash,Asset,0,0,0,0",
    ]
    exports = [
        {"file_id": 1, "line_no": line_no, "line_text": text}
        for line_no, text in enumerate(lines, 1)
    ]
    traced_df = trace_failures_to_files(
        strained, tables(workbooks=workbooks, ledger_exports=exports), out
    )
    assert collect_sorted_rows(traced_df.drop("error")) == [
        ("csv", 1, 4, "FI1", "trial_balance", None),
        ("xlsx", 2, 3, "HR10", "payroll", "north"),
        ("xlsx", 4, 2, "HR10", "payroll", "south"),
        ("xlsx", 4, 2, "HR4", "payroll", "south"),
        ("xlsx", 5, 3, "PR1", "vendor_payments", "may"),
    ]

    def read_output(name):
        return strained.read.parquet(f"{out}/traced/{name}")

    assert collect_sorted_rows(
        read_output("left_out"), "source", "file_id", "line_no"
    ) == [
        *(("csv", 1, line_no) for line_no in (2, 3, 5)),
        *(("xlsx", file_id, None) for file_id in (1, 3, 7, 8)),
    ]
    assert collect_sorted_rows(read_output("trial_balance"), "line_no", "rule_id") == [
        (4, "FI1"),
        (6, None),
    ]
    assert collect_sorted_rows(read_output("error_counts"), "error_count") == [(1,)] * 4


def test_supports_arbitrary_input_paths_and_file_names(spark, tmp_path, out):
    header = "Ending_Balance,Company Code,account_type,Starting_Balance,Debit_Balance,Credit_Balance"
    ledger_dir = tmp_path / "books"
    ledger_dir.mkdir()
    lines = [
        header,
        "",
        '0,1010,"Asset",0,0,-1',
        "0,1010",
        *["0,1010,Asset,0,0,0"] * 500,
        "0,7,Asset,0,0,0",
    ]
    (ledger_dir / "q1.csv").write_text("\n".join(lines))
    (ledger_dir / "nothing.csv").write_text("")
    (ledger_dir / "q2.xlsx").write_bytes(
        make_subject_workbook("trial_balance", {"starting_balance": 5})
    )
    (tmp_path / "HR.xlsx").write_bytes(make_subject_workbook("payroll", {"iban": None}))
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", 2000)
    traced_df = trace_failures_to_files(
        session,
        "",
        out,
        {"trial_balance": str(ledger_dir), "payroll": f"{tmp_path}/HR.xlsx"},
    )
    assert [
        (name.rsplit("/")[-1], *rest)
        for *rest, name in collect_sorted_rows(
            traced_df, "line_no", "rule_id", "file_name"
        )
    ] == [
        ("q2.xlsx", 2, "FI3"),
        ("HR.xlsx", 2, "HR6"),
        ("q1.csv", 3, "FI5"),
        ("q1.csv", 505, "FI1"),
    ]
    excluded_rows = collect_sorted_rows(
        spark.read.parquet(f"{out}/traced/left_out"), "line_no", "reason"
    )
    assert excluded_rows == [
        (2, "bad_shape"),
        (4, "bad_shape"),
        (None, "unreadable: empty"),
    ]


def test_each_payroll_row_has_one_outcome_and_published_rows_pass_audit(
    spark, tables, out
):
    payroll = make_sheet_rows(
        "payroll",
        {"empl_id": 1, "loaded_at": datetime(2024, 3, 1), "phone_number": None},
        {"empl_id": 1},
        {"empl_id": 2, "iban": "ZZ2"},
        {"empl_id": 2},
        {"empl_id": 3, "joining_date": "31/01/2020", "iban": None},
        {"empl_id": 3},
        {"empl_id": 4, "joining_date": "soon"},
        {"empl_id": 4, "pay_period": date(2024, 2, 1)},
        BLANK_ROW,
        BLANK_ROW,
    )
    fixes = [make_fix(1, 4), make_fix(2, 5, "delete", None, None), make_fix(3, 99)]
    assert collect_sorted_rows(
        build_trusted_payroll(spark, tables(payroll=payroll, payroll_fixes=fixes), out)
    ) == [
        (0, "held", None, False),
        (1, "superseded", 0, False),
        (2, "superseded", 3, False),
        (3, "published", None, True),
        (4, "published", None, True),
        (5, "deleted", None, False),
        (6, "held", None, False),
        (7, "published", None, False),
        (8, "held", None, False),
        (9, "held", None, False),
    ]
    published_df, quarantine_df, invalid_fixes_df, unparseable_dates_df = (
        spark.read.parquet(f"{out}/trusted_payroll/{name}")
        for name in ("published", "held", "invalid_fixes", "unreadable_dates")
    )
    assert set(published_df.columns) == set(TABLE_SCHEMAS["payroll"])
    assert collect_sorted_rows(published_df, "row_id", "joining_date") == [
        (row_id, "2020-01-31") for row_id in (3, 4, 7)
    ]
    assert PAYROLL_AUDIT.summary(published_df).isEmpty()
    assert collect_sorted_rows(quarantine_df.selectExpr("row_id", "size(reasons)")) == [
        (0, 1),
        (6, 1),
        (8, 1),
        (9, 1),
    ]
    assert collect_sorted_rows(invalid_fixes_df, "fix_id", "reason") == [
        (3, "unknown_row")
    ]
    assert collect_sorted_rows(unparseable_dates_df) == [(6, "joining_date", "soon")]
