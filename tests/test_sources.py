"""Tests for reading sheets from Parquet, CSV and XLSX, and for report round trips."""

from __future__ import annotations

import csv
from datetime import date, datetime
from math import nan
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from auditloom.operators.frames import create_literal_table
from auditloom.plans.payroll.audit import payroll_error_summary
from auditloom.plans.players.contracts import audit_player_contracts
from auditloom.sources.sheets import PAYROLL, PLAYERS, SPORT_EVENTS, TRIAL_BALANCE
from auditloom.sources.tables import (
    InputError,
    load_table,
    read_sheet,
    with_row_id,
    write_report,
)
from tests.support.compare import assert_same_rows, collect_sorted_rows
from tests.support.tables import make_sheet_rows
from tests.support.xlsx import (
    RawCell,
    workbook,
    make_sheet_workbook,
    build_workbook_parts,
    zip_parts,
)


def test_missing_values_become_null_and_placeholder_is_preserved(spark, tmp_path):
    texts = ["N/A", "", "DNP", " ", "-"]
    amounts = [nan, 1.0, None, 2.0, 3.0]
    pq.write_table(
        pa.table({"SNo.": texts, "Gross Salary": amounts}), tmp_path / "t.parquet"
    )
    loaded_df = load_table(spark, str(tmp_path / "t.parquet"))
    assert loaded_df.columns == ["SNo.", "Gross Salary"]
    assert_same_rows(
        loaded_df.collect(),
        [(None, None), (None, 1.0), ("DNP", None), (" ", 2.0), ("-", 3.0)],
    )
    custom_tokens_df = load_table(
        spark, str(tmp_path / "t.parquet"), missing_tokens=["-"]
    )
    assert [text for text, _ in custom_tokens_df.collect()] == [
        "N/A",
        "",
        "DNP",
        " ",
        None,
    ]


def test_row_ids_are_sequential_across_files(spark, tmp_path):
    for name, values in {"a": range(5), "b": range(0), "c": range(5, 12)}.items():
        table = pa.table({"value": pa.array(values, pa.int64())})
        pq.write_table(table, tmp_path / f"{name}.parquet", row_group_size=2)
    df = spark.read.parquet(str(tmp_path))
    for options in ({}, {"key": "value"}, {"order_by": ["value"]}):
        assert collect_sorted_rows(with_row_id(df, **options)) == [
            (n, n) for n in range(12)
        ]


def test_read_sheet_normalizes_headers_and_casts_types(spark, tmp_path):
    raw_columns = {
        "EMPL_ID": ["7", "7.0"],
        "bank (bankName)": ["Bank", "NULL"],
        "Joining Date": [datetime(2020, 1, 5), datetime(2020, 1, 5, 9)],
        "Gross Salary": [1000, None],
    }
    pq.write_table(pa.table(raw_columns), tmp_path / "payroll.parquet")
    payroll_df = read_sheet(spark, str(tmp_path), PAYROLL)
    assert collect_sorted_rows(
        payroll_df, "row_id", "empl_id", "bank_bankname", "joining_date", "gross_salary"
    ) == [
        (0, 7, "Bank", "2020-01-05", 1000.0),
        (1, None, None, "2020-01-05 09:00:00", None),
    ]


def test_fractional_value_in_integer_column_becomes_null(spark, tmp_path):
    pq.write_table(
        pa.table({"Starting_Balance": [0.0, 0.5]}), tmp_path / "trial_balance.parquet"
    )
    assert collect_sorted_rows(read_sheet(spark, str(tmp_path), TRIAL_BALANCE)) == [
        (0, 0),
        (None, 1),
    ]


def test_read_sheet_parses_xlsx_decimal_and_scientific_notation(spark, tmp_path):
    rows = [
        ["Company_Code", "Debit_Balance"],
        [1010.0, RawCell("><v>7.0000000000000007E-2</v>")],
    ]
    (tmp_path / "trial_balance.xlsx").write_bytes(workbook(rows))
    ledger_df = read_sheet(spark, str(tmp_path), TRIAL_BALANCE)
    assert collect_sorted_rows(ledger_df, "company_code", "debit_balance") == [
        (1010, 0.07)
    ]


def test_payroll_audit_supports_csv_input(spark, tables, tmp_path):
    rows = make_sheet_rows(
        "payroll",
        {},
        {"iban": 'two\n"lines"'},
        {"phone_number": "n/a", "over_time": 5.0},
    )
    with open(tmp_path / "payroll.csv", "w", newline="", encoding="utf-8") as file:
        csv_rows = [[row[name] for name in PAYROLL.columns] for row in rows]
        csv.writer(file).writerows(
            [[name.upper() for name in PAYROLL.columns], *csv_rows]
        )
    error_counts = collect_sorted_rows(
        payroll_error_summary(spark, str(tmp_path)), "rule_id", "error_count"
    )
    assert error_counts == [("HR1", 1), ("HR10", 1), ("HR3", 1)]


def test_contract_audit_joins_two_workbooks(spark, tmp_path):
    players = make_sheet_rows(
        "players", {}, {"player_contract_end_date": date(2024, 3, 2)}
    )
    events = make_sheet_rows("sport_events", {})
    (tmp_path / "players.xlsx").write_bytes(
        make_sheet_workbook(players, PLAYERS.columns)
    )
    (tmp_path / "sport_events.xlsx").write_bytes(
        make_sheet_workbook(events, SPORT_EVENTS.columns)
    )
    report = collect_sorted_rows(audit_player_contracts(spark, str(tmp_path)))
    assert [(*ids, error is None) for *ids, error in report] == [
        (0, 0, 0, True),
        (1, 1, 0, False),
    ]


def test_read_sheet_respects_custom_date_formats_and_1904_date_system(spark, tmp_path):
    parts = build_workbook_parts(
        [["Joining Date", "Gross Salary"], [RawCell(' s="1"><v>366</v>'), 366]]
    )
    custom_formats = (
        '<numFmts><numFmt numFmtId="164" formatCode="[$-409]yyyy\\-mm\\-dd"/>'
        '<numFmt numFmtId="165" formatCode="[Red]0.00 &quot;dirhams&quot;"/></numFmts><cellStyleXfs>'
    )
    styles_xml = parts["xl/styles.xml"].replace('"22"', '"164"').replace('"4"', '"165"')
    parts["xl/styles.xml"] = styles_xml.replace("<cellStyleXfs>", custom_formats)
    workbook_xml = parts["xl/workbook.xml"]
    parts["xl/workbook.xml"] = workbook_xml.replace(
        "<sheets>", '<workbookPr date1904="1"/><sheets>'
    )
    (tmp_path / "payroll.xlsx").write_bytes(zip_parts(parts))
    payroll_df = read_sheet(spark, str(tmp_path), PAYROLL)
    assert collect_sorted_rows(payroll_df, "joining_date", "gross_salary") == [
        ("1905-01-01", 366.0)
    ]


def test_missing_workbook_columns_are_omitted_not_null_filled(spark, tmp_path):
    (tmp_path / "trial_balance.xlsx").write_bytes(workbook([["Company_Code"], [1010]]))
    columns = read_sheet(spark, str(tmp_path), TRIAL_BALANCE).columns
    assert set(columns) & set(TRIAL_BALANCE.columns) == {"company_code"}


def test_missing_or_unreadable_input_raises_descriptive_error(spark, tmp_path):
    with pytest.raises(InputError, match="no payroll table"):
        read_sheet(spark, str(tmp_path), PAYROLL)
    (tmp_path / "payroll.xlsx").write_bytes(b"not a workbook")
    with pytest.raises(InputError, match="BadZipFile"):
        read_sheet(spark, str(tmp_path), PAYROLL)


@pytest.mark.parametrize("file_format", ["parquet", "csv", "json", "orc"])
def test_report_round_trips_and_overwrites_previous_output(strained, out, file_format):
    texts = [
        " padded ",
        'a "quote", a comma',
        "back\\",
        '\\"',
        "crlf\r\n",
        "\r",
        "\x00",
    ]
    texts += ["\ufeffx", "#", None]
    timestamp = datetime(2024, 3, 10, 2, 30, 0, 123456)
    rows = [(text, "new", 0.1 + 0.2, timestamp) for text in [*texts, "ملاحظة" * 20_000]]
    schema = "`SNo.` string, part string, amount double, at timestamp_ntz"
    write_report(
        create_literal_table(strained, [("x", "old", 1.0, timestamp)], schema),
        out,
        file_format,
        ["part"],
    )
    written_df = write_report(
        create_literal_table(strained, rows, schema), out, file_format, ["part"]
    )
    assert_same_rows(written_df.collect(), rows)
    assert [partition_dir.name for partition_dir in Path(out).glob("part=*")] == [
        "part=new"
    ]
