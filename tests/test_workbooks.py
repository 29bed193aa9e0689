"""Tests for workbook ingestion and auditing. Workbooks are built from known rows so results are traceable."""

from __future__ import annotations

import io
import os
import zipfile
from datetime import date, datetime
from math import isfinite

import pytest

from auditloom.plans.workbooks.audit import (
    audit_workbook_folder,
    workbook_column_contract,
)
from auditloom.plans.workbooks.staging import (
    CurrentWorkbooks,
    ingest_workbooks,
    replace_resent_workbooks,
)
from auditloom.sources.sheets import PLAYERS, SHEETS, SPORT_EVENTS, TRIAL_BALANCE
from auditloom.sources.tables import read_table
from auditloom.streaming.workbooks import stream_workbook_inbox
from tests.support.awkward import generate_edge_case_tables
from tests.support.compare import collect_sorted_rows, get_reference_rows
from tests.support.stops import stopping_at
from tests.support.tables import make_sheet_rows, write_tables
from tests.support.xlsx import (
    RawCell,
    make_workbook_record,
    workbook,
    make_sheet_workbook,
    build_workbook_parts,
    zip_parts,
)

EARLY = datetime(2025, 3, 1)
LATE = datetime(2025, 5, 1)
ZIP_METHODS = (
    zipfile.ZIP_STORED,
    zipfile.ZIP_DEFLATED,
    zipfile.ZIP_BZIP2,
    zipfile.ZIP_LZMA,
)


def make_ledger_workbook(*row_overrides):
    return make_sheet_workbook(
        make_sheet_rows("trial_balance", *row_overrides), TRIAL_BALANCE.columns
    )


def corrupt_archive_part(archive, part_name, offset):
    local_header_size = 30 + len(part_name)
    start = (
        zipfile.ZipFile(io.BytesIO(archive)).getinfo(part_name).header_offset
        + local_header_size
        + offset
    )
    return archive[:start] + b"\xff" * 16 + archive[start + 16 :]


def make_corrupt_files():
    """Return the contents of workbook files that are deliberately corrupted in different ways."""
    parts = build_workbook_parts([["A"], *([n] for n in range(5000))])
    sheet_path = "xl/worksheets/sheet2.xml"
    return [
        b"",
        b"Export failed",
        zip_parts(parts)[:-40],
        zip_parts({"notes.txt": "another kind of archive"}),
        zip_parts({name: part for name, part in parts.items() if name != sheet_path}),
        zip_parts(parts | {sheet_path: parts[sheet_path][:-30]}),
        workbook([["A"], [RawCell(' t="s"><v>99</v>')]]),
        *(
            corrupt_archive_part(zip_parts(parts, method), sheet_path, offset)
            for method in ZIP_METHODS
            for offset in (4, 9, 200, 3000)
        ),
    ]


@pytest.mark.parametrize("shared_strings", [True, False])
def test_staging_preserves_stored_cell_values_and_types(spark, tables, shared_strings):
    rich_text_cell = RawCell(
        ' t="inlineStr"><is><r><t>ri</t></r><r><t>ch</t></r><rPh><t>sound</t></rPh></is>'
    )
    rows = [
        [" Padded ", None, 2024],
        ["", " N/A <&> ملاحظة\n", 1.5],
        [],
        [
            date(2024, 1, 5),
            datetime(2024, 1, 5, 23, 59, 59, 600_000),
            datetime(2024, 1, 5, 17),
        ],
        [
            RawCell(' t="e"><v>#DIV/0!</v>'),
            RawCell(' s="1">'),
            rich_text_cell,
            *[None] * 24,
            RawCell("><v>1E+3</v>"),
        ],
        [RawCell(' t="str"><f>A1</f><v>formula</v>'), RawCell(' s="1"><v>1e99</v>')],
    ]
    staged_df = ingest_workbooks(
        spark,
        tables(workbooks=[make_workbook_record(1, workbook(rows, shared_strings))]),
    )
    assert collect_sorted_rows(staged_df.drop("file_id")) == [
        (0, 0, " Padded ", "text", ""),
        (0, 1, None, "text", " N/A <&> ملاحظة\n"),
        (0, 2, "2024", "number", "1.5"),
        (2, 0, " Padded ", "date", "2024-01-05"),
        (2, 1, None, "date", "2024-01-06"),
        (2, 2, "2024", "date", "2024-01-05 17:00:00"),
        (3, 0, " Padded ", "error", "#DIV/0!"),
        (3, 2, "2024", "text", "rich"),
        (3, 27, None, "number", "1E+3"),
        (4, 0, " Padded ", "text", "formula"),
        (4, 1, None, "number", "1e99"),
    ]


def test_corrupt_files_produce_no_cells_and_are_quarantined(spark, tables, out):
    corrupt_files = [
        make_workbook_record(n, content)
        for n, content in enumerate(make_corrupt_files())
    ]
    large_file = make_workbook_record(
        50, workbook([["A"], *([n] for n in range(9000))]), "../a subject nobody knows"
    )
    staged_df = ingest_workbooks(
        spark,
        tables(
            workbooks=[
                *corrupt_files,
                large_file,
                make_workbook_record(51, make_ledger_workbook({})),
            ]
        ),
        out,
    )
    assert collect_sorted_rows(staged_df.groupBy("file_id").count()) == [
        (50, 9000),
        (51, 9),
    ]
    subjects_df = (
        spark.read.parquet(f"{out}/workbook_cells").select("subject").distinct()
    )
    assert collect_sorted_rows(subjects_df) == [("other",), ("trial_balance",)]
    quarantined = collect_sorted_rows(
        spark.read.parquet(f"{out}/unreadable_workbooks"), "file_id", "problem"
    )
    assert [file_id for file_id, problem in quarantined if problem] == list(
        range(len(corrupt_files))
    )


def normalize_for_worksheet(rows, sheet):
    """Drop empty rows, non-finite numbers and fractional seconds, which a worksheet does not store."""
    normalized_rows = []
    for row in rows:
        cells = {
            k: v for k, v in row.items() if not isinstance(v, float) or isfinite(v)
        }
        cells |= {
            k: v.replace(microsecond=0)
            for k, v in cells.items()
            if isinstance(v, datetime)
        }
        if any(cells.get(name) is not None for name in sheet.columns):
            normalized_rows.append(cells)
    return normalized_rows


@pytest.fixture(scope="module")
def handed_in(tmp_path_factory):
    """Return a data directory of edge-case workbooks and the expected per-file audit results from the reference SQL."""
    files = []
    expected = []
    source_tables = generate_edge_case_tables(seed=2)
    for offset in range(2):
        sampled_tables = {
            name: normalize_for_worksheet(source_tables[name][offset::5], s)
            for name, s in SHEETS.items()
        }
        error_counts = get_reference_rows(
            "errors_of_all_sheets",
            write_tables(tmp_path_factory.mktemp("rows"), **sampled_tables),
        )
        for name, rows in sampled_tables.items():
            file_id = len(files)
            content = make_sheet_workbook(rows, SHEETS[name].columns[::-1])
            files.append(
                make_workbook_record(
                    file_id, content, name, name, (LATE, EARLY)[offset]
                )
            )
            suite_counts = [row for row in error_counts if row["suite"] == name]
            expected += [
                (file_id, row["error"], "failed", row["error_count"])
                for row in suite_counts
            ]
    missing_column_workbook = make_sheet_workbook(
        make_sheet_rows("trial_balance", {}), TRIAL_BALANCE.columns[1:]
    )
    minimal_workbook = make_sheet_workbook(
        make_sheet_rows("trial_balance", {}), TRIAL_BALANCE.columns[:6]
    )
    files += [
        make_workbook_record(20, minimal_workbook, name="twice"),
        make_workbook_record(21, b"", name="twice"),
        make_workbook_record(22, make_ledger_workbook()),
        make_workbook_record(23, missing_column_workbook),
        make_workbook_record(24, make_ledger_workbook({}), "memberships"),
    ]
    statuses = {20: "passed", 21: "error", 22: "passed", 23: "error", 24: "error"}
    expected += [(file_id, None, status, 0) for file_id, status in statuses.items()]
    return write_tables(tmp_path_factory.mktemp("files"), workbooks=files), expected


def test_duplicate_headers_use_leftmost_column_even_when_cell_is_empty(spark, tables):
    headers = [" company code", *(name.title() for name in TRIAL_BALANCE.columns[:6])]
    valid_cells = ["Asset", 0, 0, 0, 0]
    rows = [
        headers,
        [None, 1010, *valid_cells],
        ["1010", 5, *valid_cells],
        [1010.5, 1010, *valid_cells],
    ]
    rows += [[1010.0, 5, *valid_cells], [RawCell("><v>1.01E+3</v>"), 5, *valid_cells]]
    audit_df = audit_workbook_folder(
        spark, tables(workbooks=[make_workbook_record(1, workbook(rows))])
    )
    assert collect_sorted_rows(audit_df) == [
        (1, "Company code cannot be less than 1010", "failed", 2)
    ]


def test_column_contract_matches_names_exactly_without_coercing_types(spark, tables):
    headers = ["account_type", "Company_Code", "Company_Code", "Starting_Balance"]
    rows = [
        [*headers, "Debit_Balance", "Credit_Balance", "Ending_Balance"],
        ["Asset", 1010.0, "ignored", 0.5, "12", RawCell(' t="e"><v>#N/A</v>'), 1],
        [],
        ["Asset", None, 1010, 0, date(2024, 1, 1), "", RawCell("><v>-1.5E-3</v>")],
    ]
    files = [
        make_workbook_record(1, workbook(rows)),
        make_workbook_record(2, b""),
        make_workbook_record(3, workbook(rows), "payroll"),
    ]
    files.append(make_workbook_record(4, workbook([["Account_Type"]])))
    result_df = workbook_column_contract(spark, tables(workbooks=files))
    assert collect_sorted_rows(
        result_df.filter("file_id = 1 OR status != 'absent'")
    ) == [
        (1, "Account_Type", "absent", None, None),
        (1, "Company_Code", "has_missing", 1, 0),
        (1, "Credit_Balance", "has_missing", 2, 0),
        (1, "Debit_Balance", "wrong_type", 0, 2),
        (1, "Ending_Balance", "passed", 0, 0),
        (1, "Starting_Balance", "wrong_type", 0, 1),
        (4, "Account_Type", "passed", 0, 0),
    ]
    assert result_df.count() == 12


RESUBMITTED_WORKBOOKS = [
    make_workbook_record(
        1, workbook([["A", "B"], [1, 2], [3, 4]]), name="shrinks", loaded_at=EARLY
    ),
    make_workbook_record(2, workbook([["A"], [5]]), name="shrinks", loaded_at=LATE),
    make_workbook_record(3, workbook([["A"], [6]]), name="empties", loaded_at=EARLY),
    make_workbook_record(4, workbook([["A"]]), name="empties", loaded_at=LATE),
    make_workbook_record(
        6, workbook([["A"], [7], [], [8]]), name="breaks", loaded_at=EARLY
    ),
    make_workbook_record(5, workbook([["A"], [9]]), name="breaks", loaded_at=EARLY),
    make_workbook_record(7, b"", name="breaks", loaded_at=LATE),
    make_workbook_record(8, b"", name="never readable", loaded_at=LATE),
]
EXPECTED_RETAINED_VERSIONS = [
    ("breaks", 6, 2, 2, 2),
    ("empties", 4, 2, 0, 0),
    ("shrinks", 2, 2, 1, 1),
]


def test_workbook_replacement_is_atomic_when_interrupted(spark, tables, out):
    data_dir = tables(workbooks=RESUBMITTED_WORKBOOKS)
    current_workbooks = CurrentWorkbooks(spark, out)
    with stopping_at("current_workbook_cells/batch=0+1-"):
        replace_resent_workbooks(spark, data_dir, out)
    assert [
        text
        for (text,) in collect_sorted_rows(current_workbooks.cells.read(), "cell_text")
    ] == list("1234678")
    assert (
        collect_sorted_rows(replace_resent_workbooks(spark, data_dir, out))
        == EXPECTED_RETAINED_VERSIONS
    )
    assert [
        text
        for (text,) in collect_sorted_rows(current_workbooks.cells.read(), "cell_text")
    ] == list("578")


def test_workbook_merge_is_order_independent_and_idempotent(spark, tables, out):
    files_df = read_table(spark, tables(workbooks=RESUBMITTED_WORKBOOKS), "workbooks")
    current_workbooks = CurrentWorkbooks(spark, out)
    for batch_name, month in (("late", 5), ("early", 3), ("early-again", 3)):
        current_workbooks.merge(
            batch_name, files_df.filter(f"month(loaded_at) = {month}")
        )
    assert (
        collect_sorted_rows(current_workbooks.contents()) == EXPECTED_RETAINED_VERSIONS
    )


def test_audit_reads_xlsx_files_from_directory(spark, tmp_path):
    folder = tmp_path / "inbox" / "trial_balance"
    folder.mkdir(parents=True)
    contents = {
        "a+b 100% é.xlsx": make_ledger_workbook({}),
        "low.xlsx": make_ledger_workbook({"company_code": 1}),
    }
    for name, content in (
        contents | {"nil.xlsx": b"", "notes.txt": b"not handed in"}
    ).items():
        (folder / name).write_bytes(content)
    audit_df = audit_workbook_folder(spark, str(folder.parent))
    assert collect_sorted_rows(audit_df, "status", "error_count") == [
        ("error", 0),
        ("failed", 1),
        ("passed", 0),
    ]


def test_inbox_stream_ingests_resubmitted_file(spark, tmp_path, out):
    for day, overrides in enumerate([{"company_code": 1}, {}], 1):
        file_path = tmp_path / "inbox" / f"day{day}" / "trial_balance" / "club.xlsx"
        file_path.parent.mkdir(parents=True)
        file_path.write_bytes(make_ledger_workbook(overrides))
        os.utime(file_path, (day * 86_400, day * 86_400))
        audit_df = stream_workbook_inbox(spark, str(tmp_path / "inbox"), out)
    assert collect_sorted_rows(audit_df.drop("file_id")) == [
        ("trial_balance/club.xlsx", 2, "passed", 0)
    ]


def test_inbox_stream_ingests_old_empty_and_overwritten_files(spark, tmp_path, out):
    folder = tmp_path / "inbox" / "trial_balance"
    folder.mkdir(parents=True)
    (folder / "new one.xlsx").write_bytes(make_ledger_workbook({}))
    stream_workbook_inbox(spark, str(folder.parent), out)
    for name, content in {
        "old": make_ledger_workbook({}),
        "nil": b"",
        "new one": make_ledger_workbook({"company_code": 1}),
    }.items():
        (folder / f"{name}.xlsx").write_bytes(content)
    os.utime(folder / "old.xlsx", (86_400, 86_400))
    assert collect_sorted_rows(
        stream_workbook_inbox(spark, str(folder.parent), out).drop("file_id")
    ) == [
        ("trial_balance/new one.xlsx", 2, "failed", 1),
        ("trial_balance/nil.xlsx", 1, "error", 0),
        ("trial_balance/old.xlsx", 1, "passed", 0),
    ]
