"""Incremental runs of a job produce the same result as a single run on the full table."""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from auditloom.catalog import discover_jobs
from tests.support.awkward import generate_edge_case_tables
from tests.support.compare import collect_sorted_rows
from tests.support.tables import make_arrow_table, make_sheet_rows, write_tables
from tests.test_workbooks import RESUBMITTED_WORKBOOKS

STREAMING_JOBS = [name for name in discover_jobs() if name.startswith("stream_")]
STREAMING_JOBS += [
    "incremental_payment_audit",
    "merge_issue_register",
    "apply_payroll_fixes",
    "replace_resent_workbooks",
]

EXPECTED_LATEST_OUTCOMES = [
    ("breaks", 7, 3),
    ("empties", 4, 2),
    ("never readable", 8, 1),
    ("shrinks", 2, 2),
]


def select_initial_batch(rows: list[dict]) -> list[dict]:
    """Sort rows by arrival time and return every third row of the older half plus all of the newer half."""
    sorted_rows = sorted(
        rows,
        key=lambda row: row.get("loaded_at") or row.get("fixed_at") or datetime.min,
    )
    return sorted_rows[: len(rows) // 2 : 3] + sorted_rows[len(rows) // 2 :]


@pytest.fixture(scope="module")
def reruns(request, spark, tmp_path_factory):
    full_tables = generate_edge_case_tables(seed=1) | {
        "workbooks": RESUBMITTED_WORKBOOKS
    }
    base_dir = tmp_path_factory.mktemp("reruns")
    test_name = "test_rows_that_turn_up_late_in_the_same_file_are_taken_in"
    job_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.originalname == test_name
    ]

    def run_incrementally(name: str) -> tuple:
        for tables in (
            {table: select_initial_batch(rows) for table, rows in full_tables.items()},
            full_tables,
        ):
            data_dir = write_tables(base_dir / name / "input", **tables)
            result_df = discover_jobs()[name](
                spark, data_dir, str(base_dir / name / "output")
            )
        return result_df, data_dir

    with ThreadPoolExecutor(6) as pool:
        return {name: pool.submit(run_incrementally, name) for name in job_names}


def test_overwriting_source_table_does_not_duplicate_rows(spark, tmp_path, out):
    rows = make_sheet_rows("trial_balance", {}, {}, {})
    for row_count in (2, 3):
        ledger_df = spark.createDataFrame(
            make_arrow_table("trial_balance", rows[:row_count])
        )
        ledger_df.write.parquet(
            str(tmp_path / "trial_balance.parquet"), mode="overwrite"
        )
        routed_df = discover_jobs()["stream_ledger_audit"](spark, str(tmp_path), out)
    assert collect_sorted_rows(routed_df, "row_id") == [(0,), (1,), (2,)]


def test_incremental_load_skips_processed_files(spark, tmp_path, out):
    table_dir = Path(tmp_path, "vendor_payments.parquet")
    table_dir.mkdir()
    *initial_rows, new_row = make_sheet_rows("vendor_payments", {}, {}, {})
    pq.write_table(
        make_arrow_table("vendor_payments", initial_rows), table_dir / "monday.parquet"
    )
    discover_jobs()["incremental_payment_audit"](spark, str(tmp_path), out)

    # Corrupt the processed file so that any read fails, preserving its size and timestamps.
    original_stat = (table_dir / "monday.parquet").stat()
    (table_dir / "monday.parquet").write_bytes(bytes(original_stat.st_size))
    os.utime(
        table_dir / "monday.parquet",
        ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns),
    )
    pq.write_table(
        make_arrow_table("vendor_payments", [new_row]), table_dir / "friday.parquet"
    )
    assert collect_sorted_rows(
        discover_jobs()["incremental_payment_audit"](spark, str(tmp_path), out),
        "line_count",
    ) == [(3,)]
