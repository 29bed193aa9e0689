"""Recovery tests that restart each stream after interrupting it partway through writing its second micro-batch."""

from __future__ import annotations
from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from auditloom.sources.sheets import VENDOR_PAYMENTS
from auditloom.streaming.payments import stream_payment_audit
from auditloom.streaming.payroll import stream_account_conflicts
from tests.support.compare import collect_sorted_rows
from tests.support.stops import stopping_at
from tests.support.tables import make_arrow_table, make_sheet_rows


def interrupt_and_resume(job, spark, data_dir, output_dir, table_name):
    with stopping_at(f"/{table_name}/batch=.*-1$"):
        job(spark, data_dir, output_dir)
    return job(spark, data_dir, output_dir)


def write_input_file(data_dir, table_name, file_stem, rows):
    Path(data_dir, f"{table_name}.parquet").mkdir(exist_ok=True)
    pq.write_table(
        make_arrow_table(table_name, rows),
        Path(data_dir, f"{table_name}.parquet", f"{file_stem}.parquet"),
    )


def test_written_but_uncommitted_batch_is_replayed_into_state_store(
    spark, tmp_path, out
):
    original_row, duplicate_row, distinct_row = make_sheet_rows(
        "vendor_payments", {}, {}, {"purchase_order": 9}
    )
    write_input_file(tmp_path, "vendor_payments", "monday", [original_row])
    stream_payment_audit(spark, str(tmp_path), out)
    checkpoint_dir = Path(out, "stream_payment_audit", "progress")
    for commit_file in (checkpoint_dir / "commits").iterdir():
        commit_file.unlink()
    write_input_file(
        tmp_path, "vendor_payments", "tuesday", [duplicate_row, distinct_row]
    )
    for _ in range(2):
        report_df = stream_payment_audit(spark, str(tmp_path), out)
    assert collect_sorted_rows(report_df, "row_id") == [(0,), (2,)]
    assert "RocksDBStateStoreProvider" in (checkpoint_dir / "offsets" / "0").read_text()
    assert "RocksDB" not in spark.conf.get(
        "spark.sql.streaming.stateStore.providerClass"
    )


def test_second_account_triggers_alert_and_late_row_updates_it(spark, tmp_path, out):
    march, april, january = (datetime(2024, month, 1) for month in (3, 4, 1))
    account_events = [("ZZ1", march), ("ZZ2", april), ("ZZ2", january)]
    rows = make_sheet_rows(
        "payroll",
        *({"iban": iban, "loaded_at": loaded_at} for iban, loaded_at in account_events),
    )
    alerts = []
    for row in rows:
        write_input_file(tmp_path, "payroll", row["row_id"], [row])
        alerts.append(
            collect_sorted_rows(stream_account_conflicts(spark, str(tmp_path), out))
        )
    assert alerts == [[], [(1, 2, "ZZ1", "ZZ2", april)], [(1, 2, "ZZ2", "ZZ1", march)]]
