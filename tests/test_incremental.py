"""Tests that incremental merges give the same result after reruns, interruptions and out-of-order loads."""

from __future__ import annotations
from datetime import date, datetime

import pytest

from auditloom.plans.payments.incremental import (
    PaymentReport,
    incremental_payment_audit,
)
from auditloom.plans.payroll.fixes import CorrectedPayroll, apply_payroll_fixes
from auditloom.plans.payroll.issues import IssueRegister, merge_issue_register
from auditloom.sources.inputs import InputError
from auditloom.sources.intake import DEFAULT_CUTOFFS, load_number
from auditloom.sources.sheets import PAYROLL, VENDOR_PAYMENTS
from auditloom.sources.tables import read_sheet
from tests.support.compare import assert_matches_reference_sql, collect_sorted_rows
from tests.support.stops import stopping_at
from tests.support.tables import TABLE_SCHEMAS, make_sheet_rows


def test_rerun_ingests_new_rows_even_with_different_cutoffs(spark, tables, out):
    load_times = [
        datetime(2024, 3, 1),
        datetime(2024, 6, 1),
        datetime(2024, 6, 1, 0, 0, 0, 1),
    ]
    payments = make_sheet_rows(
        "vendor_payments", *({"loaded_at": loaded_at} for loaded_at in load_times)
    )
    with stopping_at("payment_error_counts/batch=0+1-"):
        incremental_payment_audit(spark, tables(vendor_payments=payments[:2]), out)
    report_df = incremental_payment_audit(
        spark, tables(vendor_payments=payments), out, [date(2024, 5, 15)]
    )
    assert collect_sorted_rows(report_df, "row_id", "line_count", "last_loaded_at") == [
        (0, 3, load_times[-1])
    ]
    assert len(PaymentReport(spark, out).counts.names()) == 3


def test_resuming_interrupted_load_raises_if_source_rows_are_missing(
    spark, tables, out
):
    payments = make_sheet_rows("vendor_payments", {}, {})
    with stopping_at("payment_report"):
        incremental_payment_audit(spark, tables(vendor_payments=payments), out)
    with pytest.raises(InputError, match="no longer has"):
        incremental_payment_audit(spark, tables(vendor_payments=payments[:1]), out)


def test_issue_register_handles_interruption_and_out_of_order_loads(
    spark, awkward_dir, out
):
    last_load_df = read_sheet(spark, awkward_dir, PAYROLL).filter(
        load_number(DEFAULT_CUTOFFS) == 2
    )
    IssueRegister(spark, out).merge("early", last_load_df)
    with stopping_at("issues/batch=0+1-"):
        merge_issue_register(spark, awkward_dir, out)
    assert_matches_reference_sql(
        merge_issue_register(spark, awkward_dir, out),
        "merge_issue_register",
        awkward_dir,
    )


def make_fix(fix_id, row_id, kind="set", column="iban", value="ZZ2", day=1):
    values = (fix_id, row_id, kind, column, value, datetime(2024, 6, day))
    return dict(zip(TABLE_SCHEMAS["payroll_fixes"], values))


def test_late_arriving_fixes_do_not_overwrite_newer_fixes(spark, tables, out):
    payroll = make_sheet_rows("payroll", {}, {}, {})
    initial_fixes = [
        make_fix(1, 0, value="newest", day=9),
        make_fix(2, 1, "delete", None, None),
        make_fix(3, 7),
        make_fix(4, 0, "SET"),
    ]
    all_fixes = [*initial_fixes, make_fix(5, 0, value="older"), make_fix(6, 1, day=20)]
    all_fixes += [make_fix(7, 2, value="n/a"), make_fix(8, 2, column=None)]
    apply_payroll_fixes(
        spark, tables(payroll=payroll, payroll_fixes=initial_fixes + initial_fixes), out
    )
    for _ in range(2):
        corrected_df = apply_payroll_fixes(
            spark, tables(payroll=payroll, payroll_fixes=all_fixes), out
        )
        assert collect_sorted_rows(corrected_df, "row_id", "iban", "cells_set") == [
            (0, "newest", 1),
            (2, None, 1),
        ]
    store = CorrectedPayroll(spark, out)
    assert store.read().columns == [*TABLE_SCHEMAS["payroll"], "cells_set"]
    assert {
        name
        for name, value in store.rows.read().filter("deleted").first().asDict().items()
        if value
    } == {
        "row_id",
        "deleted",
    }
    assert collect_sorted_rows(store.rejected.read(), "fix_id", "reason") == [
        (3, "unknown_row"),
        (4, "unknown_kind"),
        (8, "unknown_column"),
    ]


def test_rejected_fix_is_applied_once_target_row_arrives(spark, tables, out):
    payroll = make_sheet_rows("payroll", {}, {"loaded_at": datetime(2024, 3, 1)})
    fixes = [make_fix(1, 1)]
    apply_payroll_fixes(spark, tables(payroll=payroll[:1], payroll_fixes=fixes), out)
    assert collect_sorted_rows(
        CorrectedPayroll(spark, out).rejected.read(), "reason"
    ) == [("unknown_row",)]
    corrected_df = apply_payroll_fixes(
        spark, tables(payroll=payroll, payroll_fixes=fixes), out
    )
    assert collect_sorted_rows(corrected_df, "row_id", "iban") == [
        (0, "ZZ1"),
        (1, "ZZ2"),
    ]
    assert CorrectedPayroll(spark, out).rejected.read().isEmpty()


@pytest.mark.parametrize("stop", ["payroll/batch=0+1-", "rejected_fixes"])
def test_fixes_resume_after_interruption(spark, awkward_dir, out, stop):
    with stopping_at(stop):
        apply_payroll_fixes(spark, awkward_dir, out)
    assert_matches_reference_sql(
        apply_payroll_fixes(spark, awkward_dir, out), "apply_payroll_fixes", awkward_dir
    )
    assert not CorrectedPayroll(spark, out).rejected.read().isEmpty()
