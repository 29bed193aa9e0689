"""Regular and hot payment keys use different aggregation paths but produce the same result."""

from __future__ import annotations

import re
from datetime import datetime

import pytest

from auditloom.operators import joins
from auditloom.plans.payments.duplicates import duplicate_payment_groups
from tests.support.compare import collect_sorted_rows
from tests.support.tables import BLANK_ROW, make_sheet_rows


def test_unskewed_payments_are_shuffled_once(spark, sample_dir, capsys):
    groups_df = duplicate_payment_groups(spark, sample_dir)
    assert groups_df.collect()
    groups_df.explain()
    final_plan = capsys.readouterr().out.partition("== Initial Plan ==")[0]
    assert re.findall(r"Exchange hashpartitioning\((?!_key_hash)(\w+)", final_plan) == [
        "purchase_requisition"
    ]


def test_split_hot_keys_isolates_all_rows_of_hot_key(spark, monkeypatch):
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 3)
    hot_df, regular_df = joins.split_hot_keys(
        spark.range(7).selectExpr("id", "if(id < 4, NULL, 1) AS key"), ["key"]
    )
    assert collect_sorted_rows(hot_df) == [(n, None) for n in range(4)]
    assert collect_sorted_rows(regular_df) == [(n, 1) for n in range(4, 7)]


@pytest.mark.parametrize(
    ("busy_above", "most_busy"),
    [(100, 10), (1, 10), (1, 2)],
    ids=["none", "all", "some"],
)
def test_edge_case_counts_are_independent_of_hot_key_thresholds(
    spark, tables, monkeypatch, busy_above, most_busy
):
    monkeypatch.setattr(joins, "ROWS_PER_SALT", busy_above)
    monkeypatch.setattr(joins, "MAX_BUSY_KEYS", most_busy)
    next_day_dates = {
        "invoice_date": datetime(2024, 1, 2),
        "payment_date": datetime(2024, 1, 12),
    }
    null_dates = [
        {"invoice_date": None},
        {"payment_date": None},
        {"invoice_date": None, "payment_date": None},
    ]
    lines = make_sheet_rows(
        "vendor_payments",
        *({}, next_day_dates, {}, {"line_amount": 5.0}),
        *(BLANK_ROW, BLANK_ROW),
        *(
            {"purchase_order": 3, "line_amount": amount}
            for amount in (0.0, -0.0, None, float("nan"))
        ),
        *(
            {"purchase_order": 4, "item_text": text}
            for text in ("x" * 99, "x" * 99 + "y", "N/A", None)
        ),
        *({"purchase_order": None} | dates for dates in (*null_dates, null_dates[-1])),
        *({"purchase_order": order} for order in (5, 6)),
    )
    assert collect_sorted_rows(
        duplicate_payment_groups(spark, tables(vendor_payments=[*lines, lines[-1]]))
    ) == [
        (0, 4, 3, 2, "separate_invoices"),
        (4, 2, 1, 1, "copies"),
        (6, 4, 2, 1, "invoice_lines"),
        (10, 4, 3, 1, "invoice_lines"),
        (14, 4, 3, 3, "separate_invoices"),
        (19, 2, 1, 1, "copies"),
    ]
