"""Edge case tests for each built-in rule, with manually derived expected results."""

from __future__ import annotations

from collections import defaultdict
from datetime import datetime, timedelta
from math import nan

import pytest

from auditloom.operators.validation import row_failures
from auditloom.plans.overview.audits import SHEET_AUDITS
from auditloom.plans.payments.audit import audit_vendor_payments
from auditloom.plans.players.contracts import audit_player_contracts
from auditloom.sources.sheets import MEDAL_COLUMNS, SHEETS
from auditloom.sources.tables import read_sheet
from tests.support.compare import collect_sorted_rows
from tests.support.tables import BLANK_ROW, make_sheet_rows

CONTROL_ACCOUNTS = "Other System/Control Accounts"


def paid_after(**delay):
    return {"payment_date": datetime(2024, 1, 1) + timedelta(**delay)}


EDGE_CASES = {
    "sport_events": [
        ({}, ""),
        (BLANK_ROW, ""),
        ({"event_name": "DNP"}, "EV1"),
        ({"event_name": None, "event_type": "dnp", "event_venue": "DNP "}, ""),
        ({"event_start_date": None}, ""),
        ({"event_start_date": None, "event_end_date": None}, "EV7"),
        (dict.fromkeys(MEDAL_COLUMNS, "0"), "EV8"),
        ({"gold_medals": "-3.0"}, "EV8"),
        (dict.fromkeys(MEDAL_COLUMNS, "DNP"), "EV9"),
        (dict.fromkeys(MEDAL_COLUMNS, "0") | {"gold_medals": "DNP"}, ""),
    ],
    "payroll": [
        ({}, ""),
        (BLANK_ROW, ""),
        ({"match_fee": None, "gross_salary": None}, "HR1"),
        ({"match_fee": nan, "gross_salary": nan}, "HR1"),
        ({"basic_salary": 0.1, "housing_allowance": 0.2, "gross_salary": 0.3}, "HR1"),
        ({"iban": "N/A", "joining_date": None}, "HR6 HR8"),
        ({"emirates_id": " ", "phone_number": "DNP", "email_address": ""}, "HR4"),
        ({"date_of_birith": "2024-13-45", "joining_date": "٢٠٢٤-٠١-٠١"}, ""),
        ({"date_of_birith": "2024-01-05\n", "joining_date": "2024-01-05\n\n"}, "HR8"),
        ({"national_expiry_date": "2030-1-5"}, "HR9"),
        ({"empl_id": 2, "iban": "ZZ1"}, "HR10"),
        ({"empl_id": 2, "iban": "zz1"}, "HR10"),
        ({"empl_id": 2, "iban": None}, "HR6 HR10"),
        ({"empl_id": None, "iban": "ZZ1"}, ""),
        ({"empl_id": None, "iban": "ZZ2"}, ""),
    ],
    "players": [
        (BLANK_ROW, ""),
        ({"player_gender": "DNP", "player_age": None, "player_bmi": "DNP"}, "PL2 PL15"),
        ({"player_event_category_id": "DNP", "player_notes_en": "DNP"}, "PL1 PL23"),
    ],
    "trial_balance": [
        ({"company_code": 1010}, ""),
        (BLANK_ROW, ""),
        ({"company_code": 1009, "starting_balance": -1}, "FI1 FI3"),
        ({"company_code": None}, "FI1 NN1"),
        ({"credit_balance": -5.0}, "FI5"),
        ({"credit_balance": None}, "NN5"),
        ({"account_type": "Equity", "debit_balance": nan}, "NN4"),
        ({"account_type": "asset", "credit_balance": -5.0}, ""),
        ({"account_type": CONTROL_ACCOUNTS, "ending_balance": -1.0}, "FI11"),
        ({"account_type": CONTROL_ACCOUNTS, "ending_balance": -0.0}, ""),
    ],
    "vendor_payments": [
        (paid_after(days=30), "PR3"),
        (paid_after(days=30, hours=23), "PR3"),
        (paid_after(days=90), ""),
        ({"payment_date": None}, ""),
        ({"payt": None} | paid_after(hours=1), "PR1 PR3"),
        ({"payt": "CASH"} | paid_after(days=0), ""),
        (BLANK_ROW, "PR1 PR2"),
    ],
}


@pytest.mark.parametrize("name", EDGE_CASES)
def test_rule_edge_cases(spark, tables, name):
    overrides, expected = zip(*EDGE_CASES[name])
    audit = SHEET_AUDITS[SHEETS[name]]
    df = read_sheet(
        spark, tables(**{name: make_sheet_rows(name, *overrides)}), SHEETS[name]
    )
    failed_rules_by_row = defaultdict(list)
    for row_id, _, rule_id, _ in collect_sorted_rows(
        row_failures(audit.units(df), audit.suite())
    ):
        failed_rules_by_row[row_id].append(rule_id)
    assert (
        tuple(" ".join(failed_rules_by_row[row_id]) for row_id in range(len(overrides)))
        == expected
    )


def test_player_contract_edge_cases(spark, tables):
    signing_date_col = "player_contract_signing_date"
    end_date_col = "player_contract_end_date"
    players = make_sheet_rows(
        "players",
        {signing_date_col: "2024-03-01", end_date_col: "2024-03-05"},
        {signing_date_col: "2024-03-01 00:00:01"},
        {signing_date_col: "DNP"},
        {end_date_col: "DNP"},
        {"player_event_category_id": "DNP"},
        {"player_event_category_id": "no such category"},
        {"player_event_category_id": "N/A"},
        BLANK_ROW,
    )
    events = make_sheet_rows(
        "sport_events",
        {},
        {"event_category_id": None},
        BLANK_ROW,
        {"event_category_id": "DNP"},
    )
    report_df = audit_player_contracts(
        spark, tables(players=players, sport_events=events)
    )
    assert [
        (*ids, error is None) for *ids, error in collect_sorted_rows(report_df)
    ] == [
        (0, 0, 0, True),
        (1, 1, 0, False),
        (3, 3, 0, False),
        (4, 5, None, False),
        (5, 6, 1, True),
        (6, 6, 2, False),
        (7, 7, 1, False),
        (8, 7, 2, True),
    ]


@pytest.mark.parametrize(
    ("reading", "flagged"),
    [("as_written", [3]), ("exact_day", [0, 1, 4, 5]), ("late", [4, 5])],
)
def test_payments_are_deduplicated_by_exact_delay_and_flagged_per_term_reading(
    spark, tables, reading, flagged
):
    delays = [paid_after(hours=hours) for hours in (25, 26, 25, 30 * 24, 31 * 24)]
    lines = make_sheet_rows("vendor_payments", *delays, {"payment_date": None})
    report = collect_sorted_rows(
        audit_vendor_payments(
            spark, tables(vendor_payments=lines), term_reading=reading
        )
    )
    assert [row[:3] for row in report] == [
        (0, 0, 1),
        (1, 1, 1),
        (3, 2, 30),
        (4, 3, 31),
        (5, 4, None),
    ]
    assert [row[0] for row in report if row[4] == "PR3"] == flagged
