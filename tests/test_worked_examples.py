"""Test ties, nulls and boundaries against hand-computed results, independently of the reference SQL."""

from __future__ import annotations

import random
from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime, timedelta
from math import inf
from typing import NamedTuple

import pytest

from auditloom.catalog import discover_jobs
from tests.support.compare import assert_same_rows
from tests.support.tables import BLANK_ROW, make_sheet_rows, write_tables

JAN, FEB, MAR, APR, MAY, JUN = (date(2024, month, 1) for month in range(1, 7))
START = datetime(2024, 1, 1)
WEEK = timedelta(hours=168)
TICK = timedelta(microseconds=1)


class Example(NamedTuple):
    """A job's input tables and its expected output rows after applying the ``where`` filter."""

    tables: dict[str, list[dict]]
    expected: list[tuple]
    where: str = "true"


def sheet(name: str, columns: str, *rows: tuple | None) -> dict[str, list[dict]]:
    """Build a table of valid default rows, numbered from 0, overriding ``columns`` with the given values."""
    return {
        name: make_sheet_rows(
            name,
            *(row and dict(zip(columns.split(), row, strict=True)) for row in rows),
        )
    }


def day(number: float) -> datetime:
    return START + timedelta(days=number)


def suspected_double_payments() -> Example:
    rng = random.Random(0)
    fixed_rows = [
        (1, START, 5.0),
        (2, START, 5.0),
        (3, START + WEEK, 5.0),
        (3, START + WEEK + TICK, 5.0),
    ]
    fixed_rows += [(None, START, 5.0), (4, None, 5.0), (5, START, 0.0), (6, START, 0.0)]
    random_rows = [
        (rng.randrange(3), START + rng.randrange(8) * WEEK / 2, 9.0) for _ in range(40)
    ]
    expected = [(1, 1, 0), (2, 2, 0)]
    for row_id, (order, invoice_date, _) in enumerate(random_rows, len(fixed_rows)):
        matches = [
            (invoice_date - other_date, other_id)
            for other_id, (other_order, other_date, _) in enumerate(
                random_rows, len(fixed_rows)
            )
            if other_order != order
            and (other_date, other_id) < (invoice_date, row_id)
            and invoice_date - other_date <= WEEK
        ]
        expected += [(row_id, len(matches), min(matches)[1])] if matches else []
    return Example(
        sheet(
            "vendor_payments",
            "purchase_order invoice_date line_amount",
            *fixed_rows,
            *random_rows,
        ),
        expected,
    )


def delay_outlier_bounds() -> Example:
    # In group A, 10 is exactly three standard deviations from the mean. In B, it is farther once 10,000 is removed.
    delays = (
        [("A", n) for n in [0] * 9 + [10]]
        + [("B", n) for n in [0] * 10 + [10, 10_000]]
        + [("N/A", 4)]
    )
    rows = [(order, term, day(delay)) for order, (term, delay) in enumerate(delays)] + [
        (99, "C", None)
    ]
    return Example(
        sheet("vendor_payments", "purchase_order payt payment_date", *rows),
        [
            ("A", 10, 0, 10, 0, 10, 3.0),
            ("B", 12, 2, 10, 0, 0, 0.0),
            (None, 1, 0, 1, 4, 4, 0.0),
        ],
    )


def account_history() -> Example:
    rows = [
        (JAN, "A", day(9)),
        (JAN, "X", day(8)),
        (MAR, "X", day(9)),
        (MAR, "A", day(9)),
        (APR, "a", day(0)),
    ]
    rows += [(APR, "N/A", day(99)), (None, "X", day(0)), (JUN, "A", day(0))]
    return Example(
        sheet("payroll", "pay_period iban loaded_at", *rows),
        [
            (1, JAN, APR, "A", 2, False),
            (1, APR, JUN, "a", 1, False),
            (1, JUN, None, "A", 1, True),
        ],
    )


def compare_audit_runs() -> Example:
    rows = [(1, "A", "+1"), (1, "B", None), (2, "A", None), (2, "A", "+1")]
    fixes = [
        (1, "delete", None, None),
        (3, "set", "iban", "A"),
        (3, "set", "iban", "C"),
    ]
    fix_columns = (
        "fix_id",
        "row_id",
        "fix_kind",
        "target_column",
        "new_value",
        "fixed_at",
    )
    return Example(
        sheet("payroll", "empl_id iban phone_number", *rows)
        | {
            "payroll_fixes": [
                dict(zip(fix_columns, (n, *fix, START))) for n, fix in enumerate(fixes)
            ]
        },
        [(0, "HR10", "resolved"), (1, "HR3", "row_deleted"), (1, "HR10", "row_deleted")]
        + [
            (2, "HR3", "persisting"),
            (2, "HR10", "introduced"),
            (3, "HR10", "introduced"),
        ],
    )


def failure_rate_spikes() -> Example:
    daily_counts = {0: (3, 1), 28: (3, 3), 57: (4, 1), 58: (3, 3)}
    rows = [
        (day(n), None if i < failed else "Z030")
        for n, (total, failed) in daily_counts.items()
        for i in range(total)
    ]
    baselines = {
        0: (0, 0, False),
        28: (3, 1, False),
        57: (0, 0, False),
        58: (4, 1, True),
    }
    expected = [
        ("PR1", day(n).date(), *daily_counts[n], *baselines[n]) for n in daily_counts
    ]
    return Example(
        sheet("vendor_payments", "loaded_at payt", *rows), expected, "rule_id = 'PR1'"
    )


def value_drift() -> Example:
    rows = [
        (START, "A"),
        (day(31) - TICK, None),
        (day(31), "N/A"),
        *[(day(32), "a")] * 3,
        (day(95), "A"),
        (None, "A"),
    ]
    tables = sheet("vendor_payments", "invoice_date payt", *rows)
    return Example(tables, [("payt", FEB, 0.75, 1, 1)], "column_name = 'payt'")


def discover_dependencies() -> Example:
    rows = [
        (1, "A"),
        (1, "A"),
        (1, "B"),
        (1, "DNP"),
        (2, "A"),
        (None, "A"),
        (3, "NULL"),
    ]
    return Example(
        sheet("payroll", "empl_id iban phone_number", *((*row, None) for row in rows)),
        [("empl_id", "iban", 5, 2, 1, 2), ("iban", "empl_id", 5, 3, 1, 1)]
        + [(key, "phone_number", 0, 0, 0, 0) for key in ("empl_id", "iban")],
        "key_column IN ('empl_id', 'iban') AND value_column IN ('empl_id', 'iban', 'phone_number')",
    )


def gated_payroll_suites() -> Example:
    rows = [
        ("a", "A"),
        ("a", "B"),
        ("a", None),
        ("A", "A"),
        ("A", "B"),
        ("N/A", "C"),
        BLANK_ROW,
    ]
    return Example(
        sheet("payroll", "company_description iban", *rows),
        [
            ("a", 3, 1, None, "rows_failed"),
            ("A", 2, 0, 1, "accounts_failed"),
            (None, 2, 0, 0, "passed"),
        ],
    )


CONTRACT_COLUMNS = (
    "player_event_category_id player_contract_signing_date player_contract_end_date"
)
TWO_EVENTS = sheet(
    "sport_events",
    "event_start_date event_end_date",
    (day(31), day(33)),
    (day(60), day(60)),
)


def players_error_summary() -> Example:
    rows = [
        ("DNP", "2024-01-01", "DNP"),
        ("C1", "2024-01-01", "DNP"),
        ("C9", "2024-01-01", "2025-01-01"),
    ]
    return Example(
        sheet("players", CONTRACT_COLUMNS, *rows) | TWO_EVENTS,
        [
            ("players", "Missing event category ID", 1, 0),
            ("players", "Missing player contract end date", 2, 1),
            (
                "contracts",
                "Player contract dates does not fall within the event period.",
                3,
                2,
            ),
        ],
    )


def contract_cover_by_player() -> Example:
    rows = [
        ("C1", "2024-02-01", "2024-03-01"),
        ("C1", "2024-02-01 00:00:01", "2024-03-01"),
    ]
    rows += [("C1", "2020-01-01", "2021-01-01")]
    rows += [
        ("C1", "1/1/2024", "2025-01-01"),
        ("c1", "x", "x"),
        ("C1", "DNP", "x"),
        ("DNP", "x", "x"),
    ]
    return Example(
        sheet("players", CONTRACT_COLUMNS, *rows) | TWO_EVENTS,
        [
            (0, 2, 0, None, "covered"),
            (1, 2, 1, day(31), "partly_covered"),
            (2, 2, 2, day(31), "uncovered"),
        ]
        + [(3, 2, 2, day(31), "unreadable_contract"), (4, 0, 0, None, "no_event")],
    )


def segment_prompts() -> Example:
    def build_expected_prompt(*lines: str) -> tuple[str, str]:
        summary = "\n".join(lines)
        return (
            "You are an experienced data analyst.",
            f"Analyze the data in {summary} to generate key insights.",
        )

    multiple_accounts_error = "One employee cannot have more than one account.: 1"
    return Example(
        sheet(
            "payroll",
            "company_description iban",
            ("Club", "A"),
            ("Club", None),
            ("N/A", "B"),
        )
        | sheet("trial_balance", "company_code", (1009,), (1010,))
        | sheet("vendor_payments", "payt", (None,), (None,)),
        [
            (
                "payroll",
                "Club",
                *build_expected_prompt(
                    "IBAN should not be empty.: 1", multiple_accounts_error
                ),
            ),
            ("payroll", None, *build_expected_prompt(multiple_accounts_error)),
            (
                "trial_balance",
                "1009",
                *build_expected_prompt("Company code cannot be less than 1010: 1"),
            ),
            (
                "vendor_payments",
                "Vendor",
                *build_expected_prompt(
                    "Payment terms of a purchase order cannot be blank.: 1"
                ),
            ),
        ],
    )


def assign_row_ids() -> Example:
    lines = [
        (10, 2, "x"),
        (9, 10, " "),
        (9, 3, ""),
        (9, 2, "x"),
        (9, 1, "header"),
        (8, 1, "header"),
    ]
    exports = [dict(zip(("file_id", "line_no", "line_text"), line)) for line in lines]
    return Example(
        {"ledger_exports": exports}, [(9, 2, 0, 0), (9, 10, 1, 1), (10, 2, 0, 2)]
    )


def infer_column_types() -> Example:
    rows = [
        ("+7", "9223372036854775808", "2024-02-29", " 1", None),
        ("DNP", "1", "2024-01-01 23:59:59", "1", "N/A"),
    ]
    return Example(
        sheet(
            "players",
            "player_age player_bmi player_dob player_height_cm player_team",
            *rows,
        ),
        [
            ("players", "player_age", 1, 1, 1, 1, 0, "bigint", "string"),
            ("players", "player_bmi", 0, 2, 1, 2, 0, "double", "double"),
            ("players", "player_dob", 0, 2, 0, 0, 2, "timestamp", "timestamp"),
            ("players", "player_height_cm", 0, 2, 1, 1, 0, "string", "string"),
            ("players", "player_team", 0, 0, 0, 0, 0, "string", "string"),
        ],
        "column_name RLIKE '^player_(age|bmi|dob|height_cm|team)$'",
    )


def ledger_failure_cases() -> Example:
    return Example(
        sheet(
            "trial_balance",
            "company_code starting_balance debit_balance",
            BLANK_ROW,
            (1009, -1, None),
            (1010, 0, 0.0),
        ),
        [
            (0, 1, "FI1", "Company code cannot be less than 1010"),
            (1, 1, "FI3", "Starting balance cannot be less than or greater than 0."),
            (3, None, "FI2", "Company code cannot be NULL"),
            (4, None, "FI4", "Starting balance cannot be null"),
        ],
        "NOT (rule_id = 'NN4' AND sno = 2)",
    )


def employees_with_several_accounts() -> Example:
    rows = [
        (1, "a"),
        (1, None),
        (1, "A"),
        (1, "A"),
        (2, "A"),
        (2, "A"),
        (2, "N/A"),
        (None, "A"),
        (None, "B"),
    ]
    return Example(
        sheet("payroll", "empl_id iban", *rows), [(1, 2, ["A", "a"], [0, 1, 2, 3])]
    )


def payment_term_readings() -> Example:
    rows = [
        ("Z120", day(20)),
        ("Z120", day(20)),
        ("Z120", day(21) - TICK),
        ("Z120", day(21)),
        ("Z120", day(19)),
    ]
    return Example(
        sheet(
            "vendor_payments",
            "payt payment_date",
            *rows,
            ("Z120", None),
            ("", START),
            ("CASH", START),
        ),
        [
            (2024, "Z120", 5, 1, 2, 3, 2),
            (2024, None, 1, 0, 1, 0, 0),
            (2024, "CASH", 1, 1, 0, 1, 1),
        ],
    )


def quality_scorecard() -> Example:
    return Example(
        sheet("vendor_payments", "payt loaded_at", (None, day(31)), (None, day(0)))
        | sheet("players", "loaded_at", (day(31) - TICK,), BLANK_ROW),
        [
            ("vendor_payments", "2024-02", 1, 1, 0.0),
            ("vendor_payments", "all", 1, 1, 0.0),
        ]
        + [
            ("players", "2024-01", 1, 0, 1.0),
            ("players", "2024-02", 1, 0, 1.0),
            ("players", "all", 2, 0, 1.0),
        ]
        + [
            ("all", "2024-01", 1, 0, 1.0),
            ("all", "2024-02", 2, 1, 0.5),
            ("all", "all", 3, 1, 2 / 3),
        ],
    )


def value_shapes() -> Example:
    return Example(
        sheet("payroll", "iban", ("N/A",), ("Zz 12",), ("Ab 00",), ("é٣\n",)),
        [("iban", "Aa 99", 2, 1, 2 / 3), ("iban", "é#\n", 1, 3, 1 / 3)],
        "column_name = 'iban'",
    )


def salary_gap_causes() -> Example:
    gross_salaries = [1100.0, None, inf, 1100 + 1 / 256, 1100.5, 1101.0, 1050.0]
    return Example(
        sheet(
            "payroll",
            "gross_salary over_time match_fee",
            *((salary, 50.0, 50.0) for salary in gross_salaries),
            BLANK_ROW,
        ),
        [
            (1, None, "missing_amount", None),
            (2, None, "missing_amount", None),
            (3, 1 / 256, "float_noise", None),
        ]
        + [
            (4, 0.5, "rounding", None),
            (5, 1.0, "unexplained", None),
            (6, -50.0, "component_left_out", "over_time"),
        ],
    )


def translation_conflicts() -> Example:
    rows = [
        ("Judo", "ب"),
        ("Judo", "أ"),
        ("Judo", "DNP"),
        ("Judo", None),
        ("judo", "ت"),
        ("DNP", "ب"),
        ("DNP", "أ"),
    ]
    return Example(
        sheet("players", "player_sport_en player_sport_ar", *rows),
        [(0, "sport", "Judo", "ب", "أ", 0.5)],
    )


def duplicate_payment_groups() -> Example:
    rows = [
        (1, 0, None),
        (1, 0, "N/A"),
        (2, 0, "Kit"),
        (2, 0, "kit"),
        (3, 0, "Kit"),
        (3, 1, "Kit"),
        (4, 0, "Kit"),
    ]
    payments = [
        (order, day(invoice_day), day(invoice_day + 5), item)
        for order, invoice_day, item in rows
    ]
    return Example(
        sheet(
            "vendor_payments",
            "purchase_order invoice_date payment_date item_text",
            *payments,
        ),
        [
            (0, 2, 1, 1, "copies"),
            (2, 2, 2, 1, "invoice_lines"),
            (4, 2, 2, 2, "separate_invoices"),
        ],
    )


def linked_employee_groups() -> Example:
    rows = [
        (5, "zz 1", "a"),
        (3, "ZZ1", "7"),
        (4, "ZZ2", "7"),
        (6, "7", "DNP"),
        (7, "ZZ3", "DNP"),
        (None, "ZZ3", "7"),
    ]
    return Example(
        sheet("payroll", "empl_id iban emirates_id", *rows),
        [(3, 3, 3), (4, 3, 3), (5, 3, 3)],
    )


def vendor_name_groups() -> Example:
    linked_names = ["Abcd-efgh", "abcdefgx", "abcdefgxy"]
    unmatched_names = ["abcdefg", "abcdefx", "!", "?"]
    return Example(
        sheet(
            "vendor_payments",
            "name_1",
            *(
                (name,)
                for name in [*linked_names, *linked_names[1:], *unmatched_names, "N/A"]
            ),
        ),
        [(name, count, "abcdefgx", 3) for name, count in zip(linked_names, (1, 2, 2))]
        + [(name, 1, name, 1) for name in unmatched_names],
    )


def player_field_conflicts() -> Example:
    rows = [
        ("200", "20.5"),
        ("200", "20.51"),
        ("2.00", "20"),
        ("0", "20"),
        ("DNP", "20"),
    ]
    return Example(
        sheet(
            "players",
            "player_height_cm player_bmi player_weight_kg",
            *((*row, "80") for row in rows),
        ),
        [
            (row_id, "BMI", "BMI does not follow from height and weight")
            for row_id in (1, 2)
        ],
    )


def placeholder_lookalikes() -> Example:
    values = ["DNP", "d.n.p.", "d.n.p.", "N/A", " ", "none", "nonesuch"]
    expected_matches = [
        ("d.n.p.", "placeholder", 2, 1),
        (" ", "missing", 1, 4),
        ("none", "missing", 1, 5),
    ]
    return Example(
        sheet("players", "player_team", *((value,) for value in values)),
        [("players", "player_team", *row) for row in expected_matches],
    )


def missing_ledger_submissions() -> Example:
    rows = [(1, JAN), (1, APR), (1, APR), (2, MAY), (2, JUN), (None, FEB), (3, None)]
    return Example(
        sheet("trial_balance", "company_code fiscal_period", *rows),
        [(1, FEB, MAR, 2, True), (1, MAY, JUN, 2, False)],
    )


EXAMPLES = {
    name: build_example()
    for name, build_example in list(globals().items())
    if name in discover_jobs()
}


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    """Run the selected jobs concurrently, since a single job leaves most cores idle."""
    base_dir = tmp_path_factory.mktemp("examples")
    job_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    ]

    def run_job(name: str) -> list:
        data_dir = write_tables(base_dir / name, **EXAMPLES[name].tables)
        return (
            discover_jobs()[name](spark, data_dir)
            .filter(EXAMPLES[name].where)
            .collect()
        )

    with ThreadPoolExecutor(6) as pool:
        return {name: pool.submit(run_job, name) for name in job_names}


@pytest.mark.parametrize("name", EXAMPLES)
def test_job_output_matches_hand_computed_result(results, name):
    assert_same_rows(results[name].result(), EXAMPLES[name].expected)
