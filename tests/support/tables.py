"""Builders for small input tables. All names, numbers and accounts are synthetic test data."""

from __future__ import annotations

from datetime import date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from auditloom.sources.sheets import PLAYERS, SALARY_COMPONENTS, SHEETS

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "binary": pa.binary(),
    "date": pa.date32(),
    "double": pa.float64(),
    "int": pa.int32(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}


def _parse_schema(ddl: str) -> dict[str, str]:
    return dict(column.split() for column in ddl.split(", "))


TABLE_SCHEMAS = {
    **{
        name: {"row_id": "bigint", **sheet.types, "loaded_at": "timestamp_ntz"}
        for name, sheet in SHEETS.items()
    },
    "workbooks": _parse_schema(
        "file_id bigint, file_name string, subject string, loaded_at timestamp_ntz, file_bytes binary"
    ),
    "ledger_exports": _parse_schema("file_id bigint, line_no bigint, line_text string"),
    "payroll_fixes": _parse_schema(
        "fix_id bigint, row_id bigint, fix_kind string, target_column string, new_value string, "
        "fixed_at timestamp_ntz"
    ),
    "model_replies": _parse_schema(
        "reply_id bigint, request_id bigint, subject string, received_at timestamp_ntz, "
        "http_status int, reply_body string"
    ),
    "declared_rules": _parse_schema(
        "rule_id bigint, target_table string, kind string, target_column string, argument string, "
        "when_column string, when_value string, message string"
    ),
}

# One row per sheet that passes every validation rule.
VALID_ROWS = {
    "sport_events": {
        "event_category_id": "C1",
        "event_name": "Spring Cup",
        "event_category": "Judo",
        "event_type": "Cup",
        "event_venue": "Hall",
        "event_age_group": "U18",
        "emiratis_winner": "Yes",
        "event_start_date": datetime(2024, 3, 1),
        "event_end_date": datetime(2024, 3, 5),
        "gold_medals": "1",
        "silver_medals": "0",
        "bronze_medals": "0",
        "no_medals": "3",
    },
    "payroll": {
        "empl_id": 1,
        "company_description": "Club",
        "pay_period": date(2024, 1, 1),
        **dict.fromkeys(SALARY_COMPONENTS, 0.0),
        "basic_salary": 1000.0,
        "gross_salary": 1000.0,
        "emirates_id": "000-1",
        "phone_number": "+999-1",
        "email_address": "one@staff.example",
        "bank_bankname": "Bank",
        "iban": "ZZ1",
        "date_of_birith": "1990-01-31",
        "joining_date": "2020-01-31",
        "national_expiry_date": "2030-01-31",
    },
    "players": {
        **dict.fromkeys(PLAYERS.columns, "given"),
        "player_event_category_id": "C1",
        "player_contract_signing_date": "2024-01-01",
        "player_contract_end_date": "2024-12-31",
    },
    "trial_balance": {
        "company_code": 1010,
        "account_type": "Asset",
        "starting_balance": 0,
        "debit_balance": 0.0,
        "credit_balance": 0.0,
        "ending_balance": 0.0,
        "fiscal_period": date(2024, 1, 1),
        "gl_account": 100,
        "account_name": "Cash",
    },
    "vendor_payments": {
        "purchase_requisition": 1,
        "purchase_order": 2,
        "name_1": "Vendor",
        "invoice_date": datetime(2024, 1, 1),
        "payment_date": datetime(2024, 1, 11),
        "payt": "Z030",
        "payment_year": 2024,
        "line_amount": 10.0,
        "item_text": "Kit",
    },
}

BLANK_ROW = None


def make_sheet_rows(name: str, *overrides: dict | None) -> list[dict]:
    """Apply each override to the sheet's valid row, numbering rows from 0. `BLANK_ROW` produces a blank row."""
    return [
        {"row_id": row_id, "loaded_at": datetime(2024, 2, 1)}
        | ({} if override is BLANK_ROW else VALID_ROWS[name] | override)
        for row_id, override in enumerate(overrides)
    ]


def make_arrow_table(name: str, rows: list[dict]) -> pa.Table:
    schema = pa.schema(
        {
            column: _ARROW_TYPES[data_type]
            for column, data_type in TABLE_SCHEMAS[name].items()
        }
    )
    return pa.Table.from_pylist(rows, schema)


def write_tables(data_dir: Path, **tables: list[dict] | pa.Table) -> str:
    """Write all input tables to `data_dir` as Parquet. Omitted tables are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name in TABLE_SCHEMAS:
        rows = tables.get(name, [])
        table = rows if isinstance(rows, pa.Table) else make_arrow_table(name, rows)
        pq.write_table(table, data_dir / f"{name}.parquet")
    return str(data_dir)
