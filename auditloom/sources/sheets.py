"""Expected schemas of the five business tables, or sheets.

Besides its business columns, a stored sheet has a unique ``row_id`` and an ingestion timestamp,
``loaded_at``. Columns that can contain the placeholder are strings, regardless of their logical type.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass


@dataclass(frozen=True, eq=False)
class Sheet:
    """A table's name and the SQL type of each business column, in table order."""

    name: str
    types: Mapping[str, str]

    @property
    def columns(self) -> tuple[str, ...]:
        return tuple(self.types)

    def columns_of(self, *types: str) -> list[str]:
        return [name for name, data_type in self.types.items() if data_type in types]


def _columns_of_type(data_type: str, *names: str) -> dict[str, str]:
    return dict.fromkeys(names, data_type)


MEDAL_COLUMNS = ("gold_medals", "silver_medals", "bronze_medals", "no_medals")

SPORT_EVENTS = Sheet(
    "sport_events",
    {
        **_columns_of_type(
            "string", "event_category_id", "event_name", "event_category", "event_type"
        ),
        **_columns_of_type(
            "string", "event_venue", "event_age_group", "emiratis_winner"
        ),
        **_columns_of_type("timestamp_ntz", "event_start_date", "event_end_date"),
        **_columns_of_type("string", *MEDAL_COLUMNS),
    },
)

# Components of the gross salary, in summation order.
SALARY_COMPONENTS = (
    "basic_salary",
    "housing_allowance",
    "social_allowance",
    "living_allowance",
    "transportation_allowance",
    "supplementary_allowance",
    "kids_allowance",
    "ticket_allowance",
    "telephone_allowance",
    "other_allowance",
    "over_time",
    "supervisory_allowance",
    "language_allowance",
    "union_allowance",
    "placement_allowance",
    "gratification",
    "deputation_allowance",
    "monthly_reward",
    "consolidate_allowance",
    "acting_allowance",
    "match_fee",
    "basic_salary_part_timer",
)

CONTACT_COLUMNS = (
    "emirates_id",
    "phone_number",
    "email_address",
    "bank_bankname",
    "iban",
)

# The misspelling in "date_of_birith" comes from the source system.
PAYROLL_DATE_COLUMNS = ("date_of_birith", "joining_date", "national_expiry_date")

PAYROLL = Sheet(
    "payroll",
    {
        "empl_id": "bigint",
        "company_description": "string",
        "pay_period": "date",
        **_columns_of_type("double", *SALARY_COMPONENTS, "gross_salary"),
        **_columns_of_type("string", *CONTACT_COLUMNS, *PAYROLL_DATE_COLUMNS),
    },
)

PLAYERS = Sheet(
    "players",
    _columns_of_type(
        "string",
        "player_event_category_id",
        "player_gender",
        "player_nationality",
        "player_emirates_id",
        "player_residence",
        "player_dob",
        "player_age",
        "player_classification_ar",
        "player_classification_en",
        "player_sport_ar",
        "player_sport_en",
        "player_team",
        "player_height_cm",
        "player_weight_kg",
        "player_bmi",
        "player_social_status",
        "player_position",
        "player_contract_signing_date",
        "player_contract_end_date",
        "player_contract_duration_in_years",
        "player_in_national_squad",
        "player_notes_ar",
        "player_notes_en",
    ),
)

TRIAL_BALANCE = Sheet(
    "trial_balance",
    {
        "company_code": "bigint",
        "account_type": "string",
        "starting_balance": "bigint",
        **_columns_of_type(
            "double", "debit_balance", "credit_balance", "ending_balance"
        ),
        "fiscal_period": "date",
        "gl_account": "bigint",
        "account_name": "string",
    },
)

VENDOR_PAYMENTS = Sheet(
    "vendor_payments",
    {
        **_columns_of_type("bigint", "purchase_requisition", "purchase_order"),
        "name_1": "string",
        **_columns_of_type("timestamp_ntz", "invoice_date", "payment_date"),
        "payt": "string",
        "payment_year": "bigint",
        "line_amount": "double",
        "item_text": "string",
    },
)

SHEETS = {
    sheet.name: sheet
    for sheet in (SPORT_EVENTS, PAYROLL, PLAYERS, TRIAL_BALANCE, VENDOR_PAYMENTS)
}
