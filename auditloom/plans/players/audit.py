"""Audit player registrations for fields that contain the placeholder value."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from auditloom.operators.checks import not_sentinel
from auditloom.operators.prompts import INSIGHTS_PROMPT_TEMPLATE
from auditloom.operators.rules import Rule, Suite
from auditloom.plans.audit import SheetAudit
from auditloom.session import built_once
from auditloom.sources.sheets import PLAYERS

# Error message for a placeholder in each column. Rules are numbered PL1, PL2, ... in this order.
MESSAGES = {
    "player_event_category_id": "Missing event category ID",
    "player_gender": "Missing player gender",
    "player_nationality": "Missing player nationality",
    "player_emirates_id": "Missing player Emirates ID",
    "player_residence": "Missing player residence",
    "player_dob": "Missing player date of birth",
    "player_age": "Missing player age",
    "player_classification_ar": "Missing player classification (in Arabic)",
    "player_classification_en": "Missing player classification (in English)",
    "player_sport_ar": "Missing player sport (in Arabic)",
    "player_sport_en": "Missing player sport (in English)",
    "player_team": "Missing player team",
    "player_height_cm": "Missing player height",
    "player_weight_kg": "Missing player weight",
    "player_bmi": "Missing player BMI",
    "player_social_status": "Missing player social status",
    "player_position": "Missing player position",
    "player_contract_signing_date": "Missing player contract sign date",
    "player_contract_end_date": "Missing player contract end date",
    "player_contract_duration_in_years": "Missing player contract duration",
    "player_in_national_squad": "Missing player in national squad",
    "player_notes_ar": "Missing player notes (in Arabic)",
    "player_notes_en": "Missing player notes (in English)",
}


@built_once
def player_suite() -> Suite:
    numbered_messages = enumerate(MESSAGES.items(), 1)
    rules = [
        Rule(f"PL{n}", message, not_sentinel(column))
        for n, (column, message) in numbered_messages
    ]
    return Suite("players", rules)


class PlayerAudit(SheetAudit):
    """Audit that reports every registration with all of its errors."""

    name = "audit_players"
    needs = {PLAYERS: PLAYERS.columns}
    prompt = INSIGHTS_PROMPT_TEMPLATE

    def suite(self) -> Suite:
        return player_suite()


PLAYER_AUDIT = PlayerAudit()


def audit_players(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Audit registrations for placeholders and write a report of every row with all of its errors.

    Returns one record per row and failed rule. A passing row appears once, with a null rule and error.
    """
    return PLAYER_AUDIT.run(spark, data_dir, output_dir).report.select(
        "row_id", "rule_id", "error"
    )
