"""Cross-field consistency checks for player registrations.

A rule applies only when all of its inputs can be parsed. The player audit handles missing values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, try_divide

from auditloom.functions.cells import read_double, read_timestamp
from auditloom.functions.dates import elapsed_days
from auditloom.operators.frames import project
from auditloom.operators.rules import Suite, custom_row_rule
from auditloom.operators.validation import row_failures
from auditloom.plans.players.contracts import EXPIRES, SIGNED
from auditloom.session import built_once
from auditloom.sources.sheets import PLAYERS
from auditloom.sources.tables import read_sheet

# Allowed difference between stated and derived values, since stated values are rounded on entry.
BMI_TOLERANCE = 0.5
DURATION_TOLERANCE_YEARS = 0.5


def extract_stated_and_derived_values(players: DataFrame) -> DataFrame:
    """Return each registration's stated and derived values, with nulls for unparseable inputs."""
    height_m = read_double("player_height_cm") / 100
    signed_at = read_timestamp(SIGNED)
    columns = {
        "row_id": "row_id",
        "stated_bmi": read_double("player_bmi"),
        "bmi": try_divide(read_double("player_weight_kg"), height_m * height_m),
        "stated_years": read_double("player_contract_duration_in_years"),
        "years": elapsed_days(signed_at, read_timestamp(EXPIRES)) / 365.25,
        "days_old_at_signing": elapsed_days(read_timestamp("player_dob"), signed_at),
    }
    return project(players, columns)


@built_once
def consistency_suite() -> Suite:
    """Build the rule suite for the output of :func:`extract_stated_and_derived_values`."""
    bmi_mismatch = expr("abs(stated_bmi - bmi)") > BMI_TOLERANCE
    duration_mismatch = expr("abs(stated_years - years)") > DURATION_TOLERANCE_YEARS
    rules = [
        custom_row_rule(
            "BMI", bmi_mismatch, "BMI does not follow from height and weight"
        ),
        custom_row_rule(
            "DURATION",
            duration_mismatch,
            "Contract duration does not follow from its dates",
        ),
        custom_row_rule("ENDS", "years < 0", "Contract ends before it is signed"),
        custom_row_rule(
            "BORN",
            "days_old_at_signing < 0",
            "Contract is signed before the player is born",
        ),
    ]
    return Suite("player consistency", rules)


def player_field_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find registrations with inconsistent fields, such as a height entered in metres."""
    values = extract_stated_and_derived_values(read_sheet(spark, data_dir, PLAYERS))
    return row_failures(values, consistency_suite()).drop("rule_no")
