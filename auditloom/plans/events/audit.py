"""Audit event records for missing names, classifications, venues, dates and results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from auditloom.operators.checks import (
    not_all_null,
    not_all_sentinel,
    not_sentinel,
    sum_not_zero,
)
from auditloom.operators.ordering import sort_failures
from auditloom.operators.prompts import INSIGHTS_PROMPT_TEMPLATE
from auditloom.operators.rules import Rule, Suite
from auditloom.operators.summaries import number_summary
from auditloom.plans.audit import SheetAudit
from auditloom.session import built_once
from auditloom.sources.sheets import MEDAL_COLUMNS, SPORT_EVENTS

EVENT_DATES = ("event_start_date", "event_end_date")


@built_once
def event_suite() -> Suite:
    """Build the event rule suite. The last two rules share an error message."""
    rules = [
        Rule("EV1", "Missing event name", not_sentinel("event_name")),
        Rule("EV2", "Missing event category", not_sentinel("event_category")),
        Rule("EV3", "Missing event type", not_sentinel("event_type")),
        Rule("EV4", "Missing event venue", not_sentinel("event_venue")),
        Rule("EV5", "Missing event age group", not_sentinel("event_age_group")),
        Rule("EV6", "Missing event Emirati winners", not_sentinel("emiratis_winner")),
        Rule("EV7", "Missing event start and end dates", not_all_null(EVENT_DATES)),
        Rule("EV8", "Missing medal information", sum_not_zero(MEDAL_COLUMNS)),
        Rule("EV9", "Missing medal information", not_all_sentinel(MEDAL_COLUMNS)),
    ]
    return Suite("events", rules, blank_columns=SPORT_EVENTS.columns)


class EventAudit(SheetAudit):
    """Completeness audit that reports every event with all of its errors."""

    name = "audit_events"
    needs = {
        SPORT_EVENTS: [
            name for name in SPORT_EVENTS.columns if name != "event_category_id"
        ]
    }
    prompt = INSIGHTS_PROMPT_TEMPLATE

    def suite(self) -> Suite:
        return event_suite()

    def report(self, events_df: DataFrame) -> DataFrame:
        return sort_failures(self.findings(events_df), like=events_df)


EVENT_AUDIT = EventAudit()


def audit_events(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Audit event records for completeness and write a report of every record and its errors.

    Returns one row per input row and failed rule; passing rows appear once, with nulls. ``sno`` is a
    zero-based row number, ordered by input row and then by rule.
    """
    report_df = EVENT_AUDIT.run(spark, data_dir, output_dir).report
    return report_df.select("sno", "row_id", "rule_id", "error")


def events_error_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count failing event rows per error message, numbered in message order for charting."""
    return number_summary(
        EVENT_AUDIT.summary(*EVENT_AUDIT.read(spark, data_dir)), ["error"]
    )
