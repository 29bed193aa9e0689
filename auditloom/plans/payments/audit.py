"""Vendor payment audit: deduplicates invoice lines into payments, then validates them."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import min_by

from auditloom.functions.cells import numeric_suffix
from auditloom.functions.dates import elapsed_micros, micros_to_days
from auditloom.operators.checks import compare_columns, not_null
from auditloom.operators.keys import dedupe_rows
from auditloom.operators.ordering import number_by_id
from auditloom.operators.rules import Rule, Suite
from auditloom.operators.summaries import (
    first_error_counts,
    with_chart_labels,
    number_summary,
)
from auditloom.operators.validation import annotate_first
from auditloom.plans.audit import SheetAudit
from auditloom.session import built_once
from auditloom.sources.sheets import VENDOR_PAYMENTS
from auditloom.sources.tables import LINEAGE_COLUMNS, read_sheet

PAYMENT_FIELDS = (
    "purchase_requisition",
    "purchase_order",
    "name_1",
    "payt",
    "payment_year",
)
PAYMENT_DATES = ("invoice_date", "payment_date")

# Deduplication key for payments. Uses the exact delay, before it is reduced to whole days.
PAYMENT_KEY = (*PAYMENT_FIELDS, "delay_micros")

# Comparison that must hold between delay and term for each interpretation of the term rule. The default
# flags only payments made exactly on the due date; the other two flag all other payments, or only late ones.
TERM_RULE_OPERATORS = {"as_written": "!=", "exact_day": "==", "late": "<="}


@built_once
def payment_suite(term_reading: str = "as_written") -> Suite:
    """Build the payment rules, with messages and chart labels, for a key of :data:`TERM_RULE_OPERATORS`."""
    if term_reading not in TERM_RULE_OPERATORS:
        raise ValueError(
            f"Unknown term reading {term_reading!r}; use one of {', '.join(TERM_RULE_OPERATORS)}"
        )
    rules = [
        Rule(
            "PR1",
            "Payment terms of a purchase order cannot be blank.",
            not_null("payt"),
            "PO Missing Payment Terms",
        ),
        Rule(
            "PR2",
            "Purchase orders should have a corresponding purchase requisition.",
            not_null("purchase_requisition"),
            "PO Missing Requisition",
        ),
        Rule(
            "PR3",
            "Payments made are not compliant with PO payment terms.",
            compare_columns(
                "payment_delays", TERM_RULE_OPERATORS[term_reading], "po_payment_term"
            ),
            "Payment Date and Term Mis-match",
        ),
    ]
    return Suite("payments", rules)


@built_once
def _delay_micros_expr() -> Column:
    return elapsed_micros(*PAYMENT_DATES)


@built_once
def _days_and_term_exprs() -> dict[str, Column]:
    return {
        "payment_delays": micros_to_days("delay_micros"),
        "po_payment_term": numeric_suffix("payt"),
    }


def with_delay(invoice_lines: DataFrame) -> DataFrame:
    """Add ``delay_micros``, the time from invoice to payment in microseconds."""
    return invoice_lines.withColumn("delay_micros", _delay_micros_expr())


def with_days_and_term(df: DataFrame) -> DataFrame:
    """Add ``payment_delays`` (whole days) and ``po_payment_term`` (the term code's numeric suffix)."""
    return df.withColumns(_days_and_term_exprs())


def deduplicate_payments(
    invoice_lines: DataFrame,
    within: Sequence[str] = (),
    measures: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Deduplicate to one row per payment, keeping the lowest ``row_id`` and adding the delay and term."""
    return with_days_and_term(
        dedupe_rows(
            with_delay(invoice_lines), [*within, *PAYMENT_KEY], measures=measures
        )
    )


def _first_line_aggs(
    invoice_lines: DataFrame, columns: Sequence[str]
) -> dict[str, Column]:
    return {
        name: min_by(name, "row_id")
        for name in columns
        if name in invoice_lines.columns
    }


class PaymentAudit(SheetAudit):
    """Audit that reports each payment with its first error. Requires all key columns to identify payments."""

    name = "audit_vendor_payments"
    needs = {VENDOR_PAYMENTS: (*PAYMENT_FIELDS, *PAYMENT_DATES)}
    one_error_per_unit = True

    def __init__(self, term_reading: str = "as_written") -> None:
        self.term_reading = term_reading

    def suite(self) -> Suite:
        return payment_suite(self.term_reading)

    def units(self, df: DataFrame, within: Sequence[str] = ()) -> DataFrame:
        return deduplicate_payments(df, within, _first_line_aggs(df, ["loaded_at"]))

    def report(self, invoice_lines: DataFrame) -> DataFrame:
        payments = deduplicate_payments(
            invoice_lines, measures=_first_line_aggs(invoice_lines, LINEAGE_COLUMNS)
        )
        return annotate_first(
            number_by_id(payments, ["row_id"], like=invoice_lines), self.suite()
        )


PAYMENT_AUDIT = PaymentAudit()


def audit_vendor_payments(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    term_reading: str = "as_written",
) -> DataFrame:
    """Deduplicate payments, validate requisitions and terms, and write the report.

    ``term_reading`` must be a key of :data:`TERM_RULE_OPERATORS`.
    """
    report = PaymentAudit(term_reading).run(spark, data_dir, output_dir).report
    return report.select(
        "row_id", "sno", "payment_delays", "po_payment_term", "rule_id", "error"
    )


def payments_error_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the label and count of each payment error that occurs, in rule order.

    A payment that fails multiple rules is counted only under the first.
    """
    findings = PAYMENT_AUDIT.findings(read_sheet(spark, data_dir, VENDOR_PAYMENTS))
    counts = with_chart_labels(
        first_error_counts(findings, ["rule_no"]), payment_suite().labels
    )
    return number_summary(counts, ["rule_no"]).select(
        "error", "label", "error_count", "sno"
    )
