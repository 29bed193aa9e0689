"""Data quality audits for large business tables, run as standard Spark jobs.

Define a :class:`Suite` of :class:`Rule` objects using the predicates in
:mod:`auditloom.operators.checks`, then validate a DataFrame to produce a report, a failure table or a
summary. Built-in audits are in :mod:`auditloom.plans` and :mod:`auditloom.streaming`.
"""

from auditloom.operators import checks
from auditloom.operators.rules import (
    Rule,
    Suite,
    TableRule,
    custom_row_rule,
    custom_table_rule,
)
from auditloom.operators.summaries import count_errors, error_counts, first_error_counts
from auditloom.operators.validation import (
    annotate_all,
    annotate_first,
    failure_cases,
    validate,
)
from auditloom.operators.verdicts import check_contract, rule_status

__all__ = [
    "Rule",
    "Suite",
    "TableRule",
    "annotate_all",
    "annotate_first",
    "check_contract",
    "checks",
    "count_errors",
    "custom_row_rule",
    "custom_table_rule",
    "error_counts",
    "failure_cases",
    "first_error_counts",
    "rule_status",
    "validate",
]
