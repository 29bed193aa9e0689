"""Error counts by sport, period or team, and model-generated insights about them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from auditloom.operators.inference import OUTCOME_COLUMNS, ClientFactory, run_inference
from auditloom.operators.prompts import INSIGHTS_PROMPT_TEMPLATE, build_prompts
from auditloom.operators.summaries import (
    count_errors,
    distinct_errors,
    error_counts,
    first_error_counts,
    with_chart_labels,
    union_summaries,
)
from auditloom.operators.validation import failure_cases
from auditloom.plans.events.audit import event_suite
from auditloom.plans.insights.interpretation import MAX_CALLS
from auditloom.plans.insights.offline_clients import DryRunClient
from auditloom.plans.ledger.audit import LEDGER_AUDIT, ledger_suite
from auditloom.plans.overview.audits import SHEET_AUDITS
from auditloom.plans.payroll.audit import row_suite
from auditloom.plans.players.audit import player_suite
from auditloom.sources.folders import resolve_output_folder, write_table
from auditloom.sources.sheets import PAYROLL, PLAYERS, SPORT_EVENTS, TRIAL_BALANCE
from auditloom.sources.tables import read_sheet, read_sheets


def event_errors_per_sport(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count failing events by event category and error message."""
    events_df = read_sheet(spark, data_dir, SPORT_EVENTS)
    failures_df = failure_cases(events_df, event_suite(), ["row_id", "event_category"])
    return error_counts(failures_df, ["event_category"])


def ledger_errors_per_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count ledger rows by fiscal period and reported error."""
    findings_df = LEDGER_AUDIT.findings(read_sheet(spark, data_dir, TRIAL_BALANCE))
    return first_error_counts(findings_df, ["fiscal_period"])


def ledger_error_legend(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the trial balance's distinct error messages in rule order, including unreported ones."""
    return distinct_errors(
        failure_cases(read_sheet(spark, data_dir, TRIAL_BALANCE), ledger_suite())
    )


def payroll_chart_per_company(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row-level payroll error counts per company, with bar chart labels."""
    counts_df = count_errors(
        read_sheet(spark, data_dir, PAYROLL), row_suite(), ["company_description"]
    )
    return with_chart_labels(counts_df, row_suite().labels)


def errors_of_all_sheets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the error summaries of the five sheets into one sequentially numbered result."""
    tables = read_sheets(spark, data_dir)
    return union_summaries(
        {s.name: SHEET_AUDITS[s].summary(df) for s, df in tables.items()}
    )


def team_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one model request, including inference settings, per team with registration errors."""
    counts_df = count_errors(
        read_sheet(spark, data_dir, PLAYERS), player_suite(), ["player_team"]
    )
    return build_prompts(counts_df, ["player_team"], INSIGHTS_PROMPT_TEMPLATE)


def team_insights(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    client_factory: ClientFactory = DryRunClient,
    max_calls: int = MAX_CALLS,
) -> DataFrame:
    """Run uncached model inference on each team's errors and write the responses."""
    responses_df = run_inference(
        team_requests(spark, data_dir), client_factory, max_calls
    )
    path = f"{resolve_output_folder(spark, output_dir)}/team_insights"
    return write_table(responses_df.select("player_team", *OUTCOME_COLUMNS), path)
