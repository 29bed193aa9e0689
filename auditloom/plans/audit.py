"""Base classes for audits, from reading the input tables to writing the verdict.

An audit writes these tables under ``<output_dir>/<audit name>``:

- ``report``: every audited unit, passing or failing, with its errors
- ``summary``: the count and chart label of each error message
- ``request``: the LLM request, built from the summary only
- ``checks``: table-level check results, if the audit defines any
- ``verdict``: a single row with status ``passed``, ``failed`` or ``error`` (could not be evaluated)

On an ``error`` verdict, the other tables are truncated so that no stale results remain.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping, Sequence
from functools import partial
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, zeroifnull

from auditloom.functions.columns import sum_or_zero
from auditloom.operators.frames import create_literal_table
from auditloom.operators.prompts import KEY_INSIGHTS_PROMPT_TEMPLATE, build_prompts
from auditloom.operators.rules import Suite
from auditloom.operators.summaries import (
    count_errors,
    first_error_counts,
    with_chart_labels,
)
from auditloom.operators.validation import annotate_all, annotate_first
from auditloom.operators.verdicts import ERROR, PASSED, rule_status, verdict
from auditloom.session import run_concurrently
from auditloom.sources.folders import empty_table, resolve_output_folder, write_table
from auditloom.sources.inputs import InputError
from auditloom.sources.sheets import Sheet
from auditloom.sources.tables import clean_sheet, read_sheet, read_stored_sheet

VERDICT_SCHEMA = (
    "audit_name string, status string, checked_units bigint, failed_units bigint, "
    "report_rows bigint, reason string"
)

# Completion marker table that a multi-audit run writes alongside each audit's output.
FINISHED = "finished"

# Exceptions raised when reading or validating invalid input.
INPUT_EXCEPTIONS = (InputError, PySparkException, Py4JJavaError)


class AuditError(RuntimeError):
    """Raised when an audit cannot be evaluated. ``verdict`` holds the stored row with the reason."""

    def __init__(self, message: str, verdict_df: DataFrame) -> None:
        super().__init__(message)
        self.verdict = verdict_df


class AuditResult(NamedTuple):
    """The output tables of an audit run."""

    report: DataFrame
    summary: DataFrame
    verdict: DataFrame


class Audit(ABC):
    """A rule suite applied to one or more sheets. Methods take one DataFrame per sheet in ``needs``."""

    name: str
    # Input sheets mapped to their required columns.
    needs: Mapping[Sheet, Sequence[str]]
    one_error_per_unit = False
    prompt = KEY_INSIGHTS_PROMPT_TEMPLATE

    @abstractmethod
    def suite(self) -> Suite:
        """Return the audit's rule suite."""

    @abstractmethod
    def report(self, *input_dfs: DataFrame) -> DataFrame:
        """Build the report for data owners, listing every unit with its errors."""

    @abstractmethod
    def summary(self, *input_dfs: DataFrame) -> DataFrame:
        """Count errors per message as cheaply as possible, for when no report is needed."""

    @abstractmethod
    def rule_status(self, *input_dfs: DataFrame) -> DataFrame:
        """Return the status of each rule in :meth:`status_suite`, evaluated independently."""

    def status_suite(self) -> Suite:
        """Return the rules whose status is reported individually."""
        return self.suite()

    def error_counts(
        self, report_df: DataFrame, by: Sequence[str] = (), sums: Sequence[str] = ()
    ) -> DataFrame:
        """Count a report's errors per message. See :func:`first_error_counts` for ``sums``."""
        return first_error_counts(report_df, by, sums)

    def table_checks(self, *raw_dfs: DataFrame) -> DataFrame | None:
        """Return ``check, status`` rows for the raw inputs, or None if there are no table checks."""
        return None

    def read(self, spark: SparkSession, data_dir: str) -> list[DataFrame]:
        return [read_sheet(spark, data_dir, sheet) for sheet in self.needs]

    def run(
        self, spark: SparkSession, data_dir: str, output_dir: str | None = None
    ) -> AuditResult:
        """Run the audit on ``data_dir`` and overwrite its output tables.

        If the audit cannot be evaluated, the verdict records why and :class:`AuditError` is raised.
        """
        audit_dir = f"{resolve_output_folder(spark, output_dir)}/{self.name}"
        return self.run_on(
            spark,
            partial(read_stored_sheet, spark, data_dir),
            audit_dir,
            f"{audit_dir}/report",
        )

    def run_on(
        self,
        spark: SparkSession,
        sheet_reader: Callable[[Sheet], DataFrame],
        audit_dir: str,
        report_path: str,
    ) -> AuditResult:
        """Like :meth:`run`, but load raw sheets with ``sheet_reader`` and write the report to ``report_path``."""
        empty_table(spark, f"{audit_dir}/{FINISHED}")
        try:
            raw_dfs = [
                self._complete(sheet_reader(sheet), sheet) for sheet in self.needs
            ]
            report_df, table_check_failed = run_concurrently(
                spark,
                lambda: write_table(
                    self.report(*map(clean_sheet, raw_dfs, self.needs)), report_path
                ),
                lambda: self._check_tables(raw_dfs, audit_dir),
            )
            metrics_df = self._tally(report_df)
            counts_df = with_chart_labels(
                metrics_df.filter("error_count > 0").select("error", "error_count"),
                self.suite().labels,
            )
            summary_df, verdict_df, _ = run_concurrently(
                spark,
                lambda: write_table(counts_df, f"{audit_dir}/summary"),
                lambda: write_table(
                    self._verdict(metrics_df, table_check_failed),
                    f"{audit_dir}/verdict",
                ),
                lambda: write_table(self.request(counts_df), f"{audit_dir}/request"),
            )
            return AuditResult(report_df, summary_df, verdict_df)
        except INPUT_EXCEPTIONS as error:
            for stale_path in (
                report_path,
                *(f"{audit_dir}/{name}" for name in ("summary", "request", "checks")),
            ):
                empty_table(spark, stale_path)
            reason = " ".join(str(error).splitlines()[:2])
            error_df = create_literal_table(
                spark, [(self.name, ERROR, None, None, None, reason)], VERDICT_SCHEMA
            )
            stored_verdict_df = write_table(error_df, f"{audit_dir}/verdict")
            raise AuditError(
                f"{self.name} could not be evaluated: {reason}", stored_verdict_df
            ) from error

    def request(self, summary_df: DataFrame) -> DataFrame:
        """Build the LLM request for a summary. The result is empty if there are no errors."""
        with_name_df = summary_df.withColumn("audit_name", lit(self.name))
        return build_prompts(with_name_df, ["audit_name"], self.prompt)

    def _complete(self, raw_df: DataFrame, sheet: Sheet) -> DataFrame:
        if missing_columns := sorted(set(self.needs[sheet]) - set(raw_df.columns)):
            raise InputError(f"{sheet.name} has no column {', '.join(missing_columns)}")
        return raw_df

    def _check_tables(self, raw_dfs: Sequence[DataFrame], audit_dir: str) -> bool:
        """Write the table check results and return whether any check failed."""
        checks_df = self.table_checks(*raw_dfs)
        if checks_df is None:
            return False
        return (
            not write_table(checks_df, f"{audit_dir}/checks")
            .filter(col("status") != PASSED)
            .isEmpty()
        )

    def _tally(self, report_df: DataFrame) -> DataFrame:
        """Compute per-message metrics for the summary, request and verdict in one pass over the report."""
        # Count only each unit's first report row to avoid a distinct.
        is_first_row = (
            lit(True) if self.one_error_per_unit else zeroifnull("failure_no") == 0
        )
        indicators = {
            "checked_units": is_first_row.cast("int"),
            "failed_units": (is_first_row & col("rule_no").isNotNull()).cast("int"),
            "report_rows": lit(1),
        }
        metrics_df = self.error_counts(
            report_df.withColumns(indicators), sums=list(indicators)
        )
        return create_literal_table(
            report_df.sparkSession, metrics_df.collect(), metrics_df.schema.toDDL()
        ).coalesce(1)

    def _verdict(self, metrics_df: DataFrame, table_check_failed: bool) -> DataFrame:
        failed_units = sum_or_zero("failed_units")
        return metrics_df.agg(
            lit(self.name).alias("audit_name"),
            verdict((failed_units > 0) | table_check_failed).alias("status"),
            sum_or_zero("checked_units").alias("checked_units"),
            failed_units.alias("failed_units"),
            sum_or_zero("report_rows").alias("report_rows"),
            lit(None).cast("string").alias("reason"),
        )


class SheetAudit(Audit):
    """Base class for single-sheet audits. Subclasses define the sheet and rules, and override as needed."""

    def units(self, df: DataFrame, within: Sequence[str] = ()) -> DataFrame:
        """Return the units to validate. The ``within`` columns partition the table into independent inputs."""
        return df

    def findings(self, df: DataFrame, within: Sequence[str] = ()) -> DataFrame:
        """Annotate every unit with its errors, before any row numbering or column selection."""
        annotate = annotate_first if self.one_error_per_unit else annotate_all
        return annotate(self.units(df, within), self.suite())

    def report(self, df: DataFrame) -> DataFrame:
        return self.findings(df)

    def summary(self, df: DataFrame) -> DataFrame:
        if self.one_error_per_unit:
            return self.error_counts(self.findings(df))
        return count_errors(self.units(df), self.suite())

    def rule_status(self, df: DataFrame) -> DataFrame:
        return rule_status(self.units(df), self.status_suite())

    def read_units(self, spark: SparkSession, data_dir: str) -> DataFrame:
        return self.units(*self.read(spark, data_dir))
