"""Track payroll issues per employee as they open, close and reopen across pay periods.

Late-arriving rows can affect any earlier period, so failed rules are also stored per employee and
period. Each batch recomputes issues only for the employees it contains.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_get,
    bit_or,
    col,
    count,
    count_if,
    explode,
    lag,
    lead,
    max_by,
    when,
)

from auditloom.plans.payroll.audit import row_suite
from auditloom.sources.batches import KeyedTable
from auditloom.sources.folders import resolve_output_folder, stage
from auditloom.sources.intake import DEFAULT_CUTOFFS, IngestionCheckpoint
from auditloom.sources.sheets import PAYROLL
from auditloom.sources.tables import get_incremental_sheet_source

_EMPLOYEE_PERIOD_KEY = ["empl_id", "pay_period"]


def _aggregate_by_period(df: DataFrame) -> DataFrame:
    return df.groupBy(*_EMPLOYEE_PERIOD_KEY).agg(bit_or("broken").alias("broken"))


def compute_period_failures(payroll: DataFrame) -> DataFrame:
    """Compute ``broken``, a bitmask of the rules failed by any row, per employee and pay period."""
    keyed_rows = payroll.dropna(subset=_EMPLOYEE_PERIOD_KEY)
    return _aggregate_by_period(
        keyed_rows.withColumn("broken", row_suite().broken_bits(keyed_rows))
    )


def build_issues(periods: DataFrame) -> DataFrame:
    """Build one issue per employee and failed rule. ``periods`` must hold each employee's full history."""
    suite = row_suite()
    employee_window = Window.partitionBy("empl_id").orderBy("pay_period")
    failures = periods.select(
        *_EMPLOYEE_PERIOD_KEY,
        "broken",
        lag("broken", default=0).over(employee_window).alias("broken_before"),
        lead("pay_period").over(employee_window).alias("next_period"),
    ).withColumn("rule_no", explode(suite.numbers_in("broken")))
    opens_issue = bit_get("broken_before", col("rule_no") - 1) == 0
    closed_period = max_by("next_period", "pay_period")
    return failures.groupBy("empl_id", suite.names["rule_id"].alias("rule_id")).agg(
        when(closed_period.isNull(), "open").otherwise("closed").alias("status"),
        F.min("pay_period").alias("first_period"),
        F.max("pay_period").alias("last_period"),
        closed_period.alias("closed_period"),
        count("*").alias("failed_periods"),
        (count_if(opens_issue) - 1).alias("reopenings"),
    )


class IssueRegister:
    """The persisted issue register. Merges are idempotent, so a batch can be safely replayed or resumed."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.intake = IngestionCheckpoint(spark, f"{folder}/issue_register/intake")
        self.periods = KeyedTable(
            spark, f"{folder}/issue_register/periods", _EMPLOYEE_PERIOD_KEY
        )
        self.issues = KeyedTable(
            spark, f"{folder}/issue_register/issues", ["empl_id", "rule_id"]
        )

    def merge(self, batch_name: str, payroll: DataFrame) -> None:
        if self.issues.has(batch_name):
            return
        incoming = stage(compute_period_failures(payroll))
        self.periods.upsert(
            batch_name,
            _aggregate_by_period(
                self.periods.with_stored(incoming, _EMPLOYEE_PERIOD_KEY)
            ),
        )
        self.issues.upsert(
            batch_name, build_issues(self.periods.lookup(incoming.select("empl_id")))
        )


def merge_issue_register(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoffs: Sequence[date] = DEFAULT_CUTOFFS,
) -> DataFrame:
    """Incrementally update the payroll issue register and return it.

    Returns one row per employee and row-level rule that has ever failed. An issue closes in the
    employee's next period after its last failure. ``reopenings`` counts how often it recurred after
    a passing period.
    """
    register = IssueRegister(spark, resolve_output_folder(spark, output_dir))
    register.intake.take_in(
        get_incremental_sheet_source(spark, data_dir, PAYROLL), register.merge, cutoffs
    )
    return register.issues.read()
