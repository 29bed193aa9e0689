"""Publish a company's monthly trial balance only if it meets the data quality threshold.

The ``decisions``, ``set_aside`` and ``published`` tables are each partitioned by period.
They are written in that order, so readers see nothing until the audit is complete and recorded.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    lead,
    lit,
    months_between,
    when,
)

from auditloom.functions.columns import any_of
from auditloom.functions.dates import month_start
from auditloom.operators.joins import enrich, null_safe_join
from auditloom.operators.validation import validate
from auditloom.plans.ledger.audit import COLUMN_CONTRACT, ledger_suite
from auditloom.sources.folders import resolve_output_folder, write_table
from auditloom.sources.sheets import TRIAL_BALANCE
from auditloom.sources.tables import read_sheet

PERIOD = "fiscal_period"
SUBMISSION_KEY = ["company_code", PERIOD]

# A submission is held if its failure rate exceeds 1 / ROWS_PER_TOLERATED_FAILURE.
ROWS_PER_TOLERATED_FAILURE = 10


def evaluate_submissions(ledger: DataFrame) -> DataFrame:
    """Return one row per submission with its counts and ``decision`` (``published`` or ``held``)."""
    required_cols = [*COLUMN_CONTRACT, PERIOD]
    has_nulls = bool_or(any_of(col(name).isNull() for name in required_cols))
    row_count = count("*")
    failed_count = count_if(ledger_suite().breaks_any(ledger))
    is_held = has_nulls | (failed_count * ROWS_PER_TOLERATED_FAILURE > row_count)
    return ledger.groupBy(*SUBMISSION_KEY).agg(
        row_count.alias("row_count"),
        failed_count.alias("failed_rows"),
        when(is_held, "held").otherwise("published").alias("decision"),
    )


def _overwrite_table_or_partition(
    df: DataFrame, path: str, period: date | None
) -> DataFrame:
    """Overwrite the table or one period's partition, even if ``df`` is empty (unlike dynamic overwrite)."""
    if period is None:
        return write_table(df, path, partition_by=[PERIOD])
    written_df = write_table(df.drop(PERIOD), f"{path}/{PERIOD}={period}")
    return written_df.withColumn(PERIOD, lit(period)).select(*df.columns)


def publish(ledger: DataFrame, base_dir: str, period: date | None = None) -> DataFrame:
    """Audit, record and publish all submissions, or only those for ``period``, and return the decisions."""
    suite = ledger_suite()
    df = ledger.filter(~suite.is_blank(ledger))
    if period is not None:
        df = df.filter(col(PERIOD) == period)
    decisions = _overwrite_table_or_partition(
        evaluate_submissions(df), f"{base_dir}/decisions", period
    )

    enriched_df = enrich(
        df, decisions.select(*SUBMISSION_KEY, "decision"), SUBMISSION_KEY
    )
    is_publishable = (col("decision") == "published") & ~suite.breaks_any(df)
    _overwrite_table_or_partition(
        validate(enriched_df.filter(~is_publishable), suite),
        f"{base_dir}/set_aside",
        period,
    )
    published_df = _overwrite_table_or_partition(
        enriched_df.filter(is_publishable).drop("decision"),
        f"{base_dir}/published",
        period,
    )

    published_counts = published_df.groupBy(*SUBMISSION_KEY).agg(
        count("*").alias("published_rows")
    )
    return null_safe_join(decisions, published_counts, SUBMISSION_KEY, "left").fillna(
        {"published_rows": 0}
    )


def publish_ledger_submissions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    period: date | None = None,
) -> DataFrame:
    """Publish the valid rows of accepted submissions and quarantine held submissions in full.

    If ``period`` is given, only that partition is re-audited and overwritten.
    """
    ledger = read_sheet(spark, data_dir, TRIAL_BALANCE)
    return publish(
        ledger, f"{resolve_output_folder(spark, output_dir)}/submissions", period
    )


def find_submission_gaps(ledger: DataFrame) -> DataFrame:
    """Find ranges of missing months between each company's first month and the latest month overall."""
    months = (
        ledger.select("company_code", month_start(PERIOD).alias("month"))
        .dropna()
        .distinct()
    )
    next_month = lead("month").over(Window.partitionBy("company_code").orderBy("month"))
    last_missing = coalesce(
        add_months("next_month", -1), months.agg(F.max("month")).scalar()
    )
    gaps = months.withColumn("next_month", next_month).withColumn(
        "last_missing", last_missing
    )
    return gaps.filter("month < last_missing").select(
        "company_code",
        add_months("month", 1).alias("first_missing"),
        "last_missing",
        months_between("last_missing", "month").cast("int").alias("missing_months"),
        col("next_month").isNotNull().alias("resumed"),
    )


def missing_ledger_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find months for which a company submitted no trial balance, which row-level rules cannot detect.

    Returns one row per range of consecutive missing months. ``resumed`` is false if the company
    has no later submission.
    """
    return find_submission_gaps(read_sheet(spark, data_dir, TRIAL_BALANCE))
