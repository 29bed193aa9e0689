"""Streaming payroll jobs that detect conflicting bank accounts and apply corrections incrementally."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_list,
    current_timestamp,
    expr,
    flatten,
    get,
    lit,
    sort_array,
    struct,
)

from auditloom.operators.frames import union_all
from auditloom.operators.ordering import top_n_per_group
from auditloom.operators.rules import Suite
from auditloom.operators.validation import row_failures
from auditloom.plans.payroll.audit import row_suite
from auditloom.plans.payroll.fixes import FIXES_TABLE, CorrectedPayroll
from auditloom.session import built_once
from auditloom.sources.batches import AppendTable, KeyedTable
from auditloom.sources.folders import stage
from auditloom.sources.sheets import PAYROLL
from auditloom.sources.tables import (
    get_incremental_sheet_source,
    get_incremental_table_source,
    clean_sheet,
)
from auditloom.streaming.job import (
    ROCKSDB_STATE_STORE_CONF,
    StreamingJob,
    advance_state,
    read_parquet_stream,
)


class AccountUpdatesJob(StreamingJob):
    """Appends each micro-batch's changes to employees' known bank accounts to ``news``.

    The state store holds one row per account. Most input rows match a known account and produce no
    output. Otherwise, one row is emitted per employee with the number of new accounts and the two
    earliest accounts that are either new or now have an earlier first-seen time.
    """

    name = "stream_account_conflicts"
    output_mode = "update"
    settings = ROCKSDB_STATE_STORE_CONF

    def __init__(self, spark: SparkSession, output_dir: str | None = None) -> None:
        super().__init__(spark, output_dir)
        self.news = AppendTable(spark, f"{self.folder}/news")

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        accounts_df = (
            clean_sheet(stream_df, PAYROLL)
            .select("empl_id", "iban", "loaded_at")
            .dropna()
        )
        return (
            accounts_df.withColumn("batch_time", current_timestamp())
            .groupBy("empl_id", "iban")
            .agg(
                F.min(struct("loaded_at", "batch_time")).alias("earliest"),
                F.min("batch_time").alias("first_batch"),
                F.max("batch_time").alias("this_batch"),
            )
        )

    def store(self, batch_df: DataFrame, batch_name: str) -> None:
        if self.news.has(batch_name):
            advance_state(batch_df)
            return
        changed_df = stage(batch_df.filter("earliest.batch_time = this_batch"))
        counts_df = changed_df.groupBy("empl_id").agg(
            expr("count_if(first_batch = this_batch)").alias("added")
        )
        first_two_df = top_n_per_group(
            changed_df, ["empl_id"], ["earliest.loaded_at", "iban"], 2, "place"
        )
        occurrences = collect_list(struct("earliest.loaded_at", "iban")).alias(
            "sightings"
        )
        self.news.append(
            batch_name,
            counts_df.join(first_two_df.groupBy("empl_id").agg(occurrences), "empl_id"),
        )


class AccountAlertsJob(StreamingJob):
    """Streams the output of :class:`AccountUpdatesJob` and upserts ``alerts`` for affected employees.

    Run this after that job has finished, so that its table contains no partially written batch.
    """

    name = "alerting"
    output_mode = "update"
    settings = ROCKSDB_STATE_STORE_CONF

    def __init__(self, spark: SparkSession, output_dir: str | None = None) -> None:
        super().__init__(spark, output_dir)
        self.alerts = KeyedTable(spark, f"{self.folder}/alerts", ["empl_id"])

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        employees_df = stream_df.groupBy("empl_id").agg(
            F.sum("added").alias("iban_count"),
            sort_array(flatten(collect_list("sightings"))).alias("sightings"),
        )
        first_account = get("sightings", 0)
        second_account = get(
            F.filter("sightings", lambda account: account.iban != first_account.iban), 0
        )
        return employees_df.filter("iban_count > 1").select(
            "empl_id",
            "iban_count",
            first_account.iban.alias("first_iban"),
            second_account.iban.alias("second_iban"),
            second_account.loaded_at.alias("conflict_at"),
        )

    def store(self, batch_df: DataFrame, batch_name: str) -> None:
        if self.alerts.has(batch_name):
            advance_state(batch_df)
            return
        self.alerts.upsert(batch_name, batch_df)


def stream_account_conflicts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Process new payroll rows, flag employees with multiple bank accounts, and return all alerts.

    The first two accounts are determined by ``loaded_at``, regardless of arrival order.
    ``conflict_at`` is the time the second account was first loaded.
    """
    updates_job = AccountUpdatesJob(spark, output_dir)
    updates_job.catch_up(
        get_incremental_sheet_source(spark, data_dir, PAYROLL).select("empl_id", "iban")
    )
    alerts_job = AccountAlertsJob(spark, updates_job.folder)
    alerts_job.drain(read_parquet_stream(spark, updates_job.news.path))
    return alerts_job.alerts.read()


@built_once
def _build_required_fields_suite() -> Suite:
    return row_suite().only(["HR2", "HR3", "HR4", "HR5", "HR6"])


def _get_missing_field_deltas(df: DataFrame, before: int, after: int) -> DataFrame:
    """Return one row per missing required field, with deltas for the before and after counts."""
    failures_df = row_failures(
        df, _build_required_fields_suite(), ["company_description"]
    )
    return failures_df.select(
        "company_description",
        "rule_id",
        lit(before).alias("failed_before"),
        lit(after).alias("failed_after"),
    )


class PayrollCorrectionsJob(StreamingJob):
    """Merges incoming corrections into ``payroll`` and maintains ``counts`` of missing required fields.

    Counts are updated incrementally from the rows each batch affects. The remaining payroll rows
    are not revalidated.
    """

    name = "stream_payroll_fixes"

    def __init__(self, spark: SparkSession, output_dir: str | None = None) -> None:
        super().__init__(spark, output_dir)
        self.payroll = CorrectedPayroll(spark, self.folder)
        self.counts = KeyedTable(
            spark, f"{self.folder}/counts", ["company_description", "rule_id"]
        )

    def add_rows(self, batch_name: str, payroll_df: DataFrame) -> None:
        """Ingest new payroll rows, apply their pending corrections, and update the counts."""
        corrected_df = self.payroll.add_rows(batch_name, payroll_df).filter(
            "NOT deleted"
        )
        deltas = [
            _get_missing_field_deltas(payroll_df, before=1, after=0),
            _get_missing_field_deltas(corrected_df, before=0, after=1),
        ]
        self.counts.add(batch_name, union_all(deltas))

    def store(self, batch_df: DataFrame, batch_name: str) -> None:
        old_df, new_df = (
            df.filter("NOT deleted") for df in self.payroll.merge(batch_name, batch_df)
        )
        deltas = [
            _get_missing_field_deltas(old_df, before=0, after=-1),
            _get_missing_field_deltas(new_df, before=0, after=1),
        ]
        self.counts.add(batch_name, union_all(deltas))


def stream_payroll_fixes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply new corrections and return each company's missing-field counts before and after correction.

    A late-arriving older correction never overwrites a newer one or restores a deleted row.
    """
    job = PayrollCorrectionsJob(spark, output_dir)
    job.payroll.intake.take_in(
        get_incremental_sheet_source(spark, data_dir, PAYROLL), job.add_rows
    )
    job.catch_up(get_incremental_table_source(spark, data_dir, FIXES_TABLE, "fix_id"))
    return job.counts.read().filter("failed_before > 0 OR failed_after > 0")
