"""Deduplicate streaming payments, regardless of how far apart their invoice lines arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp

from auditloom.operators.validation import annotate_first
from auditloom.plans.payments.audit import (
    PAYMENT_DATES,
    PAYMENT_FIELDS,
    PAYMENT_KEY,
    deduplicate_payments,
    payment_suite,
)
from auditloom.sources.batches import AppendTable
from auditloom.sources.sheets import VENDOR_PAYMENTS
from auditloom.sources.tables import get_incremental_sheet_source, clean_sheet
from auditloom.streaming.job import (
    ROCKSDB_STATE_STORE_CONF,
    StreamingJob,
    advance_state,
)


class PaymentDeduplicationJob(StreamingJob):
    """Append each payment to ``report`` in the first micro-batch that contains it.

    ``dropDuplicates`` would shuffle all duplicates of a line to one task, whereas an aggregation
    combines them map-side. The state holds each payment's first and last batch timestamps. Spark
    checkpoints those timestamps, so they stay the same when a batch is replayed.
    """

    name = "stream_payment_audit"
    output_mode = "update"
    settings = ROCKSDB_STATE_STORE_CONF

    def __init__(self, spark: SparkSession, output_dir: str | None = None) -> None:
        super().__init__(spark, output_dir)
        self.report = AppendTable(spark, f"{self.folder}/report")

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        invoice_lines_df = clean_sheet(stream_df, VENDOR_PAYMENTS).withColumn(
            "batch_time", current_timestamp()
        )
        batch_time_aggs = {
            "first_seen": F.min("batch_time"),
            "last_seen": F.max("batch_time"),
        }
        return deduplicate_payments(invoice_lines_df, measures=batch_time_aggs)

    def store(self, batch_df: DataFrame, batch_name: str) -> None:
        if self.report.has(batch_name):
            advance_state(batch_df)
            return
        new_payments_df = batch_df.filter("first_seen = last_seen").drop("last_seen")
        self.report.append(batch_name, annotate_first(new_payments_df, payment_suite()))


def stream_payment_audit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate incoming invoice lines across batches and return each payment's first error.

    Each payment is reported with a ``row_id`` from the first batch that contains it.
    """
    job = PaymentDeduplicationJob(spark, output_dir)
    job.catch_up(
        get_incremental_sheet_source(spark, data_dir, VENDOR_PAYMENTS).select(
            *PAYMENT_FIELDS, *PAYMENT_DATES
        )
    )
    return job.report.read().select(*PAYMENT_KEY, "row_id", "rule_id", "error")
