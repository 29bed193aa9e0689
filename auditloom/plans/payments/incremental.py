"""Update the payment report incrementally, without reprocessing earlier batches."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from auditloom.operators.keys import dedupe_rows
from auditloom.operators.summaries import first_error_counts
from auditloom.operators.validation import annotate_first
from auditloom.plans.payments.audit import (
    PAYMENT_DATES,
    PAYMENT_FIELDS,
    PAYMENT_KEY,
    payment_suite,
    with_days_and_term,
    with_delay,
)
from auditloom.sources.batches import KeyedTable
from auditloom.sources.folders import resolve_output_folder, stage, staging_scope
from auditloom.sources.intake import DEFAULT_CUTOFFS, IngestionCheckpoint
from auditloom.sources.sheets import VENDOR_PAYMENTS
from auditloom.sources.tables import get_incremental_sheet_source


class PaymentReport:
    """The persisted payment report and its error counts.

    A payment's error depends only on its key, so later lines never change it and only newly inserted
    payments increment the counts. The counts are written last and serve as the commit marker for
    the batch.
    """

    def __init__(self, spark: SparkSession, output_dir: str) -> None:
        self.intake = IngestionCheckpoint(spark, f"{output_dir}/payment_intake")
        self.payments = KeyedTable(
            spark,
            f"{output_dir}/payment_report",
            PAYMENT_KEY,
            sorted_by="purchase_order",
        )
        self.counts = KeyedTable(spark, f"{output_dir}/payment_error_counts", ["error"])

    def merge(self, batch_name: str, lines: DataFrame) -> None:
        """Upsert one batch. Idempotent and safe to resume after an interruption."""
        if self.counts.has(batch_name):
            return
        load_no = self.payments.number_of(batch_name)
        if not self.payments.has(batch_name):
            with staging_scope(lines.sparkSession):
                merged = with_days_and_term(self._merged(lines, load_no))
                self.payments.upsert(
                    batch_name, annotate_first(merged, payment_suite())
                )
        new_payments = self.payments.changes(batch_name).filter(
            col("first_load_no") == load_no
        )
        self.counts.add(batch_name, first_error_counts(new_payments))

    def _merged(self, lines: DataFrame, load_no: int) -> DataFrame:
        """Deduplicate a batch by payment key and merge it with the matching stored records."""
        aggregations = {
            "line_count": F.sum("line_count"),
            "last_loaded_at": F.max("last_loaded_at"),
            "first_load_no": F.min("first_load_no"),
        }
        initial_values = dict(
            zip(aggregations, (lit(1), col("loaded_at"), lit(load_no)))
        )
        incoming = dedupe_rows(
            with_delay(lines).withColumns(initial_values),
            PAYMENT_KEY,
            measures=aggregations,
        )
        if load_no == 0:
            return incoming
        combined = self.payments.with_stored(stage(incoming), PAYMENT_KEY)
        return dedupe_rows(combined, PAYMENT_KEY, measures=aggregations)


def incremental_payment_audit(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoffs: Sequence[date] = DEFAULT_CUTOFFS,
) -> DataFrame:
    """Upsert each batch of invoice lines into the stored payment report and return the report.

    Lines not yet ingested are split into batches at the ``cutoffs``. The result is equivalent to a
    full refresh; ``line_count`` is the number of invoice lines merged into each payment.
    """
    report = PaymentReport(spark, resolve_output_folder(spark, output_dir))
    lines = get_incremental_sheet_source(spark, data_dir, VENDOR_PAYMENTS).select(
        *PAYMENT_FIELDS, *PAYMENT_DATES
    )
    report.intake.take_in(lines, report.merge, cutoffs)
    return report.payments.read().select(
        "row_id", "payment_delays", "rule_id", "error", "line_count", "last_loaded_at"
    )
