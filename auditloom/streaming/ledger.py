"""Route streaming trial balance rows to a clean or a quarantine table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from auditloom.operators.frames import union_with_source
from auditloom.operators.summaries import first_error_counts
from auditloom.plans.ledger.audit import LEDGER_AUDIT
from auditloom.session import run_concurrently
from auditloom.sources.batches import AppendTable
from auditloom.sources.sheets import TRIAL_BALANCE
from auditloom.sources.tables import get_incremental_sheet_source, clean_sheet
from auditloom.streaming.job import StreamingJob


class LedgerRoutingJob(StreamingJob):
    """Stateless job that writes the ``clean``, ``quarantine`` and per-batch ``error_counts`` tables."""

    name = "stream_ledger_audit"

    def __init__(self, spark: SparkSession, output_dir: str | None = None) -> None:
        super().__init__(spark, output_dir)
        self.clean = AppendTable(spark, f"{self.folder}/clean")
        self.quarantine = AppendTable(spark, f"{self.folder}/quarantine")
        self.error_counts = AppendTable(spark, f"{self.folder}/error_counts")

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return LEDGER_AUDIT.findings(clean_sheet(stream_df, TRIAL_BALANCE))

    def store(self, batch_df: DataFrame, batch_name: str) -> None:
        is_valid = col("rule_no").isNull()
        run_concurrently(
            self.spark,
            lambda: self.clean.append(
                batch_name,
                batch_df.filter(is_valid).drop("rule_no", "rule_id", "error"),
            ),
            lambda: self._set_aside(batch_df.filter(~is_valid), batch_name),
        )

    def _set_aside(self, invalid_df: DataFrame, batch_name: str) -> None:
        self.quarantine.append(batch_name, invalid_df)
        counts_df = first_error_counts(self.quarantine.read(batch_name))
        self.error_counts.append(
            batch_name, counts_df.withColumn("batch_name", lit(batch_name))
        )


def stream_ledger_audit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate ledger rows in micro-batches and return each row's destination table and first error."""
    job = LedgerRoutingJob(spark, output_dir)
    job.catch_up(get_incremental_sheet_source(spark, data_dir, TRIAL_BALANCE))
    outputs = {"clean": job.clean.read(), "quarantine": job.quarantine.read()}
    return union_with_source(outputs, "destination").select(
        "row_id", "destination", "rule_id", "error"
    )
