"""Streaming jobs that audit incoming workbooks and track the latest result for each file name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, struct

from auditloom.plans.workbooks.audit import audit_files
from auditloom.sources.batches import AppendTable, KeyedTable
from auditloom.sources.folders import stage
from auditloom.sources.tables import get_incremental_workbook_source
from auditloom.sources.workbooks import parse_workbooks
from auditloom.streaming.job import (
    ROCKSDB_STATE_STORE_CONF,
    StreamingJob,
    advance_state,
    read_parquet_stream,
)


class WorkbookAuditJob(StreamingJob):
    """Appends each file's error counts to ``history`` and one summary row per file to ``outcomes``."""

    name = "stream_workbook_inbox"

    def __init__(self, spark: SparkSession, output_dir: str | None = None) -> None:
        super().__init__(spark, output_dir)
        self.history = AppendTable(spark, f"{self.folder}/history")
        self.outcomes = AppendTable(spark, f"{self.folder}/outcomes")

    def store(self, batch_df: DataFrame, batch_name: str) -> None:
        if not self.history.has(batch_name):
            self.history.append(
                batch_name,
                audit_files(stage(parse_workbooks(batch_df, plain_numbers=True))),
            )
        grouped_by_file = self.history.read(batch_name).groupBy(
            "file_name", "loaded_at", "file_id", "status"
        )
        self.outcomes.append(
            batch_name, grouped_by_file.agg(F.sum("error_count").alias("error_total"))
        )


class LatestOutcomesJob(StreamingJob):
    """Upserts the latest :class:`WorkbookAuditJob` outcome for each file name into ``verdicts``.

    Run this after the audit job has finished, so that ``outcomes`` contains no partially written batch.
    """

    name = "latest"
    output_mode = "update"
    settings = ROCKSDB_STATE_STORE_CONF

    def __init__(self, spark: SparkSession, output_dir: str | None = None) -> None:
        super().__init__(spark, output_dir)
        self.verdicts = KeyedTable(spark, f"{self.folder}/verdicts", ["file_name"])

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        latest_outcome = F.max(struct("loaded_at", "file_id", "status", "error_total"))
        latest_df = stream_df.groupBy("file_name").agg(
            count("*").alias("versions"), latest_outcome.alias("latest")
        )
        return latest_df.select("file_name", "versions", "latest.*")

    def store(self, batch_df: DataFrame, batch_name: str) -> None:
        if self.verdicts.has(batch_name):
            advance_state(batch_df)
            return
        self.verdicts.upsert(batch_name, batch_df)


def stream_workbook_inbox(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Audit workbooks added since the last run and return the latest result for each file name.

    Reads the ``workbooks`` table in ``data_dir``, falling back to the xlsx files in that directory.
    The fallback processes every file regardless of age, including empty and overwritten files.
    """
    audit_job = WorkbookAuditJob(spark, output_dir)
    audit_job.catch_up(get_incremental_workbook_source(spark, data_dir))
    latest_job = LatestOutcomesJob(spark, audit_job.folder)
    latest_job.drain(read_parquet_stream(spark, audit_job.outcomes.path))
    return latest_job.verdicts.read().select(
        "file_name", "file_id", "versions", "status", "error_total"
    )
