"""Build LLM requests, either per audit or per company or vendor."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from auditloom.operators.frames import union_all
from auditloom.operators.prompts import build_prompts
from auditloom.plans.audit import Audit
from auditloom.plans.overview.audits import AUDITS, SHEET_AUDITS
from auditloom.session import map_concurrently
from auditloom.sources.folders import resolve_output_folder, write_table
from auditloom.sources.sheets import PAYROLL, TRIAL_BALANCE, VENDOR_PAYMENTS, Sheet
from auditloom.sources.tables import read_sheet

# The column that identifies the company or vendor in each sheet.
SEGMENT_COLUMNS = {
    TRIAL_BALANCE: "company_code",
    PAYROLL: "company_description",
    VENDOR_PAYMENTS: "name_1",
}


def audit_requests(spark: SparkSession, data_dir: str, output_path: str) -> DataFrame:
    """Write one request for each audit with errors, keyed by ``audit_name``."""

    def build_request(audit: Audit) -> DataFrame:
        return audit.request(audit.summary(*audit.read(spark, data_dir)))

    requests_df = union_all(map_concurrently(spark, build_request, AUDITS.values()))
    return write_table(requests_df, f"{output_path}/audit_requests")


def segment_requests(spark: SparkSession, data_dir: str, output_path: str) -> DataFrame:
    """Write one request for each ``subject`` and ``segment`` with errors.

    The segment name only identifies the request and is not sent to the model.
    """

    def count_segment_errors(sheet: Sheet) -> DataFrame:
        audit = SHEET_AUDITS[sheet]
        findings_df = audit.findings(read_sheet(spark, data_dir, sheet))
        return audit.error_counts(findings_df, [SEGMENT_COLUMNS[sheet]]).select(
            lit(sheet.name).alias("subject"),
            col(SEGMENT_COLUMNS[sheet]).cast("string").alias("segment"),
            "error",
            "error_count",
        )

    summary_df = union_all(
        map_concurrently(spark, count_segment_errors, SEGMENT_COLUMNS)
    )
    return write_table(
        build_prompts(summary_df, ["subject", "segment"]),
        f"{output_path}/segment_requests",
    )


def segment_prompts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build and write one LLM request per company or vendor, using only its error counts.

    Segments without errors get no request. Rows with no company or vendor are grouped into a separate
    segment.
    """
    requests_df = segment_requests(
        spark, data_dir, resolve_output_folder(spark, output_dir)
    )
    return requests_df.select("subject", "segment", "system_message", "user_message")
