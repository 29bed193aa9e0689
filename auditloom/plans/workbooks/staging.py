"""Load workbooks into a cell-level staging table and upsert resubmitted files."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, struct, when

from auditloom.operators.joins import enrich
from auditloom.session import run_concurrently
from auditloom.sources.batches import KeyedTable
from auditloom.sources.folders import resolve_output_folder, stage, write_table
from auditloom.sources.intake import IngestionCheckpoint
from auditloom.sources.sheets import SHEETS
from auditloom.sources.tables import (
    get_incremental_workbook_source,
    read_workbook_files,
)
from auditloom.sources.workbooks import (
    FILE_COLUMNS,
    explode_cells,
    filter_header_rows,
    parse_workbooks,
)


def ingest_workbooks(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stage every cell of the submitted workbooks and quarantine unreadable files.

    The staging table is partitioned by subject, with all unknown subjects under ``other``.
    """
    base_dir = resolve_output_folder(spark, output_dir)
    worksheet_df = stage(parse_workbooks(read_workbook_files(spark, data_dir)))
    subject = when(col("subject").isin(*SHEETS), col("subject")).otherwise("other")
    cells_df = explode_cells(worksheet_df).withColumn("subject", subject)
    unreadable_df = (
        filter_header_rows(worksheet_df)
        .dropna(subset="problem")
        .select(*FILE_COLUMNS, "problem")
    )
    staged_df, _ = run_concurrently(
        spark,
        lambda: write_table(
            cells_df, f"{base_dir}/workbook_cells", partition_by=["subject"]
        ),
        lambda: write_table(unreadable_df, f"{base_dir}/unreadable_workbooks"),
    )
    return staged_df.select(
        "file_id", "row_no", "column_no", "header", "cell_kind", "cell_text"
    )


def get_latest_versions(files_df: DataFrame) -> DataFrame:
    """Return the most recently loaded ``file_id`` and the number of ``versions`` per ``file_name``."""
    return files_df.groupBy("file_name").agg(
        F.max(struct("loaded_at", "file_id")).file_id.alias("file_id"),
        count("*").alias("versions"),
    )


class CurrentWorkbooks:
    """Staging store for the cells of the latest readable version of each file name.

    A file's cells are replaced atomically, so an interrupted run never leaves a partial update.
    Merges are idempotent, and batches may arrive out of order.
    """

    def __init__(self, spark: SparkSession, base_dir: str) -> None:
        self.intake = IngestionCheckpoint(spark, f"{base_dir}/workbook_intake")
        self.files = KeyedTable(
            spark, f"{base_dir}/readable_workbooks", ["file_name", "file_id"]
        )
        self.cells = KeyedTable(
            spark, f"{base_dir}/current_workbook_cells", ["file_name"]
        )

    def merge(self, batch_name: str, files_df: DataFrame) -> None:
        if self.cells.has(batch_name):
            return
        worksheet_df = stage(parse_workbooks(files_df))
        readable_df = (
            filter_header_rows(worksheet_df)
            .filter("problem IS NULL")
            .select(*FILE_COLUMNS)
        )
        self.files.upsert(batch_name, readable_df)
        latest_df = get_latest_versions(
            self.files.lookup(readable_df.select("file_name"))
        )
        updated_files_df = stage(latest_df.join(readable_df, "file_id", "left_semi"))
        updated_rows_df = enrich(
            worksheet_df,
            updated_files_df.select("file_id"),
            ["file_id"],
            "left_semi",
            ["row_no"],
        )
        self.cells.upsert(
            batch_name, explode_cells(updated_rows_df), remove=updated_files_df
        )

    def contents(self) -> DataFrame:
        """Return the staged version and its row and cell counts for each file name."""
        counts_df = (
            self.cells.read()
            .groupBy("file_name")
            .agg(
                count_distinct("row_no").alias("staged_rows"),
                count("*").alias("staged_cells"),
            )
        )
        return (
            get_latest_versions(self.files.read())
            .join(counts_df, "file_name", "left")
            .fillna(0)
        )


def replace_resent_workbooks(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoffs: Sequence[date] = (date(2025, 4, 1),),
) -> DataFrame:
    """Merge each batch of workbooks into staging; a newer readable file replaces the older one.

    Returns one row per file name with its staged version. An unreadable file leaves the previous
    version in place; a readable file with no rows clears all staged cells for that file name.
    """
    workbooks = CurrentWorkbooks(spark, resolve_output_folder(spark, output_dir))
    workbooks.intake.take_in(
        get_incremental_workbook_source(spark, data_dir), workbooks.merge, cutoffs
    )
    return workbooks.contents()
