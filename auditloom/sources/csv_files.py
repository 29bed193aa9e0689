"""Read CSV files as worksheet rows, so they are typed, validated and traced like workbooks.

Each line becomes a row that keeps its position in the file. See :mod:`auditloom.sources.workbooks`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_size,
    arrays_zip,
    btrim,
    col,
    lit,
    lower,
    regexp_replace,
    transform,
    when,
    xxhash64,
)

from auditloom.functions.columns import null_as_false
from auditloom.operators.frames import union_all
from auditloom.operators.joins import enrich
from auditloom.sources.csv_lines import BAD_SHAPE, split_fields
from auditloom.sources.folders import list_files
from auditloom.sources.tables import with_source_position
from auditloom.sources.workbooks import HEADER_ROW

_CSV_GLOB = "*.[cC][sS][vV]"


def _normalize_column_name(header: Column) -> Column:
    return btrim(regexp_replace(lower(header), "[^a-z0-9]+", "_"), lit("_"))


def read_csv_files(spark: SparkSession, path: str, subject: str) -> DataFrame:
    """Read the CSV files under a path, setting ``problem`` on lines that do not match their header."""
    raw_lines = spark.read.options(
        pathGlobFilter=_CSV_GLOB, recursiveFileLookup=True
    ).text(path)
    lines = with_source_position(raw_lines).select(
        "file_name",
        (col("row_no") + HEADER_ROW).alias("row_no"),
        split_fields("value").alias("cell_text"),
    )
    headers = lines.filter(col("row_no") == HEADER_ROW)
    column_names = headers.select(
        "file_name", transform("cell_text", _normalize_column_name).alias("column_name")
    )
    matches_header = null_as_false(array_size("cell_text") == array_size("column_name"))
    rows = enrich(lines, column_names, ["file_name"], spread_by=["row_no"]).select(
        "file_name",
        "row_no",
        arrays_zip("column_name", "cell_text").alias("cells"),
        when(~matches_header, BAD_SHAPE).alias("problem"),
    )
    empty_files = list_files(spark, path, _CSV_GLOB).filter("file_size = 0")
    empty_files = empty_files.selectExpr(
        "file_path AS file_name", f"{HEADER_ROW} AS row_no", "'empty' AS problem"
    )
    return union_all([rows, empty_files]).withColumns(
        {
            "file_id": xxhash64("file_name"),
            "subject": lit(subject),
            "loaded_at": lit(None).cast("timestamp_ntz"),
        }
    )
