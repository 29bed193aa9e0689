"""Read input tables and write reports. See :mod:`auditloom.sources.inputs` for path resolution."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    bool_and,
    col,
    count,
    monotonically_increasing_id,
    when,
)

from auditloom.functions.cells import MISSING_TOKENS, as_typed, read_as
from auditloom.functions.columns import ColumnOrName, as_column, column_name
from auditloom.operators.frames import replace_missing_with_null, project
from auditloom.operators.joins import enrich
from auditloom.operators.ordering import (
    with_global_index,
    slice_by_sort,
    with_preceding_aggregates,
)
from auditloom.session import map_concurrently
from auditloom.sources import workbooks
from auditloom.sources.folders import list_files, stage, write_table
from auditloom.sources.inputs import (
    InputError,
    Inputs,
    find_table,
    detect_format,
    require_table_path,
)
from auditloom.sources.intake import Arrivals, filter_by_file_paths
from auditloom.sources.sheets import SHEETS, Sheet

_TIMESTAMP_FORMAT_OPTIONS = {
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX",
}

# Options that let text formats round-trip losslessly. For CSV this means RFC 4180 quoting, no
# whitespace trimming, and preserving embedded newlines.
_LOSSLESS_FORMAT_OPTIONS = {
    "json": _TIMESTAMP_FORMAT_OPTIONS,
    "csv": {
        **_TIMESTAMP_FORMAT_OPTIONS,
        "header": "true",
        "encoding": "UTF-8",
        "escape": '"',
        "lineSep": "\n",
        "multiLine": "true",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    },
}

_INPUT_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "multiLine": "true",
    "enforceSchema": "false",
}

# Source file and position of a CSV or workbook row. The first row after the header is row 0.
LINEAGE_COLUMNS = ("file_name", "row_no")


def load_table(
    spark: SparkSession,
    path: str,
    file_format: str = "parquet",
    missing_tokens: Iterable[str] = MISSING_TOKENS,
) -> DataFrame:
    """Read a table in any Spark format, replacing NaN and ``missing_tokens`` with null.

    CSV files must have a header row and are read as string columns.
    """
    return replace_missing_with_null(
        _read_raw(spark, path, file_format), missing_tokens
    )


def _read_raw(spark: SparkSession, path: str, file_format: str) -> DataFrame:
    options = _INPUT_CSV_OPTIONS if file_format == "csv" else {}
    return spark.read.format(file_format).options(**options).load(path)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the input folder without any cleaning."""
    return spark.read.parquet(require_table_path(spark, data_dir, name, ["parquet"]))


def get_incremental_table_source(
    spark: SparkSession, data_dir: str, name: str, id_column: str
) -> Arrivals:
    """Return an incremental source for a Parquet or CSV table, which must contain ``id_column``."""
    path = require_table_path(spark, data_dir, name, ["parquet", "csv"])
    # List the files first, so that no file can be checkpointed without having been read.
    files = list_files(spark, path)
    raw_df = _read_raw(spark, path, detect_format(spark, path))
    if id_column not in map(column_name, raw_df.columns):
        raise InputError(
            f"{name} has no column {id_column}, by which to tell new rows from known ones"
        )
    return Arrivals(
        files,
        lambda paths: _normalize_column_names(filter_by_file_paths(raw_df, paths)),
        id_column,
    )


def get_incremental_sheet_source(
    spark: SparkSession, data_dir: str, sheet: Sheet
) -> Arrivals:
    return get_incremental_table_source(
        spark, data_dir, sheet.name, "row_id"
    ).transform(partial(clean_sheet, sheet=sheet))


def _find_workbook_folder(spark: SparkSession, data_dir: str | Inputs) -> str | None:
    """Return the folder of xlsx files to read in place of the ``workbooks`` table, if any."""
    if path := find_table(spark, data_dir, "workbooks", ["parquet"]):
        return path if detect_format(spark, path) == "xlsx" else None
    return data_dir.folder if isinstance(data_dir, Inputs) else data_dir


def read_workbook_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read submitted workbooks from the ``workbooks`` table, falling back to the folder's xlsx files."""
    if folder := _find_workbook_folder(spark, data_dir):
        return workbooks.read_workbook_folder(spark, folder)
    return read_table(spark, data_dir, "workbooks")


def get_incremental_workbook_source(spark: SparkSession, data_dir: str) -> Arrivals:
    """Return the workbooks of :func:`read_workbook_files` as an incremental source."""
    if folder := _find_workbook_folder(spark, data_dir):
        return workbooks.workbook_folder_source(spark, folder)
    return get_incremental_table_source(spark, data_dir, "workbooks", "file_id")


def with_row_id(
    df: DataFrame,
    key: str | None = None,
    order_by: Sequence[ColumnOrName] | None = None,
) -> DataFrame:
    """Add a ``row_id`` that validation failures can reference, stable across runs and retries.

    The id is an existing unique ``key``, the zero-based index when sorted by ``order_by``, or, for
    rows read directly from Parquet, the row position across the files sorted by path.
    """
    if key is not None:
        return df.withColumn("row_id", as_column(key))
    if order_by is not None:
        return with_global_index(df, order_by, "row_id")
    positions_df = df.select("*", "_metadata.file_path", "_metadata.row_index")
    file_counts_df = slice_by_sort(
        positions_df.groupBy("file_path").count(), ["file_path"]
    )
    offsets_df = with_preceding_aggregates(
        file_counts_df, ["file_path"], {"file_start": col("count")}
    )
    joined_df = enrich(
        positions_df,
        stage(offsets_df.select("file_path", "file_start")),
        ["file_path"],
        "left",
        ["row_index"],
    )
    row_id = col("file_start") + col("row_index")
    return joined_df.select(*map(as_column, df.columns), row_id.alias("row_id"))


def with_source_position(df: DataFrame) -> DataFrame:
    """Add ``file_name`` and a zero-based ``row_no`` to rows read directly from text files.

    Spark exposes no line numbers for text sources. Each file split is read in order by a single task,
    so row numbers are derived from a per-task counter and the row counts of the preceding splits.
    """
    split_key = ["file_name", "_stretch"]
    position_columns = {
        "file_name": col("_metadata.file_path"),
        "_stretch": col("_metadata.file_block_start"),
        "_count": monotonically_increasing_id(),
    }
    positions_df = stage(df.withColumns(position_columns))
    splits_df = positions_df.groupBy(*split_key).agg(
        F.min("_count").alias("_first"), count("*").alias("rows")
    )
    sorted_df = slice_by_sort(splits_df, split_key)
    offsets_df = with_preceding_aggregates(
        sorted_df, split_key, {"_before": col("rows")}, within=["file_name"]
    )
    joined_df = enrich(
        positions_df,
        stage(offsets_df.select(*split_key, "_first", "_before")),
        split_key,
        spread_by=["_count"],
    )
    row_no = col("_before") + col("_count") - col("_first")
    return joined_df.withColumn("row_no", row_no).drop(
        "_stretch", "_count", "_first", "_before"
    )


def _normalize_column_names(df: DataFrame) -> DataFrame:
    """Normalize headers to column names, keeping the leftmost column when names collide."""
    headers: dict[str, str] = {}
    for header in df.columns:
        headers.setdefault(column_name(header) or header, header)
    return df if list(headers) == df.columns else project(df, headers)


def cast_to_schema(df: DataFrame, sheet: Sheet) -> DataFrame:
    """Cast a sheet's columns to their declared types. Values that cannot be cast become null.

    Missing columns are not added, so an audit can distinguish them from all-null columns.
    """

    def cast_column(name: str, source_type: str, target_type: str) -> Column:
        if target_type == "string":
            return as_typed(name)
        if source_type == "string":
            return read_as(name, target_type)
        value = col(name).try_cast(target_type)
        # A plain cast would truncate the fractional part and make an invalid amount look valid.
        return when(value == col(name), value) if target_type == "bigint" else value

    target_types = {"row_id": "bigint", **sheet.types, "loaded_at": "timestamp_ntz"}
    casts = {
        name: cast_column(name, source_type, target_types[name])
        for name, source_type in df.dtypes
        if target_types.get(name, source_type) != source_type
    }
    return df.withColumns(casts) if casts else df


def _read_parquet_sheet(spark: SparkSession, path: str, sheet: Sheet) -> DataFrame:
    df = spark.read.parquet(path)
    if "row_id" not in map(column_name, df.columns):
        df = with_row_id(df)
    return _normalize_column_names(df)


def _read_csv_sheet(spark: SparkSession, path: str, sheet: Sheet) -> DataFrame:
    df = cast_to_schema(
        _normalize_column_names(with_source_position(_read_raw(spark, path, "csv"))),
        sheet,
    )
    return df if "row_id" in df.columns else with_row_id(df, order_by=LINEAGE_COLUMNS)


def _read_xlsx_sheet(spark: SparkSession, path: str, sheet: Sheet) -> DataFrame:
    files_df = workbooks.read_workbook_folder(spark, path, sheet.name)
    worksheet_df = stage(workbooks.parse_workbooks(files_df, plain_numbers=True))
    presence_checks = [
        bool_and(array_contains("cells.column_name", name)) for name in sheet.columns
    ]
    problem, *presence_flags = (
        workbooks.filter_header_rows(worksheet_df)
        .agg(F.min("problem"), *presence_checks)
        .first()
    )
    if problem:
        raise InputError(f"A workbook in {path} cannot be read: {problem}")
    missing_columns = [
        name
        for name, is_present in zip(sheet.columns, presence_flags)
        if not is_present
    ]
    typed_df = workbooks.to_typed_sheet(worksheet_df, sheet).drop(
        "subject", *missing_columns
    )
    return with_row_id(typed_df, order_by=["file_name", "file_id", "row_no"])


_SHEET_READERS = {
    "parquet": _read_parquet_sheet,
    "csv": _read_csv_sheet,
    "xlsx": _read_xlsx_sheet,
}


def read_stored_sheet(spark: SparkSession, data_dir: str, sheet: Sheet) -> DataFrame:
    """Read a sheet with normalized column names and a ``row_id``, keeping its raw values and types.

    CSV files and workbooks have no schema, so they are cast to the declared types. Their rows also
    get the :data:`LINEAGE_COLUMNS`, which determine the order of generated row ids.
    """
    path = require_table_path(spark, data_dir, sheet.name)
    return _SHEET_READERS[detect_format(spark, path)](spark, path, sheet)


def clean_sheet(stored: DataFrame, sheet: Sheet) -> DataFrame:
    """Prepare batch or streaming rows for validation: null out missing values and cast to the schema."""
    return cast_to_schema(replace_missing_with_null(stored), sheet)


def read_sheet(spark: SparkSession, data_dir: str, sheet: Sheet) -> DataFrame:
    """Read a sheet from the input folder and clean it for auditing."""
    return clean_sheet(read_stored_sheet(spark, data_dir, sheet), sheet)


def find_sheets(spark: SparkSession, data_dir: str) -> list[Sheet]:
    """Return the known sheets present in the input folder. Raise ``InputError`` if there are none."""
    present = [
        sheet for sheet in SHEETS.values() if find_table(spark, data_dir, sheet.name)
    ]
    if not present:
        raise InputError(f"{data_dir} holds none of the tables {', '.join(SHEETS)}")
    return present


def read_sheets(spark: SparkSession, data_dir: str) -> dict[Sheet, DataFrame]:
    """Read every sheet in the input folder and clean it for auditing."""
    present = find_sheets(spark, data_dir)
    return dict(
        zip(
            present,
            map_concurrently(spark, partial(read_sheet, spark, data_dir), present),
        )
    )


def write_report(
    report_df: DataFrame,
    path: str,
    file_format: str = "parquet",
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Overwrite the report at ``path``, including all existing partitions, and read it back.

    CSV values round-trip losslessly, except for the empty string, which counts as a missing value
    and is read back as null.
    """
    if file_format == "parquet":
        return write_table(report_df, path, partition_by)
    options = _LOSSLESS_FORMAT_OPTIONS.get(file_format, {})
    writer = report_df.write.format(file_format).options(
        **options, partitionOverwriteMode="static"
    )
    writer.mode("overwrite").partitionBy(*partition_by).save(path)
    reader = report_df.sparkSession.read.format(file_format).options(**options)
    return project(reader.schema(report_df.schema).load(path), report_df.columns)
