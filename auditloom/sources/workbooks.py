"""Read workbooks into DataFrames. Files are parsed in parallel; all later steps are native Spark.

A *file table* has ``file_id``, ``file_name``, ``subject`` (the sheet the file is expected to
contain), ``loaded_at`` and ``file_bytes``. Parsing it produces *worksheet rows*: the first four
columns plus ``row_no``, ``cells`` and ``problem``. Every file, readable or not, has exactly one row
with ``row_no`` -1, which contains its headers or its parse error.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_position,
    col,
    element_at,
    get,
    inline,
    lit,
    replace,
    split,
    substring_index,
    transform,
    url_decode,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from auditloom.functions import columns
from auditloom.functions.cells import null_if_missing, read_as
from auditloom.operators.frames import union_all
from auditloom.session import built_once, register_modules_by_value
from auditloom.sources import xlsx
from auditloom.sources.folders import count_input_files, list_files
from auditloom.sources.intake import Arrivals, filter_by_file_paths
from auditloom.sources.sheets import Sheet

FILE_COLUMNS = ("file_id", "file_name", "subject", "loaded_at")
HEADER_ROW = -1

_ROWS_PER_BATCH = 4096
_NO_HEADER = (None, False, None)
_CELL_TYPE = pa.struct(
    {
        "column_no": pa.int32(),
        "cell_kind": pa.string(),
        "cell_text": pa.string(),
        "header": pa.string(),
        "first_of_header": pa.bool_(),
        "column_name": pa.string(),
    }
)
_ROW_TYPE = pa.struct(
    {"row_no": pa.int64(), "cells": pa.list_(_CELL_TYPE), "problem": pa.string()}
)
_WORKBOOK_GLOB = "*.[xX][lL][sS][xX]"
_WORKBOOK_READ_OPTIONS = {
    "pathGlobFilter": _WORKBOOK_GLOB,
    "recursiveFileLookup": "true",
}

register_modules_by_value(__name__, columns.__name__, xlsx.__name__)


def _parse_headers(
    header_cells: list[xlsx.Cell],
) -> dict[int, tuple[str, bool, str | None]]:
    """Map each column index to its header, a first-occurrence flag and its normalized column name.

    When several headers normalize to the same name, only the leftmost is assigned that name.
    """
    headers_by_index = {}
    seen_headers = set()
    seen_names = set()
    for column_index, _, header in sorted(header_cells):
        name = columns.column_name(header)
        headers_by_index[column_index] = (
            header,
            header not in seen_headers,
            None if name in seen_names else name,
        )
        seen_headers.add(header)
        seen_names.add(name)
    return headers_by_index


def _iter_worksheet_rows(sheet: xlsx.FirstSheet) -> Iterator[tuple]:
    header_cells, headers_by_index = [], {}
    for row_number, cells in sheet.rows():
        if row_number == 1:
            header_cells, headers_by_index = cells, _parse_headers(cells)
        else:
            yield row_number - 2, [
                cell + headers_by_index.get(cell[0], _NO_HEADER) for cell in cells
            ], None
    yield HEADER_ROW, [cell + headers_by_index[cell[0]] for cell in header_cells], None


def _parse_workbook(content: bytes, plain_numbers: bool) -> list[pa.StructArray]:
    """Parse a workbook, buffering all rows so that a corrupt file produces no partial output.

    Each compression codec raises different exceptions, so any error marks the file as unreadable.
    """
    try:
        rows = _iter_worksheet_rows(xlsx.FirstSheet(content, plain_numbers))
        chunks = iter(lambda: list(islice(rows, _ROWS_PER_BATCH)), [])
        return [pa.array(chunk, _ROW_TYPE) for chunk in chunks]
    except Exception as error:
        return [
            pa.array([(HEADER_ROW, [], f"{type(error).__name__}: {error}")], _ROW_TYPE)
        ]


def _parse_workbook_batches(
    batches: Iterator[pa.RecordBatch], plain_numbers: bool
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        file_metadata = batch.select(FILE_COLUMNS)
        names = [*FILE_COLUMNS, *_ROW_TYPE.names]
        chunks, file_indices = [], []
        for file_index, content in enumerate(batch["file_bytes"]):
            for chunk in _parse_workbook(content.as_py() or b"", plain_numbers):
                chunks.append(chunk)
                file_indices += [file_index] * len(chunk)
                if len(file_indices) >= _ROWS_PER_BATCH or file_index == len(batch) - 1:
                    arrays = [
                        *file_metadata.take(file_indices).columns,
                        *pa.concat_arrays(chunks).flatten(),
                    ]
                    yield pa.record_batch(arrays, names=names)
                    chunks, file_indices = [], []


def parse_workbooks(files_df: DataFrame, plain_numbers: bool = False) -> DataFrame:
    """Parse a file table into worksheet rows. Stage or write the result before reusing it.

    See :class:`auditloom.sources.xlsx.FirstSheet` for ``plain_numbers``.
    """
    parallelism = files_df.sparkSession.sparkContext.defaultParallelism
    if count_input_files(files_df) < parallelism:
        # Parsing a file costs far more than shuffling it.
        files_df = files_df.repartition(parallelism, "file_id")
    metadata_schema = files_df.select(*FILE_COLUMNS).schema
    schema = StructType([*metadata_schema, *from_arrow_schema(pa.schema(_ROW_TYPE))])
    # Cluster by subject so that readers filtering on one subject can skip the other data pages.
    clustered_df = files_df.select(*FILE_COLUMNS, "file_bytes").sortWithinPartitions(
        "subject"
    )
    return clustered_df.mapInArrow(
        lambda batches: _parse_workbook_batches(batches, plain_numbers), schema
    )


def _to_file_table(binary_df: DataFrame, subject: str | None) -> DataFrame:
    path_parts = split("path", "/")
    return binary_df.select(
        xxhash64("path", "length", "modificationTime").alias("file_id"),
        substring_index("path", "/", -2).alias("file_name"),
        (lit(subject) if subject else element_at(path_parts, -2)).alias("subject"),
        col("modificationTime").cast("timestamp_ntz").alias("loaded_at"),
        col("content").alias("file_bytes"),
    )


def workbook_folder_source(
    spark: SparkSession, folder: str, subject: str | None = None
) -> Arrivals:
    """Return an incremental source for xlsx files laid out as ``[<any folders>/]<subject>/<name>.xlsx``.

    ``file_name`` is the last two path segments, so a file resubmitted in another delivery folder
    keeps its name. ``file_id`` is a hash of the path, size and modification time.
    """
    listing_df = list_files(spark, folder, _WORKBOOK_GLOB)
    binary_df = (
        spark.read.format("binaryFile").options(**_WORKBOOK_READ_OPTIONS).load(folder)
    )

    def read_files(paths: Sequence[str] | None) -> DataFrame:
        # The scan skips zero-byte files, but they are still submissions and must be reported.
        selected_df = (
            listing_df
            if paths is None
            else listing_df.where(columns.is_in_strings("file_path", paths))
        )
        empty_files_df = selected_df.where("file_size = 0").select(
            url_decode(replace("file_path", lit("+"), lit("%2B"))).alias("path"),
            col("file_modification_time").alias("modificationTime"),
            lit(b"").alias("content"),
        )
        return _to_file_table(
            union_all([filter_by_file_paths(binary_df, paths), empty_files_df]), subject
        )

    return Arrivals(listing_df, read_files, "file_id")


def read_workbook_folder(
    spark: SparkSession, folder: str, subject: str | None = None
) -> DataFrame:
    """Read all files from :func:`workbook_folder_source`."""
    return workbook_folder_source(spark, folder, subject).read(None)


def filter_header_rows(worksheet_df: DataFrame) -> DataFrame:
    """Return the header rows, exactly one per file."""
    return worksheet_df.where(col("row_no") == HEADER_ROW)


def filter_data_rows(worksheet_df: DataFrame) -> DataFrame:
    return worksheet_df.where(col("row_no") > HEADER_ROW)


def explode_cells(worksheet_df: DataFrame) -> DataFrame:
    """Explode data rows into one row per cell, with its file metadata, position and header."""
    cells_df = filter_data_rows(worksheet_df).select(
        *FILE_COLUMNS, "row_no", inline("cells")
    )
    return cells_df.select(
        *FILE_COLUMNS, "row_no", "column_no", "header", "cell_kind", "cell_text"
    )


def _parse_cell_values(names: list[str], data_type: str) -> Column:
    """Return an array of a row's cell values for the named columns, parsed as ``data_type``."""

    def get_cell_text(name: Column) -> Column:
        return get("cell_text", array_position("column_name", name).cast("int") - 1)

    def parse_value(text: Column) -> Column:
        return (
            null_if_missing(text) if data_type == "string" else read_as(text, data_type)
        )

    return transform(transform(lit(names), get_cell_text), parse_value)


@built_once
def _build_sheet_columns(sheet: Sheet) -> tuple[list[Column], list[Column]]:
    """Build one array per data type and the columns that index into them, to keep generated code small."""
    by_type = {
        data_type: sheet.columns_of(data_type) for data_type in sheet.types.values()
    }
    arrays = [
        _parse_cell_values(names, data_type).alias(data_type)
        for data_type, names in by_type.items()
    ]
    return arrays, [
        col(t)[by_type[t].index(name)].alias(name) for name, t in sheet.types.items()
    ]


def to_typed_sheet(worksheet_df: DataFrame, sheet: Sheet) -> DataFrame:
    """Return one subject's data rows with file metadata, ``row_no`` and typed business columns.

    Cells that cannot be cast become null, as do columns missing from the file. Cells are already
    grouped by row, so no shuffle is needed.
    """
    metadata_columns = [*FILE_COLUMNS, "row_no"]
    arrays, typed_columns = _build_sheet_columns(sheet)
    subject_df = filter_data_rows(worksheet_df).where(col("subject") == sheet.name)
    cell_text_df = subject_df.select(
        *metadata_columns, "cells.column_name", "cells.cell_text"
    )
    return cell_text_df.select(*metadata_columns, *arrays).select(
        *metadata_columns, *typed_columns
    )
