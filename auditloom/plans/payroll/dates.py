"""Repair payroll dates entered in formats other than ``YYYY-MM-DD``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    btrim,
    coalesce,
    col,
    date_add,
    lit,
    regexp_replace,
    transform,
    when,
    year,
)

from auditloom.functions.cells import is_full_match, read_date
from auditloom.functions.columns import case_when
from auditloom.functions.dates import SERIAL_EPOCH
from auditloom.functions.text import to_ascii_digits
from auditloom.operators.frames import unpivot_columns
from auditloom.session import run_concurrently
from auditloom.sources.folders import resolve_output_folder, write_table
from auditloom.sources.sheets import PAYROLL, PAYROLL_DATE_COLUMNS
from auditloom.sources.tables import read_sheet

EARLIEST_YEAR = 1900

# Month-first dates are not supported because they are ambiguous with day-first dates.
_YEAR_FIRST_PATTERN = (
    r"([0-9]{4})([-/.])([0-9]{1,2})\2([0-9]{1,2})(?: [0-9]{2}:[0-9]{2}:[0-9]{2})?"
)
_DAY_FIRST_PATTERN = r"([0-9]{1,2})([-/.])([0-9]{1,2})\2([0-9]{4})"
_SERIAL_DATE_PATTERN = "[0-9]{5}"


def _normalize_date_text(raw_value: Column) -> Column:
    return to_ascii_digits(btrim(raw_value, lit(" \n")))


def _detect_date_format(text: Column) -> Column:
    return case_when(
        (is_full_match(text, _YEAR_FIRST_PATTERN), "year_first"),
        (is_full_match(text, _DAY_FIRST_PATTERN), "day_first"),
        (is_full_match(text, _SERIAL_DATE_PATTERN), "serial"),
    )


def _parse_date_text(text: Column) -> Column:
    """Parse normalized text using its most likely date format, returning null if it is invalid."""

    def build_parse_branch(pattern: str, replacement: str) -> tuple[Column, Column]:
        return is_full_match(text, pattern), regexp_replace(
            text, pattern, replacement
        ).try_cast("date")

    parsed_date = case_when(
        build_parse_branch(_YEAR_FIRST_PATTERN, "$1-$3-$4"),
        build_parse_branch(_DAY_FIRST_PATTERN, "$4-$3-$1"),
        (
            is_full_match(text, _SERIAL_DATE_PATTERN),
            date_add(lit(SERIAL_EPOCH), text.try_cast("int")),
        ),
    )
    return when(year(parsed_date) >= EARLIEST_YEAR, parsed_date)


def repair_dates(payroll: DataFrame) -> DataFrame:
    """Normalize payroll dates to ``YYYY-MM-DD``, leaving unparseable values unchanged."""

    def repair_value(raw_value: Column) -> Column:
        parsed_date = when(
            read_date(raw_value).isNull(),
            _parse_date_text(_normalize_date_text(raw_value)),
        )
        return coalesce(parsed_date.cast("string"), raw_value)

    # Share one expression across all columns: three copies would generate a method too large to compile.
    with_repairs = payroll.withColumn(
        "_dates", transform(array(*PAYROLL_DATE_COLUMNS), repair_value)
    )
    date_columns = {
        name: col("_dates")[index] for index, name in enumerate(PAYROLL_DATE_COLUMNS)
    }
    return with_repairs.withColumns(date_columns).drop("_dates")


def build_repair_log(payroll: DataFrame) -> DataFrame:
    """Return one row per malformed date value, with its detected format and repaired date."""
    raw_value, text = col("value"), col("text")
    unpivoted = unpivot_columns(payroll, PAYROLL_DATE_COLUMNS, keep=["row_id"])
    malformed = unpivoted.filter(
        raw_value.isNotNull() & read_date(raw_value).isNull()
    ).withColumn("text", _normalize_date_text(raw_value))
    detected_format = when(col("repaired_date").isNull(), "unreadable").otherwise(
        _detect_date_format(text)
    )
    return malformed.withColumn("repaired_date", _parse_date_text(text)).select(
        "row_id",
        "column_name",
        raw_value.alias("raw_value"),
        detected_format.alias("reading"),
        "repaired_date",
    )


def repair_payroll_dates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write payroll with repaired dates, and return the saved log of all attempted repairs.

    ``reading`` is ``year_first``, ``day_first``, ``serial`` (a spreadsheet serial date) or
    ``unreadable``. Only valid calendar dates from 1900 onward are accepted.
    """
    payroll = read_sheet(spark, data_dir, PAYROLL)
    base_dir = resolve_output_folder(spark, output_dir)
    _, repair_log = run_concurrently(
        spark,
        lambda: write_table(repair_dates(payroll), f"{base_dir}/repaired_payroll"),
        lambda: write_table(build_repair_log(payroll), f"{base_dir}/date_repairs"),
    )
    return repair_log
