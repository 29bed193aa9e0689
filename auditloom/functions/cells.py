"""Parse cell text as missing values, placeholders, numbers or dates.

The parsers are intentionally strict. A plain cast accepts padding, exponents and partial dates,
which would hide the data quality issues that an audit should report.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import lit, regexp_replace, right, trim, typeof, when

from auditloom.functions.columns import ColumnOrName, as_column
from auditloom.session import built_once

# Strings that spreadsheet tools read and write as missing values.
MISSING_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "<NA>",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# Data entry placeholder for "data not provided". It is not treated as a missing value.
PLACEHOLDER = "DNP"

INTEGER_PATTERN = r"[+-]?[0-9]+"
NUMBER_PATTERN = INTEGER_PATTERN + r"(?:\.[0-9]+)?"
DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
DATETIME_PATTERN = DATE_PATTERN + r"(?: (?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?"


def is_full_match(text: ColumnOrName, pattern: str) -> Column:
    """Return true where the pattern matches the entire string, including any trailing newline."""
    return as_column(text).rlike(rf"\A(?:{pattern})\z")


@built_once
def _literals(values: tuple[str, ...]) -> list[Column]:
    return [lit(value) for value in values]


def is_missing_token(
    text: ColumnOrName, tokens: tuple[str, ...] = MISSING_TOKENS
) -> Column:
    """Return true where the string is a missing-value token. Matching is case-sensitive, without trimming."""
    return as_column(text).isin(_literals(tokens))


def null_if_missing(
    text: ColumnOrName, tokens: tuple[str, ...] = MISSING_TOKENS
) -> Column:
    return when(~is_missing_token(text, tokens), as_column(text))


def is_placeholder(column: ColumnOrName, placeholder: str = PLACEHOLDER) -> Column:
    """Return true where a column of any type equals the placeholder exactly. Never returns null."""
    return as_column(column).cast("string").eqNullSafe(placeholder)


def _cast_if_matches(text: ColumnOrName, pattern: str, data_type: str) -> Column:
    text = as_column(text).cast("string")
    return when(is_full_match(text, pattern), text.try_cast(data_type))


def read_bigint(text: ColumnOrName) -> Column:
    """Parse an optional sign and ASCII digits as a bigint. Return null if invalid or out of range."""
    return _cast_if_matches(text, INTEGER_PATTERN, "bigint")


def read_double(text: ColumnOrName) -> Column:
    """Parse an optional sign, ASCII digits and an optional fraction as a double. Return null if invalid."""
    return _cast_if_matches(text, NUMBER_PATTERN, "double")


def as_number(column: ColumnOrName) -> Column:
    """Convert a column of any type to double, casting numbers and parsing strings with :func:`read_double`."""
    value = as_column(column)
    return when(typeof(value) == "string", read_double(value)).otherwise(
        value.cast("string").try_cast("double")
    )


def read_date(text: ColumnOrName) -> Column:
    """Parse ``YYYY-MM-DD`` with no time component as a date. Return null if invalid."""
    return _cast_if_matches(text, DATE_PATTERN, "date")


def read_timestamp(text: ColumnOrName) -> Column:
    """Parse ``YYYY-MM-DD`` or ``YYYY-MM-DD HH:MM:SS`` as a timestamp. Return null if invalid."""
    return _cast_if_matches(text, DATETIME_PATTERN, "timestamp_ntz")


_READERS = {
    "string": as_column,
    "bigint": read_bigint,
    "double": read_double,
    "date": read_timestamp,
    "timestamp_ntz": read_timestamp,
}


def read_as(text: ColumnOrName, data_type: str) -> Column:
    """Parse a string as the given spreadsheet column type. Return null if invalid."""
    return _READERS[data_type](text).cast(data_type)


def as_typed(column: ColumnOrName) -> Column:
    """Format a value as a data entry string, omitting the time from midnight timestamps."""
    column = as_column(column)
    text = column.cast("string")
    is_timestamp = typeof(column).startswith("timestamp")
    return when(is_timestamp, regexp_replace(text, " 00:00:00$", "")).otherwise(text)


def numeric_suffix(code: ColumnOrName, width: int = 2, default: int = 0) -> Column:
    """Parse the last ``width`` characters as an integer. Return ``default`` for null input and null if invalid."""
    code = as_column(code)
    suffix = read_bigint(trim(right(code, lit(width))))
    return when(code.isNull(), default).otherwise(suffix)
