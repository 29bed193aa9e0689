"""Built-in data quality checks. Each returns a boolean Column that is true where the check passes.

Checks never return null; each docstring states how null inputs are handled. Missing values must be
represented as nulls, as returned by :func:`auditloom.sources.tables.load_table`, because Spark treats
any remaining NaN as greater than every other number.
"""

from __future__ import annotations

import operator
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if

from auditloom.functions.cells import (
    PLACEHOLDER,
    as_number,
    as_typed,
    is_placeholder,
    is_full_match,
)
from auditloom.functions.columns import (
    ColumnOrName,
    all_of,
    any_of,
    as_column,
    null_as_false,
    row_sum,
)
from auditloom.functions.text import mask_digits

# Checks the YYYY-MM-DD format, not date validity. Accepts any Unicode digits and one trailing newline.
ISO_DATE_PATTERN = r"\p{Nd}{4}-\p{Nd}{2}-\p{Nd}{2}\n?"

_COMPARISONS = {
    "==": operator.eq,
    "<": operator.lt,
    "<=": operator.le,
    ">": operator.gt,
    ">=": operator.ge,
}

Interval = tuple[ColumnOrName, ColumnOrName]


def not_null(column: ColumnOrName) -> Column:
    """Check that the value is not null."""
    return as_column(column).isNotNull()


def not_sentinel(column: ColumnOrName, sentinel: str = PLACEHOLDER) -> Column:
    """Check that the value is not exactly ``sentinel``. Null passes."""
    return ~is_placeholder(column, sentinel)


def not_all_null(columns: Iterable[ColumnOrName]) -> Column:
    """Check that at least one of the values is not null."""
    return any_of(map(not_null, columns))


def not_all_sentinel(
    columns: Iterable[ColumnOrName], sentinel: str = PLACEHOLDER
) -> Column:
    """Check that at least one of the values is not ``sentinel``. Null counts as a non-sentinel value."""
    return ~all_of(is_placeholder(column, sentinel) for column in columns)


def at_least(column: ColumnOrName, bound: object) -> Column:
    """Check that the value is greater than or equal to ``bound``. Null fails."""
    return null_as_false(as_column(column) >= bound)


def at_most(column: ColumnOrName, bound: object) -> Column:
    """Check that the value is less than or equal to ``bound``. Null passes."""
    return ~null_as_false(as_column(column) > bound)


def equals_value(column: ColumnOrName, value: object) -> Column:
    """Check that the value equals a constant. Null fails."""
    return null_as_false(as_column(column) == value)


def one_of(column: ColumnOrName, values: Iterable) -> Column:
    """Check that the value is in ``values``. Null fails."""
    return null_as_false(as_column(column).isin(list(values)))


def sum_not_zero(columns: Iterable[ColumnOrName]) -> Column:
    """Check that counts, stored as numbers or strings, do not sum to 0. A null or non-numeric value passes."""
    return ~null_as_false(row_sum(map(as_number, columns)) == 0)


def reconciles(
    parts: Iterable[ColumnOrName], total: ColumnOrName, tolerance: float = 0
) -> Column:
    """Check that ``parts``, summed left to right, equal ``total`` within ``tolerance``. Null on either side fails."""
    parts_sum = row_sum(parts)
    total = as_column(total)
    return null_as_false(
        F.abs(parts_sum - total) <= tolerance if tolerance else parts_sum == total
    )


def compare_columns(left: ColumnOrName, comparison: str, right: ColumnOrName) -> Column:
    """Check that two columns satisfy ``comparison``. Null passes ``!=`` and fails every other comparison."""
    if comparison == "!=":
        return ~compare_columns(left, "==", right)
    if comparison not in _COMPARISONS:
        raise ValueError(
            f"Unknown comparison {comparison!r}; use != or {', '.join(_COMPARISONS)}"
        )
    return null_as_false(_COMPARISONS[comparison](as_column(left), as_column(right)))


def forbid_when(condition: Column, forbidden: Column) -> Column:
    """Check that ``forbidden`` is false wherever ``condition`` is true. Null in either passes."""
    return ~null_as_false(condition & forbidden)


def matches_format(column: ColumnOrName, pattern: str) -> Column:
    """Check that the value, formatted as a user would enter it, fully matches a Java regex. Null fails."""
    return null_as_false(is_full_match(as_typed(column), pattern))


def shaped(column: ColumnOrName, shape: str) -> Column:
    """Check that the text equals ``shape`` after masking each digit as ``9``. Null fails."""
    return null_as_false(mask_digits(column) == shape)


def interval_covers(outer: Interval, inner: Interval) -> Column:
    """Check that the ``(start, end)`` interval ``outer`` contains ``inner``, bounds inclusive. Null fails."""
    return compare_columns(outer[0], "<=", inner[0]) & compare_columns(
        outer[1], ">=", inner[1]
    )


def column_complete(column: ColumnOrName) -> Column:
    """Check that the column has no nulls, as a table-level rule. An empty table passes."""
    return count_if(as_column(column).isNull()) == 0
