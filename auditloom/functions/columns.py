"""Helpers for referencing columns safely and combining column expressions."""

from __future__ import annotations

import operator
import re
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, try_element_at, when

ColumnOrName = Column | str


def quoted(name: str) -> str:
    """Quote a name as a SQL identifier, so that headers such as ``SNo.`` can be used unchanged."""
    return "`" + name.replace("`", "``") + "`"


def as_column(column: ColumnOrName) -> Column:
    """Convert a literal column name to a Column. Return Column inputs unchanged."""
    return col(quoted(column)) if isinstance(column, str) else column


def column_name(header: str) -> str:
    """The column that a spreadsheet header names: ``bank (bankName)`` is ``bank_bankname``."""
    return re.sub("[^a-z0-9]+", "_", header.lower()).strip("_")


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.and_, conditions)


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, conditions)


def null_as_false(condition: Column) -> Column:
    """Coalesce a null condition to false."""
    return coalesce(condition, lit(False))


def all_null(column_names: Sequence[str]) -> Column:
    """Return true where all the given columns are null, or false if no columns are given."""
    return expr(
        " AND ".join(f"{quoted(name)} IS NULL" for name in column_names) or "false"
    )


def is_in_strings(name: str, values: Iterable[str]) -> Column:
    """Build an ``isin`` predicate for many strings in one JVM call. Hex literals avoid the need for escaping."""
    literals = ", ".join(f"string(X'{value.encode().hex()}')" for value in values)
    return expr(f"{quoted(name)} IN ({literals})")


def row_sum(columns: Iterable[ColumnOrName]) -> Column:
    """Sum columns left to right for deterministic floating-point rounding. Return null if any input is null."""
    return reduce(operator.add, map(as_column, columns))


def sum_or_zero(column: ColumnOrName) -> Column:
    """Return the aggregate sum, or 0 if there are no non-null values."""
    return coalesce(F.sum(as_column(column)), lit(0))


def literal_at(values: Iterable, position: ColumnOrName) -> Column:
    """Return the literal at the 1-based ``position``, or null if the position is null."""
    return try_element_at(lit(list(values)), as_column(position))


def case_when(*cases: tuple[Column, object], otherwise: object = None) -> Column:
    """Return the value of the first ``(condition, value)`` pair whose condition is true."""
    case_expr = when(*cases[0])
    for condition, value in cases[1:]:
        case_expr = case_expr.when(condition, value)
    return case_expr.otherwise(otherwise)
