"""Date arithmetic that is independent of the session time zone."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import call_function, expr, lit, pmod, substring_index, trunc

from auditloom.functions.columns import ColumnOrName, as_column

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 24 * MICROS_PER_HOUR

# Epoch for spreadsheet serial dates.
SERIAL_EPOCH = date(1899, 12, 30)


def elapsed_micros(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return wall-clock microseconds from ``start`` to ``end``, ignoring daylight saving time."""
    duration = as_column(end).cast("timestamp_ntz") - as_column(start).cast(
        "timestamp_ntz"
    )
    return call_function("div", duration, expr("INTERVAL '0.000001' SECOND"))


def epoch_micros(moment: ColumnOrName) -> Column:
    return elapsed_micros(lit("1970-01-01"), moment)


def from_epoch_micros(micros: ColumnOrName) -> Column:
    """Convert epoch microseconds to a timestamp. Inverse of :func:`epoch_micros`."""
    duration = expr("INTERVAL '0.000001' SECOND") * as_column(micros)
    return lit("1970-01-01").cast("timestamp_ntz") + duration


def micros_to_days(micros: ColumnOrName) -> Column:
    """Convert microseconds to days using floor division, so minus twelve hours gives -1."""
    micros = as_column(micros)
    micros_per_day = lit(MICROS_PER_DAY)
    return call_function("div", micros - pmod(micros, micros_per_day), micros_per_day)


def elapsed_days(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return days from ``start`` to ``end``, rounded down. ``datediff`` would count date boundaries instead."""
    return micros_to_days(elapsed_micros(start, end))


def month_start(moment: ColumnOrName) -> Column:
    return trunc(as_column(moment).cast("date"), "month")


def format_year_month(moment: ColumnOrName) -> Column:
    """Format a date or timestamp as ``YYYY-MM``."""
    return substring_index(as_column(moment).cast("date").cast("string"), "-", 2)


def week_start(moment: ColumnOrName) -> Column:
    """Return the Monday on or before the given date or timestamp."""
    return trunc(as_column(moment).cast("date"), "week")


def is_before(column: ColumnOrName, moment: date) -> Column:
    """Return true where the timestamp is before ``moment``. A date is treated as the start of that day."""
    return as_column(column) < lit(moment.isoformat()).cast("timestamp_ntz")
