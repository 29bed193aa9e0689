"""Format and checksum validation for International Bank Account Numbers (ISO 13616)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    concat,
    lit,
    regexp_extract_all,
    substring,
    transform,
    when,
)

from auditloom.functions.cells import is_full_match
from auditloom.functions.columns import ColumnOrName, case_when
from auditloom.functions.text import identifier_form

IBAN_PATTERN = "[A-Z]{2}[0-9]{2}[A-Z0-9]{11,30}"


def _append_modulo_97(remainder: Column, piece: Column) -> Column:
    """Update the running mod-97 remainder with a letter (mapped to 10-35) or a run of digits."""
    with_letter = remainder * 100 + F.ascii(piece) - ord("A") + 10
    with_digits = concat(remainder.cast("string"), piece).cast("bigint")
    return when(piece >= "A", with_letter).otherwise(with_digits) % 97


def iban_problem(iban: ColumnOrName) -> Column:
    """Return ``'shape'`` or ``'checksum'`` for an invalid IBAN, or null for a valid or null one."""

    def get_error_code(normalised: Column) -> Column:
        rotated = concat(substring(normalised, 5, 30), substring(normalised, 1, 4))
        chunks = regexp_extract_all(rotated, lit("([0-9]{1,16}|[A-Z])"))
        remainder = aggregate(chunks, lit(0).cast("bigint"), _append_modulo_97)
        return case_when(
            (~is_full_match(normalised, IBAN_PATTERN), "shape"),
            (remainder != 1, "checksum"),
        )

    # Wrap the normalised IBAN in a single-element array so it is evaluated once rather than per reference.
    return transform(array(identifier_form(iban)), get_error_code)[0]
