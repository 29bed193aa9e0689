"""Text normalisation for comparing, grouping and profiling manually entered values."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column
from pyspark.sql.functions import octet_length, regexp_replace, sha2, translate, when

from auditloom.functions.columns import ColumnOrName, as_column

ARABIC_INDIC_DIGITS = "٠١٢٣٤٥٦٧٨٩"

_DIGEST_LENGTH = 64


def to_ascii_digits(text: ColumnOrName) -> Column:
    """Convert Arabic-Indic digits to ASCII digits."""
    return translate(as_column(text), ARABIC_INDIC_DIGITS, digits)


def identifier_form(text: ColumnOrName) -> Column:
    """Normalise an account or ID number by removing spaces and uppercasing ASCII letters."""
    return translate(as_column(text), ascii_lowercase + " ", ascii_uppercase)


def name_form(text: ColumnOrName) -> Column:
    """Normalise a name by keeping only letters and digits and lowercasing ASCII letters."""
    alphanumeric = regexp_replace(as_column(text), r"[^\p{L}\p{Nd}]+", "")
    return translate(alphanumeric, ascii_uppercase, ascii_lowercase)


def mask_digits(text: ColumnOrName) -> Column:
    """Replace every ASCII digit with ``9``."""
    return translate(as_column(text), digits, "9" * 10)


def value_shape(text: ColumnOrName) -> Column:
    """Return a format mask: ``9``, ``A`` and ``a`` for ASCII digits and letters, ``#`` for other digits."""
    masked = regexp_replace(as_column(text), r"[\p{Nd}&&[^0-9]]", "#")
    alphabet = digits + ascii_uppercase + ascii_lowercase
    return translate(masked, alphabet, "9" * 10 + "A" * 26 + "a" * 26)


def compact_key(text: ColumnOrName) -> Column:
    """Return a compact comparison key: the string itself if short, otherwise its SHA-256 digest.

    Avoids shuffling long free-text values. Unhashed strings are always shorter than a digest, so
    they cannot collide with hashed ones.
    """
    text = as_column(text)
    return when(octet_length(text) < _DIGEST_LENGTH, text).otherwise(sha2(text, 256))
