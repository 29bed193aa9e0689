"""Strict parsing of CSV lines stored in a DataFrame column.

Spark's built-in CSV reader repairs stray quotes and pads short lines, but an audit must detect both.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    get,
    length,
    lit,
    regexp_extract_all,
    replace,
    size,
    substr,
    transform,
    when,
)

from auditloom.functions.cells import is_full_match, null_if_missing, read_as
from auditloom.functions.columns import any_of, case_when

LOADED = "loaded"
BAD_SHAPE = "bad_shape"
BAD_VALUE = "bad_value"

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_FIELD_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",]*+)'


def _unquote_field(field: Column) -> Column:
    inner = substr(field, lit(2), length(field) - 2)
    return when(field.startswith('"'), replace(inner, lit('""'), lit('"'))).otherwise(
        field
    )


def split_fields(text_column: str) -> Column:
    """Split a line into unquoted fields, or return null if its quoting is malformed."""
    terminated = concat(col(text_column), lit(","))
    raw_fields = regexp_extract_all(terminated, lit(f"({_FIELD_PATTERN}),"))
    return transform(
        when(is_full_match(terminated, f"(?:{_FIELD_PATTERN},)++"), raw_fields),
        _unquote_field,
    )


def parse_csv_lines(
    lines: DataFrame, text_column: str, schema: Mapping[str, str]
) -> DataFrame:
    """Add a ``status`` column and one typed column per entry in ``schema`` (name to SQL type).

    The status is ``bad_shape`` if the line has the wrong number of fields or malformed quoting, and
    ``bad_value`` if a non-missing field cannot be parsed as its type. Values are null unless the status
    is ``loaded``.
    """
    well_formed_fields = get(
        F.filter(
            array(split_fields(text_column)), lambda fields: size(fields) == len(schema)
        ),
        0,
    )
    normalized_fields = transform(
        well_formed_fields, lambda field: null_if_missing(field)
    )

    raw_values = {name: get("_texts", position) for position, name in enumerate(schema)}
    typed_values = {
        name: read_as(raw_values[name], data_type) for name, data_type in schema.items()
    }
    has_type_mismatch = any_of(
        raw_values[name].isNotNull() & col(name).isNull() for name in schema
    )
    status = case_when(
        (col("_texts").isNull(), BAD_SHAPE),
        (has_type_mismatch, BAD_VALUE),
        otherwise=LOADED,
    )
    validated = (
        lines.withColumn("_texts", normalized_fields)
        .withColumns(typed_values)
        .withColumn("status", status)
    )
    output_columns = [
        when(col("status") == LOADED, col(name)).alias(name) for name in schema
    ]
    return validated.select(*lines.columns, "status", *output_columns)
