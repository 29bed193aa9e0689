"""Small DataFrame transformations: projection, cleaning, unpivoting and unions."""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, count, isnan, lit, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from auditloom.functions.cells import (
    MISSING_TOKENS,
    PLACEHOLDER,
    is_missing_token,
    is_placeholder,
)
from auditloom.functions.columns import ColumnOrName, as_column
from auditloom.session import built_once


def project(
    df: DataFrame, columns: Sequence[str] | Mapping[str, ColumnOrName]
) -> DataFrame:
    """Select columns by name, or by a mapping from output name to source column or expression."""
    if isinstance(columns, Mapping):
        return df.select(
            *(as_column(source).alias(name) for name, source in columns.items())
        )
    return df.select(*map(as_column, columns))


def drop_sentinel_rows(
    df: DataFrame, column: str, sentinel: str = PLACEHOLDER
) -> DataFrame:
    """Drop rows where ``column`` equals ``sentinel``. Rows where it is null are kept."""
    return df.where(~is_placeholder(column, sentinel))


def is_missing_value(
    name: str, data_type: str, tokens: tuple[str, ...] = MISSING_TOKENS
) -> Column | None:
    """Return a predicate matching missing-value tokens or NaN, or ``None`` for types that have neither."""
    if data_type == "string":
        return is_missing_token(name, tokens)
    if data_type in ("float", "double"):
        return isnan(as_column(name))
    return None


@built_once
def _build_cleaned_columns(
    dtypes: tuple[tuple[str, str], ...], tokens: tuple[str, ...]
) -> list[Column]:
    def clean_column(name: str, data_type: str) -> Column:
        value = as_column(name)
        is_missing = is_missing_value(name, data_type, tokens)
        # "if" generates less code than "when", which matters for a table with forty columns.
        return (
            value
            if is_missing is None
            else call_function("if", is_missing, lit(None), value).alias(name)
        )

    return [clean_column(name, data_type) for name, data_type in dtypes]


def replace_missing_with_null(
    df: DataFrame, tokens: Iterable[str] = MISSING_TOKENS
) -> DataFrame:
    """Replace NaN and missing-value tokens with null in all columns."""
    return df.select(*_build_cleaned_columns(tuple(df.dtypes), tuple(tokens)))


def union_all(frames: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), frames)


def union_with_source(frames: Mapping[str, DataFrame], source_col: str) -> DataFrame:
    """Union DataFrames, prepending a ``source_col`` column with the key of each row's source."""
    return union_all(
        df.select(lit(key).alias(source_col), "*") for key, df in frames.items()
    )


def unpivot_columns(
    df: DataFrame, columns: Sequence[str], keep: Sequence[ColumnOrName] = ()
) -> DataFrame:
    """Unpivot ``columns`` into ``column_name`` and ``value``, with ``keep`` as the identifier columns."""
    return df.unpivot(
        list(keep), [as_column(name) for name in columns], "column_name", "value"
    )


def fingerprint(df: DataFrame) -> str:
    """Return a digest of a table's schema and rows, independent of row order and file layout."""
    # Spark's hash skips nulls, so include null flags to distinguish which column a value is in.
    hash_inputs = [
        expr
        for column in map(as_column, df.columns)
        for expr in (column.isNull(), column)
    ]
    totals = df.agg(
        count("*"), F.sum(xxhash64(*hash_inputs).cast("decimal(38)"))
    ).first()
    return hashlib.sha256(repr((df.dtypes, *totals)).encode()).hexdigest()


def create_literal_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame with its rows embedded in the query plan, so no Python worker is started."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
