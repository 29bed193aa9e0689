"""Detect variants of the placeholder and missing-value tokens that exact-match rules do not catch."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from auditloom.functions.cells import MISSING_TOKENS, PLACEHOLDER, is_full_match
from auditloom.operators.frames import unpivot_columns, union_with_source
from auditloom.sources.tables import read_sheets

# Punctuation and whitespace to ignore, whether around, inside or in place of a value.
FILLER_PATTERN = r"[-_.?/#<> \t\r\n\u00a0]"

_FULL_WIDTH_OFFSET = ord("Ａ") - ord("A")


def _build_char_variants_pattern(char: str) -> str:
    """Build a regex character class matching a letter in either case, ASCII or full-width."""
    case_variants = char.upper() + char.lower()
    full_width = "".join(
        chr(ord(letter) + _FULL_WIDTH_OFFSET)
        for letter in case_variants
        if letter.isalpha()
    )
    return f"[{case_variants}{full_width}]"


def _build_token_variants_pattern(*tokens: str) -> str:
    """Build a regex matching any of the tokens, ignoring filler characters, case and character width."""
    normalized = sorted({re.sub(FILLER_PATTERN, "", token).upper() for token in tokens})
    patterns = (
        "".join(
            f"{_build_char_variants_pattern(char)}{FILLER_PATTERN}*+" for char in text
        )
        for text in normalized
    )
    return f"{FILLER_PATTERN}*+(?:{'|'.join(patterns)})"


def find_placeholder_variants(df: DataFrame, columns: list[str]) -> DataFrame:
    """Find variants of the placeholder or a missing-value token in cleaned string columns."""
    cells_df = unpivot_columns(df, columns, keep=["row_id"]).filter(
        col("value") != PLACEHOLDER
    )
    match_type = when(
        is_full_match("value", _build_token_variants_pattern(PLACEHOLDER)),
        "placeholder",
    ).otherwise("missing")
    return (
        cells_df.filter(
            is_full_match(
                "value", _build_token_variants_pattern(PLACEHOLDER, *MISSING_TOKENS)
            )
        )
        .groupBy("column_name", "value")
        .agg(
            match_type.alias("resembles"),
            count("*").alias("cells"),
            F.min("row_id").alias("first_row_id"),
        )
    )


def placeholder_lookalikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List missing-value variants that audits do not detect, such as ``dnp``, ``none`` or a space."""
    tables = read_sheets(spark, data_dir)
    variants_by_table = {
        sheet.name: find_placeholder_variants(df, sheet.columns_of("string"))
        for sheet, df in tables.items()
    }
    return union_with_source(variants_by_table, "table_name")
