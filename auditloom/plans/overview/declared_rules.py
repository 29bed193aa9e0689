"""Declarative validation rules that data stewards define in a table, without writing code.

A declaration has ``rule_id``, ``target_table``, ``kind``, ``target_column``, ``argument``,
``message``, and an optional filter that selects rows where ``when_column`` equals ``when_value``.

==============  ===============  ========================================================
kind            column type      a row passes if the value ...
==============  ===============  ========================================================
``present``     any              is not null
``at_least``    numeric          is >= the argument; nulls fail
``at_most``     numeric          is <= the argument; nulls pass
``differs``     string           does not equal the argument; nulls pass
``one_of``      string           is one of the argument's ``|``-separated values
``shaped``      string           equals the argument after replacing digits with ``9``
==============  ===============  ========================================================
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Iterator, Mapping, Sequence
from decimal import Decimal
from itertools import islice

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    inline,
    lit,
    struct,
    when,
    zeroifnull,
)

from auditloom.functions.cells import NUMBER_PATTERN
from auditloom.operators import checks
from auditloom.operators.frames import create_literal_table, union_all
from auditloom.operators.rules import Rule, Suite
from auditloom.operators.validation import row_failures
from auditloom.operators.verdicts import verdict
from auditloom.session import map_concurrently
from auditloom.sources.folders import resolve_output_folder, stage, write_table
from auditloom.sources.tables import read_sheets, read_table

# Each rule adds to the query plan, so large rule sets are evaluated in batches.
RULES_PER_PASS = 250

_FAILURES_SCHEMA = "table_name string, row_id bigint, rule_id bigint, message string"
_TEXT_CHECKS = {
    "differs": checks.not_sentinel,
    "one_of": lambda column, argument: checks.one_of(column, argument.split("|")),
    "shaped": checks.shaped,
}
# Each check is paired with the rounding function that keeps its bound exact for integer columns.
_NUMERIC_CHECKS = {
    "at_least": (checks.at_least, math.ceil),
    "at_most": (checks.at_most, math.floor),
}


def _bound(argument: str, data_type: str, round_fn: Callable[[Decimal], int]) -> Column:
    if data_type == "double":
        return lit(float(argument))
    clamp_limit = 10**19  # Outside the bigint range
    int_bound = min(max(round_fn(Decimal(argument)), -clamp_limit), clamp_limit)
    return lit(str(int_bound)).cast("decimal(20)")


def _build_expectation(declaration: Row, dtypes: Mapping[str, str]) -> Column | None:
    """Build a rule's pass condition, or return ``None`` if its kind, column and argument are incompatible."""
    kind = declaration.kind
    column = declaration.target_column
    argument = declaration.argument
    data_type = dtypes.get(column)
    if kind == "present" and data_type:
        return checks.not_null(column)
    if argument is None:
        return None
    if kind in _TEXT_CHECKS and data_type == "string":
        return _TEXT_CHECKS[kind](column, argument)
    is_numeric = data_type in ("bigint", "double") and re.fullmatch(
        NUMBER_PATTERN, argument
    )
    if kind in _NUMERIC_CHECKS and is_numeric:
        check, round_fn = _NUMERIC_CHECKS[kind]
        return check(column, _bound(argument, data_type, round_fn))
    return None


def _build_row_filter(declaration: Row, dtypes: Mapping[str, str]) -> Column | None:
    """Build the filter for rows a rule applies to, or return ``None`` if its condition is invalid."""
    if declaration.when_column is None:
        return lit(True)
    if dtypes.get(declaration.when_column) != "string":
        return None
    return checks.equals_value(declaration.when_column, declaration.when_value)


def _evaluate_table_rules(
    table_name: str, df: DataFrame, declarations: Sequence[Row]
) -> tuple[DataFrame, DataFrame]:
    """Return one table's failures and the ``checked_rows`` count for each of its valid rules."""
    dtypes = dict(df.dtypes)
    rules = []
    count_exprs = []
    for declaration in declarations:
        if declaration.target_table != table_name:
            continue
        row_filter = _build_row_filter(declaration, dtypes)
        expectation = _build_expectation(declaration, dtypes)
        if row_filter is not None and expectation is not None:
            rules.append(
                Rule(
                    str(declaration.rule_id),
                    declaration.message,
                    ~row_filter | expectation,
                )
            )
            count_exprs.append(
                struct(lit(declaration.rule_id).cast("bigint"), count_if(row_filter))
            )
    counts_array = array(*count_exprs).cast(
        "array<struct<rule_id: bigint, checked_rows: bigint>>"
    )
    checked_counts = df.agg(counts_array.alias("counts")).select(inline("counts"))
    if not rules:
        return (
            create_literal_table(df.sparkSession, [], _FAILURES_SCHEMA),
            checked_counts,
        )
    failures = row_failures(df, Suite(table_name, rules)).select(
        lit(table_name).alias("table_name"),
        "row_id",
        col("rule_id").cast("bigint"),
        col("error").alias("message"),
    )
    return failures, checked_counts


def _batch_declarations(declarations: DataFrame) -> Iterator[list[Row]]:
    """Yield declarations in batches, ordered by target table. Always yields at least one batch."""
    row_iter = declarations.orderBy("target_table", "rule_id").toLocalIterator()
    yield list(islice(row_iter, RULES_PER_PASS))
    while batch := list(islice(row_iter, RULES_PER_PASS)):
        yield batch


def evaluate_declared(
    declarations: DataFrame, tables: Mapping[str, DataFrame], failures_path: str
) -> DataFrame:
    """Evaluate all declared rules, write their failures, and return each rule's status."""
    spark = declarations.sparkSession
    staged_counts = []
    for batch in _batch_declarations(declarations):
        results = map_concurrently(
            spark, lambda name: _evaluate_table_rules(name, tables[name], batch), tables
        )
        failures, checked_counts = map(union_all, zip(*results))
        if staged_counts:
            failures.write.mode("append").parquet(failures_path)
        else:
            write_table(failures, failures_path)
        staged_counts.append(stage(checked_counts))
    failure_counts = (
        spark.read.schema(_FAILURES_SCHEMA)
        .parquet(failures_path)
        .groupBy("rule_id")
        .count()
    )
    counts_by_rule = union_all(
        [declarations.select("rule_id"), *staged_counts, failure_counts]
    ).groupBy("rule_id")
    checked_rows = F.max("checked_rows")
    failed_rows = when(checked_rows.isNotNull(), zeroifnull(F.max("count")))
    return counts_by_rule.agg(
        verdict(failed_rows > 0).alias("status"),
        checked_rows.alias("checked_rows"),
        failed_rows.alias("failed_rows"),
    )


def run_declared_rules(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Evaluate the ``declared_rules`` table against the five sheets; invalid rules get status ``error``.

    Returns one row per rule. ``checked_rows`` is the number of rows matching the rule's filter.
    """
    tables = {sheet.name: df for sheet, df in read_sheets(spark, data_dir).items()}
    path = f"{resolve_output_folder(spark, output_dir)}/declared_rule_failures"
    return evaluate_declared(
        read_table(spark, data_dir, "declared_rules"), tables, path
    )
