"""Error counts by message, used as input for charts and LLM requests."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    explode,
    lit,
    map_from_arrays,
    posexplode,
    sort_array,
    struct,
    try_element_at,
)

from auditloom.functions.columns import ColumnOrName, any_of, as_column
from auditloom.operators.frames import union_with_source
from auditloom.operators.rules import Suite


def error_count_map(df: DataFrame, suite: Suite) -> Column:
    """Return an aggregate expression that maps each error message to its failing row count.

    A row that fails two rules with the same message is counted once.
    """
    failure_conditions = suite.breaks(df)
    conditions_by_message: dict[str, list[Column]] = {}
    for rule in suite.rules:
        conditions_by_message.setdefault(rule.message, []).append(
            failure_conditions[rule.rule_id]
        )
    counts = [
        count_if(any_of(conditions)) for conditions in conditions_by_message.values()
    ]
    return map_from_arrays(lit(list(conditions_by_message)), array(*counts))


def explode_error_counts(counts_df: DataFrame, column: str = "tally") -> DataFrame:
    """Explode an :func:`error_count_map` column into ``error, error_count`` rows, dropping zero counts."""
    exploded_df = counts_df.select("*", explode(column).alias("error", "error_count"))
    return exploded_df.drop(column).filter(col("error_count") > 0)


def count_errors(
    df: DataFrame, suite: Suite, by: Sequence[ColumnOrName] = ()
) -> DataFrame:
    """Count failing rows per error message without exploding or deduplicating the input."""
    counts_df = df.groupBy(*map(as_column, by)).agg(
        error_count_map(df, suite).alias("tally")
    )
    return explode_error_counts(counts_df)


def error_counts(
    failures_df: DataFrame,
    by: Sequence[ColumnOrName] = (),
    unit_key: ColumnOrName = "row_id",
) -> DataFrame:
    """Count distinct ``unit_key`` values per error message in a failure table that may have duplicates."""
    grouped = failures_df.filter(col("error").isNotNull()).groupBy(
        *map(as_column, by), "error"
    )
    return grouped.agg(count_distinct(as_column(unit_key)).alias("error_count"))


def first_error_counts(
    report_df: DataFrame, by: Sequence[ColumnOrName] = (), sums: Sequence[str] = ()
) -> DataFrame:
    """Count report rows per error message, assuming no input row has the same message twice.

    ``sums`` lists columns to sum in the same pass. The sums cover the whole report, so when it is
    set, rows without an error are also included, with a null message and a count of 0.
    """
    sum_exprs = [F.sum(as_column(name)).alias(name) for name in sums]
    counts_df = report_df.groupBy(*map(as_column, by), "error").agg(
        count("error").alias("error_count"), *sum_exprs
    )
    # A filter on the count is not pushed below the aggregation, so the rules are evaluated only once.
    return counts_df if sums else counts_df.filter(col("error_count") > 0)


def number_summary(
    summary_df: DataFrame, order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Add a zero-based row number, ``sno``. Only for small summaries with about one row per rule."""
    sort_keys = [as_column(key).alias(f"key_{i}") for i, key in enumerate(order_by)]
    row_struct = struct(*sort_keys, struct(*summary_df.columns).alias("line"))
    sorted_df = summary_df.agg(sort_array(collect_list(row_struct)).alias("lines"))
    numbered_df = sorted_df.select(posexplode("lines").alias("sno", "entry"))
    return numbered_df.select("entry.line.*", col("sno").cast("bigint"))


def rank_by_count(summary_df: DataFrame) -> DataFrame:
    """Number summary rows by descending error count, breaking ties by message."""
    return number_summary(summary_df, [-col("error_count"), "error"])


def distinct_errors(failures_df: DataFrame) -> DataFrame:
    """Return the distinct error messages, numbered in rule order."""
    messages_df = failures_df.groupBy("error").agg(F.min("rule_no").alias("rule_no"))
    return number_summary(messages_df.dropna(subset="rule_no"), ["rule_no"]).drop(
        "rule_no"
    )


def with_chart_labels(summary_df: DataFrame, labels: Mapping[str, str]) -> DataFrame:
    """Add a chart ``label``, looked up by message rather than position and defaulting to the message."""
    label_map = map_from_arrays(
        lit(list(labels)).cast("array<string>"), lit(list(labels.values()))
    )
    return summary_df.withColumn(
        "label", coalesce(try_element_at(label_map, "error"), "error")
    )


def union_summaries(summaries: Mapping[str, DataFrame]) -> DataFrame:
    """Union the summaries of several suites, adding a ``suite`` column.

    ``sno`` numbers the rows by suite, in the order given, then by message.
    """
    suite_position = array_position(lit(list(summaries)), col("suite"))
    return number_summary(
        union_with_source(summaries, "suite"), [suite_position, "error"]
    )
