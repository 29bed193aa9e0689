"""Invoice line trends: failure rate spikes, distribution drift and cardinality estimates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    count_if,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    struct,
    unix_date,
    zeroifnull,
)

from auditloom.functions.dates import format_year_month, month_start
from auditloom.functions.text import compact_key
from auditloom.operators.frames import unpivot_columns
from auditloom.operators.rules import Suite
from auditloom.plans.payments.audit import payment_suite
from auditloom.sources.folders import resolve_output_folder, write_table
from auditloom.sources.sheets import VENDOR_PAYMENTS
from auditloom.sources.tables import read_sheet

# A spike needs at least SPIKE_MIN_FAILURES failures at over SPIKE_FACTOR times the trailing baseline rate.
SPIKE_MIN_FAILURES = 3
SPIKE_FACTOR = 3
BASELINE_DAYS = 28

DRIFT_COLUMNS = ("payt", "name_1", "item_text")
SKETCHED_COLUMNS = ("name_1", "purchase_order", "purchase_requisition")

# 2^14 registers: a sketch of at most 16 KiB with a standard error below 1%.
_SKETCH_BITS = 14


def _decimal_product(*columns: str) -> Column:
    """Multiply two count columns as decimals to avoid overflow and rounding."""
    left, right = (col(name).cast("decimal(18)") for name in columns)
    return left * right


def detect_daily_spikes(df: DataFrame, suite: Suite) -> DataFrame:
    """Compare each rule's failure rate per load day against its trailing baseline."""
    failure_aggs = [
        count_if(is_violated).alias(rule_id)
        for rule_id, is_violated in suite.breaks(df).items()
    ]
    daily_counts = df.groupBy(col("loaded_at").cast("date").alias("load_day")).agg(
        count("*").alias("row_count"), *failure_aggs
    )
    rule_ids = [rule.rule_id for rule in suite.rules]
    daily_rule_counts = daily_counts.unpivot(
        ["load_day", "row_count"], rule_ids, "rule_id", "failed_rows"
    )
    baseline_window = (
        Window.partitionBy("rule_id")
        .orderBy(unix_date("load_day"))
        .rangeBetween(-BASELINE_DAYS, -1)
    )
    with_baseline = daily_rule_counts.select(
        "rule_id",
        "load_day",
        "row_count",
        "failed_rows",
        zeroifnull(F.sum("row_count").over(baseline_window)).alias("base_rows"),
        zeroifnull(F.sum("failed_rows").over(baseline_window)).alias("base_failed"),
    )
    exceeds_threshold = _decimal_product(
        "failed_rows", "base_rows"
    ) > SPIKE_FACTOR * _decimal_product("base_failed", "row_count")
    return with_baseline.withColumn(
        "spike", (col("failed_rows") >= SPIKE_MIN_FAILURES) & exceeds_threshold
    )


def failure_rate_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag load days with a spike in missing payment terms or requisitions.

    A spike is at least three failures at more than three times the rate of the previous 28 days.
    Invoice lines are counted as loaded, without deduplication.
    """
    lines = read_sheet(spark, data_dir, VENDOR_PAYMENTS)
    return detect_daily_spikes(lines, payment_suite().only(["PR1", "PR2"]))


def compute_monthly_drift(
    df: DataFrame, columns: Sequence[str], timestamp_col: str
) -> DataFrame:
    """Compute the month-over-month total variation distance of each column's distribution."""
    with_month = df.dropna(subset=timestamp_col).withColumn(
        "month", month_start(timestamp_col)
    )
    unpivoted = unpivot_columns(with_month, columns, keep=["month"])
    value_counts = unpivoted.groupBy(
        "column_name", compact_key("value").alias("value"), "month"
    ).count()

    def align_with_previous_month(counts: DataFrame, *keys: str) -> DataFrame:
        """Pair each month's count (``now``) with the previous month's (``before``)."""
        stack_expr = "stack(2, month, count, 0L, add_months(month, 1), 0L, count) AS (month, now, before)"
        sum_exprs = [F.sum(name).alias(name) for name in ("now", "before")]
        return (
            counts.selectExpr(*keys, stack_expr).groupBy(*keys, "month").agg(*sum_exprs)
        )

    # Safe to broadcast: one row per calendar month, regardless of input size.
    monthly_totals = align_with_previous_month(
        with_month.groupBy("month").count()
    ).filter("now > 0 AND before > 0")
    counts_with_totals = align_with_previous_month(
        value_counts, "column_name", "value"
    ).join(broadcast(monthly_totals.toDF("month", "rows_now", "rows_before")), "month")
    return counts_with_totals.groupBy("column_name", "month").agg(
        expr("least(sum(abs(now / rows_now - before / rows_before)) / 2, 1D)").alias(
            "distance"
        ),
        count_if(col("before") == 0).alias("new_values"),
        count_if(col("now") == 0).alias("vanished_values"),
    )


def value_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure month-over-month drift in the distribution of terms, vendors and items.

    ``distance`` is the fraction of lines (0 to 1) that would have to change to match the previous
    month's distribution. A month that follows an empty month is omitted.
    """
    lines = read_sheet(spark, data_dir, VENDOR_PAYMENTS)
    drift = compute_monthly_drift(lines, DRIFT_COLUMNS, "invoice_date")
    return drift.withColumnRenamed("month", "invoice_month")


def build_monthly_sketches(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the exact ``value_count`` and a HyperLogLog ``sketch`` per column and load month."""
    sketch_aggs = [
        struct(
            lit(name).alias("column_name"),
            count(name).alias("value_count"),
            hll_sketch_agg(name, _SKETCH_BITS).alias("sketch"),
        )
        for name in columns
    ]
    monthly_summaries = df.groupBy(month_start("loaded_at").alias("month")).agg(
        array(*sketch_aggs).alias("summaries")
    )
    sketches = monthly_summaries.select(
        format_year_month("month").alias("load_month"), inline("summaries")
    )
    return sketches.filter("value_count > 0")


def combine_sketches(sketches: DataFrame, by: Sequence[str | Column] = ()) -> DataFrame:
    """Merge monthly sketches to estimate distinct counts without rescanning the source rows."""
    return sketches.groupBy("column_name", *by).agg(
        F.sum("value_count").alias("value_count"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("distinct_estimate"),
    )


def approx_distinct_values(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a HyperLogLog sketch per column and month, and estimate distinct counts from them.

    Rows whose ``load_month`` is ``all`` cover the whole table. The standard error is below 1%.
    """
    lines = read_sheet(spark, data_dir, VENDOR_PAYMENTS)
    path = f"{resolve_output_folder(spark, output_dir)}/distinct_sketches"
    sketches = write_table(build_monthly_sketches(lines, SKETCHED_COLUMNS), path)
    with_rollup = sketches.withColumn(
        "load_month", explode(array("load_month", lit("all")))
    )
    return combine_sketches(with_rollup, ["load_month"])
