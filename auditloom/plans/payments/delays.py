"""Payment delay statistics per term code, used to choose thresholds for the payment term rule."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    arrays_zip,
    count,
    count_if,
    expr,
    inline,
    lit,
    percentile_approx,
)

from auditloom.plans.payments.audit import (
    PAYMENT_AUDIT,
    TERM_RULE_OPERATORS,
    payment_suite,
)
from auditloom.session import register_modules_by_value

PERCENTILES = (5, 50, 90, 99)

# Outlier threshold in standard deviations from the mean, plus a tolerance for rounding error.
OUTLIER_DEVIATIONS = 3
OUTLIER_MARGIN = 1e-6

_BOUNDS_SCHEMA = (
    "payt string, payments bigint, rounds int, kept_payments bigint, "
    "min_delay bigint, max_delay bigint, stddev_delay double"
)

register_modules_by_value(__name__)


def payment_term_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the payments flagged by each interpretation of the term rule, per year and term code.

    ``as_written`` flags delays equal to the term, ``exact_day`` flags delays that differ from it,
    and ``late`` flags delays that exceed it. The last two also flag payments with a null delay or
    term, which are counted in ``not_comparable``.
    """
    payments = PAYMENT_AUDIT.read_units(spark, data_dir)
    flagged_counts = [
        count_if(payment_suite(term_reading).breaks(payments)["PR3"]).alias(
            f"flagged_{term_reading}"
        )
        for term_reading in TERM_RULE_OPERATORS
    ]
    return payments.groupBy("payment_year", "payt").agg(
        count("*").alias("payments"),
        expr(
            "count_if(payment_delays IS NULL OR po_payment_term IS NULL) AS not_comparable"
        ),
        *flagged_counts,
    )


def compute_delay_quantiles(
    payments: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Compute approximate delay percentiles per term code, with a relative rank error of at most 0.05%."""
    probabilities = [percentile / 100 for percentile in percentiles]
    quantiles_df = (
        payments.filter("delay_micros IS NOT NULL")
        .groupBy("payt")
        .agg(
            count("*").alias("payments"),
            lit(list(percentiles)).alias("percentile"),
            percentile_approx("payment_delays", probabilities, 2000).alias(
                "delay_days"
            ),
        )
    )
    exploded_df = quantiles_df.select(
        "payt", "payments", inline(arrays_zip("percentile", "delay_days"))
    )
    return exploded_df.select("payt", "percentile", "payments", "delay_days")


def approx_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate payment delay quantiles for each term code.

    Returns the 5th, 50th, 90th and 99th percentiles, without interpolation. Unpaid invoices are excluded.
    """
    return compute_delay_quantiles(PAYMENT_AUDIT.read_units(spark, data_dir))


def _sigma_clip(histogram: pa.Table) -> pa.Table:
    """Sigma-clip one term code's histogram until no outliers remain, and return summary statistics."""
    sorted_histogram = histogram.sort_by("payment_delays")
    delays, counts = (
        sorted_histogram[name].to_numpy() for name in ("payment_delays", "count")
    )
    total_payments, iterations = counts.sum(), 0
    while True:
        abs_deviations = np.abs(delays - np.average(delays, weights=counts))
        stddev = np.sqrt(np.average(abs_deviations**2, weights=counts))
        inlier_mask = abs_deviations <= OUTLIER_DEVIATIONS * stddev + OUTLIER_MARGIN
        if inlier_mask.all():
            break
        delays = delays[inlier_mask]
        counts = counts[inlier_mask]
        iterations = iterations + 1
    return pa.table(
        {
            "payt": histogram["payt"].slice(0, 1),
            "payments": [total_payments],
            "rounds": pa.array([iterations], pa.int32()),
            "kept_payments": [counts.sum()],
            "min_delay": [delays[0]],
            "max_delay": [delays[-1]],
            "stddev_delay": [stddev],
        }
    )


def compute_delay_bounds(payments: DataFrame) -> DataFrame:
    """Compute the delay range per term code after iterative outlier removal.

    Spark first aggregates payments into counts per term code and delay. Histogram size is bounded by
    the date range, not the number of payments, so iterating needs no further pass over the data.
    """
    histograms = (
        payments.filter("delay_micros IS NOT NULL")
        .groupBy("payt", "payment_delays")
        .count()
    )
    return histograms.groupBy("payt").applyInArrow(_sigma_clip, _BOUNDS_SCHEMA)


def delay_outlier_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the plausible delay range per term code using iterative sigma clipping.

    Extreme outliers can mask smaller ones, so delays more than three standard deviations from the
    mean are removed repeatedly until none remain. ``rounds`` counts the iterations that removed
    outliers; the last four columns describe the remaining payments.
    """
    return compute_delay_bounds(PAYMENT_AUDIT.read_units(spark, data_dir))
