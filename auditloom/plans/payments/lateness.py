"""Predict which invoice lines will be paid later than their terms allow.

The model uses hierarchical smoothing. It starts from the term code's late rate, adds a vendor offset
(observed minus expected late rate), and uses the result as the prior for the vendor-term pair. Each
adjustment gains weight with sample size, so an unseen vendor falls back to the term's rate. The
model is stored as three small tables derived from a single aggregation of the invoice lines.
"""

from __future__ import annotations

from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    expr,
    lit,
    try_divide,
    zeroifnull,
)

from auditloom.functions.dates import is_before
from auditloom.functions.text import compact_key, name_form
from auditloom.operators.joins import enrich
from auditloom.plans.payments.audit import with_days_and_term, with_delay
from auditloom.sources.folders import resolve_output_folder, stage, write_table
from auditloom.sources.sheets import VENDOR_PAYMENTS
from auditloom.sources.tables import read_sheet

# Weight of the prior at each smoothing level, as a pseudocount of invoice lines.
TERM_PRIOR_LINES = 10
VENDOR_PRIOR_LINES = 10
PAIR_PRIOR_LINES = 20

# Predictions depend only on these columns.
_FEATURE_COLUMNS = ["name_1", "payt"]


class LatenessModel(NamedTuple):
    """Late rates per term code, offsets per vendor, and counts per vendor-term pair."""

    terms: DataFrame
    vendors: DataFrame
    pairs: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> LatenessModel:
        return cls(*(spark.read.parquet(f"{model_dir}/{name}") for name in cls._fields))


def with_label(lines: DataFrame) -> DataFrame:
    """Add the ``was_late`` label, which is null if the delay or payment term is unknown."""
    prepared = with_days_and_term(with_delay(lines))
    return prepared.withColumn(
        "was_late", col("payment_delays") > col("po_payment_term")
    )


def _with_normalized_vendor(df: DataFrame) -> DataFrame:
    """Add a normalized ``vendor`` key so names differing only in case and spacing share statistics."""
    return df.withColumn("vendor", name_form("name_1")).withColumn(
        "vendor", compact_key("vendor")
    )


def _smoothed_rate(
    prior: Column, late_count: Column, total_count: Column, prior_weight: int
) -> Column:
    return (zeroifnull(late_count) + prior_weight * prior) / (
        zeroifnull(total_count) + prior_weight
    )


def _overall_late_rate(counts: DataFrame) -> Column:
    return counts.agg(try_divide(F.sum("late"), F.sum("lines"))).scalar()


def train(training_df: DataFrame, model_dir: str) -> LatenessModel:
    """Fit the model on the output of :func:`with_label`, save it and return the saved copy."""
    sum_exprs = [F.sum(name).alias(name) for name in ("lines", "late")]
    raw_counts = training_df.groupBy(*_FEATURE_COLUMNS).agg(
        count("was_late").alias("lines"), count_if("was_late").alias("late")
    )
    pairs = (
        _with_normalized_vendor(raw_counts.filter("lines > 0"))
        .groupBy("vendor", "payt")
        .agg(*sum_exprs)
    )
    pairs = write_table(pairs, f"{model_dir}/pairs")

    term_counts = pairs.groupBy("payt").agg(*sum_exprs)
    term_rate = _smoothed_rate(
        _overall_late_rate(pairs), col("late"), col("lines"), TERM_PRIOR_LINES
    )
    terms = write_table(
        term_counts.withColumn("term_share", term_rate), f"{model_dir}/terms"
    )

    pairs_with_rates = enrich(
        pairs, terms.select("payt", "term_share"), ["payt"], spread_by=["vendor"]
    )
    residual = F.sum(col("late") - col("lines") * col("term_share"))
    vendors = pairs_with_rates.groupBy("vendor").agg(
        _smoothed_rate(lit(0), residual, F.sum("lines"), VENDOR_PRIOR_LINES).alias(
            "vendor_shift"
        )
    )
    return LatenessModel(terms, write_table(vendors, f"{model_dir}/vendors"), pairs)


def predict(lines: DataFrame, model: LatenessModel) -> DataFrame:
    """Add ``late_probability``, which is null only if the training set was empty.

    Each distinct vendor name and term code is scored once, so the full input needs only one join.
    """
    features = stage(
        _with_normalized_vendor(lines.select(*_FEATURE_COLUMNS).distinct())
    )
    enriched = enrich(
        features,
        model.terms.select("payt", "term_share"),
        ["payt"],
        spread_by=_FEATURE_COLUMNS,
    )
    enriched = enrich(enriched, model.vendors, ["vendor"], spread_by=_FEATURE_COLUMNS)
    enriched = enrich(
        enriched, model.pairs, ["vendor", "payt"], spread_by=_FEATURE_COLUMNS
    )

    base_rate = coalesce("term_share", _overall_late_rate(model.terms))
    adjusted = enriched.withColumn("shifted", base_rate + zeroifnull("vendor_shift"))
    prior = expr(
        "CASE WHEN shifted < 0 THEN 0 WHEN shifted > 1 THEN 1 ELSE shifted END"
    )
    probability = _smoothed_rate(prior, col("late"), col("lines"), PAIR_PRIOR_LINES)
    return enrich(
        lines,
        adjusted.select(*_FEATURE_COLUMNS, probability.alias("late_probability")),
        _FEATURE_COLUMNS,
    )


def predict_late_payments(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    trained_until: date = date(2024, 7, 1),
) -> DataFrame:
    """Train on invoices settled before a cutoff date and predict lateness for those invoiced since.

    Writes the model, the predictions, and the mean squared error over labelled rows.
    """
    base_dir = f"{resolve_output_folder(spark, output_dir)}/lateness"
    lines = with_label(read_sheet(spark, data_dir, VENDOR_PAYMENTS))
    invoiced_before_cutoff = is_before("invoice_date", trained_until)
    training_df = lines.filter(
        invoiced_before_cutoff & is_before("payment_date", trained_until)
    )
    model = train(training_df, f"{base_dir}/model")
    scoring_df = lines.filter(~invoiced_before_cutoff).select(
        "row_id", "was_late", *_FEATURE_COLUMNS
    )
    predictions = write_table(
        predict(scoring_df, model).drop(*_FEATURE_COLUMNS), f"{base_dir}/predictions"
    )
    squared_error = (col("late_probability") - col("was_late").cast("int")) ** 2
    metrics = predictions.agg(
        count("was_late").alias("labelled_rows"),
        avg(squared_error).alias("mean_squared_error"),
    )
    write_table(metrics, f"{base_dir}/error")
    return predictions
