"""Predict missing account types, since ledger rows without a type bypass every sign rule.

The model is naive Bayes with two features: the first word of the account name and the signs of its
four balances. Training is a single aggregation, and the model is stored as a table of counts.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    avg,
    broadcast,
    coalesce,
    col,
    concat,
    count_if,
    lit,
    regexp_extract,
    when,
    zeroifnull,
)

from auditloom.functions.columns import case_when, row_sum
from auditloom.functions.dates import is_before
from auditloom.operators.joins import enrich
from auditloom.plans.ledger.audit import ACCOUNT_TYPES, ledger_suite
from auditloom.sources.folders import resolve_output_folder, write_table
from auditloom.sources.sheets import TRIAL_BALANCE
from auditloom.sources.tables import read_sheet

BALANCE_COLUMNS = (
    "starting_balance",
    "debit_balance",
    "credit_balance",
    "ending_balance",
)

_FEATURE_COLUMNS = ("word", "signs")
_TYPES = sorted(ACCOUNT_TYPES)

# Pseudocount for smoothing each feature's counts, split across account types by the class prior.
_PRIOR_ROWS = 1.0


def with_features(ledger_df: DataFrame) -> DataFrame:
    """Add the ``known_type`` label and the non-null ``word`` and ``signs`` features."""
    signs = [
        case_when(
            (balance > 0, "+"), (balance < 0, "-"), (balance == 0, "0"), otherwise="?"
        )
        for balance in map(col, BALANCE_COLUMNS)
    ]
    account_type = col("account_type")
    return ledger_df.withColumns(
        {
            "known_type": when(account_type.isin(*ACCOUNT_TYPES), account_type),
            "word": coalesce(regexp_extract("account_name", "^[A-Za-z]*", 0), lit("?")),
            "signs": concat(*signs),
        }
    )


def train(training_df: DataFrame) -> DataFrame:
    """Compute ``counts`` of rows per account type for each word, for each sign pattern, and overall."""
    counts = array(
        *(count_if(col("known_type") == account_type) for account_type in _TYPES)
    )
    return training_df.groupingSets([["word"], ["signs"], []], *_FEATURE_COLUMNS).agg(
        counts.alias("counts")
    )


def _smoothed_type_scores(counts: Column, priors: list[float]) -> list[Column]:
    """Return the smoothed, unnormalized posterior of each account type given one feature."""
    return [
        zeroifnull(counts[i]) + _PRIOR_ROWS * prior for i, prior in enumerate(priors)
    ]


def predict(features_df: DataFrame, model_df: DataFrame) -> DataFrame:
    """Add ``suggested_type`` and its ``confidence``. The result is empty if the model had no training data."""
    totals_row = model_df.filter("word IS NULL AND signs IS NULL").first()
    class_counts = totals_row.counts if totals_row else [0] * len(_TYPES)
    priors = [
        (count + 0.5) / (sum(class_counts) + 0.5 * len(class_counts))
        for count in class_counts
    ]
    words_df, signs_df = (
        model_df.dropna(subset=c).select(c, col("counts").alias(f"by_{c}"))
        for c in _FEATURE_COLUMNS
    )
    # Four balances give at most 256 sign patterns, which is safe to broadcast; the vocabulary is unbounded.
    joined_df = enrich(
        features_df.filter(lit(any(class_counts))), words_df, ["word"]
    ).join(broadcast(signs_df), "signs", "left")

    word_scores, sign_scores = (
        _smoothed_type_scores(col(f"by_{feature}"), priors)
        for feature in _FEATURE_COLUMNS
    )
    scores = [
        word_score * sign_score / prior
        for word_score, sign_score, prior in zip(word_scores, sign_scores, priors)
    ]
    max_score = array_max("odds")
    return joined_df.withColumn("odds", array(*scores)).select(
        *features_df.columns,
        lit(_TYPES)[array_position("odds", max_score) - 1].alias("suggested_type"),
        (max_score / row_sum(col("odds")[i] for i in range(len(_TYPES)))).alias(
            "confidence"
        ),
    )


def suggest_account_types(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    trained_until: date = date(2024, 10, 1),
) -> DataFrame:
    """Train on labelled rows loaded before ``trained_until`` and predict types for all other non-blank rows.

    Writes the model, the predictions, and their accuracy on the held-out labelled rows.
    """
    output_path = f"{resolve_output_folder(spark, output_dir)}/account_types"
    ledger_df = read_sheet(spark, data_dir, TRIAL_BALANCE)
    features_df = with_features(ledger_df)
    is_training_row = col("known_type").isNotNull() & is_before(
        "loaded_at", trained_until
    )
    model_df = write_table(
        train(features_df.filter(is_training_row)), f"{output_path}/model"
    )
    inference_df = features_df.filter(
        ~is_training_row & ~ledger_suite().is_blank(ledger_df)
    )
    predictions_df = predict(
        inference_df.select("row_id", "known_type", *_FEATURE_COLUMNS), model_df
    ).drop(*_FEATURE_COLUMNS)
    suggestions_df = write_table(predictions_df, f"{output_path}/suggestions")
    is_correct = (col("known_type") == col("suggested_type")).cast("double")
    accuracy_df = suggestions_df.agg(
        F.count(is_correct).alias("labelled_rows"), avg(is_correct).alias("accuracy")
    )
    write_table(accuracy_df, f"{output_path}/accuracy")
    return suggestions_df
