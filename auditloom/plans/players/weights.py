"""Impute missing player weights from height and age using linear regression.

With two predictors, least squares has a closed-form solution in terms of means and covariances, so
a single aggregation fits the models for both genders regardless of the number of players.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    covar_pop,
    expr,
    var_pop,
    when,
    zeroifnull,
)

from auditloom.functions.cells import is_placeholder, read_double
from auditloom.sources.sheets import PLAYERS
from auditloom.sources.tables import read_sheet

GENDERS = ("Male", "Female")

# Source column and inclusive valid range for each measurement.
MEASUREMENTS = {
    "height": ("player_height_cm", 100, 230),
    "weight": ("player_weight_kg", 20, 200),
    "age": ("player_age", 5, 80),
}

# Height and age are treated as collinear when 1 - r^2 is at or below this tolerance.
_COLLINEARITY_TOLERANCE = 1e-12


def _parse_in_range(column: str, min_value: float, max_value: float) -> Column:
    value = read_double(column)
    return when(value.between(min_value, max_value), value)


def parse_measurements(players_df: DataFrame) -> DataFrame:
    """Parse height, weight and age as doubles; unparseable or out-of-range values become null."""
    weight = col("player_weight_kg")
    return players_df.filter(col("player_gender").isin(*GENDERS)).select(
        "row_id",
        "player_gender",
        (weight.isNull() | is_placeholder(weight)).alias("weight_wanted"),
        *(_parse_in_range(*spec).alias(name) for name, spec in MEASUREMENTS.items()),
    )


def fit_weight_regression(measurements_df: DataFrame) -> DataFrame:
    """Fit one regression per gender. Coefficients are null if there is no unique solution."""
    var_height = var_pop("height")
    var_age = var_pop("age")
    cov_height_age = covar_pop("height", "age")
    cov_height_weight = covar_pop("height", "weight")
    cov_age_weight = covar_pop("age", "weight")
    determinant = var_height * var_age - cov_height_age * cov_height_age
    divisor = when(
        determinant > _COLLINEARITY_TOLERANCE * var_height * var_age, determinant
    )
    height_coef = (
        cov_height_weight * var_age - cov_age_weight * cov_height_age
    ) / divisor
    age_coef = (
        cov_age_weight * var_height - cov_height_weight * cov_height_age
    ) / divisor
    return (
        measurements_df.dropna(subset=list(MEASUREMENTS))
        .groupBy("player_gender")
        .agg(
            count("*").alias("training_rows"),
            height_coef.alias("per_cm"),
            age_coef.alias("per_year"),
            (avg("weight") - height_coef * avg("height") - age_coef * avg("age")).alias(
                "base"
            ),
        )
    )


def estimate_weights(players_df: DataFrame) -> DataFrame:
    """Estimate the weight of each player with a missing weight and a valid height and age."""
    measurements_df = parse_measurements(players_df)
    to_impute_df = measurements_df.filter("weight_wanted").dropna(
        subset=["height", "age"]
    )
    return to_impute_df.join(
        broadcast(fit_weight_regression(measurements_df)), "player_gender", "left"
    ).select(
        "row_id",
        "player_gender",
        zeroifnull("training_rows").alias("training_rows"),
        expr("base + per_cm * height + per_year * age").alias("estimated_weight_kg"),
    )


def impute_player_weight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing weights using a per-gender regression on height and age.

    Each model is a least-squares fit on that gender's valid rows, counted in ``training_rows``. The
    estimate is null if the fit has no unique solution.
    """
    return estimate_weights(read_sheet(spark, data_dir, PLAYERS))
