"""Linear models, fitted by Spark ML and applied as plain column expressions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A small ridge penalty keeps the fit well defined with constant or collinear features, or perfect separation.
RIDGE_PENALTY = 1e-3


def fit_logistic_regression(
    train_df: DataFrame, features: Sequence[str], label: Column
) -> Column:
    """Fit a logistic regression on a boolean `label` and return the predicted probability as a column.

    If the training data has fewer than two classes, every row gets the Laplace-smoothed positive rate.
    """
    row_count, positive_count = train_df.agg(F.count("*"), F.count_if(label)).first()
    if positive_count in (0, row_count):
        return F.lit((positive_count + 1) / (row_count + 2))
    return 1 / (1 + F.exp(-_fit_glm(train_df, features, label, "binomial")))


def fit_log_linear_regression(
    train_df: DataFrame, features: Sequence[str], amount: Column
) -> Column:
    """Fit least squares on the log of a positive `amount` and return its expected value; 0 without training data.

    The log transform limits the influence of outliers. Predictions are capped at the largest training amount.
    Back-transforming gives a median rather than a mean, so predictions are rescaled to the training total.
    """
    min_amount, max_amount = train_df.agg(F.min(amount), F.max(amount)).first()
    if min_amount == max_amount:
        return F.lit(float(max_amount or 0))
    predicted_median = F.exp(_fit_glm(train_df, features, F.log(amount), "gaussian"))
    scale = train_df.agg(F.sum(amount) / F.sum(predicted_median)).first()[0]
    return F.least(predicted_median * scale, F.lit(float(max_amount)))


def _fit_glm(
    train_df: DataFrame, features: Sequence[str], label: Column, family: str
) -> Column:
    """Fit a GLM and return its linear predictor. The IRLS solver needs only a few passes over the data."""
    labelled_df = train_df.select(*features, label.cast("double").alias("label"))
    assembled_df = VectorAssembler(
        inputCols=list(features), outputCol="features"
    ).transform(labelled_df)
    model = GeneralizedLinearRegression(family=family, regParam=RIDGE_PENALTY).fit(
        assembled_df
    )
    terms = (
        F.col(name) * float(weight)
        for name, weight in zip(features, model.coefficients)
    )
    return sum(terms, F.lit(model.intercept))
