"""Fit linear models with MLlib and return them as native column expressions."""

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, count_if, exp, lit, when


def fit_logistic_regression(
    train_df: DataFrame, features: list[Column], label: Column, balanced: bool = False
) -> Column:
    """Fit a logistic regression. ``balanced`` gives both classes the same total weight.

    Fitting scans ``train_df`` several times, so it should be materialized first.
    """
    n_true, n_false = train_df.agg(count_if(label), count_if(~label)).first()
    if not n_true or not n_false:
        return lit((n_true + 1) / (n_true + n_false + 2))
    weight = when(label, n_false / n_true if balanced else 1.0).otherwise(1.0)
    log_odds = _fit_glm(
        train_df, features, label, weight, family="binomial", penalty=2e-3
    )
    return 1 / (1 + exp(-log_odds))


def fit_ridge_regression(
    train_df: DataFrame, features: list[Column], target: Column, weight: Column
) -> Column:
    """Fit a weighted ridge regression in a single pass. Predicts 0 if ``train_df`` is empty."""
    if train_df.isEmpty():
        return lit(0.0)
    return _fit_glm(train_df, features, target, weight, family="gaussian", penalty=1e-3)


def _fit_glm(
    train_df: DataFrame,
    features: list[Column],
    target: Column,
    weight: Column,
    family: str,
    penalty: float,
) -> Column:
    features = [feature.cast("double") for feature in features]
    examples = train_df.select(
        array_to_vector(array(features)).alias("features"),
        target.cast("double").alias("label"),
        weight.cast("double").alias("weight"),
    )
    estimator = GeneralizedLinearRegression(
        family=family, regParam=penalty, weightCol="weight"
    )
    model = estimator.fit(examples)
    terms = [
        feature * float(coef) for feature, coef in zip(features, model.coefficients)
    ]
    return sum(terms, lit(model.intercept))
