"""Helpers for fitting linear models on Spark and applying them as column expressions."""

from collections.abc import Sequence

import numpy as np
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, exp, lit, zeroifnull

SEED = 7


def assemble_features(df: DataFrame, features: Sequence[Column]) -> DataFrame:
    """Assemble numeric expressions into a ``features`` vector column."""
    feature_cols = {
        f"_feature_{index}": feature for index, feature in enumerate(features)
    }
    assembler = VectorAssembler(inputCols=list(feature_cols), outputCol="features")
    return assembler.transform(df.withColumns(feature_cols)).drop(*feature_cols)


def fit_logistic(train_df: DataFrame) -> LogisticRegressionModel | float:
    """Fit a logistic regression of ``label`` on ``features``, weighted by ``weight``.

    Falls back to a Laplace-smoothed base rate if either class is missing.
    """
    positive_weight, total_weight = train_df.agg(
        F.sum(col("label") * col("weight")), F.sum("weight")
    ).first()
    if not total_weight or positive_weight in (0, total_weight):
        return ((positive_weight or 0) + 1) / ((total_weight or 0) + 2)
    return LogisticRegression(
        weightCol="weight", regParam=0.01, maxIter=30, tol=1e-4
    ).fit(train_df)


def fit_probability(df: DataFrame, features: Sequence[Column], label: Column) -> Column:
    """Fit a logistic regression and return its predicted probability as a column expression."""
    train_df = assemble_features(df, features).withColumns(
        {"label": label.cast("double"), "weight": lit(1.0)}
    )
    model = fit_logistic(train_df)
    if isinstance(model, float):
        return lit(model)
    terms = (
        feature * float(coef)
        for feature, coef in zip(features, model.coefficients.toArray(), strict=True)
    )
    return 1 / (1 + exp(-sum(terms, lit(model.intercept))))


def fit_ridge(
    df: DataFrame, features: Sequence[Column], label: Column, weight: Column
) -> Column:
    """Fit a weighted ridge regression and return its prediction as a column expression.

    Every coefficient, including the intercept, has a penalty equivalent to one average row. Regularisation
    therefore weakens as the training set grows, and an empty training set predicts 0.
    """
    terms = [lit(1.0), *features]
    cross_products = [
        zeroifnull(F.sum(weight * term * other))
        for term in terms
        for other in (*terms, label)
    ]
    row_count, *sums = df.agg(count("*"), *cross_products).first()
    gram, moments = np.hsplit(np.reshape(sums, (len(terms), -1)), [len(terms)])
    coefs = (
        np.linalg.pinv(
            gram + np.diag(np.diag(gram)) / max(row_count, 1), hermitian=True
        )
        @ moments[:, 0]
    )
    return sum(term * coef for term, coef in zip(terms, coefs.tolist(), strict=True))
