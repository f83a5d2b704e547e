"""Fit a linear model with MLlib and apply it as a plain column expression."""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Floating-point sums vary with task completion order, so round the weights for reproducibility.
_WEIGHT_DIGITS = 5


def fit_linear_score(
    estimator: LinearRegression | LogisticRegression,
    training_data: DataFrame,
    feature_cols: Sequence[str],
) -> Column | None:
    """Fit the estimator and return its linear predictor, or None if there is no training data."""
    if training_data.isEmpty():
        return None
    assembler = VectorAssembler(inputCols=list(feature_cols), outputCol="features")
    model = estimator.fit(assembler.transform(training_data))
    score = F.lit(round(model.intercept, _WEIGHT_DIGITS))
    for name, weight in zip(feature_cols, model.coefficients.toArray().tolist()):
        score += round(weight, _WEIGHT_DIGITS) * F.col(name)
    return score
