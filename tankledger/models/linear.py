"""Fit a linear model with MLlib and apply it as a plain column expression."""

from collections.abc import Sequence

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

# Minimal L2 regularization to keep the fit well-defined under collinearity or perfect separation.
_RIDGE = 1e-4
# Floating-point sums depend on partitioning. Rounding the coefficients keeps the model reproducible.
_DECIMAL_PLACES = 6


def fit_linear(
    examples: DataFrame, features: Sequence[str], family: str
) -> Column | None:
    """Fit a generalized linear model of `label`, weighted by `weight`, and return its linear predictor.

    Constant features are dropped. Returns None if the label or all of the features are constant.
    """
    varies = examples.selectExpr(
        *[f"min({name}) < max({name}) AS {name}" for name in ["label", *features]]
    ).first()
    features = [name for name in features if varies[name]]
    if not (varies["label"] and features):
        return None
    vectors = VectorAssembler(inputCols=features, outputCol="features").transform(
        examples
    )
    vectors = vectors.select("features", "label", "weight").persist()
    try:
        model = GeneralizedLinearRegression(
            family=family, regParam=_RIDGE, weightCol="weight", tol=1e-4
        ).fit(vectors)
    finally:
        vectors.unpersist()
    terms = [
        f"{coef:.{_DECIMAL_PLACES}f}D * {name}"
        for name, coef in zip(features, model.coefficients)
    ]
    return expr(" + ".join([f"{model.intercept:.{_DECIMAL_PLACES}f}D", *terms]))
