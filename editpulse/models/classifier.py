"""Logistic regression over columns of a DataFrame."""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fit_probability_column(
    training: DataFrame, label: str, features: Sequence[Column]
) -> Column:
    """Fit a boolean `label` and return its probability as an expression over `features`.

    The expression scores any table with the same columns inside generated code. Where the
    training rows do not show both labels, it is their smoothed share of positives instead.
    """
    size, positives = training.agg(F.count("*"), F.count_if(label)).first()
    if positives in (0, size):
        return F.lit((positives + 1) / (size + 2))

    vector = array_to_vector(F.array(*[feature.cast("double") for feature in features]))
    examples = training.select(
        vector.alias("features"), F.col(label).cast("double").alias("label")
    )
    model = LogisticRegression(regParam=0.001, maxIter=40, tol=1e-4).fit(examples)
    terms = (
        float(weight) * feature for weight, feature in zip(model.coefficients, features)
    )
    return 1 / (1 + F.exp(-sum(terms, F.lit(model.intercept))))
