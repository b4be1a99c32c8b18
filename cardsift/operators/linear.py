"""Linear baseline classifiers, used to measure the gain from tree-based models."""

from collections.abc import Sequence

from pyspark.ml.classification import LinearSVC, LogisticRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardsift.functions import sql
from cardsift.operators.ensemble import margin_to_probability
from cardsift.operators.training import labelled_vectors

CLASSIFIERS = {"logistic": LogisticRegression, "linear_svm": LinearSVC}
L2_PENALTY = 0.01
MAX_ITERATIONS = 50


def fit_linear_score(rows: DataFrame, features: Sequence[str], learner: str) -> Column:
    """Fit one of `CLASSIFIERS` on prepared training rows and return sigmoid(margin) as a column."""
    estimator = CLASSIFIERS[learner](regParam=L2_PENALTY, maxIter=MAX_ITERATIONS)
    model = estimator.fit(labelled_vectors(rows, features))
    weights = map(sql.double, model.coefficients.toArray())
    terms = [f"{weight} * {sql.quote(name)}" for weight, name in zip(weights, features)]
    return margin_to_probability(
        F.expr(" + ".join([sql.double(model.intercept), *terms]))
    )
