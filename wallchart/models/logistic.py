"""Logistic regression models trained with MLlib and scored with native column expressions."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, exp, greatest, least, lit

from wallchart.runtime.scratch import materialize

# Clip the log-odds to keep probabilities strictly between 0 and 1.
_MAX_LOG_ODDS = 20.0


def _round_feature(feature_col: str) -> Column:
    return F.round(col(feature_col).cast("double"), 2)


class LogisticModel(NamedTuple):
    """A fitted logistic regression: an intercept and one weight per feature column."""

    intercept: float
    weights: dict[str, float]

    def probability(self) -> Column:
        """Return the predicted probability of the positive class, with features rounded as in training."""
        log_odds = sum(
            (weight * _round_feature(name) for name, weight in self.weights.items()),
            lit(self.intercept),
        )
        return 1 / (
            1 + exp(-greatest(lit(-_MAX_LOG_ODDS), least(lit(_MAX_LOG_ODDS), log_odds)))
        )


def fit_logistic(
    examples: DataFrame, feature_cols: Sequence[str], with_intercept: bool = True
) -> LogisticModel:
    """Fit a logistic regression to predict the boolean ``label`` column.

    Features are rounded to two decimals and duplicate examples are aggregated into weighted rows, so the optimizer
    does not rescan the input on each iteration. One all-zero example per class keeps the fit defined if a class is missing.
    """
    rounded = examples.select(
        col("label").cast("double"),
        *[_round_feature(name).alias(name) for name in feature_cols]
    )
    dummy_examples = examples.sparkSession.range(0, 2, 1, 1).selectExpr(
        "double(id)", *["0D" for _ in feature_cols]
    )
    weighted = materialize(
        rounded.union(dummy_examples).groupBy("label", *feature_cols).count()
    )
    # A generalized linear model would need fewer iterations, but its solver diverges on such heavily weighted rows.
    estimator = LogisticRegression(
        weightCol="count", fitIntercept=with_intercept, regParam=1e-4, tol=1e-4
    )
    model = estimator.fit(
        weighted.withColumn("features", array_to_vector(array(*feature_cols)))
    )
    return LogisticModel(
        model.intercept, dict(zip(feature_cols, model.coefficients.toArray().tolist()))
    )
