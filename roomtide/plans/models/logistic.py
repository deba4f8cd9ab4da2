"""Logistic regression stored as one row of coefficients and applied as a column expression."""

import math
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import Matrices
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


@dataclass(frozen=True)
class LogisticModel:
    """A model whose log odds are ``intercept`` plus the weighted sum of the feature columns."""

    intercept: float
    weights: dict[str, float]

    @classmethod
    def fit(
        cls,
        examples: DataFrame,
        features: list[str],
        label: str,
        rising_only: bool = False,
    ) -> "LogisticModel":
        """Train on finite features and a boolean label, with non-negative weights if ``rising_only``.

        L2 regularization acts as a fixed prior: it keeps weights finite and weakens with more data.
        If either class is missing, return an intercept-only model of the smoothed base rate.
        """
        positives, negatives = examples.agg(
            F.count_if(label), F.count_if(~F.col(label))
        ).first()
        if not positives or not negatives:
            return cls(
                math.log((positives + 1) / (negatives + 1)),
                dict.fromkeys(features, 0.0),
            )
        train_df = examples.select(
            array_to_vector(F.array(*features)).alias("features"),
            F.col(label).cast("double").alias("label"),
        )
        estimator = LogisticRegression(
            family="binomial", regParam=1 / (positives + negatives)
        )
        if rising_only:
            lower_bounds = Matrices.dense(1, len(features), [0.0] * len(features))
            estimator.setLowerBoundsOnCoefficients(lower_bounds)
        model = estimator.fit(train_df)
        return cls(
            model.intercept, dict(zip(features, model.coefficients.toArray().tolist()))
        )

    @classmethod
    def from_table(cls, table: DataFrame) -> "LogisticModel":
        weights = table.first().asDict()
        return cls(weights.pop("intercept"), weights)

    def to_table(self, spark: SparkSession) -> DataFrame:
        coefficients = {"intercept": self.intercept, **self.weights}
        columns = [F.lit(value).alias(name) for name, value in coefficients.items()]
        return spark.range(1, numPartitions=1).select(*columns)

    def probability(self) -> Column:
        terms = [F.col(name) * weight for name, weight in self.weights.items()]
        return 1 / (1 + F.exp(-sum(terms, F.lit(self.intercept))))


def evaluate_classifier(predictions: DataFrame, label: str) -> DataFrame:
    """Return one row of metrics for ``probability``. ROC AUC is null unless both classes occur."""
    actual = F.col(label).cast("double")
    auc = None
    if predictions.select(label).distinct().count() == 2:
        evaluator = BinaryClassificationEvaluator(
            rawPredictionCol="probability", numBins=0
        )
        auc = evaluator.evaluate(
            predictions.select("probability", actual.alias("label"))
        )
    return predictions.agg(
        F.count("*").alias("example_count"),
        F.avg(actual).alias("positive_share"),
        F.avg((F.col("probability") - actual) ** 2).alias("brier_score"),
        F.lit(auc).cast("double").alias("area_under_roc"),
    )
