"""A logistic regression model that is trained with MLlib and scores batches and streams as a column expression."""

import math
from collections.abc import Mapping
from dataclasses import asdict, dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, count_if, exp, lit

from celltally.storage import Storage

# Fitted weights are rounded because their last digits depend on the order in which tasks finish.
_WEIGHT_DIGITS = 5


@dataclass(frozen=True)
class RiskModel:
    """Logistic regression parameters: an intercept and one weight per named feature."""

    intercept: float
    weights: dict[str, float]

    @classmethod
    def fit(
        cls,
        examples: DataFrame,
        features: Mapping[str, Column],
        label: str,
        reg_param: float = 0.01,
    ) -> "RiskModel":
        """Fit a model to a boolean `label`. If either class is missing, the model predicts the smoothed base rate."""
        positives, negatives = examples.agg(
            count_if(label), count_if(~col(label))
        ).first()
        if not (positives and negatives):
            return cls(math.log((positives + 1) / (negatives + 1)), {})
        vector = array_to_vector(
            array(*(feature.cast("double") for feature in features.values()))
        )
        training_data = examples.select(
            vector.alias("features"), col(label).cast("double").alias("label")
        )
        model = LogisticRegression(
            regParam=reg_param, family="binomial", maxIter=30, tol=1e-4
        ).fit(training_data)
        weights = {
            name: round(float(weight), _WEIGHT_DIGITS)
            for name, weight in zip(features, model.coefficients)
        }
        return cls(round(model.intercept, _WEIGHT_DIGITS), weights)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "RiskModel":
        """Read a saved model."""
        params = Storage(spark).read_json(path)
        if params is None:
            raise FileNotFoundError(f"there is no model at {path}")
        return cls(**params)

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model as a small JSON file."""
        Storage(spark).write_json(path, asdict(self))

    def risk(self, features: Mapping[str, Column]) -> Column:
        """Return the predicted probability, from 0 to 1, that the label is true."""
        log_odds = sum(
            (weight * features[name] for name, weight in self.weights.items()),
            lit(self.intercept),
        )
        return 1 / (1 + exp(-log_odds))
