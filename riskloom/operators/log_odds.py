"""Fitted classifiers that are additive in log-odds: logistic regression and boosted trees."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import aggregate, exp, lit, zip_with

from riskloom.functions.numbers import double_array_literal
from riskloom.operators.forest import Forest


@dataclass(frozen=True)
class Logistic:
    """A logistic regression model with an intercept and one coefficient per feature."""

    intercept: float
    coefficients: tuple[float, ...]

    def risk(self, inputs: Column) -> Column:
        """Return the high-risk probability for a column of preprocessed feature vectors."""
        terms = zip_with(
            inputs,
            double_array_literal(self.coefficients),
            lambda value, coef: value * coef,
        )
        return _probability(
            aggregate(terms, lit(self.intercept), lambda acc, term: acc + term)
        )

    def risks(self, inputs: np.ndarray) -> np.ndarray:
        """Compute ``risk`` on a NumPy matrix inside a task, using the same summation order."""
        return _sigmoid_numpy(sum((inputs * self.coefficients).T, self.intercept))


@dataclass(frozen=True)
class Boosted:
    """A boosted tree model whose leaves hold log-odds already scaled by the learning rate."""

    intercept: float
    trees: Forest

    def risk(self, inputs: Column) -> Column:
        """Return the high-risk probability for a column of preprocessed feature vectors."""
        return _probability(self.intercept + self.trees.leaf_sum(inputs))

    def risks(self, inputs: np.ndarray) -> np.ndarray:
        """Compute ``risk`` for each row of a NumPy matrix, for use inside a task."""
        return _sigmoid_numpy(self.intercept + self.trees.leaf_sums(inputs))


def _probability(log_odds: Column) -> Column:
    return 1 / (1 + exp(-log_odds))


def _sigmoid_numpy(log_odds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-log_odds))
