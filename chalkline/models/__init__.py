"""Models for spreads, points and wins. Per-team parameters stay in distributed tables, never on a single machine."""

from chalkline.models.base import Estimator, Model, Untrained
from chalkline.models.bayes import NaiveBayes
from chalkline.models.catalog import classifiers, regressors
from chalkline.models.inputs import Inputs
from chalkline.models.linear import Logistic, Ridge, RidgeClassifier, Robust
from chalkline.models.linear_model import LinearModel
from chalkline.models.trees import TreeModel, Trees

__all__ = [
    "Estimator",
    "Inputs",
    "LinearModel",
    "Logistic",
    "Model",
    "NaiveBayes",
    "Ridge",
    "RidgeClassifier",
    "Robust",
    "TreeModel",
    "Trees",
    "Untrained",
    "classifiers",
    "regressors",
]
