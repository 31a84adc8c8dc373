"""The six regressors and six classifiers compared in the studies, with their hyperparameters."""

from __future__ import annotations

from functools import partial

from pyspark.ml.classification import (
    DecisionTreeClassifier,
    GBTClassifier,
    RandomForestClassifier,
)
from pyspark.ml.regression import (
    DecisionTreeRegressor,
    GBTRegressor,
    RandomForestRegressor,
)

from chalkline.models.base import Estimator
from chalkline.models.bayes import NaiveBayes
from chalkline.models.inputs import Inputs
from chalkline.models.linear import Logistic, Ridge, RidgeClassifier, Robust
from chalkline.models.trees import Trees

TREE_PARAMS = {"maxDepth": 5}
BOOSTING_PARAMS = {**TREE_PARAMS, "maxIter": 100, "stepSize": 0.1}


def regressors(inputs: Inputs) -> dict[str, Estimator]:
    """Return the estimators for a numeric label, keyed by name and ordered slowest first."""
    trees = partial(Trees, inputs)
    return {
        "gbm": trees(GBTRegressor, BOOSTING_PARAMS),
        "robust": Robust(inputs),
        "random_forest": trees(
            RandomForestRegressor,
            {**TREE_PARAMS, "numTrees": 5, "featureSubsetStrategy": "all"},
        ),
        "tree": trees(DecisionTreeRegressor, TREE_PARAMS),
        "ridge": Ridge(inputs, penalty=1.0),
        "ols": Ridge(inputs, penalty=0.0),
    }


def classifiers(inputs: Inputs) -> dict[str, Estimator]:
    """Return the estimators for a boolean label, keyed by name and ordered slowest first."""
    trees = partial(Trees, inputs)
    return {
        "gbc": trees(GBTClassifier, BOOSTING_PARAMS),
        "logistic": Logistic(inputs),
        "random_forest": trees(
            RandomForestClassifier,
            {**TREE_PARAMS, "numTrees": 10, "featureSubsetStrategy": "sqrt"},
        ),
        "tree": trees(DecisionTreeClassifier, TREE_PARAMS),
        "ridge": RidgeClassifier(inputs),
        "naive_bayes": NaiveBayes(inputs),
    }
