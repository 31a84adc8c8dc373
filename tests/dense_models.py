"""NumPy reference implementations of the linear models, using dense one-hot encoded design matrices."""

import numpy as np
import pandas as pd

from chalkline.plans.forecast.recipes import POINTS
from tests.support import run_spec


def design_matrices(inputs, train, test):
    """Build the train and test design matrices, without an intercept. Category levels come from the training set."""

    def encode(df):
        categoricals = {name: df[name] for name in inputs.categories}
        categoricals |= {
            name: df.league_id.astype(str) + "|" + df[name]
            for name in inputs.identities
        }
        indicators = [
            pd.get_dummies(values, name) for name, values in categoricals.items()
        ]
        return pd.concat([df[list(inputs.numbers)], *indicators], axis=1).astype(float)

    encoded_train = encode(train)
    return (
        encoded_train.to_numpy(),
        encode(test).reindex(columns=encoded_train.columns, fill_value=0.0).to_numpy(),
    )


def predict_ridge(inputs, train, test, penalty=1.0, target=None):
    x, x_test = design_matrices(inputs, train, test)
    y = np.asarray(train[inputs.label] if target is None else target, dtype=float)
    x_augmented = np.vstack([x - x.mean(axis=0), np.sqrt(penalty) * np.eye(x.shape[1])])
    weights = np.linalg.lstsq(
        x_augmented, np.append(y - y.mean(), np.zeros(x.shape[1])), rcond=1e-10
    )[0]
    return y.mean() + (x_test - x.mean(axis=0)) @ weights


def logistic(inputs, train, test):
    x, x_test = (
        np.insert(matrix, 0, 1.0, axis=1)
        for matrix in design_matrices(inputs, train, test)
    )
    y = train[inputs.label].to_numpy(dtype=float)
    weights = np.zeros(x.shape[1])
    penalty = np.diag(np.arange(x.shape[1]) > 0).astype(float)
    for _ in range(25):
        probabilities = 1 / (1 + np.exp(-x @ weights))
        hessian = (x.T * probabilities * (1 - probabilities)) @ x + penalty
        weights += np.linalg.solve(
            hessian, x.T @ (y - probabilities) - penalty @ weights
        )
    return 1 / (1 + np.exp(-x_test @ weights))


def naive_bayes(inputs, train, test):
    x, x_test = (
        np.maximum(matrix, 0) for matrix in design_matrices(inputs, train, test)
    )
    is_positive = train[inputs.label].to_numpy(dtype=bool)
    log_joint_positive, log_joint_negative = (
        np.log(mask.mean())
        + x_test @ np.log((x[mask].sum(axis=0) + 1) / (x[mask].sum() + x.shape[1]))
        for mask in (is_positive, ~is_positive)
    )
    return np.exp(
        log_joint_positive - np.logaddexp(log_joint_positive, log_joint_negative)
    )


def root_mean_square(errors):
    return float(np.sqrt(np.mean(np.square(errors))))


def area_under_roc(labels, scores):
    n_positive = labels.sum()
    return (scores.rank()[labels].sum() - n_positive * (n_positive + 1) / 2) / (
        n_positive * (len(labels) - n_positive)
    )


def points_forecast(source, trained_before=2016, inputs=POINTS.inputs):
    """Predict both teams' points in upcoming games, flagging games where either team was unseen in training."""
    game_key = ["league_id", "season", "week", "home_team"]
    sides = (
        run_spec(source, "games_to_perspectives")
        .to_pandas()
        .dropna(subset=inputs.numbers)
    )
    train = sides[sides.points.notna() & (sides.season < trained_before)]
    upcoming = sides[sides.points.isna() & (sides.season == 2015)]
    train_teams = set(zip(train.league_id, train.team))
    upcoming = upcoming.assign(
        predicted=predict_ridge(inputs, train, upcoming),
        unseen=[
            team not in train_teams for team in zip(upcoming.league_id, upcoming.team)
        ],
    )
    games = upcoming[upcoming.at_home].merge(
        upcoming[~upcoming.at_home], on=game_key, suffixes=("", "_away")
    )
    return games[game_key].assign(
        away_team=games.opponent,
        predicted_points=games.predicted,
        predicted_points_allowed=games.predicted_away,
        unseen_team=games.unseen | games.unseen_away,
    )
