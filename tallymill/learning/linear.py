"""Linear regression with elastic-net regularisation.

The squared error of any linear model can be computed from the moments of (features, target). A single pass over
the data therefore covers an entire parameter grid, including validation, whereas MLlib would scan several times
per parameter combination. The objective is the same as in MLlib's LinearRegression.
"""

from __future__ import annotations

import math
from collections.abc import Iterable
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, concat

from tallymill.functions.vectors import dot
from tallymill.learning.data import NoTrainingRows
from tallymill.operators.moments import (
    Moments,
    compute_moments,
    compute_moments_by_group,
)
from tallymill.sources.models import JsonModel

MAX_SWEEPS = 10_000
RELATIVE_TOLERANCE = 1e-12


class LinearParams(NamedTuple):
    """Hyperparameters. ``penalty`` applies to the standardised coefficients; ``l1_share`` is its L1 (lasso) ratio."""

    penalty: float = 0.0
    l1_share: float = 0.0
    with_intercept: bool = True


@dataclass(frozen=True)
class LinearModel(JsonModel):
    """Weights for the unscaled features, and the objective after each sweep of the solver."""

    weights: list[float]
    intercept: float
    objective_history: list[float]

    def predict(self, features: Column) -> Column:
        return dot(features, self.weights) + self.intercept

    def rmse(self, moments: Moments) -> float | None:
        """Return the RMSE over the rows summarised by ``moments``, or None if there are no rows."""
        if not moments.count:
            return None
        residual_coefs = np.append(-np.array(self.weights), 1.0)
        bias = residual_coefs @ moments.mean - self.intercept
        return math.sqrt(
            max(residual_coefs @ moments.covariance @ residual_coefs, 0.0) + bias**2
        )


@dataclass(frozen=True)
class Trial:
    setting: LinearParams
    model: LinearModel
    validation_rmse: float | None


@dataclass(frozen=True)
class GridSearchResult:
    """All ``trials``, the ``best`` one, and its model ``refitted`` on the combined training and validation data."""

    trials: list[Trial]
    best: Trial
    refitted: LinearModel


def fit_linear(
    df: DataFrame, target_col: str, num_features: int, params: LinearParams
) -> LinearModel:
    """Fit a linear model that predicts ``target_col`` from ``features``."""
    return solve_elastic_net(
        compute_moments(df, _append_target(target_col), num_features + 1), params
    )


def run_grid_search(
    df: DataFrame,
    target_col: str,
    num_features: int,
    is_validation: Column,
    param_grid: Iterable[LinearParams],
) -> GridSearchResult:
    """Fit each parameter combination where ``is_validation`` is false and select the lowest validation RMSE."""
    moments_by_split = compute_moments_by_group(
        df, _append_target(target_col), num_features + 1, is_validation
    )
    training = moments_by_split[False]
    validation = moments_by_split[True]
    models = {params: solve_elastic_net(training, params) for params in param_grid}
    trials = [
        Trial(params, model, model.rmse(validation)) for params, model in models.items()
    ]
    best = min(trials, key=lambda trial: trial.validation_rmse or 0.0)
    return GridSearchResult(
        trials, best, solve_elastic_net(training + validation, best.setting)
    )


def solve_elastic_net(moments: Moments, params: LinearParams) -> LinearModel:
    """Minimise MSE/2 + l1 * sum|v| + l2/2 * sum(v^2)/s by coordinate descent on the moments.

    v is each weight times its feature's standard deviation, and s is the target's standard deviation.
    """
    if not moments.count:
        raise NoTrainingRows
    stddevs = np.sqrt(np.diag(moments.covariance))
    gram = (
        moments.covariance
        if params.with_intercept
        else moments.covariance + np.outer(moments.mean, moments.mean)
    )
    l1_penalty = params.penalty * params.l1_share * stddevs[:-1]
    l2_penalty = (
        params.penalty
        * (1 - params.l1_share)
        * stddevs[:-1] ** 2
        / (stddevs[-1] or 1.0)
    )
    hessian = gram[:-1, :-1] + np.diag(l2_penalty)
    xty = gram[:-1, -1]

    # Without an L1 term this initial estimate is exact. Scaling stops lstsq from treating small features as noise.
    scale = np.sqrt(np.where(np.diag(hessian) > 0, np.diag(hessian), np.inf))
    weights = np.linalg.lstsq(hessian / np.outer(scale, scale), xty / scale)[0] / scale
    history: list[float] = []
    for _ in range(MAX_SWEEPS):
        for i in np.flatnonzero(np.diag(hessian)):
            residual_corr = xty[i] - hessian[i] @ weights + hessian[i, i] * weights[i]
            weights[i] = (
                np.sign(residual_corr)
                * max(abs(residual_corr) - l1_penalty[i], 0.0)
                / hessian[i, i]
            )
        smooth_loss = (gram[-1, -1] + weights @ hessian @ weights) / 2 - xty @ weights
        history.append(float(smooth_loss + l1_penalty @ np.abs(weights)))
        if len(history) > 1 and history[-2] - history[-1] <= RELATIVE_TOLERANCE * abs(
            history[-1]
        ):
            break
    intercept = (
        moments.mean[-1] - moments.mean[:-1] @ weights if params.with_intercept else 0.0
    )
    return LinearModel((weights + 0.0).tolist(), float(intercept), history)


def _append_target(target_col: str) -> Column:
    return concat("features", array(target_col))
