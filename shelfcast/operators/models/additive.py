"""Additive trend-plus-seasonality model for one daily series, in NumPy.

In the spirit of Taylor and Letham (2018): a piecewise-linear trend with changepoints placed
evenly over the first 80 % of the training history, plus Fourier terms for weekly (order 3)
and yearly (order 10) seasonality, fitted by penalised least squares on a scaled target (a
ridge penalty on changepoint slopes stands in for the sparse prior). Daily seasonality is
constant on date-level data and is left out. The 80 % prediction interval is the point
forecast plus or minus 1.2816 standard deviations of the prediction: the noise, estimated with
the effective degrees of freedom of the penalised fit, and the uncertainty of the coefficients
at the forecast day."""

from __future__ import annotations

from functools import lru_cache

import numpy as np

N_CHANGEPOINTS = 25
CHANGEPOINT_RANGE = 0.8
WEEKLY_ORDER = 3
YEARLY_ORDER = 10
CHANGEPOINT_PENALTY = 0.001
SEASONAL_PENALTY = 0.01
Z80 = 1.2815515655446004


def _fourier(days: np.ndarray, period: float, order: int) -> np.ndarray:
    k = np.arange(1, order + 1)
    ang = 2.0 * np.pi * np.outer(days, k) / period
    return np.column_stack([np.sin(ang), np.cos(ang)])


def _design(days: np.ndarray, t0: float, span: float, cps: np.ndarray):
    s = (days - t0) / span
    hinge = np.maximum(0.0, s[:, None] - cps[None, :]) if len(cps) else np.empty((len(s), 0))
    weekly = _fourier(days, 7.0, WEEKLY_ORDER)
    yearly = _fourier(days, 365.25, YEARLY_ORDER)
    X = np.column_stack([np.ones_like(s), s, hinge, weekly, yearly])
    # Yearly terms are barely identified by less than two years of history: shrink them
    # harder the shorter the history, so a few months cannot fake a yearly wave.
    yearly_penalty = SEASONAL_PENALTY * max(1.0, 730.0 / span) ** 4
    penalty = np.r_[0.0, 0.0, np.full(hinge.shape[1], CHANGEPOINT_PENALTY),
                    np.full(weekly.shape[1], SEASONAL_PENALTY),
                    np.full(yearly.shape[1], yearly_penalty)]
    return X, penalty


def _fitted(train_days: np.ndarray):
    """What a fit on these days needs besides their values: how to lay out other days (``t0``,
    ``span``, changepoints), the design matrix and the inverse of the penalised normal matrix."""
    t0 = float(train_days.min())
    span = max(float(train_days.max()) - t0, 1.0)
    n_cp = int(min(N_CHANGEPOINTS, max(len(train_days) - 2, 0)))
    hist = np.sort((train_days - t0) / span)
    cps = (np.quantile(hist[: max(int(np.ceil(len(hist) * CHANGEPOINT_RANGE)), 1)],
                       np.linspace(0, 1, n_cp + 2)[1:-1]) if n_cp > 0 else np.array([]))
    X, penalty = _design(train_days, t0, span, cps)
    A = X.T @ X + np.diag(penalty * len(train_days))
    return (t0, span, cps), X, np.linalg.inv(A + 1e-9 * np.eye(len(A)))


@lru_cache(maxsize=512)
def projection(first: int, last: int, horizon: int) -> np.ndarray:
    """The matrix that turns values of every day from ``first`` to ``last`` (days since epoch) into the
    point forecast of the ``horizon`` days after. The fit is linear in the values, so all series over
    the same days share it."""
    layout, X, inverse = _fitted(np.arange(first, last + 1, dtype=float))
    ahead, _ = _design(np.arange(last + 1, last + 1 + horizon, dtype=float), *layout)
    return ahead @ inverse @ X.T


def fit_predict(train_days: np.ndarray, train_y: np.ndarray, test_days: np.ndarray):
    """Point forecast, lower and upper 80 % bounds at ``test_days`` (days since epoch)."""
    train_days = np.asarray(train_days, dtype=float)
    y = np.asarray(train_y, dtype=float)
    test_days = np.asarray(test_days, dtype=float)
    if len(y) == 0:
        zeros = np.zeros(len(test_days))
        return zeros, zeros, zeros
    scale = float(np.max(np.abs(y))) or 1.0
    ys = y / scale
    layout, X, inverse = _fitted(train_days)
    beta = inverse @ (X.T @ ys)
    resid = ys - X @ beta
    used = float(np.trace(inverse @ (X.T @ X)))
    sigma = float(np.sqrt(resid @ resid / max(len(y) - used, 1.0)))
    Xt, _ = _design(test_days, *layout)
    point = (Xt @ beta) * scale
    spread = inverse @ (X.T @ X) @ inverse
    half = Z80 * sigma * scale * np.sqrt(1.0 + np.einsum("ij,jk,ik->i", Xt, spread, Xt))
    return point, point - half, point + half
