"""ARIMA(p, 1, q) without drift for one series, in NumPy.

Estimation follows Hannan and Rissanen (1982): a long autoregression gives residual
estimates, a regression on lagged values and lagged residuals gives starting coefficients,
and Gauss-Newton steps then lower the conditional sum of squares. Coefficients are pulled
back into the stationary and invertible region. Forecasts are recursive on the differenced
series (future shocks zero) and integrated from the last observation.

A series that is too short, constant after differencing, or whose fit is not finite is
*degenerate*: its forecast repeats the last observed value and the caller is told so."""

from __future__ import annotations

import numpy as np

MIN_OBS = 12


def _impulse_response(theta: np.ndarray, n: int) -> np.ndarray:
    """First ``n`` coefficients of 1 / (1 + theta_1 z + ... + theta_q z^q). For q <= 2 they
    follow from the roots of the characteristic polynomial in closed form."""
    q = len(theta)
    k = np.arange(n)
    if q == 0 or not np.any(theta):
        h = np.zeros(n)
        h[0] = 1.0
        return h
    if q == 1:
        return (-theta[0]) ** k
    if q == 2:
        disc = complex(theta[0] * theta[0] - 4.0 * theta[1])
        r1 = (-theta[0] + np.sqrt(disc)) / 2.0
        r2 = (-theta[0] - np.sqrt(disc)) / 2.0
        if abs(r1 - r2) < 1e-10:
            return np.real((k + 1) * r1 ** k)
        return np.real((r1 ** (k + 1) - r2 ** (k + 1)) / (r1 - r2))
    h = np.zeros(n)
    h[0] = 1.0
    for i in range(1, n):
        h[i] = -sum(theta[j] * h[i - 1 - j] for j in range(min(q, i)))
    return h


def _residuals(x: np.ndarray, phi: np.ndarray, theta: np.ndarray) -> np.ndarray:
    """Conditional residuals ``e_t = x_t - sum(phi_i x_{t-i}) - sum(theta_j e_{t-j})`` with
    pre-sample residuals zero: the autoregressive part as a vector expression, the moving
    average recursion as a convolution with its impulse response (which decays, as the
    moving average part is kept invertible, so it is cut where it is negligible)."""
    p, q = len(phi), len(theta)
    start = max(p, q)
    n = len(x)
    w = np.zeros(n)
    w[start:] = x[start:] - sum(phi[i] * x[start - 1 - i:n - 1 - i] for i in range(p))
    h = _impulse_response(theta, n)
    big = np.nonzero(np.abs(h) > 1e-14)[0]
    h = h[: big[-1] + 1] if big.size else h[:1]
    return np.convolve(w, h)[:n]


def _is_stable(c: np.ndarray, sign: float) -> bool:
    """Roots of 1 - sign*sum(c_i z^i) outside the unit circle; the stationarity triangle
    for two coefficients."""
    a = sign * c
    if len(a) == 0 or not np.any(a):
        return True
    if len(a) == 1:
        return abs(a[0]) < 1.0 - 1e-6
    if len(a) == 2:
        return a[0] + a[1] < 1.0 - 1e-6 and a[1] - a[0] < 1.0 - 1e-6 and abs(a[1]) < 1.0 - 1e-6
    roots = np.roots(np.r_[1.0, -a][::-1])
    return bool(np.all(np.abs(roots) > 1.0 + 1e-6))


def _stable(coef: np.ndarray, sign: float) -> np.ndarray:
    """Shrink lag coefficients until the roots of 1 - sign*sum(c_i z^i) lie outside the
    unit circle (sign +1 for the AR side, -1 for the MA side)."""
    c = np.asarray(coef, dtype=float).copy()
    for _ in range(200):
        if _is_stable(c, sign):
            return c
        c *= 0.95
    return np.zeros_like(c)


def fit(y: np.ndarray, p: int = 2, q: int = 2, iterations: int = 15):
    """Return (phi, theta, residuals) of the differenced series, or None if degenerate."""
    x = np.diff(np.asarray(y, dtype=float))
    n = len(x)
    if n < MIN_OBS or not np.all(np.isfinite(x)) or np.allclose(x, x[0]):
        return None
    m = int(min(max(p + q + 2, 8), n // 3))
    if m < 1 or n - m <= p + q + 1:
        return None
    lagged = np.column_stack([x[m - i - 1:n - i - 1] for i in range(m)])
    a, *_ = np.linalg.lstsq(lagged, x[m:], rcond=None)
    e_hat = np.zeros(n)
    e_hat[m:] = x[m:] - lagged @ a
    s = m + max(p, q)
    cols = [x[s - i - 1:n - i - 1] for i in range(p)] + [e_hat[s - j - 1:n - j - 1] for j in range(q)]
    design = np.column_stack(cols)
    beta, *_ = np.linalg.lstsq(design, x[s:], rcond=None)
    phi, theta = _stable(beta[:p], 1.0), _stable(beta[p:], -1.0)

    def sse(ph, th):
        r = _residuals(x, ph, th)
        return float(r @ r), r

    best, r = sse(phi, theta)
    for _ in range(iterations):
        params = np.r_[phi, theta]
        jac = np.empty((n, p + q))
        for k in range(p + q):
            h = 1e-6 * max(1.0, abs(params[k]))
            bumped = params.copy()
            bumped[k] += h
            jac[:, k] = (_residuals(x, bumped[:p], bumped[p:]) - r) / h
        step, *_ = np.linalg.lstsq(jac, -r, rcond=None)
        improved = False
        for scale in (1.0, 0.5, 0.25, 0.125):
            cand = params + scale * step
            ph, th = _stable(cand[:p], 1.0), _stable(cand[p:], -1.0)
            val, rr = sse(ph, th)
            if np.isfinite(val) and val < best - 1e-12 * max(1.0, best):
                phi, theta, best, r, improved = ph, th, val, rr, True
                break
        if not improved:
            break
    if not (np.all(np.isfinite(phi)) and np.all(np.isfinite(theta)) and np.isfinite(best)):
        return None
    return phi, theta, r


def forecast(y: np.ndarray, steps: int, p: int = 2, q: int = 2) -> tuple[np.ndarray, bool]:
    """Forecast ``steps`` values after ``y``; returns (forecast, degenerate)."""
    y = np.asarray(y, dtype=float)
    last = float(y[-1]) if len(y) else 0.0
    fitted = fit(y, p, q) if len(y) > 1 else None
    if fitted is None:
        return np.full(steps, last), True
    phi, theta, resid = fitted
    x = list(np.diff(y))
    e = list(resid)
    out = []
    for h in range(steps):
        ar = sum(phi[i] * x[-1 - i] for i in range(p))
        ma = sum(theta[j] * e[-1 - j] for j in range(q))
        nxt = ar + ma
        x.append(nxt)
        e.append(0.0)
        out.append(nxt)
    path = last + np.cumsum(out)
    if not np.all(np.isfinite(path)):
        return np.full(steps, last), True
    return path, False
