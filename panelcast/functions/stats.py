"""Small numerical helpers used inside grouped pandas functions (NumPy only)."""

from __future__ import annotations

import math

import numpy as np

Z_975 = 1.959963984540054  # standard normal quantile at 0.975
Z_90 = 1.2815515655446004  # standard normal quantile at 0.90


def t_two_sided_p(t: float, df: float) -> float:
    """Two-sided p-value of Student's t with ``df`` degrees of freedom, a whole number.

    With ``t = sqrt(df) tan(angle)`` the probability is a series in cos(angle) squared:
    its first ``df // 2`` terms lie within t and all others beyond it. Small t sum
    the former, large t the latter, so that tiny probabilities keep their digits.
    """
    if t is None or df is None or not np.isfinite(t) or df < 1:
        return float("nan")
    odd, within, angle = int(df) % 2, int(df) // 2, math.atan2(abs(t), math.sqrt(df))
    square = df / (df + t * t)
    if square == 0:
        return 0.0
    beyond = 0 if abs(t) < 2 else math.ceil(-40 / math.log(square)) + 1
    i = np.arange(1, within + beyond)
    first = math.sin(angle) * (2 / math.pi * math.cos(angle) if odd else 1.0)
    terms = first * np.cumprod(np.r_[1.0, square * (2 * i - 1 + odd) / (2 * i + odd)])
    if beyond:
        return float(terms[within:].sum())
    return float((1 - 2 * angle / math.pi if odd else 1.0) - terms[:within].sum())


def t_two_sided_p_array(t: np.ndarray, df: np.ndarray | float) -> np.ndarray:
    t = np.asarray(t, dtype=float)
    df = np.broadcast_to(np.asarray(df, dtype=float), t.shape)
    return np.array([t_two_sided_p(a, b) for a, b in zip(t.ravel(), df.ravel())]).reshape(t.shape)


def ols(x: np.ndarray, y: np.ndarray, n_obs: int | None = None):
    """Least squares of ``y`` on the columns of ``x``.

    Returns ``(coef, std_error, rss, df)`` or ``None`` when ``x`` is rank
    deficient or there are no residual degrees of freedom. ``n_obs`` is the number
    of observations if ``x`` and ``y`` are a triangular factor that stands for them.
    """
    n, m = n_obs or x.shape[0], x.shape[1]
    if m == 0 or n <= m:
        return None
    q, r = np.linalg.qr(x)
    diag = np.abs(np.diag(r))
    if diag.min() <= 1e-9 * max(diag.max(), 1.0):
        return None
    coef = np.linalg.solve(r, q.T @ y)
    resid = y - x @ coef
    rss = float(resid @ resid)
    df = n - m
    rinv = np.linalg.solve(r, np.eye(m))
    cov_unscaled = rinv @ rinv.T
    se = np.sqrt(np.maximum(np.diag(cov_unscaled) * rss / df, 0.0))
    return coef, se, rss, df


def ols_residuals(x: np.ndarray, y: np.ndarray) -> np.ndarray | None:
    """Residuals of every column of ``y`` on ``x``, factored once; ``None`` where ``ols`` gives none."""
    if x.shape[1] == 0 or x.shape[0] <= x.shape[1]:
        return None
    q, r = np.linalg.qr(x)
    diag = np.abs(np.diag(r))
    return None if diag.min() <= 1e-9 * max(diag.max(), 1.0) else y - q @ (q.T @ y)


def interp_linear(values: np.ndarray) -> np.ndarray:
    """Fill NaN by linear interpolation between observed neighbours, constant at the ends."""
    v = np.asarray(values, dtype=float)
    obs = ~np.isnan(v)
    if obs.sum() == 0:
        return v.copy()
    idx = np.arange(len(v))
    return np.interp(idx, idx[obs], v[obs])


def fill_weighted_ma(values: np.ndarray, k: int = 4) -> np.ndarray:
    """Fill NaN by an exponentially weighted moving average of observed neighbours.

    Each gap takes the mean of observed values within ``k`` positions on each
    side, weighted ``2 ** -distance``; the window widens one position per side
    until it holds at least two observed values.
    """
    v = np.asarray(values, dtype=float)
    out = v.copy()
    n = len(v)
    obs = ~np.isnan(v)
    if obs.sum() == 0:
        return out
    for i in np.where(~obs)[0]:
        w = k
        while True:
            lo, hi = max(0, i - w), min(n, i + w + 1)
            window_obs = np.where(obs[lo:hi])[0] + lo
            if len(window_obs) >= 2 or (lo == 0 and hi == n):
                break
            w += 1
        dist = np.abs(window_obs - i)
        weights = 0.5 ** dist
        out[i] = float(np.sum(weights * v[window_obs]) / np.sum(weights))
    return out


def hp_trend(y: np.ndarray, lam: float = 1600.0) -> np.ndarray:
    """Hodrick-Prescott trend: solves (I + lam D'D) trend = y with a banded Cholesky."""
    y = np.asarray(y, dtype=float)
    n = len(y)
    if n <= 2:
        return y.copy()
    # Symmetric pentadiagonal matrix A = I + lam D'D stored by its three upper bands.
    d0 = np.full(n, 1.0 + 6.0 * lam)
    d0[0] = d0[-1] = 1.0 + lam
    d0[1] = d0[-2] = 1.0 + 5.0 * lam
    d1 = np.full(n - 1, -4.0 * lam)
    d1[0] = d1[-1] = -2.0 * lam
    d2 = np.full(n - 2, lam)
    if n == 3:
        d0 = np.array([1.0 + lam, 1.0 + 4.0 * lam, 1.0 + lam])
        d1 = np.array([-2.0 * lam, -2.0 * lam])
    # LDL' factorization of the banded matrix.
    dd = np.zeros(n)
    l1 = np.zeros(n)
    l2 = np.zeros(n)
    for i in range(n):
        s = d0[i]
        if i >= 1:
            s -= l1[i - 1] ** 2 * dd[i - 1]
        if i >= 2:
            s -= l2[i - 2] ** 2 * dd[i - 2]
        dd[i] = s
        if i + 1 < n:
            t = d1[i]
            if i >= 1:
                t -= l2[i - 1] * l1[i - 1] * dd[i - 1]
            l1[i] = t / s
        if i + 2 < n:
            l2[i] = d2[i] / s
    z = np.zeros(n)
    for i in range(n):
        z[i] = y[i] - (l1[i - 1] * z[i - 1] if i >= 1 else 0.0) - (l2[i - 2] * z[i - 2] if i >= 2 else 0.0)
    z = z / dd
    x = np.zeros(n)
    for i in range(n - 1, -1, -1):
        x[i] = z[i] - (l1[i] * x[i + 1] if i + 1 < n else 0.0) - (l2[i] * x[i + 2] if i + 2 < n else 0.0)
    return x


def acf_ccf(x: np.ndarray, y: np.ndarray, max_lag: int) -> np.ndarray:
    """Cross-correlation r(k) = sum (x[t+k]-mx)(y[t]-my) / sqrt(Sxx Syy), k = -L..L."""
    # Rounding leaves a constant series with deviations of this size beside its values.
    noise = [1e-10 * np.max(np.abs(v)) for v in (x, y)]
    x = np.asarray(x, dtype=float) - np.mean(x)
    y = np.asarray(y, dtype=float) - np.mean(y)
    denom = math.sqrt(float(x @ x) * float(y @ y))
    n = len(x)
    out = np.full(2 * max_lag + 1, np.nan)
    if denom <= 0 or np.max(np.abs(x)) <= noise[0] or np.max(np.abs(y)) <= noise[1]:
        return out
    for j, k in enumerate(range(-max_lag, max_lag + 1)):
        if k >= 0:
            s = float(x[k:] @ y[: n - k]) if k < n else 0.0
        else:
            s = float(x[: n + k] @ y[-k:]) if -k < n else 0.0
        out[j] = s / denom
    return out


def pacf_from_acf(acf: np.ndarray) -> np.ndarray:
    """Partial autocorrelations for lags 1..L from acf[0..L] by Durbin-Levinson."""
    L = len(acf) - 1
    out = np.full(L, np.nan)
    if L < 1:
        return out
    phi = np.zeros(L + 1)
    prev = np.zeros(L + 1)
    v = 1.0
    for k in range(1, L + 1):
        num = acf[k] - sum(prev[j] * acf[k - j] for j in range(1, k))
        if v <= 0:
            break
        a = num / v
        phi[:] = 0.0
        phi[k] = a
        for j in range(1, k):
            phi[j] = prev[j] - a * prev[k - j]
        v *= (1.0 - a * a)
        out[k - 1] = a
        prev = phi.copy()
    return out
