"""Automatic univariate forecasters for one series (NumPy only).

Each ``fit_*`` function takes the observed values in time order and returns a
``Forecast`` with point forecasts, 80% and 95% bounds (NaN where a method gives
none), a label of the chosen form and an information criterion. ``fit_together``
runs any number of them side by side, with the same results. They are
compact re-derivations of the published methods with bounded iterations, so
they agree with other implementations in form, not digit for digit.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import zip_longest

import numpy as np

from panelcast.functions.optimize import alone, nelder_mead, side_by_side
from panelcast.functions.stats import Z_90, Z_975, ols


@dataclass
class Forecast:
    label: str
    criterion: float
    yhat: np.ndarray
    lower80: np.ndarray
    upper80: np.ndarray
    lower95: np.ndarray
    upper95: np.ndarray


def _bounds(label, crit, yhat, sd):
    return Forecast(label, crit, yhat, yhat - Z_90 * sd, yhat + Z_90 * sd, yhat - Z_975 * sd, yhat + Z_975 * sd)


#: Fits that run side by side at most, so that their errors stay in the processor's cache.
TOGETHER = 1000
#: Below this number of series, plain loops are faster than arrays over all of them.
FEW = 6


def fit_together(tasks) -> list[Forecast | None]:
    """What ``fit(y, h=h)`` returns for each task ``(fit, y, h)``, the iterative fits side by side."""
    def steps(fit, y, h):
        own = getattr(getattr(fit, "func", None), "steps", None)
        if own is None:
            return fit(y, h=h)
        return (yield from own(y, h=h, **fit.keywords))

    tasks = list(tasks)
    return [found for i in range(0, len(tasks), TOGETHER)
            for found in side_by_side([steps(*task) for task in tasks[i:i + TOGETHER]])]


def _by_date(series) -> np.ndarray:
    """Series as columns, shorter ones continued by ones."""
    rows = np.ones((len(series), max(map(len, series))))
    for row, y in zip(rows, series):
        row[:len(y)] = y
    return np.ascontiguousarray(rows.T)


# ------------------------------------------------------------------ exponential smoothing

def _ets_filter(y, error, trend, alpha, beta, phi, l0, b0):
    """One-step fitted values and errors of a non-seasonal ETS model."""
    n = len(y)
    level, slope = l0, b0
    fitted = np.empty(n)
    err = np.empty(n)
    for t in range(n):
        damp = phi * slope if trend == "Ad" else (slope if trend == "A" else 0.0)
        yhat = level + damp
        fitted[t] = yhat
        if error == "A":
            e = y[t] - yhat
            new_level = yhat + alpha * e
            new_slope = damp + beta * e if trend != "N" else 0.0
        else:
            if yhat <= 0:
                return fitted, None
            e = (y[t] - yhat) / yhat
            new_level = yhat * (1 + alpha * e)
            new_slope = damp + beta * yhat * e if trend != "N" else 0.0
        err[t] = e
        level, slope = new_level, new_slope
    return fitted, err, level, slope


def _ets_errors(questions) -> list:
    """Fitted values and errors of ``_ets_filter`` for many sets of its arguments; errors are None where it gives none."""
    if len(questions) < FEW:
        return [_ets_filter(*question)[:2] for question in questions]
    found = [None] * len(questions)
    for form in ("A", "M"):
        at = [i for i, question in enumerate(questions) if question[1] == form]
        if at:
            for i, pair in zip(at, _ets_errors_of([questions[i] for i in at], form)):
                found[i] = pair
    return found


def _ets_errors_of(questions, error) -> list:
    series, _, trends, alpha, beta, phi, level, slope = zip(*questions)
    y = _by_date(series)
    alpha, beta, level, slope = (np.array(v, dtype=float) for v in (alpha, beta, level, slope))
    # Without a trend the slope counts for nothing; an undamped one counts in full.
    phi = np.array([0.0 if trend == "N" else p if trend == "Ad" else 1.0 for trend, p in zip(trends, phi)])
    beta = np.where(np.array(trends) == "N", 0.0, beta)
    fitted, err, step = np.empty_like(y), np.empty_like(y), np.empty_like(level)
    with np.errstate(all="ignore"):
        for t in range(len(y)):
            yhat, e = fitted[t], err[t]
            np.multiply(phi, slope, out=slope)
            np.add(level, slope, out=yhat)
            np.subtract(y[t], yhat, out=e)
            if error == "A":
                np.multiply(alpha, e, out=step)
                np.add(yhat, step, out=level)
                np.multiply(beta, e, out=step)
            else:
                np.divide(e, yhat, out=e)
                np.multiply(alpha, e, out=step)
                np.add(1, step, out=step)
                np.multiply(yhat, step, out=level)
                np.multiply(beta, yhat, out=step)
                np.multiply(step, e, out=step)
            np.add(slope, step, out=slope)
    fitted, err = np.ascontiguousarray(fitted.T), np.ascontiguousarray(err.T)
    return [(f[:len(s)], None if error == "M" and (f[:len(s)] <= 0).any() else e[:len(s)])
            for s, f, e in zip(series, fitted, err)]


def _ets_one(y, error, trend):
    n = len(y)
    if error == "M" and (y <= 0).any():
        return None
    l0 = y[0]
    b0 = (y[min(n - 1, 3)] - y[0]) / min(n - 1, 3) if trend != "N" and n > 1 else 0.0

    def unpack(p):
        alpha = 1 / (1 + math.exp(-p[0]))
        beta = alpha / (1 + math.exp(-p[1])) if trend != "N" else 0.0
        phi = 0.8 + 0.18 / (1 + math.exp(-p[2])) if trend == "Ad" else 1.0
        return alpha, beta, phi, p[3], p[4]

    def loss(p):
        alpha, beta, phi, lv, sl = unpack(p)
        fitted, err = yield _ets_errors, y, error, trend, alpha, beta, phi, lv, sl
        if err is None:
            return np.inf
        sse = float(err @ err)
        if sse <= 0:
            return -1e12
        lik = n * math.log(sse / n)
        if error == "M":
            lik += 2 * float(np.sum(np.log(np.abs(fitted))))
        return lik

    p0 = np.array([0.0, -1.0, 0.0, l0, b0])
    p, lik = yield from nelder_mead(loss, p0, step=0.5, max_iter=600)
    if not np.isfinite(lik):
        return None
    n_par = 1 + (trend != "N") + (trend == "Ad") + 1 + (trend != "N") + 1
    aic = lik + 2 * n_par
    aicc = aic + 2 * n_par * (n_par + 1) / max(n - n_par - 1, 1)
    return aicc, unpack(p)


def ets_forecast_path(y, error, trend, params, h):
    alpha, beta, phi, l0, b0 = params
    fitted, err, level, slope = _ets_filter(y, error, trend, alpha, beta, phi, l0, b0)
    sigma2 = float(err @ err) / max(len(y) - 1, 1)
    steps = np.arange(1, h + 1)
    if trend == "N":
        yhat = np.full(h, level)
        c = np.full(h, alpha)
    elif trend == "A":
        yhat = level + steps * slope
        c = alpha + beta * steps
    else:
        damp_sum = np.array([sum(phi ** i for i in range(1, j + 1)) for j in steps])
        yhat = level + damp_sum * slope
        c = alpha + beta * damp_sum
    var = sigma2 * np.concatenate([[1.0], 1.0 + np.cumsum(c[:-1] ** 2)])
    if error == "M":
        var = var * yhat ** 2
    return yhat, np.sqrt(var)


ETS_FORMS = [(error, trend) for error in ("A", "M") for trend in ("N", "A", "Ad")]


@alone
def fit_ets(y, error: str, trend: str, h: int = 24) -> Forecast | None:
    """Exponential smoothing with the given error (A, M) and trend (N, A, damped); the criterion is AICc."""
    y = np.asarray(y, dtype=float)
    found = yield from _ets_one(y, error, trend)
    if found is None:
        return None
    aicc, params = found
    yhat, sd = ets_forecast_path(y, error, trend, params, h)
    return _bounds(f"ETS({error},{trend},N)", aicc, yhat, sd)


# ------------------------------------------------------------------ ARIMA

def kpss_stat(y) -> float:
    """KPSS level-stationarity statistic with a short Bartlett window."""
    y = np.asarray(y, dtype=float)
    n = len(y)
    e = y - y.mean()
    s = np.cumsum(e)
    lags = int(4 * (n / 100) ** 0.25)
    gamma0 = float(e @ e) / n
    lr = gamma0
    for k in range(1, lags + 1):
        lr += 2 * (1 - k / (lags + 1)) * float(e[k:] @ e[:-k]) / n
    return float(s @ s) / (n * n * lr) if lr > 0 else 0.0


KPSS_CRITICAL_5PCT = 0.463  # level-stationarity KPSS critical value at 5%


def choose_d(y, max_d: int = 2) -> int:
    d = 0
    x = np.asarray(y, dtype=float)
    while d < max_d and len(x) > 3 and np.std(x) > 0 and kpss_stat(x) > KPSS_CRITICAL_5PCT:
        x = np.diff(x)
        d += 1
    return d


def _arma_resid(w, ar, ma, mean):
    """Conditional residuals of an ARMA model; the AR part is vectorized, the MA part recursive."""
    z = np.asarray(w, dtype=float) - mean
    n = len(z)
    p, q = len(ar), len(ma)
    u = z.copy()
    for i in range(p):
        u[i + 1:] -= ar[i] * z[: n - i - 1]
    if q == 0:
        return u[p:]
    e = np.zeros(n)
    ma_rev = np.asarray(ma, dtype=float)
    for t in range(n):
        v = u[t]
        for j in range(min(q, t)):
            v -= ma_rev[j] * e[t - 1 - j]
        e[t] = v
    return e[p:]


def _arma_errors(questions) -> list:
    """``_arma_resid`` for many sets of its arguments."""
    if len(questions) < FEW:
        return [_arma_resid(*question) for question in questions]
    series, ars, mas, means = zip(*questions)
    z = _by_date(series) - np.array(means, dtype=float)
    # Coefficients as rows by lag; orders below the largest go on with zeros.
    ar, ma = (np.array(list(zip_longest(*c, fillvalue=0.0)), dtype=float) for c in (ars, mas))
    e, part = z.copy(), np.empty(len(series))
    for i in range(len(ar)):
        e[i + 1:] -= ar[i] * z[:len(z) - i - 1]
    for t in range(len(e)):
        for j in range(min(len(ma), t)):
            np.multiply(ma[j], e[t - 1 - j], out=part)
            np.subtract(e[t], part, out=e[t])
    return [row[len(a):len(s)] for row, a, s in zip(np.ascontiguousarray(e.T), ars, series)]


#: Largest autoregressive order that the ARIMA search tries.
MAX_ORDER = 5


def hannan_rissanen(w, p, q, with_mean):
    """Closed-form ARMA starting values: a long autoregression's residuals stand in for the
    innovations, then one least-squares regression on lagged values and lagged residuals."""
    z = np.asarray(w, dtype=float)
    mean = float(np.mean(z)) if with_mean else 0.0
    z = z - mean
    n = len(z)
    if q == 0 and p == 0:
        return np.zeros(0), np.zeros(0), mean
    long_p = min(max(p + q, int(10 * math.log10(max(n, 10)))), n // 3)
    e = np.zeros(n)
    if q > 0 and long_p >= 1:
        x = np.column_stack([z[long_p - i:n - i] for i in range(1, long_p + 1)])
        fit = ols(x, z[long_p:])
        if fit is not None:
            e[long_p:] = z[long_p:] - x @ fit[0]
    start = max(p, q) + (long_p if q > 0 else 0)
    cols = [z[start - i:n - i] for i in range(1, p + 1)] + [e[start - j:n - j] for j in range(1, q + 1)]
    fit = ols(np.column_stack(cols), z[start:]) if cols and n - start > p + q + 1 else None
    if fit is None:
        return np.zeros(p), np.zeros(q), mean
    return fit[0][:p], fit[0][p:], mean


def _stationary(ar) -> bool:
    """Whether all roots of 1 - ar[0] z - ar[1] z^2 - ... lie beyond 1 + 1e-6.

    Lowers the order one by one: the last coefficient at each order is a partial
    autocorrelation, and all of them lie within 1 exactly if the roots lie outside the circle.
    """
    a = [float(c) * (1.0 + 1e-6) ** (i + 1) for i, c in enumerate(ar)]
    while a:
        last = a.pop()
        if not abs(last) < 1.0:
            return False
        left = 1.0 - last * last
        a = [(c + last * d) / left for c, d in zip(a, reversed(a))]
    return True


@alone
def fit_arma(w, p, q, with_mean):
    """Conditional-sum-of-squares ARMA(p, q) fit; returns (aic, ar, ma, mean, sigma2) or None.

    All orders are scored on the residuals after the first ``MAX_ORDER`` values, so
    their criteria compare and don't depend on the series' scale.
    """
    n = len(w)
    if n - p <= p + q + 2:
        return None

    skip = max(0, min(MAX_ORDER, n // 3) - p)

    def loss(x):
        ar, ma = x[:p], x[p:p + q]
        mean = x[p + q] if with_mean else 0.0
        if not _stationary(ar) or not _stationary(-np.asarray(ma)):
            return np.inf
        e = (yield _arma_errors, w, ar, ma, mean)[skip:]
        return len(e) * math.log(max(float(e @ e) / len(e), 1e-300))

    ar0, ma0, mean0 = hannan_rissanen(w, p, q, with_mean)
    if not _stationary(ar0):
        ar0 = np.zeros(p)
    if not _stationary(-np.asarray(ma0)):
        ma0 = np.zeros(q)
    x0 = np.concatenate([ar0, ma0, [mean0] if with_mean else []])
    if len(x0) == 0:
        e = w[skip:]
        x, val = x0, len(e) * math.log(max(float(e @ e) / len(e), 1e-300))
    elif q == 0:
        x, val = x0, (yield from loss(x0))
    else:
        x, val = yield from nelder_mead(loss, x0, step=0.05, max_iter=120)
    if not np.isfinite(val):
        return None
    ar, ma = x[:p], x[p:p + q]
    mean = x[p + q] if with_mean else 0.0
    e = _arma_resid(w, ar, ma, mean)[skip:]
    sigma2 = float(e @ e) / len(e)
    k = p + q + (1 if with_mean else 0) + 1
    aic = val + len(e) * (1 + math.log(2 * math.pi)) + 2 * k
    return aic, ar, ma, mean, sigma2


def arima_forecast(y, d, ar, ma, mean, sigma2, h):
    """Forecast an ARIMA(p, d, q) by recursion on the differenced series, with psi-weight bounds."""
    y = np.asarray(y, dtype=float)
    w = np.diff(y, n=d) if d else y.copy()
    e = np.concatenate([np.zeros(len(ar)), _arma_resid(w, ar, ma, mean)])
    z = list(w - mean)
    errs = list(e)
    for _ in range(h):
        v = sum(ar[i] * z[-1 - i] for i in range(len(ar))) + sum(ma[j] * errs[-1 - j] for j in range(len(ma)))
        z.append(v)
        errs.append(0.0)
    wf = np.array(z[len(w):]) + mean
    # Undo the differencing.
    levels = wf
    for k in range(d, 0, -1):
        base = np.diff(y, n=k - 1)[-1] if k - 1 > 0 else y[-1]
        levels = base + np.cumsum(levels)
    # psi weights of the integrated model.
    phi_full = np.concatenate([[1.0], -np.asarray(ar)])
    for _ in range(d):
        phi_full = np.convolve(phi_full, [1.0, -1.0])
    theta = np.concatenate([[1.0], np.asarray(ma)])
    psi = np.zeros(h)
    for j in range(h):
        v = theta[j] if j < len(theta) else 0.0
        for i in range(1, min(j, len(phi_full) - 1) + 1):
            v -= phi_full[i] * psi[j - i]
        psi[j] = v
    sd = np.sqrt(sigma2 * np.cumsum(psi ** 2))
    return levels, sd


def arima_candidates(max_order: int = 5):
    return [(p, q) for p in range(max_order + 1) for q in range(max_order + 1) if p + q <= max_order]


@alone
def fit_arima_order(y, p, q, h: int = 24):
    """ARIMA(p, d, q) with d from repeated KPSS tests; a mean only when d = 0 (no drift)."""
    y = np.asarray(y, dtype=float)
    d = choose_d(y)
    w = np.diff(y, n=d) if d else y
    res = yield from fit_arma.steps(w, p, q, with_mean=(d == 0))
    if res is None:
        return None
    aic, ar, ma, mean, sigma2 = res
    yhat, sd = arima_forecast(y, d, ar, ma, mean, sigma2, h)
    return _bounds(f"ARIMA({p},{d},{q})", aic, yhat, sd)


# ------------------------------------------------------------------ Box-Cox state space

def boxcox(y, lam):
    return np.log(y) if abs(lam) < 1e-8 else (np.power(y, lam) - 1) / lam


def inv_boxcox(z, lam):
    if abs(lam) < 1e-8:
        return np.exp(z)
    return np.power(np.maximum(lam * z + 1, 1e-12), 1 / lam)


def fourier_terms(t: np.ndarray, period: float, harmonics: int) -> np.ndarray:
    """Columns sin(2 pi k t / period) and cos(2 pi k t / period) for k = 1..harmonics."""
    cols = []
    for k in range(1, harmonics + 1):
        ang = 2 * np.pi * k * t / period
        cols += [np.sin(ang), np.cos(ang)]
    return np.column_stack(cols) if cols else np.zeros((len(t), 0))


def _choose_harmonics(z, period, max_harmonics):
    """Number of harmonics (0..max) minimizing the AIC of a regression on level, slope and harmonics."""
    n = len(z)
    t = np.arange(n, dtype=float)
    best_k, best_aic, best_beta = 0, np.inf, None
    for k in range(0, max_harmonics + 1):
        x = np.column_stack([np.ones(n), t, fourier_terms(t, period, k)])
        fit = ols(x, z)
        if fit is None:
            continue
        aic = n * math.log(max(fit[2] / n, 1e-300)) + 2 * x.shape[1]
        if aic < best_aic:
            best_k, best_aic, best_beta = k, aic, fit[0][2:]
    return best_k, (best_beta if best_beta is not None else np.zeros(0))


TBATS_FORMS = [(lam, trend) for lam in (0.0, 0.5, 1.0) for trend in ("N", "A", "Ad")]


@alone
def fit_tbats(y, lam: float, trend: str, h: int = 24, period: float = 12.0, max_harmonics: int = 5) -> Forecast | None:
    """Box-Cox transform ``lam``, trigonometric seasons, level and trend (N, A, damped), and AR(1) errors if they help.

    The number of seasonal harmonics is chosen by AIC, the harmonics are removed,
    and level and trend smoothing is fitted to the rest. The seasons are fixed
    harmonics rather than evolving states. The criterion is the AIC on the scale of
    ``y``, so transforms compare; one other than 1 needs positive values.
    """
    y = np.asarray(y, dtype=float)
    n = len(y)
    if lam != 1.0 and (y <= 0).any():
        return None
    z = boxcox(y, lam)
    cap = min(max_harmonics, int(period // 2), max(0, (n - 4) // 4)) if n >= 2 * period else 0
    k, beta = _choose_harmonics(z, period, cap)
    season = fourier_terms(np.arange(n + h, dtype=float), period, k) @ beta if k else np.zeros(n + h)
    rest = z - season[:n]
    found = yield from _ets_one(rest, "A", trend)
    if found is None:
        return None
    err = _ets_filter(rest, "A", trend, *found[1])[1]
    power = float(err[:-1] @ err[:-1])
    scored = []
    for rho in {0.0, max(min(float(err[1:] @ err[:-1]) / power, 0.98), -0.98) if power > 0 else 0.0}:
        e = err[1:] - rho * err[:-1]
        sigma2 = float(e @ e) / len(e)
        if sigma2 > 0:
            n_par = 2 + (trend != "N") * 2 + (trend == "Ad") + (rho != 0) + (lam != 1.0) + 2 * k
            jacobian = (lam - 1) * float(np.sum(np.log(y))) if lam != 1.0 else 0.0
            scored.append((len(e) * math.log(sigma2) - 2 * jacobian + 2 * n_par, rho, sigma2))
    if not scored:
        return None
    aic, rho, sigma2 = min(scored)
    zhat, sd = ets_forecast_path(rest, "A", trend, found[1], h)
    zhat = zhat + rho ** np.arange(1, h + 1) * err[-1] + season[n:]
    sd = sd * math.sqrt(sigma2 / max(float(np.mean(err ** 2)), 1e-300))
    label = f"TBATS(lambda={lam:g},harmonics={k},{trend},ar1={rho != 0.0})"
    return Forecast(label, aic, *(inv_boxcox(zhat + width * sd, lam) for width in (0, -Z_90, Z_90, -Z_975, Z_975)))
