"""Vector autoregression by equation-wise least squares (NumPy).

Regressors are lag-major: all K series at lag 1, then at lag 2 and so on, then
the constant and the trend (the position t, starting at p + 1 for the first
usable row), then any centred seasonal dummies.
"""

from __future__ import annotations

import math

import numpy as np

from panelcast.functions.stats import Z_975, ols, ols_residuals, t_two_sided_p


def seasonal_dummy_block(t: np.ndarray, season: int) -> np.ndarray:
    """Centred seasonal indicators for positions ``t``: ``season - 1`` columns."""
    phase = (np.asarray(t) - 1) % season + 1
    cols = [np.where(phase == j, 1.0 - 1.0 / season, -1.0 / season) for j in range(1, season)]
    return np.column_stack(cols) if cols else np.zeros((len(t), 0))


def design(y: np.ndarray, p: int, deterministic: str = "both", season: int | None = None,
           first_row: int | None = None):
    """Regressor matrix and targets for rows t = first_row..n (1-based; default p + 1).

    Returns ``(X, Y, t, names)`` where names are ``(regressor, lag)`` pairs for
    the lag and deterministic columns (seasonal dummies are named ``sd<j>``).
    """
    n, k = y.shape
    start = p + 1 if first_row is None else first_row
    t = np.arange(start, n + 1)
    cols, names = [], []
    for lag in range(1, p + 1):
        for j in range(k):
            cols.append(y[t - 1 - lag, j])
            names.append((j, lag))
    if deterministic == "both":
        cols.append(np.ones(len(t)))
        names.append(("const", 0))
        cols.append(t.astype(float))
        names.append(("trend", 0))
    x = np.column_stack(cols) if cols else np.zeros((len(t), 0))
    if season:
        x = np.column_stack([x, seasonal_dummy_block(t, season)])
        names += [(f"sd{j}", 0) for j in range(1, season)]
    return x, y[t - 1, :], t, names


def select_order(y: np.ndarray, lag_max: int, deterministic: str = "both", season: int | None = None):
    """Criteria for p = 1..lag_max on the common last n - lag_max rows.

    Returns a list of ``(p, aic, hq, sc, fpe)``; criteria are NaN when the fit is singular.
    """
    n, k = y.shape
    out = []
    for p in range(1, lag_max + 1):
        x, yy, _, _ = design(y, p, deterministic, season, first_row=lag_max + 1)
        tt = x.shape[0]
        m = x.shape[1]
        d = m - p * k
        q = p * k * k + k * d
        u = ols_residuals(x, yy)
        if u is None:
            out.append((p, math.nan, math.nan, math.nan, math.nan))
            continue
        out.append((p, *order_criteria(np.linalg.det(u.T @ u / tt), tt, m, k, q)))
    return out


def order_criteria(det: float, tt: int, m: int, k: int, q: int) -> tuple[float, float, float, float]:
    """AIC, HQ, SC and FPE from the determinant of the residual covariance; NaN where it vanishes."""
    if not det > 0:
        return (math.nan,) * 4
    ld = math.log(det)
    return (ld + 2.0 * q / tt, ld + 2.0 * q * math.log(math.log(tt)) / tt, ld + q * math.log(tt) / tt,
            ((tt + m) / (tt - m)) ** k * det)


def deterministic_block(t: np.ndarray, deterministic: str, season: int | None = None) -> np.ndarray:
    """Constant and trend, if any, and seasonal indicators for positions ``t``."""
    parts = [np.ones(len(t)), t.astype(float)] if deterministic == "both" else []
    block = np.column_stack(parts) if parts else np.zeros((len(t), 0))
    return np.column_stack([block, seasonal_dummy_block(t, season)]) if season else block


class Reduced:
    """A VAR's least-squares problem for every order up to ``lag_max``, held as a triangular factor.

    ``factor`` is the R of a QR decomposition of the rows t > lag_max of [all lags,
    constant, trend, seasonal indicators, targets]. It has as many rows as columns
    however long the series are; factors of separate blocks of rows merge into that of
    all their rows. ``head`` holds the first ``lag_max`` observations, which lower
    orders use as targets too.
    """

    def __init__(self, head: np.ndarray, lag_max: int, deterministic: str = "both", season: int | None = None):
        self.head, self.lag_max, self.deterministic, self.season = head, lag_max, deterministic, season
        self.k = head.shape[1]
        self.factor, self.rows = None, 0

    def merge(self, factor: np.ndarray, rows: int) -> None:
        """Take in a further block: its factor, or its rows as they are."""
        self.factor = np.linalg.qr(factor if self.factor is None else np.vstack([self.factor, factor]), mode="r")
        self.rows += rows

    def block(self, y: np.ndarray, first: int) -> np.ndarray:
        """Rows of the problem for consecutive observations ``y``, the first at position ``first``; the
        first ``lag_max`` serve as lags only."""
        x, targets, t, _ = design(y, self.lag_max, "none")
        return np.hstack([x, deterministic_block(t + first - 1, self.deterministic, self.season), targets])

    def columns(self, p: int) -> np.ndarray:
        """Positions of the regressors of a model of order ``p``."""
        return np.r_[:p * self.k, self.lag_max * self.k:self.factor.shape[1] - self.k]

    def criteria(self) -> list[tuple]:
        """Rows (p, aic, hq, sc, fpe) for every order, all over the rows t > lag_max."""
        out = []
        for p in range(1, self.lag_max + 1):
            columns, k = self.columns(p), self.k
            m = len(columns)
            r = np.linalg.qr(np.hstack([self.factor[:, columns], self.factor[:, -k:]]), mode="r")
            size = np.abs(np.diag(r))
            if self.rows <= m or len(size) < m + k or size[:m].min() <= 1e-9 * max(size[:m].max(), 1.0):
                out.append((p, *(math.nan,) * 4))
                continue
            det = float(np.prod(size[m:] ** 2 / self.rows))
            out.append((p, *order_criteria(det, self.rows, m, k, p * k * k + k * (m - p * k))))
        return out

    def system(self, p: int) -> tuple[np.ndarray, np.ndarray, int]:
        """Regressors, targets and number of observations of a fit of order ``p`` on all rows t > p."""
        x, y, t, _ = design(self.head, p, "none")
        x = np.hstack([x, deterministic_block(t, self.deterministic, self.season)])
        return (np.vstack([x, self.factor[:, self.columns(p)]]), np.vstack([y, self.factor[:, -self.k:]]),
                self.rows + len(t))


def best_order(criteria, index: int = 1) -> int | None:
    """Smallest p minimizing the criterion at ``index`` (1 = AIC); None if all are NaN."""
    best, best_p = math.inf, None
    for row in criteria:
        v = row[index]
        if np.isfinite(v) and v < best:
            best, best_p = v, row[0]
    return best_p


class Fit:
    """Equation-wise least-squares fit with an optional mask of kept regressors."""

    def __init__(self, x, yy, mask=None, pvalues: bool = True, n_obs: int | None = None):
        tt, m = n_obs or x.shape[0], x.shape[1]
        k = yy.shape[1]
        self.m = m
        self.n_obs = tt
        self.mask = np.ones((k, m), dtype=bool) if mask is None else np.asarray(mask, dtype=bool)
        self.coef = np.zeros((k, m))
        self.se = np.full((k, m), np.nan)
        self.tval = np.full((k, m), np.nan)
        self.pval = np.full((k, m), np.nan)
        self.resid = np.zeros((len(x), k))
        self.status = "ok"
        for j in range(k):
            keep = np.where(self.mask[j])[0]
            if len(keep) == 0:
                self.status = "empty_equation"
                return
            if tt <= len(keep):
                self.status = "too_short"
                return
            fit = ols(x[:, keep], yy[:, j], n_obs)
            if fit is None:
                self.status = "singular"
                return
            coef, se, _, df = fit
            self.coef[j, keep] = coef
            self.se[j, keep] = se
            with np.errstate(divide="ignore", invalid="ignore"):
                tv = coef / se
            self.tval[j, keep] = tv
            if pvalues:
                self.pval[j, keep] = [t_two_sided_p(v, df) for v in tv]
            self.resid[:, j] = yy[:, j] - x[:, keep] @ coef
        self.fitted = yy - self.resid

    @property
    def ok(self) -> bool:
        return self.status == "ok"


def refit(x: np.ndarray, y: np.ndarray, mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Coefficients of many fits that keep the same terms, and which of them succeed.

    ``x`` (fits x rows x m) and ``y`` (fits x rows x K) hold each fit's problem and ``mask``
    (K x m) the terms of each equation. Every problem is reduced once to the triangular
    factor of all terms in use; the equations are solved from that. Returns the
    coefficients of the fits without a singular equation, and a flag for each fit.
    """
    k, m = mask.shape
    used = np.flatnonzero(mask.any(axis=0))
    factor = np.linalg.qr(np.concatenate([x[:, :, used], y], axis=2), mode="r")
    ok, solved = np.ones(len(x), dtype=bool), []
    for terms in np.unique(mask, axis=0):
        equations = np.flatnonzero((mask == terms).all(axis=1))
        columns = np.r_[np.searchsorted(used, np.flatnonzero(terms)), len(used) + equations]
        r, size = factor[:, :, columns], int(terms.sum())
        if size < len(used):
            r = np.linalg.qr(r, mode="r")
        diagonal = np.abs(np.diagonal(r[:, :size, :size], axis1=1, axis2=2))
        ok &= ~(diagonal.min(axis=1) <= 1e-9 * np.maximum(diagonal.max(axis=1), 1.0))
        solved.append((np.ix_(equations, np.flatnonzero(terms)), r[:, :size, :size], r[:, :size, size:]))
    coef = np.zeros((int(ok.sum()), k, m))
    for (equations, terms), r, right in solved:
        coef[:, equations, terms] = np.linalg.solve(r[ok], right[ok]).transpose(0, 2, 1)
    return coef, ok


def prune_by_threshold(x, yy, threshold: float = 1.65, n_obs: int | None = None):
    """Per equation, drop the weakest term and refit until every |t| >= threshold.

    Ties on the smallest |t| drop the first term in regressor order. Returns the
    kept mask (k x m) and a status ('ok', 'empty_equation', or a fit failure).
    """
    tt, m = n_obs or x.shape[0], x.shape[1]
    k = yy.shape[1]
    mask = np.ones((k, m), dtype=bool)
    for j in range(k):
        while True:
            keep = np.where(mask[j])[0]
            if len(keep) == 0:
                break
            if tt <= len(keep):
                return mask, "too_short"
            fit = ols(x[:, keep], yy[:, j], n_obs)
            if fit is None:
                return mask, "singular"
            with np.errstate(divide="ignore", invalid="ignore"):
                tabs = np.abs(fit[0] / fit[1])
            tabs = np.where(np.isnan(tabs), 0.0, tabs)
            if tabs.min() >= threshold:
                break
            mask[j, keep[int(np.argmin(tabs))]] = False
    return mask, "ok" if mask.any(axis=1).all() else "empty_equation"


def criteria(resid: np.ndarray, n_coef: int):
    """Log-likelihood, AIC and BIC of a fitted system (Sigma = U'U / T)."""
    tt, k = resid.shape
    det = np.linalg.det(resid.T @ resid / tt)
    if not det > 0:
        return math.nan, math.nan, math.nan
    ll = -(tt * k / 2.0) * math.log(2 * math.pi) - (tt / 2.0) * math.log(det) - tt * k / 2.0
    return ll, -2 * ll + 2 * n_coef, -2 * ll + n_coef * math.log(tt)


def lag_matrices(coef: np.ndarray, k: int, p: int) -> list[np.ndarray]:
    """A_1..A_p (rows are equations) from a lag-major coefficient matrix."""
    return [coef[:, (lag - 1) * k: lag * k] for lag in range(1, p + 1)]


def phi_matrices(a: list[np.ndarray], k: int, steps: int) -> list[np.ndarray]:
    """Phi_0 = I, Phi_h = sum_{j=1..min(h,p)} Phi_{h-j} A_j; the A_j may be stacks of matrices, one for each model."""
    shape = np.shape(a[0]) if a else (k, k)
    phi = [np.broadcast_to(np.eye(k), shape)]
    for h in range(1, steps + 1):
        acc = np.zeros(shape)
        for j in range(1, min(h, len(a)) + 1):
            acc += phi[h - j] @ a[j - 1]
        phi.append(acc)
    return phi


def companion_roots(a: list[np.ndarray], k: int) -> np.ndarray:
    """Moduli of the eigenvalues of the companion matrix, in descending order."""
    p = len(a)
    if p == 0:
        return np.zeros(0)
    comp = np.zeros((k * p, k * p))
    comp[:k, :] = np.hstack(a)
    if p > 1:
        comp[k:, :-k] = np.eye(k * (p - 1))
    return np.sort(np.abs(np.linalg.eigvals(comp)))[::-1]


def forecast(y: np.ndarray, coef: np.ndarray, p: int, deterministic: str, steps: int,
             sigma_u: np.ndarray, z: float = Z_975):
    """Recursive forecasts with normal bounds; the trend continues from n + 1.

    Returns ``(yhat, half_width)``, each ``steps x k``.
    """
    k = y.shape[1]
    yhat = project(y, coef, p, deterministic, steps, len(y))
    phi = phi_matrices(lag_matrices(coef, k, p), k, steps)
    mse = np.zeros((k, k))
    half = np.zeros((steps, k))
    for h in range(1, steps + 1):
        mse = mse + phi[h - 1] @ sigma_u @ phi[h - 1].T
        half[h - 1] = z * np.sqrt(np.maximum(np.diag(mse), 0.0))
    return yhat, half


def project(latest: np.ndarray, coef: np.ndarray, p: int, deterministic: str, steps: int, n: int) -> np.ndarray:
    """Recursive forecasts from the ``latest`` observations, at least ``p``, the last at position ``n``."""
    hist = [row for row in latest]
    yhat = np.zeros((steps, latest.shape[1]))
    for h in range(1, steps + 1):
        reg = []
        for lag in range(1, p + 1):
            reg.extend(hist[-lag])
        if deterministic == "both":
            reg.extend([1.0, float(n + h)])
        v = coef[:, : len(reg)] @ np.asarray(reg)
        yhat[h - 1] = v
        hist.append(v)
    return yhat
