"""Seasonal-trend decomposition by loess (Cleveland et al., 1990), in NumPy.

A loess fit over equally spaced points is a weighted sum of its neighbours whose
weights depend only on the number of points, the span and the degree. They are
worked out once for each such shape and reused for every pass, subseries and series.
"""

from __future__ import annotations

import math
from functools import lru_cache

import numpy as np

#: A local line needs points spread by at least this share of the series' length.
LEAST_SPREAD = 0.001


class Loess:
    """Smooths ``n`` points, each from its ``span`` nearest; ``beyond`` adds that many points at either end.

    Fits are made at every tenth of the span and interpolated between. A point whose
    neighbours all have zero ``trust`` keeps its own value.
    """

    def __init__(self, n: int, span: int, degree: int, beyond: int = 0, trust: np.ndarray | None = None):
        step = max(1, min(math.ceil(span / 10), n - 1))
        self.all = np.arange(-beyond, n + beyond)
        self.fitted = np.unique(np.r_[self.all[:beyond], 0:n:step, n - 1, self.all[len(self.all) - beyond:]])
        first = np.clip(self.fitted - span // 2, 0, max(n - span, 0))
        self.near = first[:, None] + np.arange(min(span, n))
        away = self.near - self.fitted[:, None]
        reach = np.abs(away[:, [0, -1]]).max(axis=1, keepdims=True) + max(span - n, 0) // 2
        weights = np.clip(1 - np.abs(away / reach) ** 3, 0, None) ** 3
        if trust is not None:
            weights *= trust[self.near]
            lost = weights.sum(axis=1) == 0
            weights[lost] = self.near[lost] == np.clip(self.fitted[lost], 0, n - 1)[:, None]
        weights /= weights.sum(axis=1, keepdims=True)
        if degree:
            centre = (weights * away).sum(axis=1, keepdims=True)
            spread = (weights * (away - centre) ** 2).sum(axis=1, keepdims=True)
            wide = spread > (LEAST_SPREAD * (n - 1)) ** 2
            weights *= 1 - np.where(wide, centre * (away - centre) / np.where(wide, spread, 1), 0)
        self.weights = weights

    def __call__(self, values: np.ndarray) -> np.ndarray:
        return np.interp(self.all, self.fitted, (self.weights * values[self.near]).sum(axis=1))


plain_loess = lru_cache(maxsize=64)(Loess)


def smooth(values: np.ndarray, span: int, degree: int, trust: np.ndarray | None = None, beyond: int = 0) -> np.ndarray:
    fit = plain_loess if trust is None else Loess
    return fit(len(values), span, degree, beyond, *([] if trust is None else [trust]))(values)


def smooth_seasons(values: np.ndarray, period: int, span: int, degree: int, trust: np.ndarray | None) -> np.ndarray:
    """Each season's values smoothed over the years, with one more year before and after."""
    out = np.empty(len(values) + 2 * period)
    for season in range(period):
        of_season = slice(season, None, period)
        out[of_season] = smooth(values[of_season], span, degree, None if trust is None else trust[of_season], beyond=1)
    return out


def bisquare(residuals: np.ndarray) -> np.ndarray:
    """Trust in each point: one without a residual, none from six median residuals on."""
    size = np.abs(residuals)
    limit = 6 * np.median(size)
    return np.clip(1 - (size / limit) ** 2, 0, None) ** 2 if limit > 0 else np.ones(len(size))


def odd(x: float) -> int:
    """The whole number nearest to ``x`` if odd, else the next one; at least three."""
    return max(3, round(x) | 1)


def stl(y, period: int, s_window: int, *, s_degree: int = 0, t_window: int | None = None,
        t_degree: int = 1, l_window: int | None = None, l_degree: int | None = None,
        robust: bool = False, inner: int | None = None, outer: int | None = None):
    """Decompose ``y`` into ``(seasonal, trend, remainder)``.

    Window defaults follow the usual conventions: an even seasonal window acts
    as the next odd number; the trend window is the next odd integer of
    ``1.5 period / (1 - 1.5 / s_window)``; the low-pass window is the next odd
    of ``period``. Plain fits take 2 inner passes; robust fits 1 inner and 15
    outer passes with bisquare weights.
    """
    y, period, s_window = np.asarray(y, dtype=float), max(2, int(period)), odd(s_window)
    t_window = odd(math.ceil(1.5 * period / (1 - 1.5 / s_window)) if t_window is None else t_window)
    l_window = odd(period if l_window is None else l_window)
    l_degree = t_degree if l_degree is None else l_degree
    inner = inner or (1 if robust else 2)
    outer = (15 if robust else 0) if outer is None else outer
    low_pass = np.convolve(np.convolve(np.ones(period), np.ones(period)), np.ones(3)) / (3 * period ** 2)

    trend, seasonal, trust = np.zeros(len(y)), np.zeros(len(y)), None
    for again in range(outer + 1):
        if again:
            trust = bisquare(y - trend - seasonal)
        for _ in range(inner):
            seasons = smooth_seasons(y - trend, period, s_window, s_degree, trust)
            level = smooth(np.convolve(seasons, low_pass, "valid"), l_window, l_degree)
            seasonal = seasons[period:-period] - level
            trend = smooth(y - seasonal, t_window, t_degree, trust)
    return seasonal, trend, y - seasonal - trend
