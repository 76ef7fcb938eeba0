"""Seasonal gap filling of one regular series (NumPy)."""

from __future__ import annotations

import numpy as np

from panelcast.functions.stats import fill_weighted_ma, interp_linear
from panelcast.functions.stl import stl


def seasonal_fill(values: np.ndarray, period: int = 12, method: str = "linear",
                  s_window: int = 11) -> np.ndarray:
    """Fill NaN gaps: remove the season, fill by ``method``, restore the season.

    The season comes from robust STL of a provisional linear fill. Observed
    values are never changed. Series of up to two periods (or period 1) skip the
    seasonal steps. ``method`` is 'linear' (interpolation, flat ends) or 'ma'
    (exponentially weighted moving average of 4 neighbours per side).
    """
    v = np.asarray(values, dtype=float)
    obs = ~np.isnan(v)
    if obs.all() or not obs.any():
        return v.copy()
    fill = interp_linear if method == "linear" else fill_weighted_ma
    if period > 1 and len(v) > 2 * period:
        season = stl(interp_linear(v), period, s_window, robust=True)[0]
        out = fill(v - season) + season
    else:
        out = fill(v)
    out[obs] = v[obs]
    return out
