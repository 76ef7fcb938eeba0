"""Numerical helpers against hand-worked cases and dense direct solves."""

import math

import numpy as np
import pytest

from panelcast.functions import var_math as vm
from panelcast.functions.seasonal import seasonal_fill
from panelcast.functions.stats import (acf_ccf, fill_weighted_ma, hp_trend, interp_linear, pacf_from_acf,
                                       t_two_sided_p)
from panelcast.functions.stl import stl
from panelcast.operators.correlate import adf_statistic

A = [10, 12, 11, 15, 14, 18, 17, 21, 19, 24, 22, 27]
B = [5, 7, 6, 6, 9, 8, 11, 9, 13, 12, 12, 15]


def test_t_p_value():
    assert t_two_sided_p(2.0, 10) == pytest.approx(0.0733880347707, rel=1e-9)
    assert t_two_sided_p(0.0, 5) == pytest.approx(1.0)


def test_hp_matches_dense_solve_and_fixture():
    assert hp_trend(np.array([1, 3, 2, 5, 4, 6.0]), 1600) == pytest.approx(
        [1.285686, 2.171487, 3.057109, 3.942891, 4.828513, 5.714314], abs=1e-6)
    rng = np.random.default_rng(0)
    for n in (3, 4, 5, 30):
        y = rng.normal(size=n)
        d = np.diff(np.eye(n), 2, axis=0)
        assert hp_trend(y, 1600) == pytest.approx(np.linalg.solve(np.eye(n) + 1600 * d.T @ d, y))
    line = np.arange(10.0) * 3 + 1
    assert hp_trend(line) == pytest.approx(line)
    assert hp_trend(np.array([4.0, 7.0])) == pytest.approx([4.0, 7.0])


def test_fills():
    assert fill_weighted_ma(np.array([2, 4, np.nan, 8, 16.0]))[2] == pytest.approx(7.0)
    assert interp_linear(np.array([np.nan, 2, np.nan, np.nan, 8, np.nan])) == pytest.approx([2, 2, 4, 6, 8, 8])


def test_seasonal_fill_keeps_observed_values():
    rng = np.random.default_rng(3)
    t = np.arange(120)
    y = 50 + 0.3 * t + 8 * np.sin(2 * np.pi * t / 12) + rng.normal(0, 1, 120)
    gappy = y.copy()
    gappy[[5, 6, 40, 77]] = np.nan
    for method in ("linear", "ma"):
        out = seasonal_fill(gappy, 12, method)
        obs = ~np.isnan(gappy)
        assert np.array_equal(out[obs], y[obs])
        assert not np.isnan(out).any()
        assert np.max(np.abs(out[~obs] - y[~obs])) < 6


def test_stl_components_add_up_and_find_the_season():
    rng = np.random.default_rng(1)
    t = np.arange(216)
    season = 10 * np.sin(2 * np.pi * t / 12)
    y = 100 + 0.5 * t + season + rng.normal(0, 1, 216)
    for robust in (False, True):
        s, tr, r = stl(y, 12, 12, robust=robust)
        assert s + tr + r == pytest.approx(y)
        assert np.corrcoef(s, season)[0, 1] > 0.98
        assert np.std(r) < 2


def test_ccf_fixture_and_symmetry():
    x = np.array([0, 0, 1, 0, 0.0])
    y = np.array([0, 1, 0, 0, 0.0])
    assert acf_ccf(x, y, 1) == pytest.approx([-0.30, -0.25, 0.95])
    assert acf_ccf(x, y, 1) == pytest.approx(acf_ccf(y, x, 1)[::-1])
    assert np.isnan(acf_ccf(np.ones(5), y, 1)).all()


def test_pacf_of_ar1():
    acf = np.array([1.0, 0.5, 0.25, 0.125])
    assert pacf_from_acf(acf) == pytest.approx([0.5, 0.0, 0.0], abs=1e-12)


def test_var_fixture():
    y = np.column_stack([A, B]).astype(float)
    x, yy, t, names = vm.design(y, 1, "both")
    assert list(t) == list(range(2, 13))
    fit = vm.Fit(x, yy)
    assert fit.coef[0] == pytest.approx([-1.036503, -0.010391, 15.648293, 2.838535], abs=1e-6)
    assert fit.coef[1] == pytest.approx([0.095620, -0.622415, 5.549042, 1.174788], abs=1e-6)
    ll, aic, bic = vm.criteria(fit.resid, 8)
    assert (ll, aic, bic) == pytest.approx((-20.447447, 56.894895, 60.078057), abs=1e-6)
    sigma_u = fit.resid.T @ fit.resid / (11 - 4)
    yhat, half = vm.forecast(y, fit.coef, 1, "both", 1, sigma_u)
    assert yhat[0] == pytest.approx([24.407794, 14.066811], abs=1e-6)
    assert half[0] == pytest.approx([1.142274, 2.136699], abs=1e-6)


def test_impulse_response_fixture():
    phi = vm.phi_matrices([np.array([[0.5, 0.1], [0.2, 0.3]])], 2, 2)
    assert [p[1, 0] for p in phi] == pytest.approx([0.0, 0.2, 0.16])
    assert np.cumsum([p[1, 0] for p in phi]) == pytest.approx([0.0, 0.2, 0.36])


def test_var_recovers_simulated_coefficients():
    rng = np.random.default_rng(7)
    a1 = np.array([[0.5, 0.1], [0.2, 0.3]])
    n = 2000
    y = np.zeros((n, 2))
    for i in range(1, n):
        y[i] = a1 @ y[i - 1] + np.array([1.0, 2.0]) + rng.normal(0, 1, 2)
    x, yy, _, _ = vm.design(y, 1, "both")
    fit = vm.Fit(x, yy)
    assert fit.coef[:, :2] == pytest.approx(a1, abs=0.06)
    crit = vm.select_order(y, 4, "both")
    assert vm.best_order(crit, 1) == 1
    roots = vm.companion_roots(vm.lag_matrices(fit.coef, 2, 1), 2)
    assert (roots < 1).all()


def test_threshold_pruning_keeps_only_strong_terms():
    rng = np.random.default_rng(11)
    y = rng.normal(size=(150, 3)).cumsum(axis=0)
    x, yy, _, _ = vm.design(y, 3, "both")
    keep, status = vm.prune_by_threshold(x, yy, 1.65)
    assert status == "ok"
    fit = vm.Fit(x, yy, keep)
    kept_t = np.abs(fit.tval[keep])
    assert (kept_t >= 1.65).all()


def test_seasonal_dummies_are_centred():
    block = vm.seasonal_dummy_block(np.arange(1, 25), 12)
    assert block.shape == (24, 11)
    assert block[0, 0] == pytest.approx(1 - 1 / 12)
    assert block[11] == pytest.approx(np.full(11, -1 / 12))


def test_adf_rejects_for_stationary_and_not_for_random_walk():
    rng = np.random.default_rng(5)
    noise = rng.normal(size=216)
    k, stat, p = adf_statistic(noise)
    assert k == 5 and p == pytest.approx(0.01)
    walk = noise.cumsum()
    _, stat_w, p_w = adf_statistic(walk)
    assert p_w > 0.1 and math.isfinite(stat_w)


def test_constant_series_with_rounding_noise_has_no_correlation():
    from panelcast.functions.stats import acf_ccf
    x = 0.1 + 1e-16 * np.arange(40)
    assert np.isnan(acf_ccf(x, np.sin(np.arange(40)), 5)).all()


def test_arima_order_does_not_depend_on_scale():
    from panelcast.functions import forecasters as fc
    rng = np.random.default_rng(3)
    e = rng.normal(size=400)
    y = np.zeros(400)
    for t in range(1, 400):
        y[t] = 0.7 * y[t - 1] + e[t]
    scores = {s: [fc.fit_arma(y * s, p, 0, False)[0] for p in range(6)] for s in (0.01, 1, 100)}
    assert {int(np.argmin(v)) for v in scores.values()} == {int(np.argmin(scores[1]))}
    assert int(np.argmin(scores[1])) in (1, 2)


def test_smoothing_bounds_match_a_simulation():
    from panelcast.functions import forecasters as fc
    alpha, beta, h = 0.4, 0.2, 12
    rng = np.random.default_rng(0)
    y = 50 + 2 * np.arange(80) + rng.normal(size=80)
    _, sd = fc.ets_forecast_path(y, "A", "A", (alpha, beta, 1.0, 50.0, 2.0), h)
    level, slope, last = np.zeros(40_000), np.zeros(40_000), None
    for _ in range(h):
        e = rng.normal(size=40_000)
        last = level + slope + e
        level, slope = level + slope + alpha * e, slope + beta * e
    assert sd[-1] / sd[0] == pytest.approx(last.std(), rel=0.03)
