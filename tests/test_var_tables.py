"""Tables of fitted vector autoregressions and forecasts on a small panel keyed by region, against direct formulas."""

import datetime as dt

import numpy as np
import pytest

from panelcast.functions import var_math as vm
from panelcast.operators import forecast as fo
from panelcast.operators import var
from panelcast.session import materialize

N = 60
SERIES = ["a", "b"]


@pytest.fixture(scope="module")
def values():
    rng = np.random.default_rng(4)
    y = np.zeros((N, 2))
    for i in range(1, N):
        y[i] = np.array([[0.5, 0.1], [0.2, 0.3]]) @ y[i - 1] + [1, 2] + rng.normal(size=2)
    return y


@pytest.fixture(scope="module")
def panel(spark, values):
    months = [dt.date(2000 + i // 12, i % 12 + 1, 1) for i in range(N)]
    rows = [("north", s, j, months[i], i + 1, float(values[i, j])) for i in range(N) for j, s in enumerate(SERIES)]
    return spark.createDataFrame(rows, "region string, series string, s_idx int, ds date, t int, value double")


@pytest.fixture(scope="module")
def models(panel):
    return materialize(var.fit_models(panel, [var.fixed(1)], by=["region"]))


@pytest.fixture(scope="module")
def direct(values):
    """Coefficients and residuals of order 1 with constant and trend by least squares."""
    x = np.column_stack([values[:-1], np.ones(N - 1), np.arange(2, N + 1)])
    coef = np.linalg.lstsq(x, values[1:], rcond=None)[0]
    return coef, values[1:] - x @ coef


def test_coefficients(models, direct):
    rows = var.coefficients(models, by=["region"]).collect()
    got = {(r.equation, r.regressor): r.estimate for r in rows}
    assert len(rows) == len(got) == 8
    for i, regressor in enumerate([*SERIES, "const", "trend"]):
        for j, equation in enumerate(SERIES):
            assert got[equation, regressor] == pytest.approx(direct[0][i, j])


def test_diagnostics_and_correlogram(models, direct):
    u = direct[1]
    cov = {(r.i, r.j): r.value for r in var.diagnostics(models, by=["region"]).where("kind = 'cov'").collect()}
    assert cov[1, 2] == pytest.approx(u[:, 0] @ u[:, 1] / (N - 1 - 4))
    acf = {(r.equation, r.lag): r for r in var.correlogram(models, by=["region"]).collect()}
    e = u[:, 1] - u[:, 1].mean()
    assert acf["b", 0].acf == pytest.approx(1) and acf["b", 0].pacf is None
    assert acf["b", 3].acf == pytest.approx(e[3:] @ e[:-3] / (e @ e))
    assert acf["b", 1].pacf == pytest.approx(acf["b", 1].acf)


def test_order_selection(panel, values):
    rows = {r.p: r for r in var.select_order_table(panel, [3], by=["region"]).collect()}
    for p, row in rows.items():
        x = np.column_stack([*(values[3 - i:N - i] for i in range(1, p + 1)), np.ones(N - 3), np.arange(4, N + 1)])
        u = values[3:] - x @ np.linalg.lstsq(x, values[3:], rcond=None)[0]
        assert row.aic == pytest.approx(np.log(np.linalg.det(u.T @ u / (N - 3))) + 2 * 2 * (2 * p + 2) / (N - 3))
    assert [p for p, r in rows.items() if r.best_aic] == [min(rows, key=lambda p: rows[p].aic)]


def test_responses_and_their_sums(models, direct):
    plain = var.impulse_responses(models, by=["region"])
    got = {(r.impulse, r.response, r.h): r.value for r in plain.collect()}
    summed = {(r.impulse, r.response, r.h): r.value for r in var.cumulate_responses(plain, by=["region"]).collect()}
    lag = direct[0][:2].T
    assert got["a", "b", 2] == pytest.approx((lag @ lag)[1, 0])
    assert summed["a", "b", 2] == pytest.approx((lag + lag @ lag)[1, 0])


def test_bootstrap_replicate_and_bands(panel, values, direct):
    boot = materialize(var.bootstrap_responses(panel, [var.fixed(1)], runs=7, blocks=3, by=["region"], irf_steps=2))
    rows = boot.collect()
    assert len(rows) == 7 * 3 * 4
    coef, u = direct
    centred = u - u.mean(axis=0)
    picks = np.random.default_rng(var.stable_seed(1, "north", "var_p1_both", 5)).integers(0, N - 1, N - 1)
    y = values.copy()
    for i in range(1, N):
        y[i] = np.r_[y[i - 1], 1, i + 1] @ coef + centred[picks[i - 1]]
    x = np.column_stack([y[:-1], np.ones(N - 1), np.arange(2, N + 1)])
    lag = np.linalg.lstsq(x, y[1:], rcond=None)[0][:2].T
    of_five = {(r.impulse, r.response, r.h): r for r in rows if r.replicate == 5}
    assert of_five["b", "a", 1].value == pytest.approx(lag[0, 1])
    assert of_five["b", "a", 2].cumulative == pytest.approx((lag + lag @ lag)[0, 1])
    band = var.response_bands(boot, by=["region"]).where("impulse = 'b' and response = 'a' and h = 1").first()
    all_values = [r.value for r in rows if (r.impulse, r.response, r.h) == ("b", "a", 1)]
    assert (band.runs, band.lower, band.upper) == (7, *map(pytest.approx, np.quantile(all_values, [0.025, 0.975])))


def test_a_series_is_forecast_by_its_own_method_and_best_form(panel, values):
    chosen = panel.selectExpr("region", "series", "ds", "value + 20 AS value", "if(series = 'a', 'ets', 'tbats') AS method")
    rows = fo.forecast_series(chosen, ["ets", "tbats"], 2, method_column="method", by=["region"]).collect()
    assert sorted((r.series, r.model, r.h) for r in rows) == [("a", "ets", 1), ("a", "ets", 2), ("b", "tbats", 1), ("b", "tbats", 2)]
    forms = [fit(values[:, 0] + 20, h=2) for fit in fo.candidates("ets").values()]
    best = min(forms, key=lambda form: form.criterion)
    assert {r.form for r in rows if r.series == "a"} == {best.label}
    assert [r.yhat for r in sorted(rows, key=lambda r: r.h) if r.series == "a"] == pytest.approx(best.yhat)


def test_bands_from_arrays_equal_those_from_rows(panel):
    options = dict(runs=9, blocks=2, by=["region"], irf_steps=3)
    specs = [var.fixed(2), var.threshold(2), var.mask((1, 3), p=3)]
    cells = materialize(var.bootstrap_responses(panel, specs, by_cell=True, **options))
    assert cells.count() == cells.select("region", "model", "impulse", "response", "h").distinct().count()
    rows = {tuple(r[:5]): r for r in var.response_bands(var.bootstrap_responses(panel, specs, **options), by=["region"]).collect()}
    bands = var.response_bands(cells, by=["region"]).collect()
    assert len(bands) == len(rows) == cells.count()
    for band in bands:
        want = rows[tuple(band[:5])]
        assert band.runs == want.runs == 9
        assert tuple(band[6:]) == pytest.approx(tuple(want[6:]), abs=1e-12)


def test_refits_of_many_problems_equal_single_fits():
    rng = np.random.default_rng(8)
    x, y = rng.normal(size=(4, 30, 5)), rng.normal(size=(4, 30, 3))
    x[2, :, 1] = x[2, :, 0]
    mask = np.array([[1, 1, 0, 1, 0], [1, 1, 0, 1, 0], [0, 0, 1, 1, 0]], dtype=bool)
    coef, ok = vm.refit(x, y, mask)
    assert ok.tolist() == [True, True, False, True] == [vm.Fit(a, b, mask).ok for a, b in zip(x, y)]
    assert coef == pytest.approx(np.stack([vm.Fit(a, b, mask).coef for a, b in zip(x[ok], y[ok])]))
