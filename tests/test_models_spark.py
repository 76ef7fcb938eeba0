"""Spark operators on small panels built here, checked against NumPy brute force."""

import datetime as dt
import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from panelcast.functions import forecasters as fc
from panelcast.functions import var_math as vm
from panelcast.functions.stats import acf_ccf
from panelcast.operators import correlate as cr
from panelcast.operators import decompose as dc
from panelcast.operators import forecast as fo
from panelcast.operators import var as vr

LABELS = ["Apelação Cível", "Agravo de Instrumento", "Embargos de Declaração", "Recurso Cível", "Agravo"]


def months(n, start=dt.date(2000, 1, 1)):
    out, y, m = [], start.year, start.month
    for _ in range(n):
        out.append(dt.date(y, m, 1))
        m += 1
        if m == 13:
            y, m = y + 1, 1
    return out


def simulated_panel(seed, n=192):
    """A stable VAR with terms at lags 1 and 12 plus a trend (made-up data for the test)."""
    rng = np.random.default_rng(seed)
    k = 5
    a1 = np.diag([0.4, 0.3, 0.35, 0.2, 0.25])
    a12 = np.diag([0.3, 0.25, 0.2, 0.3, 0.2])
    y = np.zeros((n, k))
    for t in range(n):
        y[t] = 100 + 0.5 * t + rng.normal(0, 5, k)
        if t >= 1:
            y[t] += a1 @ (y[t - 1] - 100 - 0.5 * (t - 1))
        if t >= 12:
            y[t] += a12 @ (y[t - 12] - 100 - 0.5 * (t - 12))
    return y


def long_rows(court, y, ds):
    rows = []
    for j, label in enumerate(LABELS[: y.shape[1]]):
        for t, d in enumerate(ds):
            rows.append((court, label, j, d, t + 1, float(y[t, j])))
    return rows


SCHEMA = "court_id long, series string, s_idx int, ds date, t int, value double"


@pytest.fixture(scope="module")
def panels(spark):
    ds = months(192)
    rows = long_rows(1, simulated_panel(1), ds) + long_rows(2, simulated_panel(2), ds)
    rows += long_rows(3, np.full((192, 5), 7.0), ds)          # constant panel
    rows += long_rows(4, simulated_panel(4, 10), ds[:10])      # only ten months
    return spark.createDataFrame(rows, SCHEMA)


def test_model_table_statuses_and_invariants(spark, panels):
    specs = [vr.fixed(1, "both"), vr.auto(3), vr.threshold(3), vr.mask((1, 12))]
    models = vr.fit_models(panels, specs).toPandas().set_index(["court_id", "model"])
    for court in (1, 2):
        for spec in specs:
            assert models.loc[(court, spec.model), "status"] == "ok"
    assert (models.loc[3, "status"] != "ok").all()
    # Ten months: an order-1 model still fits (9 rows, 7 regressors); longer orders do not.
    assert models.loc[(4, "var_p1_both"), "status"] == "ok"
    assert models.loc[(4, "auto_3"), "status"] == "too_short"
    assert models.loc[(4, "mask_1_12"), "status"] == "too_short"
    pruned = models.loc[(1, "threshold_3")]
    tv = np.array([np.array(r, dtype=float) for r in pruned["t_value"]])
    kept = np.array([np.array(r, dtype=bool) for r in pruned["kept"]])
    assert (np.abs(tv[kept]) >= 1.65).all()


def test_panels_are_independent(spark, panels):
    spec = [vr.fixed(1, "both")]
    both = vr.fit_models(panels.repartition(7), spec).where("court_id = 1").collect()[0]
    alone = vr.fit_models(panels.where("court_id = 1"), spec).collect()[0]
    assert np.allclose(np.array(both.coef), np.array(alone.coef))
    y = simulated_panel(1)
    x, yy, _, _ = vm.design(y, 1, "both")
    assert np.allclose(np.array(alone.coef), vm.Fit(x, yy).coef)


def test_cross_correlation_matches_numpy(spark):
    rng = np.random.default_rng(3)
    ds = months(60)
    x, y = rng.normal(size=60), rng.normal(size=60)
    rows = [(1, "a", d, float(v)) for d, v in zip(ds, x)] + [(1, "b", d, float(v)) for d, v in zip(ds, y)]
    panel = spark.createDataFrame(rows, "court_id long, series string, ds date, value double")
    got = cr.cross_correlation(panel).where("series_x = 'a'").orderBy("lag").toPandas()
    max_lag = math.floor(10 * math.log10(60 / 2))
    assert list(got.lag) == list(range(-max_lag, max_lag + 1))
    assert np.allclose(got.ccf, acf_ccf(x, y, max_lag))
    back = cr.cross_correlation(panel).where("series_x = 'b'").orderBy("lag").toPandas()
    assert np.allclose(back.ccf.to_numpy()[::-1], got.ccf.to_numpy())


def classical_brute(v, period=12):
    n = len(v)
    filt = np.r_[0.5, np.ones(period - 1), 0.5] / period
    trend = np.full(n, np.nan)
    for i in range(period // 2, n - period // 2):
        trend[i] = np.dot(filt, v[i - period // 2:i + period // 2 + 1])
    detr = v - trend
    fig = np.array([np.nanmean(detr[j::period]) for j in range(period)])
    fig -= fig.mean()
    seasonal = np.resize(fig, n)
    return trend, seasonal, v - trend - seasonal


def test_classical_decompose_matches_brute_force(spark):
    rng = np.random.default_rng(8)
    ds = months(40)
    v = 50 + np.arange(40) + 5 * np.sin(np.arange(40)) + rng.normal(0, 1, 40)
    panel = spark.createDataFrame([(1, "a", d, float(x)) for d, x in zip(ds, v)],
                                  "court_id long, series string, ds date, value double")
    got = dc.classical_decompose(panel).where("type = 'additive'").orderBy("ds").toPandas()
    trend, seasonal, rem = classical_brute(v)
    assert np.allclose(got.trend.to_numpy(dtype=float), trend, equal_nan=True)
    assert np.allclose(got.seasonal, seasonal)
    assert np.allclose(got.remainder.to_numpy(dtype=float), rem, equal_nan=True)
    mult = dc.classical_decompose(panel).where("type = 'multiplicative'").orderBy("ds").toPandas()
    fig = np.array([np.nanmean((v / trend)[j::12]) for j in range(12)])
    fig = fig / fig.mean()
    seasonal_m = np.resize(fig, 40)
    assert np.allclose(mult.seasonal, seasonal_m)
    assert np.allclose(mult.remainder.to_numpy(dtype=float), v / (trend * seasonal_m), equal_nan=True)


def test_imputation_keeps_observed_values(spark):
    ds = months(48)
    v = [float(100 + 10 * math.sin(i)) for i in range(48)]
    rows = [(1, "a", d, i + 1, None if i in (5, 20, 21) else x) for i, (d, x) in enumerate(zip(ds, v))]
    reg = spark.createDataFrame(rows, "court_id long, series string, ds date, t int, value double")
    out = dc.impute_seasonal(reg, "linear").orderBy("t").toPandas()
    assert out.imputed.sum() == 3 and out.value.notna().all()
    keep = ~out.imputed
    assert np.allclose(out.value[keep], np.array(v)[keep.to_numpy()])


def test_forecasters_beat_the_mean_on_a_trend(spark):
    rng = np.random.default_rng(2)
    ds = months(120)
    y = 200 + 4 * np.arange(120) + rng.normal(0, 6, 120)
    panel = spark.createDataFrame([(1, "a", d, float(v)) for d, v in zip(ds[:96], y[:96])],
                                  "court_id long, series string, ds date, value double")
    fc = fo.forecast_series(panel, ["ets", "arima", "tbats"], 24).toPandas()
    naive = np.mean(np.abs(y[96:] - y[:96].mean()))
    for model, g in fc.groupby("model"):
        g = g.sort_values("h")
        assert list(g.ds) == ds[96:]
        assert np.mean(np.abs(g.yhat.to_numpy() - y[96:])) < naive / 3, model


def test_degenerate_series_do_not_fail_the_job(spark):
    ds = months(30)
    rows = [(1, "empty_values", d, i + 1, None) for i, d in enumerate(ds)]           # all NULL
    rows += [(1, "short", d, i + 1, float(i)) for i, d in enumerate(ds[:2])]         # two points
    rows += [(1, "constant", d, i + 1, 5.0) for i, d in enumerate(ds)]               # constant
    rows += [(1, "one_gap", d, i + 1, None if i == 3 else float(i % 12)) for i, d in enumerate(ds)]
    reg = spark.createDataFrame(rows, "court_id long, series string, ds date, t int, value double")
    filled = dc.impute_seasonal(reg, "ma").toPandas().set_index(["series", "t"])
    assert filled.loc["empty_values"].value.isna().all()
    assert not filled.loc["one_gap"].value.isna().any()
    panel = reg.select("court_id", "series", "ds", "value")
    stl_rows = dc.stl_decompose(panel).toPandas()
    assert set(stl_rows.series) == {"constant"}
    hp = dc.hp_filter(panel.where("value IS NOT NULL")).toPandas()
    short = hp[hp.series == "short"]
    assert np.allclose(short.trend, short.value)
    adf = cr.adf_test(panel).toPandas().set_index("series")
    assert adf.loc["short"].statistic is None or np.isnan(adf.loc["short"].statistic)
    empty = spark.createDataFrame([], "court_id long, series string, ds date, value double")
    assert dc.hp_filter(empty).count() == 0
    assert fo.forecast_series(empty, ["ets"], 3).count() == 0


def test_series_without_a_fit_have_a_status_row(spark, monkeypatch):
    rows = [(1, "short", d, 5.0) for d in months(3)] + [(1, "long", d, 5.0 + i % 3) for i, d in enumerate(months(30))]
    panel = spark.createDataFrame(rows + [(1, "failing", d, -1.0) for d in months(30)],
                                  "court_id long, series string, ds date, value double")
    refuse = lambda y, h: None if y[0] < 0 else fc.fit_ets(y, "A", "N", h=h)
    monkeypatch.setattr(fo, "candidates", lambda method: {f"{method}:1": refuse, f"{method}:2": lambda y, h: None})
    got = [(r.series, r.model, r.h, r.status, r.yhat is None) for r in fo.forecast_series(panel, ["ets", "arima"], 2).collect()]
    want = [(s, m, None, status, True) for s, status in (("short", "too_short"), ("failing", "no_fit")) for m in ("ets", "arima")]
    assert sorted(map(str, got)) == sorted(map(str, want + [("long", m, h, "ok", False) for m in ("ets", "arima") for h in (1, 2)]))


def test_best_forecast_lists_series_that_no_method_scored(spark, monkeypatch):
    from panelcast.plans import forecasts
    rows = [(1, "total", d, 5.0) for d in months(5)] + [(2, "total", d, 5.0 + i % 3) for i, d in enumerate(months(30))]
    panel = spark.createDataFrame(rows, "court_id long, series string, ds date, value double")
    monkeypatch.setattr(forecasts, "filled_totals", lambda *_: panel)
    monkeypatch.setattr(fo, "METHODS", ("ets",))
    got = forecasts.forecast_best(spark, "").collect()
    assert [(r.status, r.h) for r in got if r.court_id == 1] == [("no_holdout_score", None)]
    assert sorted(r.h for r in got if r.court_id == 2 and r.status == "ok") == list(range(1, 25))


def test_seeded_methods_repeat_exactly(spark):
    rng = np.random.default_rng(9)
    ds = months(80)
    y = 100 + np.cumsum(rng.normal(0, 3, 80))
    panel = spark.createDataFrame([(1, "a", d, float(v)) for d, v in zip(ds, y)],
                                  "court_id long, series string, ds date, value double")
    a = fo.forecast_series(panel, ["neural_ar"], 6).orderBy("h").toPandas()
    b = fo.forecast_series(panel.repartition(5), ["neural_ar"], 6).orderBy("h").toPandas()
    assert np.array_equal(a.yhat.to_numpy(), b.yhat.to_numpy())


def test_subset_regression_matches_numpy(spark):
    from itertools import combinations
    from panelcast.operators import regression as rg
    rng = np.random.default_rng(12)
    n = 60
    x = rng.normal(size=(n, 4))
    y = 1 + 2 * x[:, 0] - 3 * x[:, 2]
    names = ["A", "B", "C", "D"]
    # Made-up predictors; the target is an exact linear function of A and C.
    rows = [(1, float(y[i]), [float(v) for v in x[i]], names) for i in range(n)]
    wide = spark.createDataFrame(rows, "court_id long, y double, x array<double>, names array<string>")
    fits = rg.subset_fits(rg.moments(wide, 4), 4, block=5).toPandas()
    assert fits.groupby("k").size().to_dict() == {1: 4, 2: 6, 3: 4, 4: 1}
    best_pair = fits[(fits.k == 2) & (fits["rank"] == 1)].iloc[0]
    assert list(best_pair.predictors) == ["A", "C"] and best_pair.r2 == pytest.approx(1.0)
    for _, r in fits.iterrows():
        idx = [names.index(p) for p in r.predictors]
        xm = np.column_stack([np.ones(n), x[:, idx]])
        beta, *_ = np.linalg.lstsq(xm, y, rcond=None)
        r2 = 1 - np.sum((y - xm @ beta) ** 2) / np.sum((y - y.mean()) ** 2)
        assert r.r2 == pytest.approx(r2, abs=1e-9)
        assert r.adj_r2 == pytest.approx(1 - (1 - r2) * (n - 1) / (n - len(idx) - 1), abs=1e-9)


def brute_pairs(rows):
    """Per ordered pair of series, the common-date values, by direct enumeration."""
    by_series = {}
    for court, series, ds, v in rows:
        if v is not None:
            by_series.setdefault((court, series), {})[ds] = v
    out = {}
    for (c1, a), xa in by_series.items():
        for (c2, b), xb in by_series.items():
            if c1 == c2 and a != b:
                common = sorted(set(xa) & set(xb))
                out[(c1, a, b)] = (np.array([xa[d] for d in common]), np.array([xb[d] for d in common]))
    return out


def test_block_moments_match_direct_statistics(spark):
    rng = np.random.default_rng(7)
    days = [dt.date(2001, 1, 1) + dt.timedelta(days=3 * i) for i in range(400)]
    rows = []
    for d in days:
        rows.append((1, "a", d, float(rng.integers(0, 1000))))
        rows.append((1, "b", d, None if rng.random() < 0.2 else 1e6 + rng.random()))
        if d.year == 2002:
            rows.append((1, "c", d, 5.0))           # constant wherever it is present
    rows += [(1, "lonely", dt.date(1990, 1, 1), 3.0),  # shares no date with the others
             (2, "a", days[0], 1.0), (2, "b", days[0], 2.0), (2, "a", days[1], 2.0), (2, "b", days[1], 2.0)]
    panel = spark.createDataFrame(rows, "court_id bigint, series string, ds date, value double")
    want = brute_pairs(rows)
    summary = {(r.court_id, r.series_x, r.series_y): r
               for r in cr.pairwise_summary(panel).collect()}
    assert set(summary) == set(want)
    for key, (x, y) in want.items():
        got = summary[key]
        assert got.n == len(x)
        if len(x) < 2:
            assert got.cov is None and got.corr is None
            continue
        assert got.cov == pytest.approx(np.cov(x, y)[0, 1], rel=1e-9, abs=1e-9)
        if np.ptp(x) == 0 or np.ptp(y) == 0:
            assert got.corr is None
        else:
            assert got.corr == pytest.approx(np.corrcoef(x, y)[0, 1], rel=1e-9)
    tests = {(r.court_id, r.series_x, r.series_y): r for r in cr.pearson_test(panel).collect()}
    x, y = want[(1, "a", "b")]
    slope, intercept = np.polyfit(x, y, 1)
    got = tests[(1, "a", "b")]
    assert got.r == pytest.approx(np.corrcoef(x, y)[0, 1], rel=1e-9)
    assert got.slope == pytest.approx(slope, rel=1e-6, abs=1e-12)
    assert got.intercept == pytest.approx(intercept, rel=1e-9)
    assert tests[(1, "a", "c")].r is None and tests[(2, "a", "b")].r is None
    # Short blocks split every series over many groups; the sums must not change.
    small = {(r.court_id, r.series_x, r.series_y): (r.n, r.sxy) for r in cr.pair_moments(panel, block_days=30).collect()}
    large = {(r.court_id, r.series_x, r.series_y): (r.n, r.sxy) for r in cr.pair_moments(panel).collect()}
    assert small.keys() == large.keys()
    for k in small:
        assert small[k][0] == large[k][0] and small[k][1] == pytest.approx(large[k][1], rel=1e-9, abs=1e-6)


def test_pairs_of_many_series_equal_numpy_in_tiles(spark):
    rng = np.random.default_rng(3)
    ds, names = months(40), [f"s{i:03d}" for i in range(57)]
    values = rng.integers(0, 500, (40, 57)).astype(float)
    values[rng.random((40, 57)) < 0.1] = np.nan
    values[:30, :9] = np.nan                                  # the first tile is silent in the early blocks
    rows = [(1, s, d, None if np.isnan(v) else float(v)) for d, line in zip(ds, values) for s, v in zip(names, line)]
    panel = spark.createDataFrame(rows, "court_id long, series string, ds date, value double")
    got = cr.pair_moments(panel, block_days=300, tile_series=8).toPandas()
    assert len(got) == 57 * 56
    for r in got.itertuples():
        x, y = values[:, names.index(r.series_x)], values[:, names.index(r.series_y)]
        both = ~np.isnan(x) & ~np.isnan(y)
        x, y = x[both] - r.cx, y[both] - r.cy
        assert [r.n, r.sx, r.sy, r.sxx, r.syy, r.sxy] == [both.sum(), x.sum(), y.sum(), x @ x, y @ y, x @ y]


def test_cross_correlation_on_gaps_nulls_constants_and_single_dates(spark):
    ds = months(30)
    rows = [(1, "a", d, float(i % 7)) for i, d in enumerate(ds)]
    rows += [(1, "b", d, None if i % 5 == 0 else float(i * i % 11)) for i, d in enumerate(ds) if i % 3]
    rows += [(1, "c", d, 4.0) for d in ds[:10]]                      # constant
    rows += [(2, "a", ds[0], 1.0), (2, "b", ds[0], 2.0), (2, "b", ds[1], 3.0)]  # one shared date
    panel = spark.createDataFrame(rows, "court_id long, series string, ds date, value double")
    got = cr.cross_correlation(panel).toPandas()
    values = {}
    for court, s, d, v in rows:
        if v is not None:
            values.setdefault((court, s), {})[d] = v
    expected = 0
    for (c1, a), xa in values.items():
        for (c2, b), xb in values.items():
            if c1 != c2 or a == b:
                continue
            common = sorted(set(xa) & set(xb))
            n = len(common)
            part = got[(got.court_id == c1) & (got.series_x == a) & (got.series_y == b)].sort_values("lag")
            max_lag = math.floor(10 * math.log10(n / 2))
            if max_lag < 0:
                assert part.empty
                continue
            want = acf_ccf([xa[d] for d in common], [xb[d] for d in common], max_lag)
            lags = [k for k in range(-max_lag, max_lag + 1) if abs(k) < n]
            assert list(part.lag) == lags and (part.n == n).all()
            assert np.allclose(part.ccf.to_numpy(dtype=float), want[[k + max_lag for k in lags]], equal_nan=True)
            expected += len(lags)
    assert len(got) == expected
    assert got[got.series_y == "c"].ccf.isna().all()
    assert got[got.court_id == 2].empty


def test_pair_statistics_never_join_rows_on_the_date(spark):
    rows = [(1, s, d, float(i)) for i, d in enumerate(months(24)) for s in ("a", "b", "c")]
    panel = spark.createDataFrame(rows, "court_id long, series string, ds date, value double")
    for job in (cr.pairwise_summary, cr.pearson_test, cr.cross_correlation):
        plan = job(panel)._jdf.queryExecution().optimizedPlan().toString()
        joins = [line for line in plan.splitlines() if "Join" in line]
        assert not any("ds#" in line for line in joins), job.__name__


def test_short_panels_keep_the_models_that_fit(spark):
    ds = months(60)
    panel = spark.createDataFrame(long_rows(1, simulated_panel(5, 60), ds), SCHEMA)
    picked = vr.select_order_table(panel, (12,)).where("best_aic").first().p
    specs = [*vr.COMPARED]
    fitted = vr.fit_models(panel, specs)
    models = fitted.toPandas().set_index("model")
    assert models.loc["plain_12", "status"] == "ok" and models.loc["plain_12", "p"] == picked
    assert (models.loc[["mask_1_3_6_12", "mask_1_3_6", "mask_1_3"], "status"] == "ok").all()
    # 48 rows can't estimate the residual covariance of the full order-12 design, so there are no bounds.
    assert all(np.isnan(np.array(half, dtype=float)).all() for half in models.loc["mask_1_3", "fc_half"])
    assert all(np.isfinite(np.array(yhat, dtype=float)).all() for yhat in models.loc["mask_1_3", "fc_yhat"])


def test_models_take_any_panel_key(spark, panels):
    one = panels.where("court_id = 1")
    by_region = one.withColumn("region", F.lit("Sul")).drop("court_id")
    a = vr.fit_models(one, [vr.auto(3)]).first()
    b = vr.fit_models(by_region, [vr.auto(3)], by=("region",)).first()
    assert b.region == "Sul" and a.coef == b.coef
    assert vr.select_order_table(by_region, (3,), by=("region",)).count() == 3


def test_pruning_goes_on_after_an_equation_is_empty():
    rng = np.random.default_rng(0)
    x = rng.normal(size=(40, 3))
    yy = np.column_stack([np.zeros(40), 3 * x[:, 1] + 0.01 * rng.normal(size=40)])
    mask, status = vm.prune_by_threshold(x, yy)
    assert status == "empty_equation" and not mask[0].any() and mask[1, 1]


def test_pairs_without_common_dates_and_perfect_correlation(spark):
    ds = months(12)
    rows = [(1, "a", d, float(i)) for i, d in enumerate(ds[:6])] + [(1, "b", d, 2.0 * i) for i, d in enumerate(ds[:6])]
    rows += [(1, "c", d, float(i)) for i, d in enumerate(ds[6:])]
    panel = spark.createDataFrame(rows, "court_id long, series string, ds date, value double")
    got = {(r.series_x, r.series_y): r for r in cr.pearson_test(panel).collect()}
    assert len(got) == 6 and got["a", "c"].n == 0 and got["a", "c"].r is None
    assert got["a", "b"].r == pytest.approx(1) and got["a", "b"].p_value == pytest.approx(0, abs=1e-9)
    assert [cr.cube_root(n) for n in (0, 7, 8, 63, 64, 124, 125, 216)] == [0, 1, 2, 3, 4, 4, 5, 6]
