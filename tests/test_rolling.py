"""Merged factors, backtests and specification tables against separate fits; panels are made up for the tests."""

import datetime as dt

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from panelcast.functions import var_math as vm
from panelcast.operators import rolling as rl
from panelcast.operators import var as vr
from panelcast.plans import models as md
from test_models_spark import LABELS, SCHEMA, long_rows, months, simulated_panel

COUNTS = "court_id long, series string, ds date, value double"


@pytest.mark.parametrize("deterministic, season", [("both", 7), ("both", None), ("none", None)])
def test_criteria_and_fits_from_merged_blocks_equal_direct_ones(deterministic, season):
    y, lag_max = simulated_panel(3, 400), 6
    whole = vm.Reduced(y[:lag_max], lag_max, deterministic, season)
    for first in range(lag_max, 400, 37):
        part = vm.Reduced(y[:lag_max], lag_max, deterministic, season)
        rows = part.block(y[first - lag_max:first + 37], first - lag_max + 1)
        part.merge(rows, len(rows))
        whole.merge(part.factor, part.rows)
    np.testing.assert_allclose(whole.criteria(), vm.select_order(y, lag_max, deterministic, season), rtol=1e-9)
    for p in (1, 3, 6):
        x, yy, _, _ = vm.design(y, p, deterministic, season)
        a, b, n_obs = whole.system(p)
        direct, merged = vm.Fit(x, yy), vm.Fit(a, b, n_obs=n_obs)
        for name in ("coef", "se", "tval", "pval"):
            np.testing.assert_allclose(getattr(merged, name), getattr(direct, name), rtol=1e-6, atol=1e-9)
        assert (vm.prune_by_threshold(a, b, 1.65, n_obs)[0] == vm.prune_by_threshold(x, yy, 1.65)[0]).all()


def test_blocks_of_days_give_the_orders_and_terms_of_whole_panels(spark):
    panels = {1: simulated_panel(1, 300), 2: simulated_panel(2, 97), 3: simulated_panel(3, 8)}
    days = [dt.date(2001, 1, 1) + dt.timedelta(i) for i in range(300)]
    panel = spark.createDataFrame([row for c, y in panels.items() for row in long_rows(c, y, days[:len(y)])], SCHEMA).repartition(5)
    factors = rl.block_factors(panel, 4, "none", block_rows=32)
    assert factors.groupBy("court_id").count().orderBy("court_id").collect() == [(1, 10), (2, 4), (3, 1)]
    got = rl.select_order_by_blocks(panel, 4, season=7).toPandas().set_index(["court_id", "p"]).sort_index()
    want = vr.select_order_table(panel.where("court_id < 3"), (4,), season=7).toPandas().set_index(["court_id", "p"]).sort_index()
    pd.testing.assert_frame_equal(got.loc[[1, 2]], want, rtol=1e-9)
    terms = rl.fit_by_blocks(panel, 10).toPandas()
    for court in (1, 2):
        y = panels[court]
        p = vm.best_order(vm.select_order(y, 10, "none"), 3)
        x, yy, _, names = vm.design(y, p, "none")
        for version, mask in (("plain", None), ("pruned", vm.prune_by_threshold(x, yy)[0])):
            fit, rows = vm.Fit(x, yy, mask), terms[(terms.court_id == court) & (terms.version == version)]
            found = {(r.equation, r.regressor, r.lag): (r.estimate, r.t_value) for r in rows.itertuples()}
            expected = {(LABELS[i], LABELS[names[j][0]], names[j][1]): (fit.coef[i, j], fit.tval[i, j])
                        for i, j in zip(*np.nonzero(fit.mask))}
            assert set(rows.p) == {p} and found.keys() == expected.keys()
            np.testing.assert_allclose([found[k] for k in expected], list(expected.values()), rtol=1e-6, atol=1e-9)
    assert terms[terms.court_id == 3][["version", "status"]].values.tolist() == [["plain", "failed"], ["pruned", "failed"]]


def test_every_origin_equals_a_separate_fit(spark):
    y, ds = simulated_panel(5, 190), months(190)
    # The second panel has two equal series, so no model fits it; the third ends before the first origin.
    twin = np.column_stack([y[:, :4], y[:, 3]])
    panel = spark.createDataFrame(long_rows(1, y, ds) + long_rows(2, twin, ds) + long_rows(3, y[:100], ds[:100]), SCHEMA).repartition(4)
    origins = rl.year_end_origins(panel, 12, 120)
    assert {(r.court_id, r.origin.year, r.n) for r in origins.collect()} == {
        (c, 2000 + i - 1, 12 * i) for c in (1, 2) for i in range(10, 16)}
    got = rl.backtest_forecasts(origins, vr.COMPARED, 12, 24).toPandas()
    assert set(got.court_id) == {1} and len(got) == 6 * 5 * 24 * 5
    for n in range(120, 190, 12):
        separate = vr.forecasts(vr.fit_models(panel.where((F.col("court_id") == 1) & (F.col("t") <= n)), vr.COMPARED)).toPandas()
        both = got[got.origin == dt.date(2000 + n // 12 - 1, 12, 31)].merge(separate, on=["model", "series", "h", "ds"])
        assert len(both) == 5 * 24 * 5
        np.testing.assert_allclose(both.yhat_x, both.yhat_y, rtol=1e-8)
    observed = panel.where("court_id = 1 and t != 130").select("court_id", "series", "ds", "value")
    errors = rl.errors_by_horizon(rl.backtest_forecasts(origins, vr.COMPARED, 12, 24), observed).toPandas()
    first = errors[errors.h == 10]
    assert set(first.n_origins) == {5} and set(first.n) == {25}
    joined = got.merge(observed.toPandas(), on=["court_id", "series", "ds"])
    joined = joined[(joined.h == 10) & (joined.model == "plain_12")]
    assert first[first.model == "plain_12"].mae.item() == pytest.approx(abs(joined.value - joined.yhat).mean())


def test_each_panel_gets_its_own_specification(spark):
    ds = months(150)
    panel = spark.createDataFrame(long_rows(1, simulated_panel(1, 150), ds) + long_rows(2, simulated_panel(2, 150), ds)
                                  + long_rows(3, simulated_panel(3, 150), ds), SCHEMA)
    chosen = spark.createDataFrame([(1, "threshold_12"), (2, "mask_1_3")], "court_id long, model string").join(
        vr.spec_table(spark, vr.COMPARED), "model")
    columns = ["court_id", "model", "aic", "p", "status"]
    got = vr.fit_models(panel, chosen).select(columns).orderBy("court_id").collect()
    every = {(r.court_id, r.model): r for r in vr.fit_models(panel, vr.COMPARED).select(columns).collect()}
    assert got == [every[1, "threshold_12"], every[2, "mask_1_3"]]


def test_a_table_of_terms_restricts_like_a_set_of_lags(spark):
    panel = spark.createDataFrame(long_rows(1, simulated_panel(1, 150), months(150)), SCHEMA)
    lagged = [(1, "terms", e, r, lag) for e in LABELS for r in LABELS for lag in (1, 3)]
    fixed = [(1, "terms", e, r, 0) for e in LABELS for r in ("const", "trend")]
    terms = spark.createDataFrame(lagged + fixed, "court_id long, model string, equation string, regressor string, lag int")
    by_terms = vr.coefficients(vr.fit_models(panel, vr.term_specs(terms, 12))).drop("model").toPandas()
    by_lags = vr.coefficients(vr.fit_models(panel, [vr.mask((1, 3))])).drop("model").toPandas()
    keys = ["equation", "regressor", "lag"]
    pd.testing.assert_frame_equal(by_terms.sort_values(keys, ignore_index=True), by_lags.sort_values(keys, ignore_index=True))


def test_daily_panel_covers_all_days_of_its_series(spark):
    day = lambda i: dt.date(2020, 1, 1) + dt.timedelta(i)
    rows = [(1, "a", day(i), 5.0 + i % 7) for i in range(40) if i != 17] + [(1, "b", day(i), 2.0) for i in (50, 52)]
    chosen = spark.createDataFrame([(1, "a", 0), (1, "b", 1)], "court_id long, series string, s_idx int")
    got = md.daily_var_panel(spark.createDataFrame(rows, COUNTS), chosen).toPandas().pivot(index="t", columns="series", values="value")
    assert got.index.tolist() == list(range(1, 54))
    assert got["a"][18] == pytest.approx(8.0, abs=0.5) and (got["a"][40:] == 0).all()
    assert (got["b"][:50] == 0).all() and got["b"][50:].tolist() == [2, 2, 2]
