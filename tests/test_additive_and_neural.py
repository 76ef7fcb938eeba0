"""Forecasters whose networks and simulated paths are rows; all series are made up for the tests."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelcast.operators import neural as nr
from panelcast.operators.additive import additive_forecast
from panelcast.operators.forecast import forecast_series
from test_models_spark import months


def test_training_follows_the_gradient():
    z = np.sin(np.arange(60) / 3)
    weights = nr.train(z, 4, 7)
    inner, outer, bias = nr.unpack(weights, 4)
    x = np.column_stack([*(z[4 - i:60 - i] for i in range(1, 5)), np.ones(56)])
    assert ((np.tanh(x @ inner) @ outer + bias - z[4:]) ** 2).mean() < 0.002
    # One network's next value is its own prediction from the last values, the newest first.
    assert nr.continue_series(z, 4, weights[None], 1) == pytest.approx(
        [np.tanh(np.array([*z[:-5:-1], 1.0]) @ inner) @ outer + bias])


def test_networks_continue_a_wave_and_odd_series_have_a_status(spark):
    wave = [float(100 + 20 * np.sin(i * np.pi / 6)) for i in range(96)]
    rows = [(1, "wave", d, v) for d, v in zip(months(96), wave)] + [(1, "flat", d, 3.0) for d in months(12)]
    rows += [(1, "short", d, 1.0) for d in months(3)] + [(2, "gap", d, None if i == 4 else 1.0 * i) for i, d in enumerate(months(9))]
    panel = spark.createDataFrame(rows, "court_id long, series string, ds date, value double")
    got = forecast_series(panel, ["neural_ar"], 12).collect()
    status = {(r.series, r.status) for r in got}
    assert status == {("wave", "ok"), ("flat", "ok"), ("short", "too_short"), ("gap", "missing_values")}
    ahead = {r.h: r.yhat for r in got if r.series == "wave"}
    assert [ahead[h] for h in range(1, 13)] == pytest.approx([100 + 20 * np.sin((95 + h) * np.pi / 6) for h in range(1, 13)], abs=4)
    assert min(r.ds for r in got if r.series == "wave") > max(months(96))
    assert all(r.yhat == pytest.approx(3, abs=0.1) for r in got if r.series == "flat")


def test_trend_and_season_are_found_and_bounds_widen(spark):
    rng, ds = np.random.default_rng(5), months(144)
    bend = lambda i: 50 + i + 2 * max(i - 60, 0)
    signal = [bend(i) + 10 * np.cos(2 * np.pi * (d - dt.date(1970, 1, 1)).days / 365.25) for i, d in enumerate(ds)]
    known = spark.createDataFrame([(1, "a", d, float(v + rng.normal(0, 2))) for d, v in zip(ds[:120], signal)]
                                  + [(2, "few", ds[0], 1.0), (2, "few", ds[1], None)],
                                  "court_id long, series string, ds date, y double")
    future = spark.createDataFrame([(c, s, d) for c, s in ((1, "a"), (2, "few")) for d in ds[120:]],
                                   "court_id long, series string, ds date")
    rows = sorted(additive_forecast(known, future).collect(), key=lambda r: (r.court_id, r.ds))
    one = [r for r in rows if r.court_id == 1]
    assert len(one) == 144 and [r.future for r in one] == [False] * 120 + [True] * 24
    assert np.sqrt(np.mean([(r.yhat - v) ** 2 for r, v in zip(one, signal)][:120])) < 2
    assert [r.yhat for r in one[120:]] == pytest.approx(signal[120:], rel=0.06)
    inside = np.mean([r.yhat_lower <= r.y <= r.yhat_upper for r in one[:120]])
    assert 0.7 < inside < 0.9
    width = [r.yhat_upper - r.yhat_lower for r in one]
    assert width[0] == pytest.approx(width[119]) and width[143] > 1.1 * width[121]
    assert all(r.yhat is None and r.yhat_lower is None for r in rows if r.court_id == 2)
    again = additive_forecast(known.repartition(3), future).where("court_id = 1 and future").agg(F.sum("yhat_upper")).first()[0]
    assert again == pytest.approx(sum(r.yhat_upper for r in one[120:]))
