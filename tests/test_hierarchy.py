"""Forecasts that add up, against least squares over the whole tree; the trees are made up for the tests."""

import datetime as dt

import numpy as np
import pytest

from panelcast.operators import hierarchy as hr

SCHEMA = "region string, court_id long, series string, ds date, value double"
KEYS = ["region", "court_id", "series"]


def test_coherent_values_are_the_nearest_that_add_up(spark):
    rng = np.random.default_rng(3)
    leaves = [("N", 1, "a"), ("N", 1, "b"), ("N", 2, "a"), ("S", 3, "a"), ("S", 3, "b"), ("S", 3, "c"), ("Z", 4, "a")]
    nodes = sorted({leaf[:d] for leaf in leaves for d in range(4)}, key=lambda n: (len(n), n))
    sums = np.array([[leaf[:len(node)] == node for leaf in leaves] for node in nodes], float)
    rows, want = [], {}
    for ds in (dt.date(2016, 1, 1), dt.date(2016, 2, 1)):
        base = rng.normal(100, 30, len(nodes))
        fitted = sums @ np.linalg.lstsq(sums, base, rcond=None)[0]
        for node, b, y in zip(nodes, base, fitted):
            key = (*node, *[None] * (3 - len(node)))
            rows.append((len(node), *key, ds, float(b)))
            want[len(node), *key, ds] = y
    got = hr.make_coherent(spark.createDataFrame(rows, "depth int, region string, court_id long, series string, ds date, base double"), KEYS)
    got = {tuple(r)[:5]: r.yhat for r in got.collect()}
    assert got.keys() == want.keys()
    assert all(got[k] == pytest.approx(want[k]) for k in want)


def test_trend_and_season_are_continued(spark):
    month = lambda i: dt.date(2000 + i // 12, i % 12 + 1, 1)
    value = lambda i: 50 + 0.5 * i + 10 * (i % 12 == 3)
    rows = [("N", 1, "a", month(i), value(i)) for i in range(60) if i % 7] + [("N", 1, "b", month(8), 4.0)]
    nodes = hr.sum_levels(spark.createDataFrame(rows, SCHEMA), KEYS)
    assert nodes.groupBy("depth").count().orderBy("depth").collect() == [(0, 51), (1, 51), (2, 51), (3, 52)]
    got = hr.trend_and_season(nodes.where("depth = 3").drop("depth"), KEYS, "2005-01-01", 24).collect()
    assert len(got) == 48
    for r in got:
        i = (r.ds.year - 2000) * 12 + r.ds.month - 1
        assert r.base == pytest.approx(value(i) if r.series == "a" else 4.0)
