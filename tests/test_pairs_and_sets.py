"""Best term sets and causality tests against brute force; regressions and panels are made up for the tests."""

import itertools
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelcast.functions import var_math as vm
from panelcast.functions.stats import t_two_sided_p
from panelcast.operators import causality as ca
from panelcast.operators import var as vr
from panelcast.operators.subsets import best_sets
from test_models_spark import LABELS, SCHEMA, long_rows, months, simulated_panel


def test_best_sets_equal_all_sets(spark):
    rng, rows, want = np.random.default_rng(2), [], {}
    for key in range(12):
        n, free = 60 + key, 9
        x = np.column_stack([np.ones(n), np.arange(n), rng.normal(size=(n, free)) + rng.normal(size=(n, 1)) * (key % 3)])
        y = x[:, 2:] @ (rng.normal(size=free) * rng.integers(0, 2, free) * 0.4) + rng.normal(size=n)
        scores = []
        for size in range(free + 1):
            for chosen in itertools.combinations(range(free), size):
                a = x[:, [0, 1, *(c + 2 for c in chosen)]]
                rss = ((y - a @ np.linalg.lstsq(a, y, rcond=None)[0]) ** 2).sum()
                scores.append((n * math.log(rss / n) + (2 + size) * math.log(n), list(chosen)))
        want[key] = min(scores)
        rows.append((key, np.linalg.qr(np.column_stack([x, y]), mode="r").tolist(), 2, n))
    systems = spark.createDataFrame(rows, "id int, factor array<array<double>>, forced int, n_obs int")
    got = {r.id: (r.bic, r.kept) for r in best_sets(systems, ["id"]).collect()}
    assert {k: v[1] for k, v in got.items()} == {k: v[1] for k, v in want.items()}
    assert all(got[k][0] == pytest.approx(want[k][0]) for k in want)


def test_f_tail_equals_known_values():
    for t, df in ((0.3, 7), (2.5, 30), (9.0, 118)):
        assert ca.f_upper_tail(t * t, 1, df) == pytest.approx(t_two_sided_p(t, df), rel=1e-9)
    # With two degrees of freedom above, the tail is a power.
    for f, df in ((0.01, 5), (3.0, 40), (50.0, 118)):
        assert ca.f_upper_tail(f, 2, df) == pytest.approx((1 + 2 * f / df) ** (-df / 2), rel=1e-9)
    assert ca.f_upper_tail(0.0, 3, 9) == 1


def test_causes_are_found_and_corrected(spark):
    y = simulated_panel(4, 180)
    y[1:, 2] += 3 * (y[:-1, 0] - y[:-1, 0].mean())
    panel = spark.createDataFrame(long_rows(1, y, months(180)) + long_rows(2, y[:14], months(14)), SCHEMA)
    tests = ca.correct_for_tests(ca.pair_tests(panel, vr.fit_models(panel, [vr.fixed(2)]).where("court_id = 1")))
    rows = {(r.cause, r.effect): r for r in tests.collect()}
    assert len(rows) == 20 and min(rows, key=lambda k: rows[k].p_value) == (LABELS[0], LABELS[2])
    x, yy, _, names = vm.design(y, 2)
    rss = [((yy[:, 3] - a @ np.linalg.lstsq(a, yy[:, 3], rcond=None)[0]) ** 2).sum() for a in (x, x[:, [r != 1 for r, _ in names]])]
    assert rows[LABELS[1], LABELS[3]].f == pytest.approx((rss[1] - rss[0]) / 2 / (rss[0] / (178 - 12)))


def test_corrected_values_equal_their_definition(spark):
    p = [0.0, 0.0, 1e-300, 1.0, 1.0, *np.random.default_rng(1).random(200) ** 4, 0.5, 0.5]
    got = ca.correct_for_tests(spark.createDataFrame([(float(v),) for v in p], "p_value double").repartition(3)).collect()
    assert len(got) == len(p)
    for r in got:
        assert r.q_value == pytest.approx(min(len(p) * v / sum(u <= v for u in p) for v in p if v >= r.p_value))
    empty = spark.createDataFrame([], "p_value double")
    assert ca.correct_for_tests(empty).count() == 0
