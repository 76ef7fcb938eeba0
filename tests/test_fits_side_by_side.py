"""Fits that run side by side give what each gives alone, in as many loops over the dates as the longest search needs."""

from functools import partial

import numpy as np
import pytest

from panelcast.functions import forecasters as fc


def wandering(seed, n):
    rng = np.random.default_rng(seed)
    return 300 + np.cumsum(rng.normal(0, 4, n)) + rng.normal(0, 8, n)


def loops(monkeypatch, name, tasks):
    """The forecasts of ``tasks`` and how often they called the function ``name``."""
    calls, solve = [], getattr(fc, name)
    with monkeypatch.context() as patch:
        patch.setattr(fc, name, lambda questions: calls.append(len(questions)) or solve(questions))
        return fc.fit_together(tasks), len(calls)


def check(monkeypatch, name, forms):
    tasks = [(form, wandering(seed, n), 3) for seed, n in enumerate((60, 60, 48, 37)) for form in forms]
    together, shared = loops(monkeypatch, name, tasks)
    alone = [loops(monkeypatch, name, [task]) for task in tasks]
    assert shared == max(count for _, count in alone)
    for got, ((want,), _) in zip(together, alone):
        assert got.label == want.label and got.criterion == pytest.approx(want.criterion, rel=1e-12)
        assert got.yhat == pytest.approx(want.yhat, rel=1e-12) and got.upper95 == pytest.approx(want.upper95, rel=1e-12)


def test_arima_orders_share_their_loops(monkeypatch):
    check(monkeypatch, "_arma_errors", [partial(fc.fit_arima_order, p=p, q=q) for p, q in ((0, 1), (2, 0), (1, 2), (3, 1))])


def test_a_failing_fit_leaves_the_others_alone():
    order = partial(fc.fit_arima_order, p=1, q=1)
    good, bad = wandering(1, 40), np.full(40, np.inf)
    with np.errstate(invalid="ignore"):
        first, failed, short = fc.fit_together([(order, good, 2), (order, bad, 2), (order, good[:4], 2)])
    assert failed is None and short is None
    assert first.yhat == pytest.approx(order(good, h=2).yhat, rel=1e-12)


def test_stationary_means_all_roots_outside_the_circle():
    rng = np.random.default_rng(4)
    for ar in rng.uniform(-1.2, 1.2, (300, 3)):
        assert fc._stationary(ar) == bool((np.abs(np.roots([*-ar[::-1], 1.0])) > 1 + 1e-6).all())
    assert fc._stationary([]) and not fc._stationary([1.0]) and not fc._stationary([np.nan])


def test_smoothing_forms_share_their_loops(monkeypatch):
    forms = [partial(fc.fit_tbats, lam=lam, trend=trend) for lam, trend in ((0.0, "N"), (1.0, "A"), (0.5, "Ad"))]
    check(monkeypatch, "_ets_errors", forms + [partial(fc.fit_ets, error="M", trend="Ad"), partial(fc.fit_ets, error="A", trend="A")])
    many = [(_, "M" if i % 2 else "A", trend, 0.4, 0.1, 0.9, 250.0, -8.0 * i) for i, (_, trend) in
            enumerate((wandering(i, 30), trend) for i in range(3) for trend in ("N", "A", "Ad"))]
    for question, (fitted, err) in zip(many, fc._ets_errors(many)):
        want = fc._ets_filter(*question)
        assert (err is None) == (want[1] is None)
        assert err is None or (np.array_equal(fitted, want[0]) and np.array_equal(err, want[1]))
