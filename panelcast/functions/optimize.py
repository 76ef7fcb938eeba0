"""A bounded Nelder-Mead minimizer, and fits that run side by side (NumPy only).

A fit is a generator. Where it needs the errors of its model over the whole series, it
yields a question ``(solve, *arguments)`` and is sent the answer. ``solve`` takes the
questions of many fits at once, so that one loop over the dates serves all of them.
"""

from __future__ import annotations

from collections.abc import Callable, Generator, Iterable
from functools import wraps

import numpy as np


def side_by_side(fits: Iterable[Generator]) -> list:
    """The results of all ``fits``, in their order; None for those that fail numerically."""
    waiting = [(i, fit, None) for i, fit in enumerate(fits)]
    results = [None] * len(waiting)
    while waiting:
        asked: dict[Callable, list] = {}
        for i, fit, answer in waiting:
            try:
                solve, *question = fit.send(answer)
                asked.setdefault(solve, []).append((i, fit, question))
            except StopIteration as end:
                results[i] = end.value
            except (np.linalg.LinAlgError, ValueError, OverflowError, FloatingPointError):
                pass
        waiting = [(i, fit, answer) for solve, those in asked.items()
                   for (i, fit, _), answer in zip(those, solve([question for *_, question in those]))]
    return results


def alone(steps: Callable[..., Generator]) -> Callable:
    """A fit written as a generator, as a plain function; its ``steps`` are the generator function."""
    @wraps(steps)
    def fit(*args, **options):
        return side_by_side([steps(*args, **options)])[0]

    fit.steps = steps
    return fit


def nelder_mead(f, x0, step=0.1, max_iter: int = 400, tol: float = 1e-8):
    """Steps that minimize ``f``, a generator function, from ``x0``; they return ``(x, f(x))``.

    Non-finite values count as +inf.
    """
    x0 = np.asarray(x0, dtype=float)
    n = len(x0)

    def val(x):
        v = yield from f(x)
        return v if np.isfinite(v) else np.inf

    simplex = [x0]
    for i in range(n):
        x = x0.copy()
        x[i] = x[i] + (step if x[i] == 0 else step * max(abs(x[i]), 1e-3) * 10 if abs(x[i]) < 1 else step * x[i])
        simplex.append(x)
    values = []
    for x in simplex:
        values.append((yield from val(x)))
    simplex, values = np.array(simplex), np.array(values)
    for _ in range(max_iter):
        order = np.argsort(values)
        simplex, values = simplex[order], values[order]
        if np.isfinite(values[0]) and abs(values[-1] - values[0]) <= tol * (abs(values[0]) + tol):
            break
        centroid = np.add.reduce(simplex[:-1]) / n
        xr = centroid + (centroid - simplex[-1])
        fr = yield from val(xr)
        if fr < values[0]:
            xe = centroid + 2 * (centroid - simplex[-1])
            fe = yield from val(xe)
            simplex[-1], values[-1] = (xe, fe) if fe < fr else (xr, fr)
        elif fr < values[-2]:
            simplex[-1], values[-1] = xr, fr
        else:
            xc = centroid + 0.5 * (simplex[-1] - centroid)
            fc = yield from val(xc)
            if fc < values[-1]:
                simplex[-1], values[-1] = xc, fc
            else:
                simplex[1:] = simplex[0] + 0.5 * (simplex[1:] - simplex[0])
                for i in range(1, n + 1):
                    values[i] = yield from val(simplex[i])
    best = int(np.argmin(values))
    return simplex[best], float(values[best])
