"""Whether past values of one series help to predict another, for all pairs of a panel."""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelcast.functions import var_math as vm
from panelcast.functions.stats import ols_residuals
from panelcast.operators.var import BY, _panel_matrix, key_schema
from panelcast.session import materialize, spread

NODES, WEIGHTS = np.polynomial.legendre.leggauss(200)
#: Buckets for each factor of ten of the p-values, and how many there are at most.
BUCKETS_PER_DIGIT, LAST_BUCKET = 50, 2000


def f_upper_tail(f: float, d1: int, d2: int) -> float:
    """P(F > f) with ``d1`` and ``d2`` degrees of freedom, both whole numbers.

    In the angle whose tangent squared is d2 / (d1 f), the density is a product of whole
    powers of sine and cosine, smooth enough for one Gauss-Legendre rule.
    """
    if not f > 0:
        return 1.0
    end = math.atan2(math.sqrt(d2), math.sqrt(d1 * f))
    angle = end * (NODES + 1) / 2
    scale = math.lgamma((d1 + d2) / 2) - math.lgamma(d1 / 2) - math.lgamma(d2 / 2)
    density = np.exp(scale + (d2 - 1) * np.log(np.sin(angle)) + (d1 - 1) * np.log(np.cos(angle)))
    return min(1.0, float(end * (WEIGHTS @ density)))


def pair_tests(panel: DataFrame, models: DataFrame, *, by: Sequence[str] = BY) -> DataFrame:
    """F test of every ordered pair (cause, effect): effect's equation with and without the lags of cause.

    ``models`` gives each panel's fitted order p, with constant and trend; panels without
    a model with status 'ok' have no rows.
    """
    by = list(by)

    def test(pdf: pd.DataFrame) -> pd.DataFrame:
        series, y, _ = _panel_matrix(pdf)
        p, k, rows = int(pdf["p"].iloc[0]), len(series), []
        x, targets, _, names = vm.design(y, p)
        spare = x.shape[0] - x.shape[1]
        rss = (ols_residuals(x, targets) ** 2).sum(axis=0)
        for cause in range(k):
            without = (ols_residuals(x[:, [r != cause for r, _ in names]], targets) ** 2).sum(axis=0)
            for effect in range(k):
                if effect != cause:
                    f = max(0.0, (without[effect] - rss[effect]) / p) / (rss[effect] / spare) if rss[effect] > 0 else math.inf
                    rows.append({**{c: pdf[c].iloc[0] for c in by}, "cause": series[cause], "effect": series[effect], "p": p,
                                 "f": f, "p_value": f_upper_tail(f, p, spare) if math.isfinite(f) else 0.0})
        return pd.DataFrame(rows)

    tagged = panel.join(models.where("status = 'ok'").select(*by, "p"), by)
    return spread(tagged, *by).groupBy(*by).applyInPandas(
        test, f"{key_schema(panel, by)}, cause string, effect string, p int, f double, p_value double")


def correct_for_tests(tests: DataFrame) -> DataFrame:
    """Add q_value, the smallest share of false findings at which a test would be one (Benjamini-Hochberg).

    Tests are ranked within buckets of similar p-values. The buckets' sizes and smallest
    values, one row each, carry the ranks and minima over, so no task sorts all tests.
    """
    digits = F.when(F.col("p_value") > 0, -F.log10("p_value") * BUCKETS_PER_DIGIT)
    bucket = F.least(F.floor(F.coalesce(digits, F.lit(LAST_BUCKET))), F.lit(LAST_BUCKET)).cast("int")
    tests = materialize(tests.withColumn("_bucket", bucket))
    # Higher buckets hold smaller p-values.
    smaller = Window.orderBy(F.desc("_bucket")).rowsBetween(Window.unboundedPreceding, -1)
    sizes = tests.groupBy("_bucket").agg(F.count("*").alias("size")).withColumn("_before", F.coalesce(F.sum("size").over(smaller), F.lit(0)))
    within, total = Window.partitionBy("_bucket").orderBy("p_value"), tests.count()
    upto = F.count("*").over(within.rangeBetween(Window.unboundedPreceding, Window.currentRow))
    raw = tests.join(sizes.drop("size"), "_bucket").withColumn("_raw", total * F.col("p_value") / (F.col("_before") + upto))
    larger = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    lowest = raw.groupBy("_bucket").agg(F.min("_raw").alias("_low")).select("_bucket", F.min("_low").over(larger).alias("_after"))
    own = F.min("_raw").over(within.rangeBetween(Window.currentRow, Window.unboundedFollowing))
    return raw.join(lowest, "_bucket").withColumn("q_value", F.least(own, F.col("_after"), F.lit(1.0))).select(
        *(c for c in tests.columns if c != "_bucket"), "q_value")
