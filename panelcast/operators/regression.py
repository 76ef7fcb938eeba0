"""Best-subset regression of a target on a panel's series.

Spark aggregates the means and population covariances of the target and the
predictors per panel in one pass (Welford-style accumulators, numerically
stable); only that small moment matrix reaches Python, where subsets are solved
in blocks that spread over the cluster. The work over rows is a single hash
aggregate, however many rows feed it.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelcast.session import spread

BY = ("court_id",)


def moments(wide: DataFrame, k: int, *, by: Sequence[str] = BY) -> DataFrame:
    """Count, means and covariances of ``y`` and ``x[0..k-1]`` per panel, plus the predictor names."""
    z = [F.col("y")] + [F.col("x")[i] for i in range(k)]
    aggs = [F.count(F.lit(1)).alias("n"), F.first("names").alias("names")]
    aggs += [F.avg(z[i]).alias(f"m{i}") for i in range(k + 1)]
    aggs += [F.covar_pop(z[i], z[j]).alias(f"c{i}_{j}") for i in range(k + 1) for j in range(i, k + 1)]
    return wide.groupBy(*by).agg(*aggs)


def subset_fits(mom: DataFrame, k: int, *, by: Sequence[str] = BY, tol: float = 1e-10,
                block: int = 1024) -> DataFrame:
    """R squared and adjusted R squared of every non-empty subset of the ``k`` predictors.

    A subset is a number whose bits name its predictors; each group solves ``block`` of them.
    """
    by = list(by)
    key_schema = ", ".join(f"{c} {mom.schema[c].dataType.simpleString()}" for c in by)
    schema = f"{key_schema}, k int, predictors array<string>, n int, r2 double, adj_r2 double"

    def solve(pdf: pd.DataFrame) -> pd.DataFrame:
        r = pdf.iloc[0]
        n = int(r["n"])
        names = list(r["names"])
        cov = np.zeros((k + 1, k + 1))
        for i in range(k + 1):
            for j in range(i, k + 1):
                cov[i, j] = cov[j, i] = r[f"c{i}_{j}"] if pd.notna(r[f"c{i}_{j}"]) else np.nan
        out = []
        first = int(r["block"]) * block
        for subset in range(max(first, 1), min(first + block, 1 << k)):
            combo = [c for c in range(k) if subset >> c & 1]
            size = len(combo)
            idx = [c + 1 for c in combo]
            sxx = cov[np.ix_(idx, idx)]
            sxy = cov[idx, 0]
            syy = cov[0, 0]
            r2 = adj = None
            ok = n > size + 1 and np.isfinite(sxx).all() and syy > 0
            if ok:
                scale = np.sqrt(np.abs(np.diag(sxx)))
                if (scale > 0).all():
                    corr = sxx / np.outer(scale, scale)
                    if np.linalg.cond(corr) < 1 / tol:
                        beta = np.linalg.solve(sxx, sxy)
                        r2 = float(sxy @ beta / syy)
                        adj = 1 - (1 - r2) * (n - 1) / (n - size - 1)
            row = {c: r[c] for c in by}
            row.update(k=size, predictors=sorted(names[c] for c in combo), n=n, r2=r2, adj_r2=adj)
            out.append(row)
        return pd.DataFrame(out)

    blocks = mom.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(((1 << k) - 1) // block))))
    fits = spread(blocks, *by, "block").groupBy(*by, "block").applyInPandas(solve, schema)
    fitted = F.col("r2").isNotNull()
    w = Window.partitionBy(*by, "k", fitted).orderBy(F.desc("r2"), F.asc("predictors"))
    return fits.withColumn("rank", F.when(fitted, F.row_number().over(w)).cast("int"))
