"""Relationships between the series of a panel: lagged cross-correlation,
correlation tests, pairwise moments and unit-root tests.

Correlations, covariances and regression lines need, per ordered pair of
series, only six sums over the dates both series share. They are computed as
matrix products over blocks of consecutive dates and tiles of series
(:func:`pair_moments`), so a block emits one row per pair rather than one row per
pair and date, and Spark adds the blocks up. The lagged cross-correlation, which needs the aligned
values themselves, works on one panel's dates-by-series matrix at a time.
No step builds a row per pair and date.
"""

from __future__ import annotations

from collections.abc import Sequence

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelcast.functions.stats import Z_975, acf_ccf, ols, t_two_sided_p
from panelcast.session import spread

BY = ("court_id",)


MOMENTS = ["n", "sx", "sy", "sxx", "syy", "sxy"]


def pair_moments(panel: DataFrame, *, by: Sequence[str] = BY, block_days: int = 4 * 366, tile_series: int = 256) -> DataFrame:
    """Sums over common dates for every ordered pair of distinct series.

    Returns ``(by, series_x, series_y, n, sx, sy, sxx, syy, sxy, cx, cy)``: for
    the ``n`` dates on which both series have a non-null value, the sums of
    ``x - cx``, ``y - cy``, their squares and their product, where ``cx`` and
    ``cy`` are each series' first observed value. Shifting by a value of the
    series keeps the sums well conditioned, keeps integer counts exact, and
    makes the sums of a series that is constant on the common dates exactly
    zero. Pairs without a common date have no row.

    The panel is cut into blocks of ``block_days`` consecutive days, and the
    series of each ``by`` into tiles of ``tile_series``. Every two tiles of a
    block are one group, whose matrix products give the sums of all pairs
    between them at once; Spark adds up the blocks. No group holds more than
    two tiles, however many series a panel has. Each pair is worked out once
    and then given in both orders.
    """
    by = list(by)
    observed = panel.where(F.col("value").isNotNull()).select(*by, "series", "ds", F.col("value").cast("double"))
    of_panel = Window.partitionBy(*by)
    names = (observed.groupBy(*by, "series").agg(F.min_by("value", "ds").alias("c"))
             .withColumn("_tile", F.floor((F.row_number().over(of_panel.orderBy("series")) - 1) / tile_series))
             .withColumn("_last", F.max("_tile").over(of_panel)))
    day = F.datediff("ds", F.lit("1970-01-01"))
    tiled = (observed.join(names, by + ["series"])
             .select(*by, "series", "c", (F.col("value") - F.col("c")).alias("v"), day.alias("_day"),
                     F.floor(day / block_days).alias("_block"), "_tile",
                     F.explode(F.sequence(F.lit(0).cast("long"), "_last")).alias("_other"))
             .withColumn("_a", F.least("_tile", "_other")).withColumn("_b", F.greatest("_tile", "_other")).drop("_other"))
    key_fields = [f for f in panel.schema.fields if f.name in by]
    schema = T.StructType(key_fields + [
        T.StructField("series_x", T.StringType()), T.StructField("series_y", T.StringType()),
        *[T.StructField(m, T.DoubleType()) for m in MOMENTS],
        T.StructField("cx", T.DoubleType()), T.StructField("cy", T.DoubleType())])

    def products(pdf: pd.DataFrame) -> pd.DataFrame:
        series = pdf[["_tile", "series", "c"]].drop_duplicates("series").sort_values(["_tile", "series"])
        column = pd.Index(series["series"]).get_indexer(pdf["series"])
        days, row = np.unique(pdf["_day"], return_inverse=True)
        x, mask = np.zeros((2, len(days), len(series)))
        x[row, column], mask[row, column] = pdf["v"], 1.0
        a, b = (np.flatnonzero(series["_tile"] == pdf[side].iloc[0]) for side in ("_a", "_b"))
        xa, ma, xb, mb = x[:, a], mask[:, a], x[:, b], mask[:, b]
        sums = {"n": ma.T @ mb, "sx": xa.T @ mb, "sy": ma.T @ xb, "sxx": (xa * xa).T @ mb, "syy": ma.T @ (xb * xb),
                "sxy": xa.T @ xb}
        i, j = np.nonzero((sums["n"] > 0) & (a[:, None] < b))
        name, shift = series["series"].to_numpy(dtype=object), series["c"].to_numpy(dtype=float)
        out = pd.DataFrame({"series_x": name[a[i]], "series_y": name[b[j]], **{m: sums[m][i, j] for m in MOMENTS},
                            "cx": shift[a[i]], "cy": shift[b[j]]})
        for k in by:
            out.insert(0, k, pdf[k].iloc[0])
        return out[schema.fieldNames()]

    group = [*by, "_block", "_a", "_b"]
    once = (spread(tiled, *group).groupBy(*group).applyInPandas(products, schema).groupBy(*by, "series_x", "series_y")
            .agg(*[F.sum(m).alias(m) for m in MOMENTS], F.first("cx").alias("cx"), F.first("cy").alias("cy")))
    columns = ["series_x", "series_y", *MOMENTS, "cx", "cy"]
    swapped = ["series_y", "series_x", "n", "sy", "sx", "syy", "sxx", "sxy", "cy", "cx"]
    return once.select(*by, F.inline(F.array(F.struct(*columns),
                                             F.struct(*[F.col(c).alias(name) for c, name in zip(swapped, columns)]))))


def comoments(moments: DataFrame) -> DataFrame:
    """Add centred sums ``cxx``, ``cyy`` and ``cxy`` and the common-date means ``mx`` and ``my``."""
    n = F.col("n")
    return (moments
            .withColumn("cxx", F.col("sxx") - F.col("sx") * F.col("sx") / n)
            .withColumn("cyy", F.col("syy") - F.col("sy") * F.col("sy") / n)
            .withColumn("cxy", F.col("sxy") - F.col("sx") * F.col("sy") / n)
            .withColumn("mx", F.col("cx") + F.col("sx") / n)
            .withColumn("my", F.col("cy") + F.col("sy") / n))


def cross_correlation(panel: DataFrame, *, by: Sequence[str] = BY) -> DataFrame:
    """Lagged cross-correlation of every ordered pair on its common dates.

    r(k) = sum_t (x[t+k] - mean x)(y[t] - mean y) / sqrt(Sxx Syy), with means and
    sums of squares over the n dates where both series have a value, t the
    position among those dates, and k = -L..L, L = floor(10 log10(n/2)),
    keeping lags shorter than n; a single common date gives no row. ``band`` is 1.96 / sqrt(n); ``ccf`` is NULL
    when either series is constant on the common dates.

    Each group is one panel (say, a court's aligned top series), whose size is
    bounded by its calendar times its series; the panel becomes a
    dates-by-series matrix and every pair's lags are computed from it, so only
    result rows leave the group.
    """
    by = list(by)
    key_fields = [f for f in panel.schema.fields if f.name in by]
    schema = T.StructType(key_fields + [
        T.StructField("series_x", T.StringType()), T.StructField("series_y", T.StringType()),
        T.StructField("lag", T.IntegerType()), T.StructField("ccf", T.DoubleType()),
        T.StructField("band", T.DoubleType()), T.StructField("n", T.IntegerType())])

    def lags_of_panel(pdf: pd.DataFrame) -> pd.DataFrame:
        wide = pdf.pivot_table(index="ds", columns="series", values="value", aggfunc="first").sort_index()
        names = sorted(wide.columns)
        parts = []
        for a in names:
            for b in names:
                if a == b:
                    continue
                both = wide[[a, b]].dropna()
                n = len(both)
                if n == 0:
                    continue
                max_lag = math.floor(10 * math.log10(n / 2))
                if max_lag < 0:
                    continue
                lags = np.arange(-max_lag, max_lag + 1)
                r = acf_ccf(both[a].to_numpy(), both[b].to_numpy(), max_lag)
                keep = np.abs(lags) < n
                parts.append(pd.DataFrame({"series_x": a, "series_y": b, "lag": lags[keep].astype("int32"),
                                           "ccf": r[keep], "band": 1.96 / math.sqrt(n), "n": np.int32(n)}))
        if not parts:
            return pd.DataFrame({f.name: pd.Series(dtype=object) for f in schema.fields})
        out = pd.concat(parts, ignore_index=True)
        for k in reversed(by):
            out.insert(0, k, pdf[k].iloc[0])
        return out[schema.fieldNames()]

    rows = panel.where(F.col("value").isNotNull()).select(*by, "series", "ds", F.col("value").cast("double"))
    result = spread(rows, *by).groupBy(*by).applyInPandas(lags_of_panel, schema)
    return nan_to_null(result, ["ccf"])


@F.pandas_udf(T.DoubleType())
def t_p_value(t: pd.Series, df: pd.Series) -> pd.Series:
    """Two-sided Student t p-value, vectorized over an Arrow batch."""
    return pd.Series([t_two_sided_p(a, b) if pd.notna(a) and pd.notna(b) else np.nan
                      for a, b in zip(t.to_numpy(dtype=float, na_value=np.nan), df.to_numpy(dtype=float, na_value=np.nan))])


def ordered_pairs(panel: DataFrame, by: Sequence[str]) -> DataFrame:
    """Every ordered pair of distinct series of each panel."""
    names = panel.select(*by, "series").distinct()
    return (names.select(*by, F.col("series").alias("series_x"))
            .join(names.select(*by, F.col("series").alias("series_y")), list(by))
            .where(F.col("series_x") != F.col("series_y")))


def pearson_test(panel: DataFrame, *, by: Sequence[str] = BY) -> DataFrame:
    """Pearson correlation test and least-squares line of y on x for every ordered pair.

    Pairs with under four common dates or a constant series have NULL statistics;
    a perfect correlation has an infinite t and p-value 0.
    """
    by = list(by)
    pk = by + ["series_x", "series_y"]
    stats = (ordered_pairs(panel, by).join(comoments(pair_moments(panel, by=by)), pk, "left")
             .withColumn("n", F.coalesce(F.col("n"), F.lit(0))))
    ok = (F.col("n") >= 4) & (F.col("cxx") > 0) & (F.col("cyy") > 0)
    r = F.col("cxy") / F.sqrt(F.col("cxx") * F.col("cyy"))
    r = F.when(ok, F.greatest(F.lit(-1.0), F.least(F.lit(1.0), r)))
    t = F.when(F.abs("r") == 1, F.col("r") * F.lit(float("inf"))).otherwise(
        F.col("r") * F.sqrt(F.try_divide(F.col("n") - 2.0, 1.0 - F.col("r") * F.col("r"))))
    half = F.try_divide(F.lit(Z_975), F.sqrt(F.col("n") - 3.0))
    slope = F.col("cxy") / F.col("cxx")
    return (stats.withColumn("n", F.col("n").cast("int"))
            .withColumn("r", r)
            .withColumn("t", t)
            .withColumn("df", F.when(ok, F.col("n") - 2).cast("int"))
            .withColumn("p_value", F.when(ok, F.when(F.abs("r") == 1, 0.0).otherwise(t_p_value(F.col("t"), F.col("df")))))
            .withColumn("ci_low", F.tanh(F.atanh("r") - half))
            .withColumn("ci_high", F.tanh(F.atanh("r") + half))
            .select(*pk, "n", "r", "t", "df", "p_value", "ci_low", "ci_high",
                    F.when(ok, slope).alias("slope"), F.when(ok, F.col("my") - slope * F.col("mx")).alias("intercept")))


def pairwise_summary(panel: DataFrame, *, by: Sequence[str] = BY) -> DataFrame:
    """Count, sample covariance and correlation of every ordered pair of series.

    Pairs without a common date keep a row with n = 0 and NULL statistics.
    """
    by = list(by)
    pk = by + ["series_x", "series_y"]
    all_pairs = ordered_pairs(panel, by)
    stats = comoments(pair_moments(panel, by=by))
    ok = F.col("n") >= 2
    return (all_pairs.join(stats, pk, "left")
            .select(*pk, F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"),
                    F.when(ok, F.col("cxy") / (F.col("n") - 1)).alias("cov"),
                    F.when(ok & (F.col("cxx") > 0) & (F.col("cyy") > 0),
                           F.col("cxy") / F.sqrt(F.col("cxx") * F.col("cyy"))).alias("corr")))


# Critical values of the Dickey-Fuller test for the model with constant and trend
# (Fuller 1976, Table 8.5.2): rows are sample sizes, columns the tail probabilities.
DF_TREND_SIZES = [25, 50, 100, 250, 500, 100000]
DF_TREND_PROBS = [0.01, 0.025, 0.05, 0.10, 0.90, 0.95, 0.975, 0.99]
DF_TREND_TABLE = [
    [-4.38, -3.95, -3.60, -3.24, -1.14, -0.80, -0.50, -0.15],
    [-4.15, -3.80, -3.50, -3.18, -1.19, -0.87, -0.58, -0.24],
    [-4.04, -3.73, -3.45, -3.15, -1.22, -0.90, -0.62, -0.28],
    [-3.99, -3.69, -3.43, -3.13, -1.23, -0.92, -0.64, -0.31],
    [-3.98, -3.68, -3.42, -3.13, -1.24, -0.93, -0.65, -0.32],
    [-3.96, -3.66, -3.41, -3.12, -1.25, -0.94, -0.66, -0.33],
]


def cube_root(n: int) -> int:
    """The largest whole number whose cube is at most ``n``."""
    k = round(max(n, 0) ** (1 / 3))
    return k - 1 if k**3 > max(n, 0) else k


def adf_statistic(y: np.ndarray):
    """Augmented Dickey-Fuller test with constant and trend.

    Returns ``(lag_order, statistic, p_value)``; the statistic is NaN when the
    regression cannot be fitted. The p-value interpolates the critical values
    linearly in sample size and in the statistic, clipped to [0.01, 0.99].
    """
    y = np.asarray(y, dtype=float)
    n = len(y)
    k = cube_root(n - 1)
    dy = np.diff(y)
    m = len(dy)
    rows = range(k, m)
    if len(rows) == 0:
        return k, float("nan"), float("nan")
    target = np.array([dy[i] for i in rows])
    cols = [np.ones(len(target)), np.array([i + 1.0 for i in rows]), np.array([y[i] for i in rows])]
    for j in range(1, k + 1):
        cols.append(np.array([dy[i - j] for i in rows]))
    fit = ols(np.column_stack(cols), target)
    if fit is None:
        return k, float("nan"), float("nan")
    coef, se, _, _ = fit
    stat = float(coef[2] / se[2]) if se[2] > 0 else float("nan")
    if not np.isfinite(stat):
        return k, float("nan"), float("nan")
    table = np.array(DF_TREND_TABLE)
    crit = np.array([np.interp(m, DF_TREND_SIZES, table[:, j]) for j in range(table.shape[1])])
    p = float(np.interp(stat, crit, DF_TREND_PROBS))
    return k, stat, min(max(p, 0.01), 0.99)


def adf_test(panel: DataFrame, *, by: Sequence[str] = BY) -> DataFrame:
    """Unit-root test of every series over its rows in ``ds`` order."""
    keys = list(by) + ["series"]
    key_schema = ", ".join(f"{k} {panel.schema[k].dataType.simpleString()}" for k in keys)
    schema = f"{key_schema}, n int, lag_order int, statistic double, p_value double"

    def test(pdf: pd.DataFrame) -> pd.DataFrame:
        y = pdf.sort_values("ds")["value"].to_numpy(dtype=float, na_value=np.nan)
        if np.isnan(y).any():
            k, stat, p = cube_root(len(y) - 1), float("nan"), float("nan")
        else:
            k, stat, p = adf_statistic(y)
        row = {c: pdf[c].iloc[0] for c in keys}
        row.update(n=len(y), lag_order=k, statistic=stat, p_value=p)
        return pd.DataFrame([row])

    return spread(panel.select(*keys, "ds", "value"), *keys).groupBy(*keys).applyInPandas(test, schema)


def nan_to_null(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Turn NaN into NULL at an operator boundary."""
    return df.select(*[F.nanvl(F.col(c), F.lit(None).cast("double")).alias(c) if c in cols else F.col(c)
                       for c in df.columns])


