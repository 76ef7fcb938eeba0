"""The best set of regressors among all sets, by branch and bound over Spark rows.

A regression is held as the triangular factor of [forced columns, free columns,
target]. Leaving a column out never lowers the residual sum of squares, so a branch of
sets can't beat the best known one if its largest set, at the price of its smallest,
doesn't. The branches below the full set are rows that separate tasks search.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.operators.var import key_schema
from panelcast.session import spread


class Sets:
    """Scores sets of the free columns of one regression by BIC: n ln(RSS / n) + terms * ln n."""

    def __init__(self, factor: np.ndarray, forced: int, n_obs: int):
        self.factor, self.forced, self.n = factor, forced, n_obs

    def fit(self, free: Sequence[int]) -> float:
        """n ln(RSS / n) with all forced and the given free columns."""
        columns = [*range(self.forced), *free, self.factor.shape[1] - 1]
        rss = np.linalg.qr(self.factor[:, columns], mode="r")[-1, -1] ** 2
        return self.n * math.log(rss / self.n) if rss > 0 else -math.inf

    def price(self, free: Sequence[int]) -> float:
        return (self.forced + len(free)) * math.log(self.n)

    def by_weight(self) -> tuple[list[int], tuple[float, int, list[int]]]:
        """Free columns in the reverse order of backward elimination, and the best set that it meets."""
        left, dropped, met = list(range(self.forced, self.factor.shape[1] - 1)), [], []
        while True:
            met.append((self.fit(left) + self.price(left), len(left), sorted(left)))
            if not left:
                return dropped[::-1], min(met)
            weakest = min(left, key=lambda c: self.fit([x for x in left if x != c]))
            left.remove(weakest)
            dropped.append(weakest)

    def search(self, branch: int) -> tuple[float, int, list[int]]:
        """Best (BIC, size, set) of one branch, or of backward elimination if that is better.

        Branch i keeps the first i columns, without the next one; those after it are open.
        """
        order, best = self.by_weight()
        open_branches = [(order[:branch], order[branch + 1:])]
        while open_branches:
            kept, free = open_branches.pop()
            fit = self.fit(kept + free)
            if fit + self.price(kept) > best[0]:
                continue
            best = min(best, (fit + self.price(kept + free), len(kept + free), sorted(kept + free)))
            open_branches += [(kept + free[:i], free[i + 1:]) for i in range(len(free))]
        return best


def best_sets(systems: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The set with the smallest BIC for each regression; fewer terms win ties.

    ``systems`` has, for each of ``keys``, ``factor`` (array of rows), ``forced`` (how many
    columns every set keeps) and ``n_obs``. Returns the keys, bic and kept: positions of the
    chosen free columns, from 0.
    """
    keys = list(keys)
    free = F.size(F.col("factor")[0]) - 1 - F.col("forced")
    branches = systems.select("*", F.explode(F.sequence(F.lit(0), F.greatest(free - 1, F.lit(0)))).alias("branch"))

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            rows = []
            for row in pdf.to_dict("records"):
                sets = Sets(np.stack(row["factor"]).astype(float), row["forced"], row["n_obs"])
                bic, size, kept = sets.search(row["branch"])
                rows.append({**{k: row[k] for k in keys}, "bic": bic, "size": size, "kept": [c - sets.forced for c in kept]})
            yield pd.DataFrame(rows, columns=[*keys, "bic", "size", "kept"])

    found = spread(branches, *keys, "branch").mapInPandas(search, f"{key_schema(systems, keys)}, bic double, size int, kept array<int>")
    return found.groupBy(*keys).agg(F.min(F.struct("bic", "size", "kept")).alias("best")).select(*keys, "best.bic", "best.kept")
