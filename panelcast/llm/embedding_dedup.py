"""Near-duplicate embeddings found by a forest of random-projection trees."""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.llm.components import connected_components
from panelcast.session import materialize

TREES = 6
LEAF_ROWS = 512
SAMPLE_ROWS = 20_000
LEAST_SAMPLE = 16
DIRECTIONS = 8
WORTH = 0.85
COPIES = 8
GROUP_ROWS = 4096
BLOCK = 256
OUT_ROWS = 10_000
SPILL = 0.5
SEED = 7

ROUTED = "leaf string, id long, copies long, unit binary, leaves array<int>, second boolean"
FOUND = "id long, links long, root long"


def unit(vectors: np.ndarray) -> np.ndarray:
    """Vectors in double precision at length one, scaled first so that no square over- or underflows."""
    vectors = vectors / np.abs(vectors).max(1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def grow(sample: np.ndarray, expected: float, margin: float, rng: np.random.Generator, numbers: Iterator[int],
         copies: float = 1.0) -> tuple:
    """A tree of random splits: (direction, threshold, left, right), or (number, blocks) for a leaf.

    ``expected`` is the number of all rows that the node stands for. Rows within
    ``margin`` of a split go to both sides, so a split is made only where it leaves
    clearly fewer pairs to compare, and only while the rows of the tree stay under
    ``COPIES`` times those of the table. What can't be split, such as a dense group,
    is a leaf of several blocks, every two of which are compared on their own.
    """
    n = len(sample)
    for _ in range(DIRECTIONS if expected > LEAF_ROWS and n >= LEAST_SAMPLE else 0):
        direction = rng.normal(size=sample.shape[1])
        direction /= np.linalg.norm(direction)
        at = sample @ direction
        order = np.sort(at)
        left, right = np.searchsorted(order, order + margin, "right"), n - np.searchsorted(order, order - margin, "right")
        best = int(np.argmin(left ** 2 + right ** 2))
        spilled = copies * (left[best] + right[best]) / n
        if left[best] ** 2 + right[best] ** 2 <= WORTH * n ** 2 and spilled <= COPIES:
            middle = float(order[best])
            sides = sample[at <= middle + margin], sample[at > middle - margin]
            return direction, middle, *(grow(side, expected * len(side) / n, margin, rng, numbers, spilled) for side in sides)
    return next(numbers), math.ceil(expected / GROUP_ROWS)


def plant(sample: np.ndarray, expected: float, margin: float, trees: int) -> list[tuple]:
    """The trees of one kind of vectors; a tree that is a single leaf compares all pairs, so it stands alone."""
    numbers, forest = count(), []
    for t in range(trees):
        forest.append(grow(sample, expected, margin, np.random.default_rng([SEED, t]), numbers))
        if len(forest[-1]) == 2:
            return forest[-1:]
    return forest


def route(tree: tuple, rows: np.ndarray, units: np.ndarray, margin: float) -> Iterator[tuple[int, int, np.ndarray]]:
    """Each leaf's number, its blocks and its rows; a row within ``margin`` of a split goes to both sides."""
    if not len(rows):
        return
    if len(tree) == 2:
        yield *tree, rows
        return
    direction, middle, left, right = tree
    at = units[rows] @ direction
    yield from route(left, rows[at <= middle + margin], units, margin)
    yield from route(right, rows[at > middle - margin], units, margin)


def compare(units: np.ndarray, copies: np.ndarray, earlier: np.ndarray, second: np.ndarray | None,
            threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Links of each row that no earlier leaf has counted, and the first row that its links lead to.

    Rows are compared with each other, or if ``second`` is given, those it marks with
    the others. ``earlier`` marks which earlier leaves hold each row. Pairs
    are only ever counted, a few rows at a time, so memory doesn't grow with them.
    """
    n = len(units)
    rows, columns = (np.arange(n), np.arange(n)) if second is None else (np.flatnonzero(~second), np.flatnonzero(second))
    across, held = units[columns].T, earlier[columns].T
    links, roots, changed, first = np.zeros(n, np.int64), np.arange(n), True, True
    while changed:
        before = roots.copy()
        for at in range(0, len(rows), BLOCK):
            some = rows[at:at + BLOCK]
            near = units[some] @ across >= threshold
            if first:
                new = near & (earlier[some] @ held == 0) & (some[:, None] != columns)
                links[some] += new @ copies[columns]
                if second is not None:
                    links[columns] += copies[some] @ new
            roots[some] = np.minimum(roots[some], np.where(near, roots[columns], n).min(1, initial=n))
            roots[columns] = np.minimum(roots[columns], np.where(near, roots[some][:, None], n).min(0, initial=n))
        changed, first = bool((roots != before).any()), False
    return links, roots


def routed(rows: list[tuple]) -> pa.RecordBatch:
    kinds = pa.string(), pa.int64(), pa.int64(), pa.binary(), pa.list_(pa.int32()), pa.bool_()
    return pa.RecordBatch.from_arrays([pa.array(values, kind) for values, kind in zip(zip(*rows), kinds)],
                                      names=["leaf", "id", "copies", "unit", "leaves", "second"])


def link_embeddings(df: DataFrame, threshold: float = 0.93, id_column: str = "vec_id", vector_column: str = "embedding",
                    label_column: str = "label", trees: int = TREES) -> DataFrame:
    """Link vectors with equal labels whose cosine is at least ``threshold``, and group what is linked.

    Equal vectors are compared once. The trees are fitted to about ``SAMPLE_ROWS``
    rows, which bounds what reaches the driver; all rows are indexed. A pair is found
    if any tree puts both in one leaf, and counted in the first such leaf only. Leaves of
    over ``GROUP_ROWS`` rows are compared block by block in tasks of their own. Every
    cosine is worked out in double precision, so no pair below the threshold is linked.

    Returns vec_id, n_links, component_id (smallest id reachable by links) and kept
    (whether that is the row's own id), one row per input row. Vectors that are null,
    empty or zero or hold a null or non-finite component, and rows with a null label,
    link with nothing; so do vectors of different lengths with each other. A repeated
    id counts as another vector, and a null id gives a null component_id unless others are linked.
    """
    rows = df.select(F.col(id_column).cast("long").alias("vec_id"), F.col(label_column).cast("string").alias("label"),
                     F.col(vector_column).cast("array<double>").alias("vector"))
    usable = (F.col("label").isNotNull() & F.coalesce(
        F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != math.inf)), F.lit(False))
        & F.coalesce(F.exists("vector", lambda x: x != 0), F.lit(False)))
    distinct = materialize(rows.where(usable).groupBy("label", "vector").agg(
        F.min("vec_id").alias("first"), F.count("*").alias("copies")).withColumn("id", F.monotonically_increasing_id()))
    total = distinct.count()
    share = min(1.0, SAMPLE_ROWS / max(total, 1))
    chosen = distinct.where(F.pmod(F.xxhash64("label", "vector"), F.lit(1_000_000)) < int(share * 1_000_000))
    by_kind: dict[tuple[str, int], list] = {}
    for row in chosen.select("label", "vector").toLocalIterator():
        by_kind.setdefault((row["label"], len(row["vector"])), []).append(row["vector"])
    spread = math.sqrt(max(0.0, 2 - 2 * threshold))
    margins = {kind: SPILL * spread / math.sqrt(kind[1]) for kind in by_kind}
    forest = {kind: plant(unit(np.array(vectors)), len(vectors) / share, margins[kind], trees)
              for kind, vectors in by_kind.items()}
    shared = df.sparkSession.sparkContext.broadcast((forest, margins))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        planted, margin_of = shared.value
        for batch in batches:
            labels, vectors = batch.column("label").to_pylist(), batch.column("vector").to_pylist()
            ids, copies = batch.column("id").to_pylist(), batch.column("copies").to_pylist()
            kinds: dict[tuple[str, int], list[int]] = {}
            for i, label in enumerate(labels):
                kinds.setdefault((label, len(vectors[i])), []).append(i)
            out = []
            for kind, members in kinds.items():
                units = unit(np.array([vectors[i] for i in members]))
                found: list[list[tuple[int, int]]] = [[] for _ in members]
                for tree in planted.get(kind, [(0, 1)]):
                    for number, blocks, inside in route(tree, np.arange(len(members)), units, margin_of.get(kind, 0.0)):
                        for i in inside:
                            found[i].append((number, blocks))
                for i, leaves in enumerate(found):
                    numbers, data, own = [number for number, _ in leaves], units[i].tobytes(), ids[members[i]]
                    for place, (number, blocks) in enumerate(leaves):
                        block = own % blocks
                        for other in range(blocks):
                            out.append((f"{number} {min(block, other)} {max(block, other)} {kind[1]} {kind[0]}", own,
                                        copies[members[i]], data, numbers[:place], None if block == other else block > other))
                            if len(out) == OUT_ROWS:
                                yield routed(out)
                                out = []
            if out:
                yield routed(out)

    def inspect(leaf: pa.Table) -> pa.Table:
        ids, copies = leaf.column("id").to_numpy(), leaf.column("copies").to_numpy()
        units = np.frombuffer(b"".join(leaf.column("unit").to_pylist())).reshape(len(ids), -1)
        before = leaf.column("leaves").to_pylist()
        known = {code: i for i, code in enumerate(sorted({code for codes in before for code in codes}))}
        earlier = np.zeros((len(ids), max(1, len(known))), np.float32)
        for i, codes in enumerate(before):
            earlier[i, [known[code] for code in codes]] = 1
        second = None if leaf.column("second").null_count else leaf.column("second").to_numpy()
        links, roots = compare(units, copies, earlier, second, threshold)
        return pa.table({"id": ids, "links": links, "root": ids[roots]})

    found = materialize(distinct.select("id", "label", "vector", "copies").mapInArrow(place, ROUTED)
                        .groupBy("leaf").applyInArrow(inspect, FOUND))
    counts = found.groupBy("id").agg(F.sum("links").alias("links"))
    roots = connected_components(found.where("id != root").select(F.col("id").alias("a"), F.col("root").alias("b")).distinct())
    groups = distinct.join(roots.withColumnRenamed("node", "id"), "id", "left").withColumn("root", F.coalesce("root", "id"))
    smallest = groups.groupBy("root").agg(F.min("first").alias("component_id"))
    answers = groups.join(smallest, "root").join(counts, "id").select(
        "label", "vector", (F.col("links") + F.col("copies") - 1).alias("n_links"), "component_id")
    linked = rows.where(usable).join(answers, ["label", "vector"]).select("vec_id", "n_links", "component_id")
    alone = rows.where(~usable).select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return linked.union(alone).withColumn("kept", F.col("vec_id") == F.col("component_id"))
