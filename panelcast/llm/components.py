"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """Assign every node of ``links`` (long columns a and b) to a root node: columns node and root.

    Each round joins every node to the neighbour that comes first in a hashed
    order and replaces nodes by their choice, which shrinks the graph by a constant
    factor until no link is left. The order is hashed so that chains shrink as
    fast as stars. Nothing is collected; a node with many links only adds to
    partial minima. Nodes without a link to another node are not returned.
    """
    place = lambda c: F.struct(F.xxhash64(c).alias("order"), F.col(c).alias("node"))
    links = materialize(links.where("a != b").select("a", "b"))
    chosen: list[DataFrame] = []
    while not links.isEmpty():
        both = links.union(links.select("b", "a"))
        choice = materialize(both.groupBy("a").agg(F.min(place("b")).alias("first")).select(
            F.col("a").alias("node"), F.least(place("a"), F.col("first"))["node"].alias("root")))
        chosen.append(choice)
        to = lambda name: choice.select(F.col("node").alias(name), F.col("root").alias(f"root_{name}"))
        moved = links.join(to("a"), "a").join(to("b"), "b").where("root_a != root_b")
        links = materialize(moved.select(F.least("root_a", "root_b").alias("a"), F.greatest("root_a", "root_b").alias("b"))
                            .distinct())
    if not chosen:
        return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
    roots = chosen.pop()
    while chosen:
        later = roots.select(F.col("node").alias("root"), F.col("root").alias("last"))
        roots = chosen.pop().join(later, "root", "left").select("node", F.coalesce("last", "root").alias("root"))
    return roots
