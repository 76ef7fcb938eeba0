"""Near-duplicate documents by SimHash fingerprints and a grid over their segment bit counts.

A 64-bit fingerprint is mapped to the bit counts of its 32 two-bit segments.
The Manhattan distance of two such vectors never exceeds the number of bits in
which the fingerprints differ, so it serves as a lower bound. The grid groups
the 32 counts into eight bands of four. Vectors within distance d differ in at
most d bands, so for every close pair some choice of 8 - d bands agrees in both:
its values are a cell of the grid, and only pairs in one cell are compared.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.llm.columns import new_name, row_key
from panelcast.llm.components import connected_components
from panelcast.session import materialize

BITS = 64
BANDS = 8
SEED = 42
BLOCK = 1 << 16
LOW_BITS = 0x5555555555555555


def simhash(text: bytes, shingle: int) -> int:
    """Signed 64-bit fingerprint: a bit is 1 if it is set in over half of the hashes of all word shingles."""
    words = text.lower().split()
    if not words:
        return 0
    joined, ends = b" ".join(words), np.cumsum([len(word) + 1 for word in words])
    starts = np.concatenate([[0], ends[:-1]])
    n = max(1, len(words) - shingle + 1)
    lasts = ends[shingle - 1:] - 1 if len(words) >= shingle else ends[-1:] - 1
    totals = np.zeros(BITS, np.int64)
    for at in range(0, n, BLOCK):
        spans = zip(starts[at:min(at + BLOCK, n)].tolist(), lasts[at:at + BLOCK].tolist())
        hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in spans], ">u8")
        totals += np.unpackbits(hashes.view(np.uint8)).reshape(-1, BITS).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * totals > n).tobytes(), "big", signed=True)


def fingerprint(text: Column, shingle: int) -> Column:
    """Fingerprint of whole texts, A-Z in lower case; null and wordless texts have fingerprint zero."""

    @F.pandas_udf("long")
    def prints(texts: pd.Series) -> pd.Series:
        return pd.Series([simhash(text or b"", shingle) for text in texts], dtype="int64")

    return prints(text.cast("binary"))


def segment_counts(bits: Column) -> Column:
    """The 32 segment counts, each written as as many ones (00, 01 or 11).

    In this form the Manhattan distance of two vectors is the number of bits in
    which they differ.
    """
    high = F.shiftrightunsigned(bits, 1)
    return (bits.bitwiseOR(high).bitwiseAND(F.lit(LOW_BITS))).bitwiseOR(
        F.shiftleft(bits.bitwiseAND(high).bitwiseAND(F.lit(LOW_BITS)), 1))


def band_masks(distance: int) -> list[int]:
    """One mask for each choice of bands that two vectors within ``distance`` may agree in."""
    band = (1 << BITS // BANDS) - 1
    masks = [sum(band << b * BITS // BANDS for b in chosen) for chosen in combinations(range(BANDS), BANDS - distance)]
    return [mask - (1 << BITS) if mask >> (BITS - 1) else mask for mask in masks]


def differing(a: str, b: str) -> Column:
    return F.bit_count(F.col(a).bitwiseXOR(F.col(b)))


def neighbours(prints: DataFrame) -> DataFrame:
    """Links that join all distinct fingerprints (column bits) up to two bits apart.

    Two such fingerprints are both within one bit of a common value. At most 65
    are within one bit of any value, and those are within two bits of each other,
    so linking each to the smallest of them joins them without listing pairs.
    """
    near = F.transform(F.sequence(F.lit(0), F.lit(BITS - 1)), lambda i: F.col("bits").bitwiseXOR(
        F.call_function("shiftleft", F.lit(1).cast("long"), i)))
    around = prints.select("bits", F.explode(F.concat(F.array("bits"), near)).alias("centre"))
    groups = around.groupBy("centre").agg(F.collect_list("bits").alias("members")).where(F.size("members") > 1)
    return groups.select(F.array_min("members").alias("a"), F.explode("members").alias("b")).where("a != b").distinct()


def grid_links(prints: DataFrame, distance: int) -> DataFrame:
    """Links between different groups (column root) that have fingerprints up to ``distance`` bits apart."""
    cells = F.array(*(F.struct(F.lit(i).cast("short").alias("grid"), F.col("counts").bitwiseAND(F.lit(mask)).alias("cell"))
                      for i, mask in enumerate(band_masks(distance))))
    placed = prints.withColumn("counts", segment_counts(F.col("bits"))).select("bits", "root", "counts", F.inline(cells))
    left, right = (placed.select("grid", "cell", *(F.col(c).alias(f"{c}_{side}") for c in ("bits", "root", "counts")))
                   for side in "ab")
    close = (F.col("root_a") < F.col("root_b")) & (differing("counts_a", "counts_b") <= distance) & (
        differing("bits_a", "bits_b") <= distance)
    pairs = left.join(right, (left["grid"] == right["grid"]) & (left["cell"] == right["cell"]) & close)
    return pairs.select(F.col("root_a").alias("a"), F.col("root_b").alias("b")).distinct()


def link_fingerprints(prints: DataFrame, distance: int) -> DataFrame:
    """Group distinct fingerprints (column bits) connected by steps of up to ``distance`` bits: bits, root."""
    def grouped(groups: DataFrame, links: DataFrame) -> DataFrame:
        moved = connected_components(links).select(F.col("node").alias("root"), F.col("root").alias("merged"))
        return groups.join(moved, "root", "left").select("bits", F.coalesce("merged", "root").alias("root"))

    groups = prints.select("bits", F.col("bits").alias("root"))
    if distance >= 2:
        groups = materialize(grouped(groups, neighbours(prints)))
    return grouped(groups, grid_links(groups, distance))


def name_groups(docs: DataFrame, distance: int) -> DataFrame:
    """``docs`` (columns key and bits) with component_id, the smallest key of their near-duplicate group."""
    if not 1 <= distance < BANDS:
        raise ValueError(f"distance must be from 1 to {BANDS - 1}")
    docs = materialize(docs)
    first = materialize(docs.groupBy("bits").agg(F.min("key").alias("key")))
    groups = materialize(link_fingerprints(first.select("bits"), distance).join(first, "bits"))
    smallest = groups.groupBy("root").agg(F.min("key").alias("component_id"))
    return docs.join(groups.join(smallest, "root").select("bits", "component_id"), "bits")


def near_duplicates(df: DataFrame, shingle: int = 4, distance: int = 4, id_column: str = "doc_id",
                    text_column: str = "text") -> DataFrame:
    """One row per document with its fingerprint and near-duplicate group.

    Documents whose fingerprints differ in at most ``distance`` bits are linked;
    component_id is the smallest id reachable by links. Returns doc_id,
    fingerprint (16 hex digits), component_id. Null, empty and wordless texts share
    fingerprint zero; repeated rows are returned each; an empty table gives no rows. A row without an id goes by a
    large number made from its text in component_id, which any real id precedes.
    """
    docs = df.select(F.col(id_column).cast("long").alias("doc_id"), row_key(id_column, text_column).alias("key"),
                     fingerprint(F.col(text_column), shingle).alias("bits"))
    return name_groups(docs, distance).select("doc_id", F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"),
                                              "component_id")


def drop_near_duplicates(df: DataFrame, shingle: int = 4, distance: int = 4, id_column: str = "doc_id",
                         text_column: str = "text") -> DataFrame:
    """Keep one row, the one with the smallest id, of each near-duplicate group; all columns stay.

    Rows are told apart by id and text, so unlike texts under one id are all kept.
    """
    key = F.struct(row_key(id_column, text_column).alias("id"), F.xxhash64(text_column).alias("text"))
    name = new_name(df, "_row_key")
    keyed = df.withColumn(name, key)
    docs = keyed.select(F.col(name).alias("key"), fingerprint(F.col(text_column), shingle).alias("bits"))
    kept = name_groups(docs, distance).where("key = component_id").select(F.col("key").alias(name)).distinct()
    return keyed.join(kept, name, "left_semi").dropDuplicates([name]).drop(name)
