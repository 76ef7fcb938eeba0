"""How filters act on a corpus in every order in which they could be applied.

Which filters a document fails is a mask. A mask settles what happens to the document
at each step of each order, so it maps to one wide integer with a 64-bit field for
every step and outcome. These integers are added up for each part of the corpus and
the sums unpacked once. No field can run over, as none exceeds the number of rows.
"""

from __future__ import annotations

from functools import lru_cache, reduce
from itertools import permutations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.llm.quality import WORD_BREAK, let
from panelcast.session import materialize

OUTCOMES = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost"]
FIELD = np.dtype(">u8")
#: The last filter removes copies; the others look at one text alone.
FILTERS = "ABCDE"


def text_failures(text: Column) -> dict[str, Column]:
    """A: under 50 words. B: under 65% distinct words. C: over 5% capital letters. D: a symbol of mark-up or code."""
    words = let(F.filter(F.split(text, WORD_BREAK), lambda word: word != ""), lambda found: F.struct(
        F.size(found).alias("all"), F.size(F.array_distinct(found)).alias("distinct")))
    return {"A": words["all"] < 50, "B": 100 * words["distinct"] < 65 * words["all"],
            "C": 100 * F.length(F.regexp_replace(text, "[^A-Z]+", "")) > 5 * F.length(text),
            "D": text.rlike("[#$%&*|]")}


def orders(filters: int) -> np.ndarray:
    return np.array(list(permutations(range(filters))))


@lru_cache(maxsize=None)
def packed_outcomes(mask: int, good: bool, toxic: bool, filters: int) -> int:
    """What befalls a document at every step of every order: a 0 or 1 for each outcome, as fields of one integer."""
    fails = (mask >> orders(filters)) & 1
    gone = np.cumsum(fails, axis=1) > 0
    before = np.pad(gone, ((0, 0), (1, 0)))[:, :-1]
    removed = (fails == 1) & ~before
    fields = np.stack([~gone, removed, (fails == 1) & before, (fails == 1) & (mask.bit_count() == 1),
                       removed & good, removed & toxic], axis=-1)
    return int.from_bytes(fields.astype(FIELD).tobytes(), "big")


def unpack(total: int, filters: int) -> np.ndarray:
    """The summed fields, by order, step and outcome."""
    steps = orders(filters)
    data = total.to_bytes(steps.size * len(OUTCOMES) * FIELD.itemsize, "big")
    return np.frombuffer(data, FIELD).astype(np.int64).reshape(*steps.shape, len(OUTCOMES))


def audit_orders(counts: DataFrame, filters: str) -> DataFrame:
    """Outcomes of each step of each order of ``filters``, for every part.

    ``counts`` has the number n of documents for each part, mask (bit i is set if the
    i-th filter rejects the document), good and toxic: a few rows for each part.
    Returns part, filter_order, step, the outcomes, and shapley: the step's filter's
    removed documents added up over all orders.
    """
    def add_up(pdf: pd.DataFrame) -> pd.DataFrame:
        classes = zip(pdf["mask"], pdf["good"], pdf["toxic"], pdf["n"])
        total = sum(int(n) * packed_outcomes(int(mask), bool(good), bool(toxic), len(filters))
                    for mask, good, toxic, n in classes)
        sums, steps = unpack(total, len(filters)), orders(len(filters))
        by_filter = np.bincount(steps.ravel(), sums[..., OUTCOMES.index("removed")].ravel()).astype(np.int64)
        rows = pd.DataFrame(sums.reshape(-1, len(OUTCOMES)), columns=OUTCOMES)
        rows.insert(0, "step", np.tile(np.arange(1, len(filters) + 1), len(steps)))
        rows.insert(0, "filter_order", np.repeat(["".join(filters[i] for i in order) for order in steps], len(filters)))
        rows.insert(0, "part", pdf["part"].iloc[0])
        return rows.assign(shapley=by_filter[steps.ravel()])

    outcomes = ", ".join(f"{name} long" for name in [*OUTCOMES, "shapley"])
    return counts.groupBy("part").applyInPandas(add_up, f"part string, filter_order string, step int, {outcomes}")


def count_masks(df: DataFrame, labels: DataFrame, part_column: str, id_column: str, text_column: str) -> DataFrame:
    """Number of documents for each part, mask, good and toxic.

    All rows are first counted as copies; then the first row of each text, one for
    each digest, moves to the class without that bit. So no text's group of copies
    has to meet in one task, and no text is shuffled.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    mask = reduce(lambda a, b: a.bitwiseOR(b), (F.when(fails, 1 << FILTERS.index(name)).otherwise(0)
                                                for name, fails in text_failures(text).items()))
    marks = labels.groupBy(F.col("doc_id").alias("id")).agg(
        *(F.coalesce(F.max(F.col(column) == 1), F.lit(False)).alias(name)
          for name, column in (("good", "quality"), ("toxic", "toxic"))))
    rows = df.select(F.col(id_column).alias("id"), F.coalesce(F.col(part_column).cast("string"), F.lit("")).alias("part"),
                     F.unhex(F.sha2(text, 256)).alias("digest"), mask.alias("mask")).join(marks, "id", "left")
    rows = materialize(rows.select("id", "digest", F.struct(
        "part", "mask", *(F.coalesce(c, F.lit(False)).alias(c) for c in ("good", "toxic"))).alias("of")))
    firsts = rows.groupBy("digest").agg(
        F.min(F.struct(F.col("id").isNull().alias("last"), "id", "of"))["of"].alias("of"))
    copy = 1 << FILTERS.index("E")
    moved = firsts.select("of", F.inline(F.array(F.struct(F.lit(copy).alias("copy"), F.lit(-1).alias("n")),
                                                 F.struct(F.lit(0).alias("copy"), F.lit(1).alias("n")))))
    return (rows.select("of", F.lit(copy).alias("copy"), F.lit(1).alias("n")).unionByName(moved)
            .groupBy("of.part", F.col("of.mask").bitwiseOR(F.col("copy")).alias("mask"), "of.good", "of.toxic")
            .agg(F.sum("n").alias("n")).where("n > 0"))


def audit_filters(df: DataFrame, labels: DataFrame, part_column: str = "source", id_column: str = "doc_id",
                  text_column: str = "text") -> DataFrame:
    """Audit the filters of :func:`text_failures` and E, which removes copies, in all 120 orders.

    Of the rows with equal texts, the one with the smallest id passes E and the others
    fail it, whatever happens to the first one and whichever parts they are in; rows
    that repeat an id count as copies too, and rows without an id come last. Null texts
    are empty, a null part is named by the empty string. ``labels`` (doc_id, quality,
    toxic) marks good and toxic documents. An empty table has no parts and gives no rows.
    """
    return audit_orders(count_masks(df, labels, part_column, id_column, text_column), FILTERS)
