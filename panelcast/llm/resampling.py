"""Draw documents whose words resemble a target corpus: importance resampling without replacement.

Words are hashed into buckets, and an array holds each bucket's gain: how much more
often the target uses it than the corpus does. A document's weight is its mean gain,
and noise drawn from its id turns the highest scores into a weighted random draw.

The lowest score drawn is found by weighted medians of medians. Every partition reports
the median of its remaining keys; the median of those, weighted by the partitions'
remaining sizes, has at least a quarter of all remaining keys on either side, so each
pass over the keys rules out that share. Only the drawn documents are sorted.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelcast.session import materialize, work_dir

BUCKETS = 10_000
BLOCK = 1 << 20
#: Keys that are few enough to be sorted on the driver once all others are ruled out.
LAST_KEYS = 10_000
LAST_ID = (1 << 63) - 1
KEY = ["down", "id", "row"]
#: Letters and digits stay, A-Z in lower case; every other ASCII character separates words.
WORD_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()


def word_runs(text: bytes, longest: int) -> Iterator[tuple[int, Counter]]:
    """Number of words and counts of all runs of 1 to ``longest`` words, for one block of the text at a time."""
    text, at, before = text.translate(WORD_BYTES), 0, []
    while at < len(text):
        end = text.find(b" ", at + BLOCK)
        end = len(text) if end < 0 else end
        words = before + text[at:end].split()
        runs = Counter()
        for n in range(1, longest + 1):
            fresh = words[max(0, len(before) - n + 1):]
            runs.update(map(b" ".join, zip(*(fresh[i:] for i in range(n)))))
        yield len(words) - len(before), runs
        at, before = end, words[max(0, len(words) - longest + 1):]


def bucket_counts(df: DataFrame, text_column: str, longest: int, buckets: int) -> np.ndarray:
    """How often the texts use each bucket. Tasks send one number for each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(buckets, np.int64)
        for batch in batches:
            for text in batch.column(0):
                for _, runs in word_runs(text.as_py() or b"", longest):
                    for run, n in runs.items():
                        totals[crc32(run) % buckets] += n
        used = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(totals[used])], ["bucket", "n"])

    counted = df.select(F.col(text_column).cast("binary")).mapInArrow(count, "bucket long, n long")
    totals = np.zeros(buckets, np.int64)
    for row in counted.groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        totals[row["bucket"]] = row["n"]
    return totals


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """A thousand times the log ratio of each bucket's smoothed share in the target and in the corpus, rounded down."""
    size = len(corpus)
    ratio = (target + 1.0) * (corpus.sum() + float(size)) / ((corpus + 1.0) * (target.sum() + float(size)))
    return np.array([math.floor(1000 * math.log(r)) for r in ratio], np.int64)


def text_weight(text: Column, gains: np.ndarray, longest: int) -> Column:
    """Struct of n_words, n_features and weight, the mean gain of a text's features rounded down."""

    @F.pandas_udf("n_words long, n_features long, weight long")
    def weigh(texts: pd.Series) -> pd.DataFrame:
        rows, of = [], gains.tolist()
        for text in texts:
            words = features = total = 0
            for n, runs in word_runs(text or b"", longest):
                words, features = words + n, features + runs.total()
                total += sum(of[crc32(run) % len(of)] * times for run, times in runs.items())
            rows.append((words, features, total // features if features else 0))
        return pd.DataFrame(rows, columns=["n_words", "n_features", "weight"])

    return weigh(text.cast("binary"))


def noise(id_column: Column, seed: int) -> Column:
    """A thousand times a Gumbel variate made from the id, rounded down."""
    digits = F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(id_column.cast("string"), F.lit(""))), 256), 1, 8)
    share = (F.conv(digits, 16, 10).cast("double") + 0.5) / float(1 << 32)
    return F.floor(-1000 * F.log(-F.log(share)))


def halves(keys: DataFrame, pivot: tuple | None) -> list[tuple[bool, int, tuple]]:
    """For each partition and side of the pivot: whether it comes after it, the number of keys, and their median."""

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        columns = list(zip(*([column.to_numpy() for column in batch.columns] for batch in batches)))
        if not columns:
            return
        down, ids, row = (np.concatenate(column) for column in columns)
        order = np.lexsort((row, ids, down))
        at, same = 0, 0
        if pivot is not None:
            before = (down < pivot[0]) | (down == pivot[0]) & ((ids < pivot[1]) | (ids == pivot[1]) & (row < pivot[2]))
            at, same = int(before.sum()), int(((down == pivot[0]) & (ids == pivot[1]) & (row == pivot[2])).sum())
        for after, side in ((False, order[:at]), (True, order[at + same:])):
            if len(side):
                middle = side[len(side) // 2]
                yield pa.RecordBatch.from_pylist([{"after": after, "size": len(side), "down": int(down[middle]),
                                                   "id": int(ids[middle]), "row": int(row[middle])}])

    found = keys.select(*KEY).mapInArrow(split, "after boolean, size long, down long, id long, row long").collect()
    return [(r["after"], r["size"], (r["down"], r["id"], r["row"])) for r in found]


def between(keys: DataFrame, low: tuple | None, high: tuple | None) -> DataFrame:
    """Keys after ``low`` and before ``high``; the bounds on the first column reach the files' statistics."""
    place = F.struct(*KEY)
    bound = lambda key: F.struct(*(F.lit(value).cast("long").alias(name) for name, value in zip(KEY, key)))
    if low:
        keys = keys.where((F.col("down") >= low[0]) & (place > bound(low)))
    return keys.where((F.col("down") <= high[0]) & (place < bound(high))) if high else keys


def key_at(keys: DataFrame, rank: int, medians: list[tuple[int, tuple]]) -> tuple:
    """The key at place ``rank``, from 1; ``medians`` are the sizes and medians of the partitions."""
    low = high = None
    while (left := sum(size for size, _ in medians)) > LAST_KEYS:
        passed = 0
        for size, pivot in sorted(medians, key=lambda part: part[1]):
            passed += size
            if 2 * passed >= left:
                break
        sides = halves(between(keys, low, high), pivot)
        before = sum(size for after, size, _ in sides if not after)
        if rank == before + 1:
            return pivot
        if rank <= before:
            high = pivot
        else:
            low, rank = pivot, rank - before - 1
        medians = [(size, median) for after, size, median in sides if after == (low == pivot)]
    return tuple(between(keys, low, high).select(*KEY).sort(*KEY).collect()[rank - 1])


def ranked(rows: DataFrame) -> DataFrame:
    """Number all rows by their key: places within sorted partitions plus the sizes of the partitions before."""
    placed = materialize(rows.repartitionByRange(*KEY).sortWithinPartitions(*KEY).withColumn(
        "place", F.monotonically_increasing_id()))
    part = F.shiftright("place", 33).alias("part")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = placed.groupBy(part).agg(F.min("place").alias("first"), F.count("*").alias("size")).select(
        "part", "first", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("start"))
    return placed.withColumn("part", part).join(starts, "part").withColumn(
        "rank", F.col("start") + F.col("place") - F.col("first") + 1)


def resample(df: DataFrame, target: DataFrame, percent: int = 10, min_words: int = 20, longest: int = 1,
             buckets: int = BUCKETS, seed: int = 2024, id_column: str = "doc_id", text_column: str = "text",
             target_column: str = "text") -> DataFrame:
    """Draw ``percent`` of the texts with at least ``min_words`` words, preferring those that read like ``target``.

    Returns one row per input row: doc_id, n_features (runs of 1 to ``longest`` words),
    weight, score, and rank, from 1 for the highest score; null if not drawn. Equal
    scores go by id, rows without an id last, and repeated rows are drawn one by one.
    Null and empty texts have no words and weight 0. Empty tables give no rows.
    """
    spark = df.sparkSession
    gains = bucket_gains(bucket_counts(df, text_column, longest, buckets),
                         bucket_counts(target, target_column, longest, buckets))
    weighed = df.select(F.col(id_column).cast("long").alias("doc_id"),
                        text_weight(F.col(text_column), gains, longest).alias("found")).select("doc_id", "found.*")
    scored = weighed.withColumn("score", F.col("weight") + noise(F.col("doc_id"), seed)).select(
        "*", (-F.col("score")).alias("down"), F.coalesce("doc_id", F.lit(LAST_ID)).alias("id"),
        F.monotonically_increasing_id().alias("row"))
    path = work_dir(spark, "resampling")
    scored.sortWithinPartitions("down").write.parquet(path)
    scored = spark.read.schema(scored.schema).parquet(path)

    enough = F.col("n_words") >= min_words
    medians = [(size, median) for _, size, median in halves(scored.where(enough), None)]
    draw = percent * sum(size for size, _ in medians) // 100
    result = ["doc_id", "n_features", "weight", "score", "rank"]
    if not draw:
        return scored.withColumn("rank", F.lit(None).cast("long")).select(result)
    last = key_at(scored.where(enough), draw, medians)
    drawn = enough & (F.struct(*KEY) <= F.struct(*(F.lit(v).cast("long").alias(k) for k, v in zip(KEY, last))))
    return ranked(scored.where(drawn)).select(result).unionByName(
        scored.where(~drawn).withColumn("rank", F.lit(None).cast("long")).select(result))
