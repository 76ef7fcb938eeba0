"""Language identification by rank-order profiles of character n-grams."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PROFILE_SIZE = 400
UNDETERMINED = "und"
SPACE = 32
BLOCK = 1 << 20
GRAMS = pa.schema([("lang", pa.string()), ("gram", pa.int64()), ("n", pa.int64())])


@lru_cache(1)
def _letters() -> np.ndarray:
    return np.array([chr(i).isalpha() for i in range(0x110000)])


def gram_counts(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Character n-grams of one to three letters in lower case, as codes in ascending order, and their counts.

    Every run of other characters counts as one space, at which words begin and end.
    """
    found, counts, waiting, size = np.empty(0, np.int64), np.empty(0, np.int64), [], 0

    def settled() -> tuple[np.ndarray, np.ndarray]:
        codes, times = np.unique(np.concatenate([np.empty(0, np.int64), *waiting]), return_counts=True)
        if not len(found):
            return codes, times
        every, place = np.unique(np.concatenate([found, codes]), return_inverse=True)
        return every, np.bincount(place, np.concatenate([counts, times]), len(every)).astype(np.int64)

    for text in map(str.lower, texts):
        before = np.array([SPACE])
        for at in range(0, len(text), BLOCK):
            points = np.frombuffer(text[at:at + BLOCK].encode("utf-32-le", "replace"), "<u4").astype(np.int64)
            end = [SPACE] if at + BLOCK >= len(text) else []
            letters = np.concatenate([before, np.where(_letters()[points], points, SPACE), end]).astype(np.int64)
            letters = letters[np.concatenate([[True], (letters[1:] != SPACE) | (letters[:-1] != SPACE)])]
            # Blocks share their last two letters, so that n-grams across a border count once.
            new, pairs = letters[len(before):], letters[:-1] << 21 | letters[1:]
            waiting += [new[new != SPACE], pairs[len(before) - 1:], pairs[:-1] << 21 | letters[2:]]
            size += 3 * len(letters)
            before = letters[-2:]
            if size > 4 * BLOCK:
                found, counts = settled()
                waiting, size = [], 0
    return settled()


def learn_profiles(labelled: DataFrame, text_column: str = "text", lang_column: str = "lang",
                   size: int = PROFILE_SIZE) -> DataFrame:
    """The ``size`` most frequent n-grams of each language over all labelled texts: lang, gram, rank from 0.

    Rows with a null language or text teach nothing; equally frequent n-grams rank by their codes.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = pd.DataFrame({"lang": batch.column(0).to_pylist(), "text": batch.column(1).to_pylist()})
            for lang, texts in rows.groupby("lang")["text"]:
                grams, n = gram_counts(texts.tolist())
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(grams), pa.string()), pa.array(grams), pa.array(n)],
                                                 schema=GRAMS)

    rows = labelled.select(F.col(lang_column).cast("string").alias("lang"), F.col(text_column).alias("text")).dropna()
    totals = rows.mapInArrow(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    order = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    first = totals.withColumn("place", F.row_number().over(order)).where(F.col("place") <= size)
    return first.select("lang", "gram", (F.col("place") - 1).alias("rank"))


class Profiles:
    """Rank of every profiled n-gram in each language; one that a language's profile lacks has rank ``size``."""

    def __init__(self, rows: list[tuple[str, int, int]], size: int):
        self.langs, self.size = sorted({lang for lang, _, _ in rows}), size
        self.grams = np.unique(np.array([gram for _, gram, _ in rows], np.int64))
        self.ranks = np.full((len(self.grams) + 1, len(self.langs)), size)
        column = {lang: i for i, lang in enumerate(self.langs)}
        for lang, gram, rank in rows:
            self.ranks[np.searchsorted(self.grams, gram), column[lang]] = rank

    def predict(self, text: str | None) -> tuple[str, float]:
        codes, counts = gram_counts([text or ""])
        if not len(codes) or not self.langs:
            return UNDETERMINED, 0.0
        own = codes[np.argsort(-counts, kind="stable")[:self.size]]
        at = np.searchsorted(self.grams, own)
        at[self.grams[np.minimum(at, len(self.grams) - 1)] != own] = len(self.grams)
        distances = np.abs(self.ranks[at] - np.arange(len(own))[:, None]).sum(0)
        best = int(distances.argmin())
        return self.langs[best], float(1 - distances[best] / (self.size * len(own)))


def predict_language(df: DataFrame, profiles: DataFrame, text_column: str = "text", output: str = "language",
                     size: int = PROFILE_SIZE) -> DataFrame:
    """Add the language whose profile is closest to each whole text by out-of-place distance.

    The text's ``size`` most frequent n-grams are ranked; each adds the difference to its
    rank in the language's profile, or to ``size`` if it isn't there. ``output`` is a struct
    of lang and score, 1 at distance zero and 0 at the largest distance. A text that is null or
    has no letter gets 'und' and 0, as do all texts if no language was learned. Equally
    close languages resolve to the first by name. Every row stays, repeated ones too; an
    empty table gives no rows. A profile has ``size`` rows a language,
    which bounds what is sent to the executors.
    """
    learned = Profiles([tuple(row) for row in profiles.select("lang", "gram", "rank").collect()], size)
    shared = df.sparkSession.sparkContext.broadcast(learned)

    @F.pandas_udf("lang string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([shared.value.predict(text) for text in texts], columns=["lang", "score"])

    return df.withColumn(output, predict(F.col(text_column)))
