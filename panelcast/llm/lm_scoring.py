"""Score texts with a language model by context-tree weighting over their bytes.

Each byte is eight binary decisions, and each decision is predicted from the
bytes before it: every context from none to ``DEPTH`` bytes has a
Krichevsky-Trofimov estimate, and the contexts are mixed by how well each depth
predicted the training texts. The tree is learnt from counts of byte strings, spread over
tasks by context, and looked up once for each distinct string of a text.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.llm.columns import crc32_remainder
from panelcast.session import materialize

DEPTH = 5
#: Distinct grams that one task works on.
GRAMS_PER_TASK = 200_000
#: All contexts that agree this deep are in one task; what lies above them is at most 256 x 255 nodes.
SPLIT = 2
END = b"\n"
FREQUENT = 1 << 19
BLOCK = 1 << 20
SMOOTHING = 0.1
LOG_HALF = math.log(0.5)


def tokens(text: bytes) -> list[bytes]:
    """Words with A-Z in lower case, then the end of the text."""
    return [*text.lower().split(), END]


def word_counts(text: bytes) -> tuple[list[bytes], list[int]]:
    times = Counter(tokens(text))
    return list(times), list(times.values())


def gram_counts(texts: Iterable[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct bytes with their contexts over texts, and how often each occurs.

    A text is its tokens with a space before each. A gram is one number: the ``DEPTH``
    bytes before the byte, the latest in the highest place, then the byte itself.
    """
    found, counts, waiting, size = np.empty(0, np.int64), np.empty(0, np.int64), [], 0

    def settled() -> tuple[np.ndarray, np.ndarray]:
        # Counting needs no more than sorted codes; only a merge with earlier counts needs places.
        codes, times = np.unique(np.concatenate([np.empty(0, np.int64), *waiting]), return_counts=True)
        if not len(found):
            return codes, times
        every, place = np.unique(np.concatenate([found, codes]), return_inverse=True)
        return every, np.bincount(place, np.concatenate([counts, times]), len(every)).astype(np.int64)

    for text in texts:
        data = np.frombuffer(bytes(DEPTH - 1) + b" " + b" ".join(tokens(text)), np.uint8)
        for at in range(DEPTH, len(data), BLOCK):
            end = min(at + BLOCK, len(data))
            codes = data[at:end].astype(np.int64)
            for back in range(1, DEPTH + 1):
                codes |= data[at - back:end - back].astype(np.int64) << 8 * (DEPTH + 1 - back)
            waiting.append(codes)
            size += len(codes)
            if size > 4 * BLOCK:
                found, counts = settled()
                waiting, size = [], 0
    return settled()


def text_grams(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    return gram_counts([text])


def lgamma(x: np.ndarray) -> np.ndarray:
    """Logarithm of the gamma function by Stirling's series, shifted up by eight where it is exact to 1e-12."""
    shift = np.sum([np.log(x + i) for i in range(8)], axis=0)
    y = x + 8
    return (y - 0.5) * np.log(y) - y + 0.5 * math.log(2 * math.pi) + 1 / (12 * y) - 1 / (360 * y**3) + 1 / (1260 * y**5) - shift


def evidence(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Log probability that the Krichevsky-Trofimov estimator gives a sequence with these counts."""
    return lgamma(zeros + 0.5) + lgamma(ones + 0.5) - math.log(math.pi) - lgamma(zeros + ones + 1)


def decisions(symbols: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each of the eight decisions of a byte, which node decides (the bits before it after a one) and the bit."""
    for k in range(8):
        yield symbols >> (8 - k) | 1 << k, symbols >> (7 - k) & 1


def levels(codes: np.ndarray, counts: np.ndarray, node: np.ndarray, bit: np.ndarray) -> list[tuple]:
    """For depths DEPTH down to SPLIT: place of each gram, zeros, ones, evidence less that of deeper contexts, and the mix."""
    found, below = [], None
    for depth in range(DEPTH, SPLIT - 1, -1):
        keys, first, place = np.unique((codes >> 8 * (DEPTH + 1 - depth)) << 8 | node, return_index=True, return_inverse=True)
        ones = np.bincount(place, counts * bit, len(keys))
        zeros = np.bincount(place, counts, len(keys)) - ones
        own = evidence(zeros, ones)
        if below is None:
            mixed, lead = own, np.full(len(keys), np.inf)
        else:
            place_below, first_below, mixed_below = below
            deeper = np.bincount(place[first_below], mixed_below, len(keys))
            lead, mixed = own - deeper, np.logaddexp(own, deeper) + LOG_HALF
        found.append((place, zeros, ones, lead, mixed))
        below = place, first, mixed
    return found


def blend(deeper: np.ndarray, seen: np.ndarray, zeros: np.ndarray, ones: np.ndarray, lead: np.ndarray,
          bit: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probability of ``bit`` with one shallower context mixed in; contexts never seen in training add nothing."""
    total = zeros + ones
    own = (np.where(bit, ones, zeros) + 0.5) / (total + 1)
    weight = np.where(seen, 1 / (1 + np.exp(-np.clip(lead, -700, 700))), 1.0)
    return np.where(total > 0, weight * own + (1 - weight) * deeper, own), total > 0


def shallow_totals(table: pa.Table) -> pa.Table:
    """What the contexts above ``SPLIT`` need from the contexts of one task."""
    codes, counts = table.column("gram").to_numpy(), table.column("known").to_numpy().astype(float)
    rows = []
    for node, bit in decisions(codes & 255):
        place, zeros, ones, _, mixed = levels(codes, counts, node, bit)[-1]
        first = np.unique(place, return_index=True)[1]
        rows.append(np.stack([codes[first] >> 8 * DEPTH, node[first], zeros, ones, mixed]))
    last, node, zeros, ones, mixed = np.concatenate(rows, axis=1)
    return pa.table({"last": last.astype(np.int64), "node": node.astype(np.int64), "zeros": zeros, "ones": ones, "mixed": mixed})


def shallow_model(rows: list[tuple]) -> list[np.ndarray]:
    """Zeros, ones and lead of the contexts of one byte (256 x 256), then of the empty context (256)."""
    zeros, ones, deeper = np.zeros((3, 256, 256))
    for last, node, *values in rows:
        zeros[last, node], ones[last, node], deeper[last, node] = values
    own = evidence(zeros, ones)
    mixed = np.where(zeros + ones > 0, np.logaddexp(own, deeper) + LOG_HALF, 0)
    return [zeros, ones, own - deeper, zeros.sum(0), ones.sum(0), evidence(zeros.sum(0), ones.sum(0)) - mixed.sum(0)]


def gram_scores(table: pa.Table, model: list[np.ndarray]) -> pa.Table:
    """Log10 probability of the last byte of each gram after the bytes before it."""
    codes, known = table.column("gram").to_numpy(), table.column("known").to_numpy().astype(float)
    zeros1, ones1, lead1, zeros0, ones0, lead0 = model
    score, last = np.zeros(len(codes)), codes >> 8 * DEPTH
    for node, bit in decisions(codes & 255):
        p, seen = np.full(len(codes), 0.5), np.zeros(len(codes), bool)
        for place, zeros, ones, lead, _ in levels(codes, known, node, bit):
            p, seen_now = blend(p, seen, zeros[place], ones[place], lead[place], bit)
            seen = seen | seen_now
        p, seen_now = blend(p, seen, zeros1[last, node], ones1[last, node], lead1[last, node], bit)
        p, _ = blend(p, seen | seen_now, zeros0[node], ones0[node], lead0[node], bit)
        score += np.log10(p)
    return pa.table({"key": codes, "n": table.column("n"), "score": score})


class Places:
    """Place of each of many keys in a table: by hash for byte strings, by search for numbers."""

    def __init__(self, keys: pa.ChunkedArray):
        self.numbers = pa.types.is_integer(keys.type)
        self.keys = keys.to_numpy() if self.numbers else {key: i for i, key in enumerate(keys.to_pylist())}
        if self.numbers:
            self.order = np.argsort(self.keys)
            self.keys = self.keys[self.order]

    def find(self, keys) -> np.ndarray:
        """The place of each key, -1 if it has none."""
        if not self.numbers:
            return np.array([self.keys.get(key, -1) for key in keys], np.int64)
        if not len(self.keys):
            return np.full(len(keys), -1)
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, self.order[at], -1)


def frequent_values(table: DataFrame, values: list[str]) -> tuple[Places, np.ndarray]:
    """Keys and values of up to ``FREQUENT`` rows with the largest n, by size classes."""
    size, allowed, least = F.floor(8 * F.log2(F.col("n") + 1)), FREQUENT, 1 << 30
    for bucket, count in table.groupBy(size.alias("size")).count().orderBy(F.desc("size")).collect():
        allowed -= count
        if allowed < 0:
            break
        least = bucket
    rows = table.where(size >= least).select("key", *values).toArrow()
    return Places(rows.column("key")), np.stack([rows.column(v).to_numpy().astype(float) for v in values], axis=1)


def sum_values(rows: DataFrame, lookups: list[tuple[Callable, DataFrame, list[str]]]) -> DataFrame:
    """For each row (id, data) sums over the keys of its data, for several lookups in one pass.

    A lookup is a function that gives the distinct keys of data and how often each
    occurs, a table (key, n, values) and the names of the values to sum. The most frequent
    keys go to the executors; only keys beyond these are joined, so few rows are
    shuffled and nothing sent grows with the tables. All columns of ``rows`` but data stay.
    """
    kept = [c for c in rows.columns if c != "data"]
    functions = [keys_of for keys_of, _, _ in lookups]
    shared = rows.sparkSession.sparkContext.broadcast([frequent_values(table, values) for _, table, values in lookups])

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns, names = [batch.column(c) for c in kept], list(kept)
            for which, (keys_of, (places, value_of)) in enumerate(zip(functions, shared.value)):
                sums, keys, times = np.zeros((batch.num_rows, value_of.shape[1])), [], []
                for i, data in enumerate(batch.column("data")):
                    own, n = keys_of(data.as_py() or b"")
                    at, n = places.find(own), np.asarray(n)
                    sums[i] = n[at >= 0] @ value_of[at[at >= 0]]
                    missing = np.flatnonzero(at < 0).tolist()
                    keys.append([own[j] for j in missing])
                    times.append(n[missing].tolist())
                key_type = pa.int64() if places.numbers else pa.binary()
                columns += [pa.array(list(sums), pa.list_(pa.float64())), pa.array(keys, pa.list_(key_type)),
                            pa.array(times, pa.list_(pa.int64()))]
                names += [f"{part}_{which}" for part in ("sums", "keys", "times")]
            yield pa.RecordBatch.from_arrays(columns, names=names)

    schema = [f"{c} {kind}" for c, kind in rows.select(*kept).dtypes]
    for which, (_, table, _) in enumerate(lookups):
        kind = table.schema["key"].dataType.simpleString()
        schema += [f"sums_{which} array<double>", f"keys_{which} array<{kind}>", f"times_{which} array<long>"]
    result = partial = materialize(rows.mapInArrow(look_up, ", ".join(schema)))
    for which, (_, table, values) in enumerate(lookups):
        rest = partial.select("id", F.inline(F.arrays_zip(f"keys_{which}", f"times_{which}"))).toDF("id", "key", "times")
        more = rest.join(table, "key").groupBy("id").agg(*(F.sum(F.col("times") * F.col(v)).alias(f"more_{v}") for v in values))
        result = result.join(more, "id", "left").withColumns(
            {v: F.col(f"sums_{which}")[i] + F.coalesce(f"more_{v}", F.lit(0.0)) for i, v in enumerate(values)})
    return result.select(*kept, *(v for _, _, values in lookups for v in values))


def count_words(texts: DataFrame) -> DataFrame:
    """Distinct words of texts (data, learn): key, n in all texts, known in those to learn from."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            every, learnt = Counter(), Counter()
            for data, learn in zip(batch.column("data"), batch.column("learn").to_pylist()):
                (learnt if learn else every).update(tokens(data.as_py() or b""))
            every.update(learnt)
            yield pa.RecordBatch.from_arrays([pa.array(every, pa.binary()), pa.array(every.values(), pa.int64()),
                                              pa.array([learnt[key] for key in every], pa.int64())], names=["key", "n", "known"])

    return texts.select("data", "learn").mapInArrow(count, "key binary, n long, known long").groupBy("key").agg(
        F.sum("n").alias("n"), F.sum("known").alias("known"))


def learn_contexts(texts: DataFrame) -> DataFrame:
    """Grams of all texts (data, learn) as a table of key, n and score, the log10 probability of the gram's last byte."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            learn = batch.column("learn").to_pylist()
            for wanted in (True, False):
                codes, n = gram_counts(data.as_py() or b"" for data, own in zip(batch.column("data"), learn) if own == wanted)
                yield pa.RecordBatch.from_arrays([pa.array(codes), pa.array(n if wanted else np.zeros_like(n)), pa.array(n)],
                                                 names=["gram", "known", "n"])

    counted = materialize(texts.select("data", "learn").mapInArrow(count, "gram long, known long, n long").groupBy("gram").agg(
        F.sum("known").alias("known"), F.sum("n").alias("n")))
    tasks = max(texts.sparkSession.sparkContext.defaultParallelism, counted.count() // GRAMS_PER_TASK)
    by_context = lambda: counted.groupBy(F.pmod(F.xxhash64(F.shiftright("gram", 8 * (DEPTH + 1 - SPLIT))), F.lit(tasks)))
    totals = by_context().applyInArrow(shallow_totals, "last long, node long, zeros double, ones double, mixed double")
    model = shallow_model([tuple(row) for row in totals.groupBy("last", "node").agg(
        *(F.sum(c).alias(c) for c in ("zeros", "ones", "mixed"))).collect()])
    return materialize(by_context().applyInArrow(lambda table: gram_scores(table, model), "key long, n long, score double"))


def score_texts(df: DataFrame, held_out_of: int = 10, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Log10 probability of each whole text under the context-tree model and under word frequencies.

    The model learns from the texts whose id, as decimal text, has a CRC-32 not
    divisible by ``held_out_of``. Returns doc_id, held_out, n_tokens, n_known (tokens seen
    in training), train_tokens, base_score (smoothed word frequencies), score, and
    bits_per_byte, the code length over the tokens with a space before each.
    Null and empty texts are their end alone; repeated rows count and are scored each.
    """
    texts = df.select(F.monotonically_increasing_id().alias("id"), F.col(id_column).cast("long").alias("doc_id"),
                      F.col(text_column).cast("binary").alias("data"),
                      (crc32_remainder(id_column, held_out_of) != 0).alias("learn"))
    words = materialize(count_words(texts))
    total, distinct = words.agg(F.coalesce(F.sum("known"), F.lit(0)), F.count_if(F.col("known") > 0)).first()
    base = F.log10((F.col("known") + SMOOTHING) / (total + SMOOTHING * (distinct + 1)))
    table = words.select("key", "n", F.lit(1.0).alias("n_tokens"), (F.col("known") > 0).cast("double").alias("n_known"),
                         base.alias("base_score"), (F.octet_length("key") + 1).cast("double").alias("bytes"))
    sums = sum_values(texts, [(word_counts, table, ["n_tokens", "n_known", "base_score", "bytes"]),
                              (text_grams, learn_contexts(texts), ["score"])])
    return sums.select(
        "doc_id", (~F.col("learn")).alias("held_out"), F.round("n_tokens").cast("long").alias("n_tokens"),
        F.round("n_known").cast("long").alias("n_known"), F.lit(total).cast("long").alias("train_tokens"), "base_score", "score",
        (-F.col("score") * math.log2(10) / F.col("bytes")).alias("bits_per_byte"))
