"""Order MinHash against the same selection over exploded k-mers; texts are made up for the tests."""

import hashlib
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from panelcast.llm import edit_sketch as es
from panelcast.llm.columns import POSITION_BITS


def texts(n, seed, words=40):
    rng = random.Random(seed)
    return [" ".join(rng.choices(["um", "dois", "três", "a", "b", "o"], k=rng.randrange(words))) for _ in range(n)]


def exploded_signatures(df, k, selected, bin_bits):
    """Signatures from one row per k-mer, with windows: rows of id, bin and value."""
    words = df.select("id", F.posexplode(F.expr(r"filter(split(text, '[\\x20\\x09-\\x0D]+'), w -> w != '')")).alias("at", "word"))
    by_text = Window.partitionBy("id").orderBy("at")
    hashes = [F.lead(F.xxhash64("word"), i).over(by_text) for i in range(k)]
    size = F.count("*").over(Window.partitionBy("id"))
    kmers = words.select("id", "at", F.shiftright(F.xxhash64(*hashes), POSITION_BITS).alias("kmer"), size.alias("n")).where(
        (F.col("at") + k <= F.col("n")) | (F.col("at") == 0))
    earlier = (F.row_number().over(Window.partitionBy("id", "kmer").orderBy("at")) - 1).cast("int")
    numbered = kmers.select("id", "at", F.xxhash64("kmer", earlier).alias("h")).select(
        "id", "at", F.shiftright("h", POSITION_BITS).alias("hash"), F.shiftright("h", 64 - bin_bits).alias("bin"))
    place = F.row_number().over(Window.partitionBy("id", "bin").orderBy("hash", "at"))
    chosen = numbered.withColumn("place", place).where(F.col("place") <= selected)
    tuples = chosen.groupBy("id", "bin").agg(F.sort_array(F.collect_list(F.struct("at", "hash")))["hash"].alias("hashes"))
    return tuples.select("id", "bin", F.shiftrightunsigned(F.xxhash64("hashes"), 48).alias("value"))


@pytest.mark.parametrize("k, selected, bin_bits", [(2, 2, 6), (1, 3, 3), (4, 1, 2)])
def test_signatures_equal_selection_over_rows(spark, k, selected, bin_bits):
    rows = list(enumerate(["", " \n", "um", "um dois", "a " * 300, *texts(40, 5, 200)]))
    df = spark.createDataFrame(rows, "id long, text string")
    got = {(r.id, i - (1 << bin_bits - 1)): v for r in df.select(
        "id", es.order_minhash(F.col("text"), k, selected, bin_bits).alias("s")).collect() for i, v in enumerate(r.s) if v is not None}
    assert got == {(r.id, r.bin): r.value for r in exploded_signatures(df, k, selected, bin_bits).collect()}


def test_moved_passages_lower_the_likeness(spark):
    rng = random.Random(9)
    words = [f"w{i}" for i in range(600)]
    whole, halves = " ".join(words), " ".join(words[300:] + words[:300])
    few = " ".join(w if rng.random() > 0.02 else "other" for w in words)
    mixed = " ".join(rng.sample(words, 600))
    rows = [(i, whole, t) for i, t in enumerate([whole, few, halves, mixed])]
    a, b = (es.order_minhash(F.col(c)) for c in "ab")
    near = [r[0] for r in spark.createDataFrame(rows, "id int, a string, b string").orderBy("id").select(es.likeness(a, b)).collect()]
    assert near[0] == 1 and near[0] > near[1] > 0.7 > near[2] > 0.3 > 0.05 > near[3]


@pytest.mark.parametrize("n", [0, 1, 2, 90])
def test_edited_texts_come_from_the_next_smaller_id(spark, n):
    rows = [(i * i, t if i % 7 else None, "x") for i, t in enumerate(texts(n, 4))]
    got = {r.doc_id: r for r in es.compare_edits(spark.createDataFrame(rows, "doc_id long, text string, next string").repartition(5)).collect()}
    assert len(got) == n
    order = sorted(((i, t or "") for i, t, _ in rows), reverse=True)
    for (doc_id, text), (next_id, following) in zip(order, order[1:] + order[:1]):
        half = len(text) // 2
        edited = text[:len(text) - half] + following[:half]
        r = got[doc_id]
        assert (r.n_chars, r.edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert (r.near_next == 1) == (r.fingerprint == got[next_id].fingerprint)
        assert (r.near_edited == 1) == (r.fingerprint == r.edited_fingerprint)
        assert edited != text or r.near_edited == 1


def test_rows_without_or_with_repeated_ids(spark):
    rows = [(None, "a b c"), (None, None), (None, "a b c"), (5, "x y"), (5, "x y"), (5, "z")]
    got = es.compare_edits(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.n_chars) for r in got) == [(0, 0), (0, 5), (0, 5), (5, 1), (5, 3), (5, 3)]


def test_plan_has_no_python_and_no_global_sort(spark):
    df = spark.createDataFrame([(i, "a b c d") for i in range(50)], "doc_id long, text string")
    df = es.with_next(df, "doc_id", ["text"])
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan and "CartesianProduct" not in plan
