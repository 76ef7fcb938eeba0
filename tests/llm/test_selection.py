"""Importance resampling and the filter audit against brute force; rows are made up for the tests."""

import hashlib
import math
import os
import random
import re
from collections import Counter, defaultdict
from itertools import permutations
from zlib import crc32

import pytest

from panelcast.llm import filter_audit, resampling

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")
PLAIN_WORD = re.compile("[^\x20\x09-\x0d]+")
ASCII_LOWER = {c: c + 32 for c in range(65, 91)}


def runs(text, longest):
    words = WORD.findall((text or "").translate(ASCII_LOWER))
    return len(words), [" ".join(words[i:i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]


def expected_draw(docs, target, percent, min_words, longest, buckets):
    """Weight, score and rank by position of each (id, text), worked out one text at a time."""
    bucket = lambda run: crc32(run.encode()) % buckets
    s = Counter(bucket(f) for _, text in docs for f in runs(text, longest)[1])
    t = Counter(bucket(f) for text in target for f in runs(text, longest)[1])
    sums = (s.total() + buckets, t.total() + buckets)
    gain = [math.floor(1000 * math.log((t[b] + 1) * sums[0] / ((s[b] + 1) * sums[1]))) for b in range(buckets)]
    rows = []
    for doc_id, text in docs:
        n, found = runs(text, longest)
        h = int(hashlib.sha256(f"2024:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        weight = sum(gain[bucket(f)] for f in found) // len(found) if found else 0
        rows.append((n, doc_id, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2 ** 32)))))
    able = sorted((r for r in rows if r[0] >= min_words), key=lambda r: (-r[4], r[1] is None, r[1] or 0))
    drawn = able[:percent * len(able) // 100]
    return Counter(r[1:] for r in rows), [(r[1], r[4], i + 1) for i, r in enumerate(drawn)]


def made_up_texts(n, seed):
    rng = random.Random(seed)
    words = ["The", "côurt", "of", "appeal", "x9", "granted", "a", "motion", "ça", "日本", "no-one"]
    return [rng.choice([" ", ", ", "\n", "_"]).join(rng.choices(words[rng.randrange(6):], k=rng.randrange(60))) for _ in range(n)]


@pytest.mark.parametrize("longest, last_keys", [(1, 10_000), (2, 3), (3, 1)])
def test_draw_equals_brute_force(spark, monkeypatch, longest, last_keys):
    monkeypatch.setattr(resampling, "LAST_KEYS", last_keys)
    docs = list(enumerate(made_up_texts(400, 1), 1)) + [(None, None), (None, "a " * 30), (0, ""), (7, "the " * 40), (7, "the " * 40)]
    target = made_up_texts(20, 2) + [None]
    df = spark.createDataFrame([(text, "x", i) for i, text in docs], "score string, rank string, doc_id long").repartition(7)
    got = resampling.resample(df, spark.createDataFrame([(t,) for t in target], "text string"), percent=30, longest=longest,
                              buckets=500, text_column="score").collect()
    rows, drawn = expected_draw(docs, target, 30, 20, longest, 500)
    assert Counter((r.doc_id, r.n_features, r.weight, r.score) for r in got) == rows
    assert sorted(((r.doc_id, r.score, r["rank"]) for r in got if r["rank"]), key=lambda r: r[2]) == drawn


@pytest.mark.parametrize("longest", [1, 2, 4])
def test_blocks_of_long_texts_join_up(monkeypatch, longest):
    text = " ".join(made_up_texts(30, 3))
    whole = Counter(f.encode() for f in runs(text, longest)[1])
    for block in (1, 13, 200, 1 << 20):
        monkeypatch.setattr(resampling, "BLOCK", block)
        parts = list(resampling.word_runs(text.encode(), longest))
        assert sum((c for _, c in parts), Counter()) == whole and sum(n for n, _ in parts) == runs(text, 1)[0]


def test_nothing_to_draw(spark):
    target = spark.createDataFrame([], "text string")
    assert resampling.resample(spark.createDataFrame([], "doc_id long, text string"), target).count() == 0
    one = resampling.resample(spark.createDataFrame([(3, "word " * 50)], "doc_id long, text string"), target).first()
    assert (one.doc_id, one.n_features, one["rank"]) == (3, 50, None)


def expected_audit(docs, labels):
    """Every order applied to every document, one at a time."""
    smallest = {}
    for doc_id, text, _ in docs:
        smallest[text or ""] = min(smallest.get(text or "", doc_id), doc_id)
    fails, parts = {}, defaultdict(list)
    for doc_id, text, source in docs:
        text = text or ""
        words = PLAIN_WORD.findall(text)
        fails[doc_id] = {name for name, failed in zip("ABCDE", (
            len(words) < 50, 100 * len(set(words)) < 65 * len(words),
            100 * len(re.findall("[A-Z]", text)) > 5 * len(text), re.search("[#$%&*|]", text),
            smallest[text] < doc_id)) if failed}
        parts[source or ""].append(doc_id)
    out = {}
    for part, members in parts.items():
        removed_by = Counter()
        for order in permutations("ABCDE"):
            left = set(members)
            for step, name in enumerate(order, 1):
                removed = {d for d in left if name in fails[d]}
                failing = {d for d in members if name in fails[d]}
                removed_by[name] += len(removed)
                redundant, left = failing - left, left - removed
                out[part, "".join(order), step] = [
                    len(left), len(removed), len(redundant), sum(fails[d] == {name} for d in members),
                    sum(labels.get(d, (0, 0))[0] == 1 for d in removed), sum(labels.get(d, (0, 0))[1] == 1 for d in removed)]
        for (of, order, step), row in out.items():
            if of == part:
                row.append(removed_by[order[step - 1]])
    return out


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_audit_equals_brute_force(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    if not os.path.isdir(folder):
        pytest.skip("no such folder")
    documents, labels = (spark.read.parquet(os.path.join(folder, f"{name}.parquet")) for name in ("documents", "labels"))
    got = filter_audit.audit_filters(documents.withColumn("mask", documents.lang), labels).collect()
    docs = [(r.doc_id, r.text, r.source) for r in documents.collect()]
    want = expected_audit(docs, {r.doc_id: (r.quality, r.toxic) for r in labels.collect()})
    assert {(r.part, r.filter_order, r.step): list(r)[3:] for r in got} == want and len(got) == len(want)


def test_audit_of_many_copies_and_no_rows(spark):
    text = "word " * 50
    rows = [(i, text, f"s{i % 2}") for i in range(1000)] + [(None, None, None), (None, "", "s0")]
    df, labels = spark.createDataFrame(rows, "doc_id long, text string, source string"), spark.createDataFrame(
        [(1, 1, None), (1, 1, 0), (2, None, 1)], "doc_id long, quality int, toxic int")
    got = {(r.part, r.filter_order, r.step): r for r in filter_audit.audit_filters(df, labels).collect()}
    assert got["s0", "EABCD", 1].removed == 499 + (got["", "EABCD", 1].removed == 0)
    assert got["s1", "EABCD", 1].removed == 500 and got["s1", "EABCD", 1].good_lost == 1
    assert got["s0", "EABCD", 1].toxic_lost == 1 and got["s0", "ABCDE", 5].kept == 0
    assert filter_audit.audit_filters(df.limit(0), labels).count() == 0


def test_fields_hold_sums_over_many_rows(spark):
    n = 3 << 40
    counts = spark.createDataFrame([("p", 31, True, False, n), ("p", 0, False, False, n)],
                                   "part string, mask int, good boolean, toxic boolean, n long")
    rows = filter_audit.audit_orders(counts, "ABCDE").collect()
    assert all((r.kept, r.removed, r.redundant, r.good_lost, r.shapley) == (
        n, n * (r.step == 1), n * (r.step > 1), n * (r.step == 1), 24 * n) for r in rows)
