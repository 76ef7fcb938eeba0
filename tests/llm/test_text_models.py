"""Quality rules, language identification, language model, archives and the pipeline."""

import hashlib
import math
import os
import random
import re
import tempfile
from collections import Counter
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from panelcast.llm import language_id, lm_scoring, quality, queries, warc

WORD = re.compile("[^\x20\x09-\x0d]+")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def sample(spark, data_root):
    return spark.read.parquet(os.path.join(data_root, "sf0.001", "documents.parquet"))


def test_quality_counts_equal_brute_force(spark, sample):
    odd = [None, "", " \n\t", "a b c a b c a b c", "x\n\nx\n x\nx", "| # a b", "a b", "q w e " * 700, "One two three. " * 3]
    rows = [(i, t) for i, t in enumerate(odd)] + [(r.doc_id + 100, r.text) for r in sample.collect()]
    df = spark.createDataFrame(rows, "doc_id long, text string").withColumnRenamed("text", "features")
    texts = dict(rows)
    for r in quality.judge_quality(df, text_column="features").collect():
        text = texts[r.doc_id] or ""
        words, lines = WORD.findall(text), [line for line in text.split("\n") if WORD.search(line)]
        windows = Counter(zip(words, words[1:], words[2:]))
        covered = {i + k for i, w in enumerate(zip(words, words[1:], words[2:])) if windows[w] > 1 for k in range(3)}
        assert (r.n_words, r.word_chars, r.n_dup_lines, r.n_repeat_words) == (
            len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(covered))
        assert r.n_symbols == sum(text.count(c) for c in "#*$%&|<>")
        assert r.base_failed == (len(words) < 50 or 100 * len(covered) > 50 * len(words))
        assert not (r.base_failed and r.kept)
    assert quality.judge_quality(sample.limit(0)).count() == 0


def test_repeats_in_very_long_texts_are_exact(spark):
    # Numbers as words: all windows differ but for six words that come twice.
    text = F.array_join(F.transform(F.sequence(F.lit(0), F.lit(2_999_999)), lambda i: F.when(
        (i >= 2_000_000) & (i < 2_000_003), i - 1_000_000).otherwise(i).cast("string")), " ")
    found = spark.range(2).select(quality.repeated_words(F.split(F.concat(text, F.lit(" "), F.col("id").cast("string")), " ")))
    assert [r[0] for r in found.collect()] == [6, 6]


def test_quality_plan_stays_in_the_jvm(sample):
    plan = quality.text_features(sample)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Exchange" not in plan


def test_quality_agrees_with_labels(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "quality")
    judged = queries.quality_verdicts(spark, folder).where("not base_failed").select("doc_id", "kept").join(labels, "doc_id")
    rows = judged.collect()
    assert sum(r.kept == (r.quality == 1) for r in rows) >= 0.95 * len(rows)


def test_language_on_held_out_documents(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    truth = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang")
    rows = queries.predicted_languages(spark, folder).where("held_out").join(truth, "doc_id").collect()
    assert sum(r.lang == r.lang_pred for r in rows) >= 0.95 * len(rows)
    assert all(0 <= r.score <= 1 for r in rows)


def ranked(texts, size):
    """The most frequent runs of one to three letters, spaces at word edges included."""
    found = Counter()
    for text in texts:
        line = f" {' '.join(re.findall(r'[^\W\d_]+', text.lower()))} "
        found.update(line[i:i + n] for n in (1, 2, 3) for i in range(len(line) - n + 1) if line[i:i + n] != " ")
    code = lambda gram: sum(ord(c) << 21 * i for i, c in enumerate(reversed(gram)))
    return sorted(found, key=lambda gram: (-found[gram], code(gram)))[:size]


@pytest.mark.parametrize("block", [3, 1 << 20])
def test_out_of_place_distance_equals_brute_force(monkeypatch, block):
    monkeypatch.setattr(language_id, "BLOCK", block)
    known = {"de": ["der Hund, die Katze und das Haus", "und nun?"], "en": ["the cat and the dog -- in the house"]}
    rows = []
    for lang, texts in known.items():
        codes, n = language_id.gram_counts(texts)
        assert len(codes) == len(ranked(texts, 10 ** 6))
        rows += [(lang, int(codes[i]), rank) for rank, i in enumerate(np.argsort(-n, kind="stable")[:40])]
    profiles = language_id.Profiles(rows, 40)
    for text in ("the 3 dogs and   cats", "Haus  und\nHof", "x", "a1b"):
        own = ranked([text], 40)
        far = {}
        for lang, texts in known.items():
            place = {gram: i for i, gram in enumerate(ranked(texts, 40))}
            far[lang] = sum(abs(place.get(gram, 40) - i) for i, gram in enumerate(own))
        best = min(far, key=lambda lang: (far[lang], lang))
        assert profiles.predict(text) == (best, pytest.approx(1 - far[best] / (40 * len(own))))


def test_language_of_odd_texts(spark):
    rows = [(1, "the cat and the dog", "en"), (2, "der Hund und die Katze", "de"), (3, None, "en"), (4, "text", None)]
    profiles = language_id.learn_profiles(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    texts = spark.createDataFrame([(None,), ("",), ("12 !?",), ("THE DOG",), ("und der",)], "text string")
    got = [r.language.lang for r in language_id.predict_language(texts.coalesce(1), profiles).collect()]
    assert got == ["und", "und", "und", "en", "de"]
    assert language_id.predict_language(texts.limit(0), profiles).collect() == []
    assert len(language_id.predict_language(texts.union(texts), profiles).collect()) == 2 * len(got)
    assert language_id.predict_language(texts, profiles.limit(0)).where("language.lang != 'und'").count() == 0


def test_base_scores_and_model(spark, sample, monkeypatch):
    monkeypatch.setattr(lm_scoring, "FREQUENT", 500)  # most words and byte strings take the joined way
    rows = [(r.doc_id, r.text) for r in sample.collect()] + [(10_001, None), (10_002, ""), (10_003, "the the"), (10_003, "the the")]
    got = lm_scoring.score_texts(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    words = {i: [*(t or "").encode().lower().split(), b"\n"] for i, t in rows}
    known = Counter(w for i, _ in rows if crc32(str(i).encode()) % 10 for w in words[i])
    total, distinct = sum(known.values()), len(known)
    assert len(got) == len(rows)
    for r in got:
        base = sum(math.log10((known[w] + 0.1) / (total + 0.1 * (distinct + 1))) for w in words[r.doc_id])
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(words[r.doc_id]), sum(w in known for w in words[r.doc_id]), total)
        assert r.base_score == pytest.approx(base) and r.score < 0 and r.held_out == (crc32(str(r.doc_id).encode()) % 10 == 0)
    assert lm_scoring.score_texts(sample.limit(0)).count() == 0
    monkeypatch.setattr(lm_scoring, "FREQUENT", 1 << 19)
    again = {r.doc_id: r.score for r in lm_scoring.score_texts(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert all(r.score == pytest.approx(again[r.doc_id]) for r in got)


def test_context_probabilities_sum_to_one():
    import pyarrow as pa
    codes, n = lm_scoring.gram_counts([b"abra cadabra", b"abracadabra"])
    context = codes[codes & 255 == ord("b")][0] >> 8 << 8
    every = np.union1d(codes, context | np.arange(256))
    table = pa.table({"gram": every, "known": [dict(zip(codes, n)).get(c, 0) for c in every], "n": np.ones(len(every), int)})
    totals = {}
    for last, node, *values in zip(*(c.to_pylist() for c in lm_scoring.shallow_totals(table).columns)):
        totals[last, node] = [a + b for a, b in zip(totals.get((last, node), [0, 0, 0]), values)]
    scores = lm_scoring.gram_scores(table, lm_scoring.shallow_model([(*k, *v) for k, v in totals.items()]))
    found = [10**s for c, s in zip(scores["key"].to_pylist(), scores["score"].to_pylist()) if c >> 8 << 8 == context]
    assert len(found) == 256 and sum(found) == pytest.approx(1)
    assert np.allclose(lm_scoring.lgamma(np.array([0.5, 3, 1e6])), [math.lgamma(x) for x in (0.5, 3, 1e6)])


def test_archives_round_trip(spark):
    long = "<p>é</p>" * 200
    rows = [(1, "http://www.b.org/x#top", long), (5, "https://b.org/x", long), (3, None, long), (4, "http://a.org", None),
            (7, "a b\r\nc", "short"), (8, "http://a.org:8080/Q?x=1", "short"), (-2, "http://[bad", long + "!"), (None, "u", "\r\n\r\n" + long),
            *((10 + i, "http://a.org/" + c * 5000, "short") for i, c in enumerate("az"))]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(3)
    folder = tempfile.mkdtemp(prefix="warc-test-")
    got = warc.index_archives(warc.write_archives(pages, folder), folder).collect()
    assert [r.key for r in got] == sorted(r.key for r in got) and len(got) == len(rows)
    html = {i: (h or "").encode() for i, _, h in rows}
    for r in got:
        assert (r.payload_bytes, r.payload_digest) == (len(html[r.page_id]), hashlib.sha1(html[r.page_id]).hexdigest())
        assert (r.record_type, r.refers_to) == (("revisit", 5) if r.page_id in (1, 3) else ("response", None))
    assert warc.index_archives(warc.write_archives(pages.limit(0), folder), folder).count() == 0


def test_loser_tree_merges_any_number_of_runs():
    random.seed(6)
    for n in range(8):
        runs = [sorted((random.randint(0, 20), i) for _ in range(random.randint(0, 9))) for i in range(n)]
        assert [row[0] for row in warc.LoserTree([iter(run) for run in runs])] == sorted(row[0] for run in runs for row in run)


def test_pipeline_stages_keep_columns_and_clean_documents(spark, sample, data_root):
    clean = sample.orderBy("doc_id").first()
    odd = [(9001, None, None, None, None), (9002, "123 456", "en", "s", 7), (9003, clean.text, "en", "s", 1), (9003, clean.text, "en", "s", 1)]
    odd.append((clean.doc_id, "junk # " * 9, "en", "s", 1))
    docs = sample.select(*(f.split()[0] for f in SCHEMA.split(", "))).union(spark.createDataFrame(odd, SCHEMA)).select(
        "*", F.lit(1).alias("_row_key"), F.lit(2).alias("_Language"))
    folder = tempfile.mkdtemp(prefix="pipeline-test-")
    sizes = []
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, data_root).write.parquet(f"{folder}/{name}")
        result = spark.read.parquet(f"{folder}/{name}")
        if name != "packing":
            assert result.columns == docs.columns
            assert name == "language" or result.where("text like 'junk #%'").isEmpty()
            sizes.append(result.count())
        docs = result
    assert sizes == sorted(sizes, reverse=True)
    kept = {r.doc_id for r in docs.collect()}
    assert kept and not kept & {9001, 9002, 9003}
