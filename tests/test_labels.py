"""Label repair against a plain-Python decoder on random labels, in Spark and in SQL."""

import random
import re

import duckdb

from panelcast.functions import repair_label
from panelcast.plans.sql import repair_sql

ESCAPE = re.compile(r"\\x[0-9A-Fa-f]{2}")


def python_repair(raw):
    if raw is None:
        return None
    out, i = bytearray(), 0
    while i < len(raw):
        m = ESCAPE.match(raw, i)
        if m:
            out.append(int(raw[i + 2:i + 4], 16))
            i += 4
        else:
            out += raw[i].encode("utf-8")
            i += 1
    try:
        return out.decode("utf-8")
    except UnicodeDecodeError:
        return raw


def random_labels(n=400, seed=5):
    # Made-up labels for the test, with valid, broken and cut escapes mixed into real words.
    rng = random.Random(seed)
    pieces = ["Apela", "ção", " ", "Cível", "%", "+", "\\", "\\x", "\\xzz", "\\xc3", "\\xa7", "\\xC3\\xAD",
              "\\xe2\\x82\\xac", "\\xff", "\\x41", "\\\\xc3\\xa7", "ü", "€", "\n", "x", "c3"]
    labels = [None, ""]
    for _ in range(n):
        labels.append("".join(rng.choice(pieces) for _ in range(rng.randint(1, 6))))
    return labels


def test_repair_matches_python_decoder_in_spark_and_sql(spark):
    labels = random_labels()
    df = spark.createDataFrame([(i, v) for i, v in enumerate(labels)], "i int, raw string")
    got = {r.i: r.label for r in df.select("i", repair_label("raw").alias("label")).collect()}
    con = duckdb.connect()
    con.execute("CREATE TABLE t (i INTEGER, raw VARCHAR)")
    con.executemany("INSERT INTO t VALUES (?, ?)", list(enumerate(labels)))
    sql = dict(con.execute(f"SELECT i, {repair_sql('raw')} FROM t").fetchall())
    for i, raw in enumerate(labels):
        expected = python_repair(raw)
        assert got[i] == expected, raw
        assert sql[i] == expected, raw
        if raw is not None and "\\" not in raw:
            assert got[i] == raw
