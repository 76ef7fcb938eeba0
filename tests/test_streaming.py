"""The streaming upsert job over several batches and a restart equals the batch ingest."""

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from compare import frames_match
from panelcast.operators.versions import current_judgments
from panelcast.sources.tables import JUDGMENTS
from panelcast.streaming.upserts import read_day_counts, read_quarantine, read_target, run_upserts

COLUMNS = ["judgment_id", "court_id", "type", "judgment_date", "recorded_at", "outcome", "n_versions"]


def row(jid, court, label, judged, recorded, outcome):
    # Made-up decisions for the test; summaries and codes are placeholders.
    return (jid, court, label, judged, recorded, "1ª Câmara Cível", "MAG-1", outcome, 2, "texto", ["a"],
            {"district": "Comarca 1", "judge_code": None})


def test_stream_batches_and_restart_match_batch_ingest(spark):
    d = dt.datetime
    batches = [
        [row(1, 1, "Apela\\xc3\\xa7\\xc3\\xa3o C\\xc3\\xadvel", d(2010, 1, 4, 10), d(2010, 1, 5), "provido"),
         row(2, 1, "Agravo", d(2010, 1, 4, 11), d(2010, 1, 5), " Improvido "),
         row(3, 2, None, d(2010, 1, 6), d(2010, 1, 7), "provido")],
        [row(1, 1, "Apela\\xc3\\xa7\\xc3\\xa3o C\\xc3\\xadvel", d(2010, 1, 4, 10), d(2010, 1, 5), "provido"),
         row(4, 2, "Agravo", None, d(2010, 1, 8), "provido"),
         row(5, 2, "Agravo", d(2110, 1, 8), d(2010, 1, 9), "provido")],
        # A late correction of decision 1 and a record of decision 2 older than the stored one.
        [row(1, 1, "Apelação Cível", d(2010, 1, 4, 10), d(2010, 9, 1), "improvido"),
         row(2, 1, "Agravo", d(2010, 1, 4, 11), d(2010, 1, 4, 12), "extinto")],
        # Two different records of decision 6 at the same time: a conflict.
        [row(6, 3, "Agravo", d(2011, 2, 1), d(2011, 2, 2), "provido"),
         row(6, 3, "Agravo", d(2011, 2, 1), d(2011, 2, 2), "improvido"),
         row(7, 3, "Recurso C\\xC3\\xADvel", d(2011, 2, 1), d(2011, 2, 3), None)],
    ]
    scratch = tempfile.mkdtemp(prefix="stream-test-")
    source, root = os.path.join(scratch, "source"), os.path.join(scratch, "state")
    os.makedirs(source)

    def add(i):
        spark.createDataFrame(batches[i], JUDGMENTS).coalesce(1).write.parquet(os.path.join(source, f"part{i}"))

    def flat():
        # Stream sources list the files of one folder level.
        for name in os.listdir(source):
            inner = os.path.join(source, name)
            if os.path.isdir(inner):
                for f in os.listdir(inner):
                    if f.endswith(".parquet"):
                        os.rename(os.path.join(inner, f), os.path.join(source, f"{name}-{f}"))

    add(0)
    add(1)
    flat()
    run_upserts(spark, source, root, max_files_per_trigger=1)
    first = read_target(spark, root).toPandas()
    assert sorted(first.judgment_id) == [1, 2]
    add(2)
    add(3)
    flat()
    run_upserts(spark, source, root, max_files_per_trigger=1)
    # Running again with nothing new changes nothing.
    run_upserts(spark, source, root, max_files_per_trigger=1)

    everything = spark.createDataFrame([r for b in batches for r in b], JUDGMENTS)
    clean, quarantine = current_judgments(everything)
    expected = clean.select(*COLUMNS).toPandas()
    got = read_target(spark, root).toPandas()
    ok, msg = frames_match(got, expected)
    assert ok, msg
    assert set(got.judgment_id) == {1, 2, 7}
    by_id = got.set_index("judgment_id")
    assert by_id.loc[1, "outcome"] == "improvido" and by_id.loc[1, "n_versions"] == 2
    assert by_id.loc[2, "outcome"] == "improvido"
    assert by_id.loc[7, "type"] == "Recurso Cível"
    reasons = {r.reason for r in quarantine.select("reason").distinct().collect()}
    assert reasons == {"null_type", "null_judged_at", "judged_after_recorded", "conflict"}
    streamed = read_quarantine(spark, root)
    assert sorted(r.reason for r in streamed.collect()) == sorted(r.reason for r in quarantine.collect())

    counts = read_day_counts(spark, root).toPandas()
    expected_counts = (clean.groupBy("court_id", "type", "judgment_date").agg(F.count(F.lit(1)).alias("n"))
                       .toPandas())
    ok, msg = frames_match(counts, expected_counts)
    assert ok, msg
    assert counts.n.sum() == len(got)


def test_fingerprinted_counts_match_full_rows(spark):
    from panelcast.operators.versions import current_decision_keys
    d = dt.datetime
    base = row(1, 1, "Agravo", d(2012, 3, 1, 9), d(2012, 3, 2), "provido")
    rows = [
        base, base,                                                     # a resend counts once
        # Same receipt time, differing only by one microsecond of the decision time: a conflict.
        row(2, 1, "Agravo", d(2012, 3, 1, 9, 0, 0, 1), d(2012, 3, 2), "provido"),
        row(2, 1, "Agravo", d(2012, 3, 1, 9, 0, 0, 2), d(2012, 3, 2), "provido"),
        # Same receipt time, the NULL sits in a different field: a conflict too.
        row(3, 2, "Agravo", d(2012, 3, 1), d(2012, 3, 2), None)[:5] + ("1ª Câmara Cível", "MAG-1", None) + base[8:],
        row(3, 2, "Agravo", d(2012, 3, 1), d(2012, 3, 2), None)[:5] + (None, "MAG-1", "provido") + base[8:],
        row(4, 2, "Recurso C\\xc3\\xadvel", d(2012, 3, 5), d(2012, 3, 6), "provido"),
    ]
    raw = spark.createDataFrame(rows, JUDGMENTS)
    clean, _ = current_judgments(raw)
    full = sorted((r.judgment_id, r.type, r.judgment_date) for r in clean.collect())
    keys = sorted((r.judgment_id, r.type, r.judgment_date) for r in current_decision_keys(raw).collect())
    assert keys == full == [(1, "Agravo", dt.date(2012, 3, 1)), (4, "Recurso Cível", dt.date(2012, 3, 5))]


def brute_force_current(rows):
    """Current version per decision by direct enumeration of the rules, for comparison."""
    valid = {repr(r): r for r in rows if r[3] is not None and r[3] <= r[4] and r[2] is not None}.values()
    by_id = {}
    for r in valid:
        by_id.setdefault(r[0], []).append(r)
    kept = {}
    for jid, versions in by_id.items():
        latest = max(v[4] for v in versions)
        at_latest = [v for v in versions if v[4] == latest]
        if len(at_latest) == 1:
            kept[jid] = (at_latest[0], len(versions))
    return kept


def test_hot_decision_with_many_versions_and_copies(spark):
    d = dt.datetime
    rows = []
    # One decision holds most rows: 300 distinct versions, each sent three times, plus 200 copies of the latest.
    for i in range(300):
        rows += [row(1, 1, "Agravo", d(2012, 1, 1), d(2012, 1, 2) + dt.timedelta(minutes=i), f"v{i}")] * 3
    rows += [row(1, 1, "Agravo", d(2012, 1, 1), d(2012, 1, 2) + dt.timedelta(minutes=299), "v299")] * 200
    # A second hot decision whose latest receipt time is shared by two distinct rows.
    for i in range(100):
        rows.append(row(2, 1, "Agravo", d(2012, 1, 1), d(2012, 1, 2) + dt.timedelta(minutes=i), f"w{i}"))
    rows.append(row(2, 1, "Agravo", d(2012, 1, 1), d(2012, 1, 2) + dt.timedelta(minutes=99), "other"))
    # Odd rows: an invalid date order, a missing type, and a plain single decision.
    rows += [row(3, 2, "Agravo", d(2013, 1, 2), d(2013, 1, 1), "x"), row(4, 2, None, d(2013, 1, 1), d(2013, 1, 2), "x"),
             row(5, 2, "Agravo", d(2013, 1, 1), d(2013, 1, 2), "x")]
    raw = spark.createDataFrame(rows, JUDGMENTS).repartition(5)
    clean, quarantine = current_judgments(raw)
    got = {r.judgment_id: (r.outcome, r.n_versions) for r in clean.collect()}
    want = {jid: (r[7], n) for jid, (r, n) in brute_force_current(rows).items()}
    assert got == want == {1: ("v299", 300), 5: ("x", 1)}
    reasons = {(r.judgment_id, r.reason) for r in quarantine.collect()}
    assert reasons == {(2, "conflict"), (3, "judged_after_recorded"), (4, "null_type")}
    assert quarantine.where("reason = 'conflict'").count() == 101


def test_fingerprint_sees_null_positions_inside_nested_values(spark):
    from panelcast.operators.versions import row_fingerprint
    d = dt.datetime
    base = row(1, 1, "Agravo", d(2012, 3, 1), d(2012, 3, 2), "provido")
    variants = [
        base,
        base[:10] + (["a", None],) + base[11:],
        base[:10] + ([None, "a"],) + base[11:],
        base[:10] + (["a", None, None],) + base[11:],
        base[:10] + ([],) + base[11:],
        base[:10] + (None,) + base[11:],
        base[:11] + ({"district": None, "judge_code": "x"},),
        base[:11] + ({"district": "x", "judge_code": None},),
        base[:11] + (None,),
        base[:5] + (None, "x") + base[7:],
        base[:5] + ("x", None) + base[7:],
    ]
    df = spark.createDataFrame(variants + [base], JUDGMENTS)
    prints = [r.fp for r in df.select(row_fingerprint(df).alias("fp")).collect()]
    assert len(set(prints[:-1])) == len(variants) and prints[-1] == prints[0]


def test_ingest_does_not_depend_on_row_order_or_partitions(spark, sf_dir):
    from panelcast.sources import read_table
    raw = read_table(spark, sf_dir, "judgments")
    shuffled = raw.orderBy(F.rand(seed=11)).repartition(7)
    a_clean, a_quarantine = current_judgments(raw)
    b_clean, b_quarantine = current_judgments(shuffled)
    assert a_clean.exceptAll(b_clean).count() == 0 and b_clean.exceptAll(a_clean).count() == 0
    assert a_quarantine.exceptAll(b_quarantine).count() == 0 and b_quarantine.exceptAll(a_quarantine).count() == 0
    assert a_clean.count() == a_clean.select("judgment_id").distinct().count()


def test_texts_of_a_stored_table_are_neither_sorted_nor_shuffled(spark, sf_dir):
    from panelcast.plans import judgments
    from panelcast.sources import read_table
    clean, quarantine = judgments.current_judgments(spark, sf_dir)
    numbered, others = current_judgments(read_table(spark, sf_dir, "judgments"))
    assert clean.exceptAll(numbered).isEmpty() and numbered.exceptAll(clean).isEmpty()
    assert quarantine.exceptAll(others).isEmpty() and others.exceptAll(quarantine).isEmpty()
    for table in (clean, quarantine):
        plan = table._jdf.queryExecution().executedPlan().toString()
        assert "BroadcastHashJoin" in plan and "Sort" not in plan and "Exchange hashpartitioning" not in plan


def test_conflicts_that_come_and_go_leave_no_stale_rows(spark):
    d = dt.datetime
    alone = row(1, 1, "Agravo", d(2010, 1, 4), d(2010, 1, 5), "provido")
    steps = [
        [alone],
        [row(1, 1, "Agravo", d(2010, 1, 4), d(2010, 1, 5), "improvido")],  # in conflict with the first
        [row(1, 1, "Agravo", d(2010, 1, 4), d(2010, 2, 5), "extinto")],    # a later record settles it
    ]
    scratch = tempfile.mkdtemp(prefix="stream-test-")
    source, root = f"{scratch}/judgments.parquet", f"{scratch}/state"
    for i in range(len(steps)):
        # The table is a folder of part files, as a cluster writes it.
        spark.createDataFrame(steps[i], JUDGMENTS).coalesce(1).write.mode("append").parquet(source)
        run_upserts(spark, source + "*", root)
        clean, quarantine = current_judgments(spark.createDataFrame([r for s in steps[:i + 1] for r in s], JUDGMENTS))
        ok, msg = frames_match(read_target(spark, root).toPandas(), clean.select(*COLUMNS).toPandas())
        assert ok, msg
        assert (read_day_counts(spark, root).agg(F.sum("n")).first()[0] or 0) == clean.count() == [1, 0, 1][i]
        assert read_quarantine(spark, root).count() == quarantine.count() == [0, 2, 0][i]


def test_no_rows_give_empty_tables_and_later_rows_arrive(spark):
    scratch = tempfile.mkdtemp(prefix="stream-test-")
    source, root = f"{scratch}/judgments.parquet", f"{scratch}/state"
    spark.createDataFrame([], JUDGMENTS).write.parquet(source)
    run_upserts(spark, source + "*", root)
    assert read_target(spark, root).columns == COLUMNS
    assert [read(spark, root).count() for read in (read_target, read_day_counts, read_quarantine)] == [0, 0, 0]
    d = dt.datetime
    rows = [row(1, 1, "Agravo", d(2010, 1, 4), d(2010, 1, 5), "provido"), row(2, 1, None, d(2010, 1, 4), d(2010, 1, 5), "provido")]
    spark.createDataFrame(rows, JUDGMENTS).write.mode("append").parquet(source)
    run_upserts(spark, source + "*", root)
    assert [read(spark, root).count() for read in (read_target, read_day_counts, read_quarantine)] == [1, 1, 1]


def test_a_batch_writes_only_the_decisions_that_it_changed(spark):
    scratch = tempfile.mkdtemp(prefix="stream-test-")
    source, root = f"{scratch}/judgments.parquet", f"{scratch}/state"
    d = dt.datetime
    batches = [[row(i, 1, "Agravo", d(2010, 1, 4), d(2010, 1, 5), "provido") for i in range(50)],
               # Resends of all, one correction and one new decision.
               [row(i, 1, "Agravo", d(2010, 1, 4), d(2010, 1, 5), "provido") for i in range(51)]
               + [row(7, 1, "Agravo", d(2010, 1, 4), d(2010, 3, 5), "extinto")]]
    for rows in batches:
        spark.createDataFrame(rows, JUDGMENTS).coalesce(1).write.mode("append").parquet(source)
        run_upserts(spark, source + "*", root)
    changes = spark.read.parquet(f"{root}/changes")
    assert {r.batch: r["count"] for r in changes.groupBy("batch").count().collect()} == {0: 50, 1: 2}
    assert {r.judgment_id for r in changes.where("batch = 1").collect()} == {7, 50}
