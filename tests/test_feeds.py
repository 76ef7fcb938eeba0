"""Feed jobs against their plain-SQL statements, and label repair on hand-made cases."""

import pytest
from pyspark.sql import functions as F

from compare import duckdb_over, frames_match
from panelcast.functions import repair_label
from panelcast.plans import feeds

FEED_JOBS = sorted(n[:-4].lower() for n in dir(feeds) if n.endswith("_SQL") and n != "TOP_PANEL_SQL"
                   and callable(getattr(feeds, n[:-4].lower(), None)))


@pytest.fixture(scope="module")
def con(sf_dir):
    return duckdb_over(sf_dir)


@pytest.mark.parametrize("job", FEED_JOBS)
def test_feed_job_matches_sql(spark, sf_dir, con, job):
    got = getattr(feeds, job)(spark, sf_dir).toPandas()
    expected = con.sql(getattr(feeds, job.upper() + "_SQL")).df()
    ok, msg = frames_match(got, expected)
    assert ok, msg


def test_repair_label_cases(spark):
    rows = [
        ("Apela\\xc3\\xa7\\xc3\\xa3o C\\xc3\\xadvel", "Apelação Cível"),
        ("Recurso C\\xC3\\xADvel", "Recurso Cível"),
        ("Agravo", "Agravo"),
        ("Cível", "Cível"),
        ("50% a+b", "50% a+b"),
        ("", ""),
        (None, None),
        ("bad\\xzz", "bad\\xzz"),
        ("cut\\xc3", "cut\\xc3"),
        ("a\\\\xc3\\xa7", "a\\ç"),
    ]
    df = spark.createDataFrame(rows, "raw string, expected string")
    out = df.select("expected", repair_label("raw").alias("got"),
                    repair_label(repair_label("raw")).alias("twice")).collect()
    for r in out:
        assert r.got == r.expected
        assert r.twice == r.got


def test_panel_ignores_resends_and_merges_label_forms(spark):
    from panelcast.operators.panel import load_count_panel
    import datetime as dt
    d = dt.date(2016, 1, 4)
    rows = [(1, d, "Recurso C\\xc3\\xadvel", 3), (1, d, "Recurso C\\xc3\\xadvel", 3),
            (1, d, "Recurso Cível", 2), (1, d, "Agravo", None), (2, d, "Agravo", 5)]
    raw = spark.createDataFrame(rows, "court_id long, judgment_date date, type string, count long")
    got = {(r.court_id, r.series): r.value for r in load_count_panel(raw, "judgment_date").collect()}
    assert got == {(1, "Recurso Cível"): 5.0, (2, "Agravo"): 5.0}


def test_top_series_keeps_ties(spark):
    from panelcast.operators.profile import pareto_table, top_series
    totals = spark.createDataFrame([(1, "a", 50.0), (1, "b", 20.0), (1, "c", 20.0), (1, "d", 10.0)],
                                   "court_id long, series string, total double")
    assert sorted(r.series for r in top_series(totals, 2).collect()) == ["a", "b", "c"]
    cum = [r.cum_pct for r in pareto_table(totals, 2).orderBy("position").collect()]
    assert cum == pytest.approx([50.0, 70.0, 90.0, 100.0])


def test_enrich_days_does_not_double_rows(spark):
    import datetime as dt
    from panelcast.operators.reshape import enrich_days
    panel = spark.createDataFrame([(1, "a", dt.date(2000, 4, 21), 1.0), (1, "a", dt.date(2016, 1, 4), 2.0),
                                   (1, "a", dt.date(2016, 1, 2), 2.0)],
                                  "court_id long, series string, ds date, value double")
    hol = spark.createDataFrame([(dt.date(2000, 4, 21), "Sexta-feira Santa", "nacional", None),
                                 (dt.date(2000, 4, 21), "Tiradentes", "nacional", None)],
                                "holiday_date date, name string, scope string, state string")
    out = {r.ds: r for r in enrich_days(panel, hol).collect()}
    assert len(out) == 3
    assert out[dt.date(2000, 4, 21)].holiday and out[dt.date(2000, 4, 21)].dow == 6
    assert not out[dt.date(2016, 1, 4)].holiday and out[dt.date(2016, 1, 4)].business_day
    assert out[dt.date(2016, 1, 2)].holiday and not out[dt.date(2016, 1, 2)].businessday


@pytest.mark.parametrize("job", ["load_day_panel", "top_series_panel", "pareto_table", "resample_ohlc",
                                 "enrich_days", "regularize", "align_zero_fill", "ceiling_hits"])
def test_feed_plans_stay_in_the_jvm(spark, sf_dir, job):
    plan = getattr(feeds, job)(spark, sf_dir)._jdf.queryExecution().executedPlan().toString()
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in plan


def test_day_panel_reads_only_needed_columns(spark, sf_dir):
    plan = feeds.load_day_panel(spark, sf_dir)._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<court_id:bigint,judgment_date:date,type:string,count:bigint>" in plan
    assert "PushedFilters: [IsNotNull(count)]" in plan
    # Every shuffle moves the output of a map-side aggregation, never raw rows.
    lines = plan.splitlines()
    shuffles = [i for i, line in enumerate(lines) if "Exchange hashpartitioning" in line]
    assert len(shuffles) == 2
    assert all("HashAggregate" in lines[i + 1] for i in shuffles)


def test_enrich_days_falls_back_to_a_shuffled_join(spark):
    import datetime as dt
    from panelcast.operators.reshape import enrich_days
    panel = spark.createDataFrame([(1, "a", dt.date(2016, 1, 1), 1.0), (1, "a", dt.date(2016, 1, 4), 2.0)],
                                  "court_id long, series string, ds date, value double")
    hol = spark.createDataFrame([(dt.date(2016, 1, 1), "Confraternização Universal", "nacional", None)],
                                "holiday_date date, name string, scope string, state string")
    small = {r.ds: r.holiday for r in enrich_days(panel, hol).collect()}
    big = {r.ds: r.holiday for r in enrich_days(panel, hol, max_broadcast_dates=0).collect()}
    assert small == big == {dt.date(2016, 1, 1): True, dt.date(2016, 1, 4): False}


def test_panels_do_not_depend_on_row_order_or_partitions(spark, sf_dir):
    from panelcast.operators.panel import load_count_panel
    from panelcast.operators.profile import pareto_table, series_totals
    from panelcast.sources import read_table
    raw = read_table(spark, sf_dir, "day_type_counts")
    shuffled = raw.orderBy(F.rand(seed=7)).repartition(13)
    a = load_count_panel(raw, "judgment_date").toPandas()
    b = load_count_panel(shuffled, "judgment_date").toPandas()
    ok, msg = frames_match(a, b)
    assert ok, msg
    pa = pareto_table(series_totals(load_count_panel(raw, "judgment_date"))).toPandas()
    pb = pareto_table(series_totals(load_count_panel(shuffled.union(raw.limit(0)), "judgment_date"))).toPandas()
    ok, msg = frames_match(pa, pb)
    assert ok, msg


def test_adding_a_panel_does_not_change_another(spark, sf_dir):
    from panelcast.operators.panel import load_count_panel
    from panelcast.operators.profile import profile_top_types
    from panelcast.sources import read_table
    raw = read_table(spark, sf_dir, "day_type_counts")
    # A made-up second court, copied from the first with another id.
    extra = raw.where("court_id = 1").withColumn("court_id", F.lit(999).cast("long"))
    alone = profile_top_types(load_count_panel(raw, "judgment_date")).toPandas()
    both = profile_top_types(load_count_panel(raw.unionByName(extra), "judgment_date"))
    ok, msg = frames_match(alone, both.where("court_id <> 999").toPandas())
    assert ok, msg


def test_panel_with_a_large_group_of_copies_matches_brute_force(spark):
    from panelcast.operators.panel import load_count_panel
    import datetime as dt
    d0 = dt.date(2016, 1, 4)
    # One row sent 3,000 times dominates the feed; other rows are resent a few times or carry NULLs.
    rows = [(1, d0, "Agravo", 7)] * 3000
    for i in range(200):
        d = d0 + dt.timedelta(days=i % 20)
        rows += [(1 + i % 3, d, "Recurso C\\xc3\\xadvel" if i % 2 else "Recurso Cível", i % 9)] * (1 + i % 4)
    rows += [(1, d0, "Agravo", None), (2, d0, "Agravo", None), (1, d0, "Agravo", 8)]
    raw = spark.createDataFrame(rows, "court_id long, judgment_date date, type string, count long").repartition(9)
    got = {(r.court_id, r.series, r.ds): r.value for r in load_count_panel(raw, "judgment_date").collect()}
    want = {}
    for court, day, label, n in set(rows):
        if n is not None:
            key = (court, label.replace("C\\xc3\\xadvel", "Cível"), day)
            want[key] = want.get(key, 0.0) + n
    assert got == want
    assert got[(1, "Agravo", d0)] == 15.0
