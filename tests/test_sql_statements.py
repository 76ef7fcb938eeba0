"""Jobs against their SQL statements on the data with nulls, repeated rows and repeated keys."""

import os

import pytest

from compare import duckdb_over, frames_match
from panelcast.plans import feeds, judgments, models, reconcile, series

CASES = [(feeds, n[:-4].lower()) for n in dir(feeds) if n.endswith("_SQL") and n != "TOP_PANEL_SQL"
         and callable(getattr(feeds, n[:-4].lower(), None))]
CASES += [(judgments, n[:-4].lower()) for n in dir(judgments) if n.endswith("_SQL") and not n.startswith("_")]
CASES += [(series, "pairwise_summary"), (models, "seasonal_dummies"), (reconcile, "reconcile_feeds")]


@pytest.fixture(scope="module")
def odd_dir(data_root):
    return os.path.join(data_root, "odd")


@pytest.fixture(scope="module")
def odd_con(odd_dir):
    return duckdb_over(odd_dir)


@pytest.mark.parametrize("module,job", CASES, ids=[j for _, j in CASES])
def test_job_matches_sql_on_odd_rows(spark, odd_dir, odd_con, module, job):
    got = getattr(module, job)(spark, odd_dir).toPandas()
    expected = odd_con.sql(getattr(module, job.upper() + "_SQL")).df()
    ok, msg = frames_match(got, expected)
    assert ok, msg


@pytest.mark.parametrize("module,job", [(models, "seasonal_dummies"), (reconcile, "reconcile_feeds")], ids=lambda x: str(x)[:20])
def test_job_matches_sql_on_regular_rows(spark, sf_dir, module, job):
    got = getattr(module, job)(spark, sf_dir).toPandas()
    ok, msg = frames_match(got, duckdb_over(sf_dir).sql(getattr(module, job.upper() + "_SQL")).df())
    assert ok, msg


def test_courts_sum_up_their_types(spark, odd_dir):
    rows = reconcile.reconcile_feeds(spark, odd_dir).toPandas()
    sums = rows.groupby(["level", "court_id", "year_month"])[["decisions", "daily", "monthly", "ceiling_days"]].sum(min_count=1)
    types, courts = sums.loc["type"], sums.loc["all"]
    assert types.equals(courts.loc[types.index]) and courts.drop(types.index).isna()["daily"].all()
