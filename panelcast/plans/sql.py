"""SQL fragments shared by the plain-SQL statements of the jobs' results."""


def repair_sql(col: str) -> str:
    """SQL for the label repair: literal \\xNN byte escapes decoded as UTF-8, else unchanged."""
    tokens = f"regexp_extract_all({col}, '(?s)(\\\\x[0-9A-Fa-f]{{2}}|.)', 1)"
    hexed = (f"list_aggr(list_transform({tokens}, lambda tok: CASE WHEN regexp_full_match(tok, '\\\\x[0-9A-Fa-f]{{2}}') "
             f"THEN substr(tok, 3, 2) ELSE hex(encode(tok)) END), 'string_agg', '')")
    return f"(CASE WHEN contains({col}, '\\x') THEN coalesce(try(decode(unhex({hexed}))), {col}) ELSE {col} END)"


DAY_PANEL_SQL = f"""
SELECT court_id, {repair_sql('type')} AS series, judgment_date AS ds, CAST(sum(count) AS DOUBLE) AS value
FROM (SELECT DISTINCT court_id, judgment_date, type, count FROM day_type_counts WHERE count IS NOT NULL)
GROUP BY ALL"""

MONTH_PANEL_SQL = f"""
SELECT court_id, {repair_sql('type')} AS series, year_month AS ds, CAST(sum(count) AS DOUBLE) AS value
FROM (SELECT DISTINCT court_id, year_month, type, count FROM month_type_counts WHERE count IS NOT NULL)
GROUP BY ALL"""

TOTALS_PANEL_SQL = """
SELECT court_id, 'total' AS series, year_month AS ds, CAST(sum(count) AS DOUBLE) AS value
FROM (SELECT DISTINCT court_id, year_month, count FROM court_month_totals WHERE count IS NOT NULL)
GROUP BY ALL"""

TOP_SERIES_SQL = f"""
SELECT * FROM (
  SELECT court_id, series, total, CAST(rank() OVER (PARTITION BY court_id ORDER BY total DESC) AS INTEGER) AS rank
  FROM (SELECT court_id, series, sum(value) AS total FROM ({DAY_PANEL_SQL}) GROUP BY ALL))
WHERE rank <= 5"""

TOP_PANEL_SQL = f"""
SELECT p.court_id, p.series, p.ds, p.value, t.total AS sum_count
FROM ({DAY_PANEL_SQL}) p JOIN ({TOP_SERIES_SQL}) t USING (court_id, series)"""
