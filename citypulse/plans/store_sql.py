"""Reference SQL (DuckDB dialect) for the report-store and record-table jobs."""

from citypulse.plans.analysis_sql import ALL_REPORTS_SQL, TYPED_CTE

REPORT_CELLS_SQL = f"""
WITH r AS ({ALL_REPORTS_SQL}),
c AS (
  SELECT report AS table_name, CAST(id AS VARCHAR) AS row_key, m.family, m.qualifier,
         CASE m.qualifier
           WHEN 'level' THEN printf('%.4f', round(level, 4))
           WHEN 'type' THEN type
           WHEN 'location' THEN location
           WHEN 'year' THEN CAST(year AS VARCHAR)
           WHEN 'season' THEN CAST(season AS VARCHAR) END AS value
  FROM r JOIN (VALUES
      ('group', 'info', 'level'), ('group', 'info', 'type'),
      ('location', 'info', 'level'), ('location', 'info', 'location'),
      ('location_group', 'lg', 'location'), ('location_group', 'lg', 'type'), ('location_group', 'info', 'level'),
      ('y_s_group', 'ysg', 'type'), ('y_s_group', 'ysg', 'year'), ('y_s_group', 'ysg', 'season'),
      ('y_s_group', 'info', 'level'),
      ('s_group', 'sga', 'location'), ('s_group', 'sga', 'season'), ('s_group', 'info', 'level'))
    AS m(tbl, family, qualifier) ON m.tbl = r.report)
SELECT * FROM c WHERE value IS NOT NULL"""

REPORT_UPSERT_SQL = f"""
WITH n AS ({REPORT_CELLS_SQL}),
o AS (SELECT table_name, row_key, family, qualifier, max(value) AS value FROM cell_store GROUP BY ALL)
SELECT * FROM n
UNION ALL
SELECT * FROM o WHERE NOT EXISTS (
  SELECT 1 FROM n WHERE n.table_name = o.table_name AND n.row_key = o.row_key
                    AND n.family = o.family AND n.qualifier = o.qualifier)"""

RECORDS_TO_REPORT_CELLS_SQL = REPORT_UPSERT_SQL

REPORT_DIFF_SQL = f"""
WITH n AS ({REPORT_CELLS_SQL}),
o AS (SELECT table_name, row_key, family, qualifier, max(value) AS value FROM cell_store GROUP BY ALL)
SELECT coalesce(o.table_name, n.table_name) AS table_name, coalesce(o.row_key, n.row_key) AS row_key,
       coalesce(o.family, n.family) AS family, coalesce(o.qualifier, n.qualifier) AS qualifier,
       o.value AS old_value, n.value AS new_value,
       CASE WHEN o.value IS NULL THEN 'added' WHEN n.value IS NULL THEN 'stale' ELSE 'changed' END AS change
FROM o FULL OUTER JOIN n USING (table_name, row_key, family, qualifier)
WHERE o.value IS DISTINCT FROM n.value"""

CELLS_TO_REPORTS_SQL = """
SELECT table_name, row_key,
       max(value) FILTER (WHERE qualifier = 'type') AS type,
       max(value) FILTER (WHERE qualifier = 'location') AS location,
       TRY_CAST(max(value) FILTER (WHERE qualifier = 'year') AS INTEGER) AS year,
       TRY_CAST(max(value) FILTER (WHERE qualifier = 'season') AS INTEGER) AS season,
       TRY_CAST(max(value) FILTER (WHERE family = 'info' AND qualifier = 'level') AS DOUBLE) AS level
FROM cell_store GROUP BY table_name, row_key"""

EXTRACT_PENDING_PAGES_SQL = r"""
SELECT path, saved_at FROM archived_pages p
WHERE NOT EXISTS (
  SELECT 1 FROM event_records r
  WHERE r.source = regexp_extract(p.path, '^.*?/(run-.*)$', 1) AND p.path LIKE '%/run-%')"""

RECORDS_FROM_JSON_SQL = "WITH" + TYPED_CTE + """
SELECT id, title, location, start_date, end_date, type, people_join, people_interested FROM typed"""

REPORT_HISTORY_SQL = """
WITH rows AS (
  SELECT version, table_name, row_key, max(value) FILTER (WHERE qualifier = 'type') AS type,
         max(value) FILTER (WHERE qualifier = 'location') AS location,
         TRY_CAST(max(value) FILTER (WHERE qualifier = 'year') AS INTEGER) AS year,
         TRY_CAST(max(value) FILTER (WHERE qualifier = 'season') AS INTEGER) AS season,
         TRY_CAST(max(value) FILTER (WHERE qualifier = 'level' AND family = 'info') AS DOUBLE) AS level
  FROM cell_store_versions GROUP BY version, table_name, row_key),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY version, table_name, type, location, year, season
                               ORDER BY CAST(row_key AS BIGINT)) AS place
  FROM rows WHERE level IS NOT NULL),
found AS (
  SELECT *, lag(level) OVER (PARTITION BY table_name, type, location, year, season ORDER BY version) AS previous_level
  FROM ranked WHERE place = 1)
SELECT version, (SELECT max(published_at) FROM cell_store_versions v WHERE v.version = found.version) AS published_at,
       table_name, type, location, year, season, level, previous_level, level - previous_level AS change
FROM found"""
