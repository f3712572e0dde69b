"""Reference SQL (DuckDB dialect) for crawl jobs that need no markup parsing."""

FETCH_ERRORS_SQL = """
SELECT fetch_id, run_id, day, type, page_offset, url, status, fetched_at
FROM crawl_responses WHERE status IS DISTINCT FROM 200"""

FETCH_STATUS_SUMMARY_SQL = """
WITH c AS (SELECT run_id, status, count(*) AS fetches, min(fetched_at) AS first_at, max(fetched_at) AS last_at
           FROM crawl_responses GROUP BY run_id, status)
SELECT *, CAST(fetches AS DOUBLE) / sum(fetches) OVER (PARTITION BY run_id) AS share FROM c"""

CRAWL_FRONTIER_SQL = """
WITH runs AS (SELECT run_id, min(day) AS first_day, max(day) AS last_day FROM crawl_responses GROUP BY run_id),
days AS (SELECT run_id, CAST(unnest(generate_series(first_day, last_day, INTERVAL 1 DAY)) AS DATE) AS day FROM runs),
types AS (SELECT * FROM (VALUES ('music'), ('drama'), ('salon'), ('party'), ('film'), ('exhibition'),
                                ('commonweal'), ('travel'), ('sports'), ('others')) t(type))
SELECT run_id, day, type, 0 AS page_offset,
       'https://city.example.org/events/' || strftime(day, '%Y%m%d') || '-' || type || '?start=0' AS url
FROM days CROSS JOIN types"""

ERROR_LOG_STATUS_SQL = """
WITH f AS (SELECT *, row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, fetch_id DESC) AS back
           FROM crawl_responses WHERE status IS DISTINCT FROM 200)
SELECT url, count(*) AS failures, count(DISTINCT run_id) AS runs, min(fetched_at) AS first_failed_at,
       max(fetched_at) AS last_failed_at, max(status) FILTER (WHERE back = 1) AS last_status,
       EXISTS (SELECT 1 FROM crawl_responses r JOIN f l ON l.url = r.url AND l.back = 1
               WHERE r.url = f.url AND r.status = 200
                 AND (r.fetched_at > l.fetched_at OR (r.fetched_at = l.fetched_at AND r.fetch_id > l.fetch_id))) AS recovered
FROM f GROUP BY url"""

PLANNED_CRAWL_GAPS_SQL = """
WITH days AS (SELECT DISTINCT run_id, CAST(unnest(generate_series(least(start_day, end_day), greatest(start_day, end_day),
                                                                 INTERVAL 1 DAY)) AS DATE) AS day FROM crawl_plans),
types AS (SELECT * FROM (VALUES ('music'), ('drama'), ('salon'), ('party'), ('film'), ('exhibition'),
                                ('commonweal'), ('travel'), ('sports'), ('others')) t(type))
SELECT run_id, day, type, 0 AS page_offset,
       'https://city.example.org/events/' || strftime(day, '%Y%m%d') || '-' || type || '?start=0' AS url, 'unfetched' AS reason
FROM days CROSS JOIN types
WHERE NOT EXISTS (SELECT 1 FROM crawl_responses r WHERE r.run_id = days.run_id AND r.day = days.day)"""
