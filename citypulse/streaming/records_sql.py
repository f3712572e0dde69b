"""Reference SQL (DuckDB dialect) for what the record streams end with."""

DAILY_SIGHTINGS_SQL = r"""
WITH d AS (
  SELECT *, CASE WHEN regexp_full_match(substr(regexp_extract(source, '[^/]*$'), 1, 8), '\d{8}')
                 THEN CAST(try_strptime(substr(regexp_extract(source, '[^/]*$'), 1, 8), '%Y%m%d') AS DATE) END
              AS listing_day
  FROM event_records)
SELECT listing_day, type, count(*) AS sightings, count(DISTINCT id) AS events
FROM d
WHERE listing_day IS NOT NULL AND written_at <= CAST(listing_day AS TIMESTAMP) + INTERVAL 168 HOUR
GROUP BY listing_day, type"""
