"""Reference SQL (DuckDB dialect) stating what the analysis jobs return.

Each constant is a self-contained query over the tables registered as views
under their own names.  The test suite runs them in DuckDB and compares the
rows with the Spark jobs; they share no code with the jobs.
"""

TYPED_CTE = r"""
typed AS (
  SELECT CAST(id AS BIGINT) AS id, title, location,
         CASE WHEN regexp_full_match(startDate, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}')
              THEN try_strptime(startDate, '%Y-%m-%dT%H:%M:%S') END AS start_date,
         CASE WHEN regexp_full_match(endDate, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}')
              THEN try_strptime(endDate, '%Y-%m-%dT%H:%M:%S') END AS end_date,
         type, CAST(peopleJoin AS INTEGER) AS people_join,
         CAST(peopleInterested AS INTEGER) AS people_interested
  FROM event_records)"""

DEDUP_CTE = TYPED_CTE + r""",
dedup AS (
  SELECT id, title, location, start_date, end_date, type, people_join, people_interested
  FROM (SELECT *, row_number() OVER (
          PARTITION BY id
          ORDER BY people_join DESC NULLS LAST, people_interested DESC NULLS LAST,
                   title ASC NULLS LAST, location ASC NULLS LAST, start_date ASC NULLS LAST,
                   end_date ASC NULLS LAST, type ASC NULLS LAST) AS rn
        FROM typed)
  WHERE rn = 1),
projected AS (
  SELECT *, CAST(year(start_date) AS INTEGER) AS year,
         CAST(quarter(start_date) AS INTEGER) AS season
  FROM dedup)"""

DEDUP_ACTIVITIES_SQL = "WITH" + DEDUP_CTE + "\nSELECT id, title, location, start_date, end_date, type, people_join, people_interested FROM dedup"

CALENDAR_PROJECTION_SQL = "WITH" + DEDUP_CTE + "\nSELECT id, start_date, year, season FROM projected"


def _report_sql(keys: list[str], counted: str, cap: int | None) -> str:
    key_list = ", ".join(keys)
    order = ", ".join(f"{k} ASC NULLS LAST" for k in keys)
    where = f"WHERE id <= {cap}" if cap else ""
    return (
        "WITH" + DEDUP_CTE + f""",
agg AS (
  SELECT {key_list}, count({counted}) AS total,
         CAST(sum(people_interested) AS BIGINT) AS pinum,
         CAST(sum(people_join) AS BIGINT) AS pjnum
  FROM projected GROUP BY {key_list}),
numbered AS (
  SELECT CAST(row_number() OVER (ORDER BY {order}) AS BIGINT) AS id, *,
         CASE WHEN total > 0 AND pinum IS NOT NULL AND pjnum IS NOT NULL
              THEN CAST(pinum + pjnum AS DOUBLE) / total END AS level
  FROM agg)
SELECT id, {key_list}, total, pinum, pjnum, level FROM numbered {where}"""
    )


LEVEL_BY_TYPE_SQL = _report_sql(["type"], "people_interested", 200)
LEVEL_BY_LOCATION_SQL = _report_sql(["location"], "people_interested", 200)
LEVEL_BY_LOCATION_TYPE_SQL = _report_sql(["location", "type"], "people_interested", 200)
LEVEL_BY_TYPE_YEAR_SEASON_SQL = _report_sql(["type", "year", "season"], "year", None)
LEVEL_BY_LOCATION_SEASON_SQL = _report_sql(["location", "season"], "season", None)
LOCATION_TYPE_LEVELS_SQL = _report_sql(["location", "type"], "people_interested", None)

REPORT_ROW_IDS_SQL = "WITH" + DEDUP_CTE + """,
pairs AS (SELECT DISTINCT location, type FROM dedup)
SELECT location, type,
       CAST(row_number() OVER (ORDER BY location ASC NULLS LAST, type ASC NULLS LAST) AS BIGINT) AS id
FROM pairs"""

REPORT_LIMIT_SQL = (
    "SELECT id, type, year, season, level FROM ("
    + LEVEL_BY_TYPE_YEAR_SEASON_SQL + ") r WHERE id <= 50"
)


def _tagged(tag: str, sql: str, cols: dict[str, str]) -> str:
    out = []
    for name, dtype in (("id", "BIGINT"), ("type", "VARCHAR"), ("location", "VARCHAR"),
                        ("year", "INTEGER"), ("season", "INTEGER"), ("total", "BIGINT"),
                        ("pinum", "BIGINT"), ("pjnum", "BIGINT"), ("level", "DOUBLE")):
        out.append(f"CAST({name if name in cols else 'NULL'} AS {dtype}) AS {name}")
    return f"SELECT '{tag}' AS report, {', '.join(out)} FROM ({sql}) t_{tag}"


_BASE = {"id": 1, "total": 1, "pinum": 1, "pjnum": 1, "level": 1}
ALL_REPORTS_SQL = "\nUNION ALL\n".join([
    _tagged("group", LEVEL_BY_TYPE_SQL, {**_BASE, "type": 1}),
    _tagged("location", LEVEL_BY_LOCATION_SQL, {**_BASE, "location": 1}),
    _tagged("location_group", LEVEL_BY_LOCATION_TYPE_SQL, {**_BASE, "location": 1, "type": 1}),
    _tagged("y_s_group", LEVEL_BY_TYPE_YEAR_SEASON_SQL, {**_BASE, "type": 1, "year": 1, "season": 1}),
    _tagged("s_group", LEVEL_BY_LOCATION_SEASON_SQL, {**_BASE, "location": 1, "season": 1}),
])

TOP_EVENTS_BY_TYPE_SQL = "WITH" + DEDUP_CTE + """
SELECT type, CAST(rank AS INTEGER) AS rank, id, title, people_join FROM (
  SELECT *, row_number() OVER (PARTITION BY type ORDER BY people_join DESC, id ASC) AS rank
  FROM dedup WHERE id IS NOT NULL AND type IS NOT NULL AND people_join IS NOT NULL)
WHERE rank <= 3"""

TOP_DISTRICTS_BY_TYPE_SQL = f"""
SELECT type, CAST(rank AS INTEGER) AS rank, location, level, total FROM (
  SELECT *, row_number() OVER (PARTITION BY type ORDER BY level DESC, location ASC) AS rank
  FROM ({LOCATION_TYPE_LEVELS_SQL}) p
  WHERE type IS NOT NULL AND location IS NOT NULL AND level IS NOT NULL)
WHERE rank <= 3"""

SEASON_SHARE_BY_TYPE_SQL = "WITH" + DEDUP_CTE + """,
c AS (SELECT type, season, count(*) AS events FROM projected WHERE season IS NOT NULL GROUP BY type, season)
SELECT type, season, events, CAST(events AS DOUBLE) / sum(events) OVER (PARTITION BY type) AS share FROM c"""

EVENT_DURATION_BY_TYPE_SQL = "WITH" + DEDUP_CTE + """,
d AS (SELECT type, epoch_us(end_date - start_date) / 3.6e9 AS hours FROM dedup
      WHERE start_date IS NOT NULL AND end_date IS NOT NULL AND end_date >= start_date)
SELECT type, count(*) AS events, avg(hours) AS mean_hours, max(hours) AS max_hours FROM d GROUP BY type"""

ACTIVE_EVENTS_BY_DAY_SQL = "WITH" + DEDUP_CTE + """,
spans AS (
  SELECT location, greatest(CAST(start_date AS DATE), DATE '2007-01-01') AS first_day,
         least(CAST(end_date AS DATE), DATE '2010-12-31') AS last_day
  FROM dedup WHERE start_date IS NOT NULL AND end_date IS NOT NULL AND end_date >= start_date),
days AS (SELECT CAST(d AS DATE) AS day FROM range(DATE '2007-01-01', DATE '2011-01-01', INTERVAL 1 DAY) t(d))
SELECT day, location, count(*) AS active
FROM spans JOIN days ON day BETWEEN first_day AND last_day
GROUP BY day, location"""

LEVEL_TREND_BY_TYPE_YEAR_SQL = "WITH" + DEDUP_CTE + """,
y AS (
  SELECT type, year, count(people_interested) AS total,
         CAST(sum(people_interested) AS BIGINT) AS pinum, CAST(sum(people_join) AS BIGINT) AS pjnum
  FROM projected WHERE year IS NOT NULL GROUP BY type, year),
s AS (SELECT type, year, total, CASE WHEN total > 0 AND pinum IS NOT NULL AND pjnum IS NOT NULL
                                   THEN CAST(pinum + pjnum AS DOUBLE) / total END AS level FROM y)
SELECT a.type, a.year, a.total, a.level, b.level AS prev_level, a.level - b.level AS change
FROM s a LEFT JOIN s b ON a.type IS NOT DISTINCT FROM b.type AND b.year = a.year - 1"""

LOCATION_TYPE_PIVOT_SQL = f"""
SELECT location,
  max(CASE WHEN type = 'music' THEN level END) AS music,
  max(CASE WHEN type = 'drama' THEN level END) AS drama,
  max(CASE WHEN type = 'salon' THEN level END) AS salon,
  max(CASE WHEN type = 'party' THEN level END) AS party,
  max(CASE WHEN type = 'film' THEN level END) AS film,
  max(CASE WHEN type = 'exhibition' THEN level END) AS exhibition,
  max(CASE WHEN type = 'commonweal' THEN level END) AS commonweal,
  max(CASE WHEN type = 'travel' THEN level END) AS travel,
  max(CASE WHEN type = 'sports' THEN level END) AS sports,
  max(CASE WHEN type = 'others' THEN level END) AS others,
  max(CASE WHEN type = 'unknown type' THEN level END) AS unknown_type
FROM ({LOCATION_TYPE_LEVELS_SQL}) p
WHERE type IN ('music','drama','salon','party','film','exhibition','commonweal','travel','sports','others','unknown type')
GROUP BY location"""

MONTHLY_EVENT_STARTS_SQL = "WITH" + DEDUP_CTE + """
SELECT strftime(start_date, '%Y-%m') AS month, type, count(*) AS events,
       CAST(sum(people_join) AS BIGINT) AS joined
FROM dedup WHERE start_date IS NOT NULL GROUP BY 1, 2"""

UNRESOLVED_SHARE_BY_TYPE_SQL = "WITH" + DEDUP_CTE + """
SELECT type, count(*) AS events,
       count(*) FILTER (WHERE location IS NULL OR location = '未知') AS unresolved,
       CAST(count(*) FILTER (WHERE location IS NULL OR location = '未知') AS DOUBLE) / count(*) AS share
FROM dedup GROUP BY type"""

_VALID_TS = r"regexp_full_match({c}, '\d{{4}}-\d{{2}}-\d{{2}}T\d{{2}}:\d{{2}}:\d{{2}}') AND try_strptime({c}, '%Y-%m-%dT%H:%M:%S') IS NOT NULL"
_S = "(" + _VALID_TS.format(c="startDate") + ")"
_E = "(" + _VALID_TS.format(c="endDate") + ")"

RECORD_VALIDATION_SQL = f"""
WITH flags AS (
  SELECT id IS NULL AS null_id,
         NOT coalesce({_S}, false) AS bad_start,
         NOT coalesce({_E}, false) AS bad_end,
         coalesce({_S} AND {_E} AND try_strptime(endDate, '%Y-%m-%dT%H:%M:%S') < try_strptime(startDate, '%Y-%m-%dT%H:%M:%S'), false) AS end_before_start,
         peopleJoin IS NULL AS null_join,
         peopleInterested IS NULL AS null_interested,
         coalesce(peopleJoin < 0, false) OR coalesce(peopleInterested < 0, false) AS negative_count,
         NOT coalesce(type IN ('music','drama','salon','party','film','exhibition','commonweal','travel','sports','others'), false) AS unknown_type,
         NOT coalesce(location IN ('黄浦区','徐汇区','静安区','闸北区','杨浦区','宝山区','浦东新区','松江区','奉贤区','卢湾区','长宁区','普陀区','虹口区','闵行区','嘉定区','金山区','青浦区','崇明县'), false) AS unknown_location
  FROM event_records)
SELECT problem, rows FROM (
  SELECT count(*) FILTER (WHERE null_id) AS null_id, count(*) FILTER (WHERE bad_start) AS bad_start,
         count(*) FILTER (WHERE bad_end) AS bad_end, count(*) FILTER (WHERE end_before_start) AS end_before_start,
         count(*) FILTER (WHERE null_join) AS null_join, count(*) FILTER (WHERE null_interested) AS null_interested,
         count(*) FILTER (WHERE negative_count) AS negative_count, count(*) FILTER (WHERE unknown_type) AS unknown_type,
         count(*) FILTER (WHERE unknown_location) AS unknown_location
  FROM flags) UNPIVOT (rows FOR problem IN (null_id, bad_start, bad_end, end_before_start, null_join,
                                            null_interested, negative_count, unknown_type, unknown_location))"""

EXACT_DUPLICATE_RECORDS_SQL = """
SELECT id, title, location, startDate, endDate, type, peopleJoin, peopleInterested, source, written_at,
       count(*) AS copies
FROM event_records
GROUP BY ALL HAVING count(*) >= 2"""

DUPLICATE_CONFLICTS_SQL = """
SELECT * FROM (
  SELECT id, count(*) AS sightings, count(DISTINCT title) AS titles, count(DISTINCT location) AS locations,
         count(DISTINCT startDate) AS starts, count(DISTINCT type) AS types
  FROM event_records WHERE id IS NOT NULL GROUP BY id)
WHERE titles > 1 OR locations > 1 OR starts > 1 OR types > 1"""

_LISTING_DAY = r"""CASE WHEN regexp_full_match(substr(regexp_extract(source, '[^/]*$'), 1, 8), '\d{8}')
     THEN CAST(try_strptime(substr(regexp_extract(source, '[^/]*$'), 1, 8), '%Y%m%d') AS DATE) END"""

LATE_RECORDS_SQL = f"""
WITH d AS (SELECT id, source, written_at, {_LISTING_DAY} AS listing_day FROM event_records)
SELECT id, source, written_at, listing_day,
       CAST(floor(epoch_us(written_at - CAST(listing_day AS TIMESTAMP)) / 3.6e9) AS BIGINT) AS late_hours
FROM d WHERE listing_day IS NOT NULL AND written_at >= CAST(listing_day AS TIMESTAMP) + INTERVAL 72 HOUR"""

MULTI_TYPE_EVENTS_SQL = """
SELECT id, list_sort(list_distinct(list(type) FILTER (WHERE type IN ('music','drama','salon','party','film','exhibition','commonweal','travel','sports','others')))) AS types,
       count(*) AS sightings
FROM event_records WHERE id IS NOT NULL GROUP BY id
HAVING count(DISTINCT type) FILTER (WHERE type IN ('music','drama','salon','party','film','exhibition','commonweal','travel','sports','others')) >= 2"""

SIGHTING_HISTORY_SQL = f"""
WITH d AS (SELECT *, {_LISTING_DAY} AS listing_day FROM event_records WHERE id IS NOT NULL)
SELECT id, count(*) AS sightings, count(DISTINCT listing_day) AS days, min(listing_day) AS first_day,
       max(listing_day) AS last_day, max(peopleJoin) AS max_join, max(peopleInterested) AS max_interested,
       min(written_at) AS first_written, max(written_at) AS last_written
FROM d GROUP BY id"""

ATTENDANCE_GROWTH_SQL = f"""
WITH d AS (SELECT id, peopleJoin, {_LISTING_DAY} AS listing_day FROM event_records),
u AS (SELECT * FROM d WHERE id IS NOT NULL AND listing_day IS NOT NULL AND peopleJoin IS NOT NULL),
b AS (SELECT id, min(listing_day) AS first_day, max(listing_day) AS last_day FROM u GROUP BY id)
SELECT b.id, first_day, last_day,
       (SELECT max(peopleJoin) FROM u WHERE u.id = b.id AND u.listing_day = first_day) AS first_join,
       (SELECT max(peopleJoin) FROM u WHERE u.id = b.id AND u.listing_day = last_day) AS last_join,
       CAST((SELECT max(peopleJoin) FROM u WHERE u.id = b.id AND u.listing_day = last_day)
          - (SELECT max(peopleJoin) FROM u WHERE u.id = b.id AND u.listing_day = first_day) AS BIGINT) AS growth
FROM b"""

_COUNTED_CTE = f"""
counted AS (SELECT * FROM (SELECT id, peopleJoin AS joined, {_LISTING_DAY} AS listing_day FROM event_records)
            WHERE id IS NOT NULL AND listing_day IS NOT NULL AND joined IS NOT NULL)"""

TRENDING_EVENTS_BY_WEEK_SQL = "WITH" + DEDUP_CTE + "," + _COUNTED_CTE + """,
weekly AS (SELECT id, CAST(date_trunc('week', listing_day) AS DATE) AS week_start, max(joined) AS people_join
           FROM counted GROUP BY ALL),
gains AS (SELECT w.*, CAST(w.people_join AS BIGINT) - b.people_join AS gain
          FROM weekly w JOIN weekly b ON b.id = w.id AND b.week_start + 7 = w.week_start),
ranked AS (SELECT *, row_number() OVER (PARTITION BY week_start ORDER BY gain DESC, id) AS rank FROM gains WHERE gain > 0)
SELECT week_start, rank, ranked.id, title, ranked.people_join, gain
FROM ranked JOIN dedup ON dedup.id = ranked.id WHERE rank <= 10"""

JOIN_CURVE_BY_TYPE_SQL = "WITH" + DEDUP_CTE + "," + _COUNTED_CTE + """,
seen AS (SELECT c.id, type, joined,
                CAST(floor(date_diff('day', CAST(start_date AS DATE), listing_day) / 7.0) AS INTEGER) AS week
         FROM counted c JOIN dedup ON dedup.id = c.id WHERE start_date IS NOT NULL),
events AS (SELECT id, type, max(joined) AS final FROM seen GROUP BY id, type HAVING max(joined) > 0),
weeks AS (SELECT DISTINCT seen.type, week FROM seen JOIN events USING (id)),
shares AS (SELECT w.type, w.week, e.id, max(s.joined) / e.final AS share
           FROM weeks w JOIN events e ON e.type = w.type LEFT JOIN seen s ON s.id = e.id AND s.week <= w.week
           GROUP BY w.type, w.week, e.id, e.final)
SELECT type, week, count(share) AS seen, avg(coalesce(share, 0)) AS mean_share FROM shares GROUP BY type, week"""
