"""Reference SQL (DuckDB dialect) for extraction jobs that need no markup parsing."""

_DISTRICT_OF = """CASE
  WHEN contains({c}, '黄浦区') THEN '黄浦区' WHEN contains({c}, '徐汇区') THEN '徐汇区'
  WHEN contains({c}, '静安区') THEN '静安区' WHEN contains({c}, '闸北区') THEN '闸北区'
  WHEN contains({c}, '杨浦区') THEN '杨浦区' WHEN contains({c}, '宝山区') THEN '宝山区'
  WHEN contains({c}, '浦东新区') THEN '浦东新区' WHEN contains({c}, '松江区') THEN '松江区'
  WHEN contains({c}, '奉贤区') THEN '奉贤区' WHEN contains({c}, '卢湾区') THEN '卢湾区'
  WHEN contains({c}, '长宁区') THEN '长宁区' WHEN contains({c}, '普陀区') THEN '普陀区'
  WHEN contains({c}, '虹口区') THEN '虹口区' WHEN contains({c}, '闵行区') THEN '闵行区'
  WHEN contains({c}, '嘉定区') THEN '嘉定区' WHEN contains({c}, '金山区') THEN '金山区'
  WHEN contains({c}, '青浦区') THEN '青浦区' WHEN contains({c}, '崇明县') THEN '崇明县' END"""

GAZETTEER_FROM_RESPONSES_SQL = f"""
WITH j AS (
  SELECT address, body FROM place_responses
  WHERE http_status = 200 AND body IS NOT NULL AND json_valid(body))
SELECT address, json_extract_string(body, '$.results[0].address') AS resolved_address,
       {_DISTRICT_OF.format(c="json_extract_string(body, '$.results[0].address')")} AS district
FROM j
WHERE json_type(body, '$.total') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
  AND CAST(json_extract(body, '$.total') AS DOUBLE) > 0
  AND json_type(body, '$.results[0].address') = 'VARCHAR'"""

TYPE_FROM_PATH_SQL = """
WITH f AS (SELECT path, regexp_extract(path, '[^/]*$') AS name FROM archived_pages)
SELECT path, CASE
  WHEN contains(name, 'music') THEN 'music' WHEN contains(name, 'drama') THEN 'drama'
  WHEN contains(name, 'salon') THEN 'salon' WHEN contains(name, 'party') THEN 'party'
  WHEN contains(name, 'film') THEN 'film' WHEN contains(name, 'exhibition') THEN 'exhibition'
  WHEN contains(name, 'commonweal') THEN 'commonweal' WHEN contains(name, 'travel') THEN 'travel'
  WHEN contains(name, 'sports') THEN 'sports' WHEN contains(name, 'others') THEN 'others'
  ELSE 'unknown type' END AS type
FROM f"""
