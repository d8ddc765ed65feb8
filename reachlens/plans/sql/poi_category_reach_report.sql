-- Monthly distinct devices seen in POI cells (6 characters) per category code at levels 1-4, zero-filled.
WITH lv AS (
  SELECT p.unique_id, p.level_id, substr(p.geohash9, 1, 6) AS cell, l.level,
         substr(p.level_id, 1, [3, 6, 9, 13][l.level]) AS code
  FROM poi_master p, (SELECT unnest([1, 2, 3, 4]) AS level) l
), names AS (
  SELECT level_id, min(l1_name) n1, min(l2_name) n2, min(l3_name) n3, min(l4_name) n4
  FROM poi_taxonomy GROUP BY level_id
), codes AS (
  SELECT lv.level, lv.code,
         min(CASE lv.level WHEN 1 THEN n.n1 WHEN 2 THEN n.n2 WHEN 3 THEN n.n3 ELSE n.n4 END) AS name
  FROM lv LEFT JOIN names n USING (level_id) GROUP BY lv.level, lv.code
), periods AS (SELECT DISTINCT period FROM device_months),
sightings AS (
  SELECT DISTINCT period, ifa, substr(g.geohash, 1, 6) AS cell
  FROM (SELECT period, ifa, unnest(gps) AS g FROM device_months
        WHERE ifa IS NOT NULL AND length(ifa) > 0 AND lower(ifa) <> 'null')
  WHERE g.geohash IS NOT NULL
), counts AS (
  SELECT s.period, lv.level, lv.code, count(DISTINCT s.ifa) AS reach
  FROM sightings s JOIN (SELECT DISTINCT cell, level, code FROM lv WHERE length(cell) = 6) lv USING (cell)
  GROUP BY 1, 2, 3
)
SELECT p.period, c.level, c.code, c.name, coalesce(k.reach, 0) AS reach
FROM codes c CROSS JOIN periods p
LEFT JOIN counts k ON k.period = p.period AND k.level = c.level AND k.code = c.code
