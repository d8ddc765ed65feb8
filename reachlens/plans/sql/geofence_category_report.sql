-- Distinct devices and hit rows per POI category at levels 1-4 from hits joined by POI id, zero-filled.
WITH lv AS (
  SELECT p.unique_id, p.level_id, l.level, substr(p.level_id, 1, [3, 6, 9, 13][l.level]) AS code
  FROM poi_master p, (SELECT unnest([1, 2, 3, 4]) AS level) l
), names AS (
  SELECT level_id, min(l1_name) n1, min(l2_name) n2, min(l3_name) n3, min(l4_name) n4
  FROM poi_taxonomy GROUP BY level_id
), codes AS (
  SELECT lv.level, lv.code,
         min(CASE lv.level WHEN 1 THEN n.n1 WHEN 2 THEN n.n2 WHEN 3 THEN n.n3 ELSE n.n4 END) AS name
  FROM lv LEFT JOIN names n USING (level_id) GROUP BY lv.level, lv.code
), h AS (
  SELECT dev_ifa AS ifa, poi_id FROM geofence_hits
  WHERE dev_ifa IS NOT NULL AND length(dev_ifa) > 0 AND lower(dev_ifa) <> 'null'
), counts AS (
  SELECT lv.level, lv.code, count(DISTINCT h.ifa) AS reach, count(*) AS hits
  FROM h JOIN lv ON lv.unique_id = h.poi_id GROUP BY 1, 2
)
SELECT c.level, c.code, c.name, coalesce(k.reach, 0) AS reach, coalesce(k.hits, 0) AS hits
FROM codes c LEFT JOIN counts k USING (level, code)
