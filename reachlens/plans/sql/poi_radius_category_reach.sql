-- Distinct devices per POI category at levels 1-4 whose daily gps points fall within a POI's radius,
-- by brute-force great-circle distance over every (point, POI) pair; zero-filled.
WITH pts AS (
  SELECT DISTINCT ifa, CAST(g.latitude AS DOUBLE) AS la, CAST(g.longitude AS DOUBLE) AS lo
  FROM (SELECT ifa, unnest(gps) AS g FROM device_days WHERE ifa IS NOT NULL AND length(ifa) > 0 AND lower(ifa) <> 'null')
  WHERE g.latitude IS NOT NULL AND g.longitude IS NOT NULL AND NOT isnan(g.latitude) AND NOT isnan(g.longitude)
), poi AS (
  SELECT unique_id, TRY_CAST(trim(latitude) AS DOUBLE) AS pla, TRY_CAST(trim(longitude) AS DOUBLE) AS plo,
         TRY_CAST(trim(radius) AS DOUBLE) AS r
  FROM poi_master
), inside AS (
  SELECT DISTINCT pts.ifa, poi.unique_id
  FROM pts, poi
  WHERE poi.pla IS NOT NULL AND poi.plo IS NOT NULL AND poi.r IS NOT NULL AND poi.r >= 0
    AND 2 * 6371008.8 * asin(least(1.0, sqrt(pow(sin(radians(poi.pla - pts.la) / 2), 2)
        + cos(radians(pts.la)) * cos(radians(poi.pla)) * pow(sin(radians(poi.plo - pts.lo) / 2), 2)))) <= poi.r
), lv AS (
  SELECT p.unique_id, p.level_id, l.level, substr(p.level_id, 1, [3, 6, 9, 13][l.level]) AS code
  FROM poi_master p, (SELECT unnest([1, 2, 3, 4]) AS level) l
), names AS (
  SELECT level_id, min(l1_name) n1, min(l2_name) n2, min(l3_name) n3, min(l4_name) n4 FROM poi_taxonomy GROUP BY level_id
), codes AS (
  SELECT lv.level, lv.code, min(CASE lv.level WHEN 1 THEN n.n1 WHEN 2 THEN n.n2 WHEN 3 THEN n.n3 ELSE n.n4 END) AS name
  FROM lv LEFT JOIN names n USING (level_id) GROUP BY lv.level, lv.code
), counts AS (
  SELECT lv.level, lv.code, count(DISTINCT inside.ifa) AS reach FROM inside JOIN lv USING (unique_id) GROUP BY 1, 2
)
SELECT c.level, c.code, c.name, coalesce(k.reach, 0) AS reach FROM codes c LEFT JOIN counts k USING (level, code)
