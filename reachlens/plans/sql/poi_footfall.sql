-- Per top-level code: (sighting, POI) matches at 6 characters with repeats, and distinct (POI, device) pairs.
WITH s AS (
  SELECT ifa, substr(g.geohash, 1, 6) AS cell
  FROM (SELECT ifa, unnest(gps) AS g FROM device_months
        WHERE ifa IS NOT NULL AND length(ifa) > 0 AND lower(ifa) <> 'null')
  WHERE g.geohash IS NOT NULL
), p AS (
  SELECT unique_id, substr(level_id, 1, 3) AS code, substr(geohash9, 1, 6) AS cell
  FROM poi_master WHERE length(substr(geohash9, 1, 6)) = 6
), m AS (
  SELECT p.code, count(*) AS matched, count(DISTINCT (p.unique_id, s.ifa)) AS pairs
  FROM s JOIN p USING (cell) GROUP BY p.code
)
SELECT c.code, coalesce(m.matched, 0) AS matched, coalesce(m.pairs, 0) AS pairs
FROM (SELECT DISTINCT substr(level_id, 1, 3) AS code FROM poi_master) c LEFT JOIN m USING (code)
