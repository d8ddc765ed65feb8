-- Reach of the geofence audience per division, district and thana from monthly gps cells.
WITH aud AS (
  SELECT DISTINCT dev_ifa AS ifa FROM geofence_hits
  WHERE dev_ifa IS NOT NULL AND length(dev_ifa) > 0 AND lower(dev_ifa) <> 'null'
), cells AS (
  SELECT DISTINCT ifa, substr(g.geohash, 1, 6) AS cell
  FROM (SELECT ifa, unnest(gps) AS g FROM device_months WHERE ifa IN (SELECT ifa FROM aud))
  WHERE g.geohash IS NOT NULL
), j AS (SELECT c.ifa, a.division, a.district, a.thana FROM cells c JOIN area_cells a ON a.geohash = c.cell)
SELECT 'division' AS level, division AS area, count(DISTINCT ifa) AS reach FROM j GROUP BY division
UNION ALL SELECT 'district', district, count(DISTINCT ifa) FROM j GROUP BY district
UNION ALL SELECT 'thana', thana, count(DISTINCT ifa) FROM j GROUP BY thana
