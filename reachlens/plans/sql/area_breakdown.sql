-- Reach per (district, handset vendor), each seen on any row of the device.
WITH v AS (SELECT * FROM device_months WHERE ifa IS NOT NULL AND length(ifa) > 0 AND lower(ifa) <> 'null'),
areas AS (
  SELECT DISTINCT s.ifa, a.district AS area
  FROM (SELECT ifa, unnest(gps) AS g FROM v) s JOIN area_cells a ON a.geohash = substr(s.g.geohash, 1, 6)
), vals AS (SELECT DISTINCT ifa, device.device_vendor AS value FROM v)
SELECT area, value, count(DISTINCT ifa) AS reach FROM areas JOIN vals USING (ifa) GROUP BY 1, 2
