-- Reach of the geofence audience per handset price class.
WITH aud AS (
  SELECT DISTINCT dev_ifa AS ifa FROM geofence_hits
  WHERE dev_ifa IS NOT NULL AND length(dev_ifa) > 0 AND lower(dev_ifa) <> 'null'
), cls AS (
  SELECT DISTINCT ifa, CASE pricegrade WHEN 1 THEN 'high' WHEN 2 THEN 'mid' WHEN 3 THEN 'low' ELSE 'unknown' END AS c
  FROM device_prices
)
SELECT coalesce(cls.c, 'unknown') AS price_class, count(DISTINCT aud.ifa) AS reach
FROM aud LEFT JOIN cls USING (ifa) GROUP BY 1
