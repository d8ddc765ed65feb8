-- Hit devices before / from 2024-04-01 that have an Android snapshot row, with their source.
WITH h AS (SELECT dev_ifa AS ifa, batch_date < '2024-04-01' AS prev FROM geofence_hits WHERE dev_ifa IS NOT NULL AND length(dev_ifa) > 0 AND lower(dev_ifa) <> 'null'),
s AS (SELECT ifa, bool_or(prev) AS p, bool_or(NOT prev) AS n FROM h GROUP BY ifa)
SELECT ifa, CASE WHEN p AND n THEN 'both' WHEN p THEN 'previous' ELSE 'new' END AS source FROM s
WHERE ifa IN (SELECT ifa FROM device_months WHERE lower(trim(device.platform)) = 'android')
