-- Distinct clean hit rows (valid id, real local time, known POI), typed.
WITH ok AS (
  SELECT DISTINCT * FROM geofence_hits
  WHERE dev_ifa IS NOT NULL AND length(dev_ifa) > 0 AND lower(dev_ifa) <> 'null' AND regexp_full_match(dev_datetime_local, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
    AND try_strptime(dev_datetime_local, '%Y-%m-%d %H:%M:%S') IS NOT NULL
    AND poi_id IN (SELECT unique_id FROM poi_master)
)
SELECT dev_ifa AS ifa, poi_id, strptime(dev_datetime_local, '%Y-%m-%d %H:%M:%S') AS seen_local,
       CAST(strptime(dev_datetime_local, '%Y-%m-%d %H:%M:%S') AS DATE) AS day, dev_lat, dev_lon, distance,
       CASE WHEN lower(trim(dev_carrier)) IN ('', 'null') THEN NULL ELSE lower(trim(dev_carrier)) END AS carrier,
       lower(trim(dev_platform)) AS platform, CAST(batch_date AS DATE) AS batch_date,
       CAST(batch_date AS DATE) - CAST(strptime(dev_datetime_local, '%Y-%m-%d %H:%M:%S') AS DATE) > 1 AS late
FROM ok
