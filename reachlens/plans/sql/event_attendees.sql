-- Devices with a hit at an entertainment or sports venue on an event date; events = pairs attended.
WITH sched AS (
  SELECT unique_id AS poi_id, d AS date
  FROM poi_master, (SELECT unnest([DATE '2024-03-29', DATE '2024-04-05']) AS d)
  WHERE level_id LIKE 'ENT%' OR level_id LIKE 'SPT%'
), h AS (
  SELECT DISTINCT dev_ifa AS ifa, poi_id, CAST(try_strptime(dev_datetime_local, '%Y-%m-%d %H:%M:%S') AS DATE) AS date
  FROM geofence_hits
  WHERE dev_ifa IS NOT NULL AND length(dev_ifa) > 0 AND lower(dev_ifa) <> 'null'
    AND regexp_full_match(dev_datetime_local, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
)
SELECT ifa, count(*) AS events FROM h JOIN sched USING (poi_id, date) GROUP BY ifa
