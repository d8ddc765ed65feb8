-- Airport visitors by number of distinct calendar months seen: frequent (2 or more) or casual.
WITH h AS (
  SELECT DISTINCT dev_ifa AS ifa, substr(dev_datetime_local, 1, 7) AS month FROM geofence_hits
  WHERE dev_ifa IS NOT NULL AND length(dev_ifa) > 0 AND lower(dev_ifa) <> 'null' AND try_strptime(dev_datetime_local, '%Y-%m-%d %H:%M:%S') IS NOT NULL
    AND regexp_full_match(dev_datetime_local, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
    AND poi_id IN (SELECT unique_id FROM poi_master WHERE level_id LIKE 'APT%')
)
SELECT ifa, count(*) AS months, CASE WHEN count(*) >= 2 THEN 'frequent' ELSE 'casual' END AS segment
FROM h GROUP BY ifa
