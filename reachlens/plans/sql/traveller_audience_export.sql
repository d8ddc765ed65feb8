-- Devices with Nodipur -> Shalbari next-day trips, with trip-day counts and segments.
WITH p AS (
  SELECT DISTINCT ifa, CAST(strptime(period, '%Y%m%d') AS DATE) AS day, lower(trim(g.city)) AS city
  FROM (SELECT ifa, period, unnest(gps) AS g FROM device_days WHERE ifa IS NOT NULL AND length(ifa) > 0 AND lower(ifa) <> 'null')
  WHERE lower(trim(g.city)) IN ('nodipur', 'shalbari')
), per AS (
  SELECT o.ifa, count(DISTINCT o.day) AS trip_days FROM p o JOIN p d ON d.ifa = o.ifa AND d.day = o.day + 1
  WHERE o.city = 'nodipur' AND d.city = 'shalbari' GROUP BY o.ifa
)
SELECT ifa, trip_days, CASE WHEN trip_days >= 3 THEN '3+' ELSE CAST(trip_days AS VARCHAR) END AS segment FROM per
