-- Days on which a device is in Nodipur and in Shalbari the next calendar day (gps city).
WITH p AS (
  SELECT DISTINCT ifa, CAST(strptime(period, '%Y%m%d') AS DATE) AS day, lower(trim(g.city)) AS city
  FROM (SELECT ifa, period, unnest(gps) AS g FROM device_days WHERE ifa IS NOT NULL AND length(ifa) > 0 AND lower(ifa) <> 'null')
  WHERE lower(trim(g.city)) IN ('nodipur', 'shalbari')
)
SELECT DISTINCT o.ifa, o.day FROM p o JOIN p d ON d.ifa = o.ifa AND d.day = o.day + 1
WHERE o.city = 'nodipur' AND d.city = 'shalbari'
