-- Travellers between Nodipur and Shalbari (both ways) by number of trip days: 1, 2, 3+.
WITH p AS (
  SELECT DISTINCT ifa, CAST(strptime(period, '%Y%m%d') AS DATE) AS day, lower(trim(g.city)) AS city
  FROM (SELECT ifa, period, unnest(gps) AS g FROM device_days WHERE ifa IS NOT NULL AND length(ifa) > 0 AND lower(ifa) <> 'null')
  WHERE lower(trim(g.city)) IN ('nodipur', 'shalbari')
), trips AS (
  SELECT o.ifa, o.day FROM p o JOIN p d ON d.ifa = o.ifa AND d.day = o.day + 1
  WHERE o.city = 'nodipur' AND d.city = 'shalbari'
  UNION ALL
  SELECT o.ifa, o.day FROM p o JOIN p d ON d.ifa = o.ifa AND d.day = o.day + 1
  WHERE o.city = 'shalbari' AND d.city = 'nodipur'
), per AS (SELECT ifa, count(*) AS n FROM trips GROUP BY ifa),
seg AS (SELECT unnest(['1', '2', '3+']) AS segment)
SELECT seg.segment, count(per.ifa) AS devices
FROM seg LEFT JOIN per ON seg.segment = CASE WHEN per.n >= 3 THEN '3+' ELSE CAST(per.n AS VARCHAR) END
GROUP BY 1
