-- Devices at the Nodipur Airport and at another city's Airport on the same day, per route and overall.
WITH places AS (
  SELECT c || ' Airport' AS place FROM (SELECT unnest(['Nodipur', 'Shalbari', 'Kashbon', 'Tilagor', 'Beliapara',
                                                     'Jhumkona', 'Moyna', 'Ranga Char']) AS c)
), pc AS (
  SELECT DISTINCT pl.place, substr(p.geohash9, 1, 6) AS cell
  FROM poi_master p JOIN places pl ON lower(trim(p.name)) = lower(pl.place) WHERE length(substr(p.geohash9, 1, 6)) = 6
), v AS (
  SELECT DISTINCT s.ifa, CAST(strptime(s.period, '%Y%m%d') AS DATE) AS day, pc.place
  FROM (SELECT ifa, period, unnest(gps) AS g FROM device_days WHERE ifa IS NOT NULL AND length(ifa) > 0 AND lower(ifa) <> 'null') s
  JOIN pc ON pc.cell = substr(s.g.geohash, 1, 6)
), t AS (
  SELECT DISTINCT s.place AS route, s.ifa FROM v s JOIN v h ON h.ifa = s.ifa AND h.day = s.day
  WHERE h.place = 'Nodipur Airport' AND s.place <> 'Nodipur Airport'
)
SELECT pl.place AS route, count(DISTINCT t.ifa) AS travellers
FROM places pl LEFT JOIN t ON t.route = pl.place WHERE pl.place <> 'Nodipur Airport' GROUP BY 1
UNION ALL SELECT 'ALL', count(DISTINCT ifa) FROM t
