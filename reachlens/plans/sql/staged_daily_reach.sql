-- Distinct devices per day and district from daily gps cells matched to area cells.
SELECT CAST(strptime(s.period, '%Y%m%d') AS DATE) AS day, a.district, count(DISTINCT s.ifa) AS reach
FROM (SELECT ifa, period, unnest(gps) AS g FROM device_days WHERE ifa IS NOT NULL AND length(ifa) > 0 AND lower(ifa) <> 'null') s
JOIN area_cells a ON a.geohash = substr(s.g.geohash, 1, 6)
GROUP BY 1, 2
