-- Distinct devices and summed gps requests per 7-character cell.
SELECT substr(g.geohash, 1, 7) AS cell, count(DISTINCT ifa) AS reach, sum(coalesce(g.brq_count, 0)) AS requests
FROM (SELECT ifa, unnest(gps) AS g FROM device_months
      WHERE ifa IS NOT NULL AND length(ifa) > 0 AND lower(ifa) <> 'null')
WHERE g.geohash IS NOT NULL
GROUP BY 1
