-- Distinct devices per period and normalised gps city name.
SELECT period, lower(trim(g.city)) AS name, count(DISTINCT ifa) AS reach
FROM (SELECT period, ifa, unnest(gps) AS g FROM device_months
      WHERE ifa IS NOT NULL AND length(ifa) > 0 AND lower(ifa) <> 'null')
WHERE lower(trim(g.city)) NOT IN ('', 'null')
GROUP BY 1, 2
