-- Distinct devices per month and normalised declared carrier.
SELECT period, lower(trim(c.req_carrier_name)) AS carrier, count(DISTINCT ifa) AS reach
FROM (SELECT period, ifa, unnest(connection) AS c FROM device_months WHERE ifa IS NOT NULL AND length(ifa) > 0 AND lower(ifa) <> 'null')
WHERE lower(trim(c.req_carrier_name)) NOT IN ('', 'null', 'unknown')
GROUP BY 1, 2
