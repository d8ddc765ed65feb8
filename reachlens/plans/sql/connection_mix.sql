-- Distinct devices per month and declared network generation as stored.
SELECT period, c.req_con_type_desc AS value, count(DISTINCT ifa) AS reach
FROM (SELECT period, ifa, unnest(connection) AS c FROM device_months WHERE ifa IS NOT NULL AND length(ifa) > 0 AND lower(ifa) <> 'null')
GROUP BY 1, 2
