-- Declared-carrier reach per month within IP-located cities; city and carrier from the same row.
WITH r AS (SELECT row_number() OVER () AS rid, * FROM device_months WHERE ifa IS NOT NULL AND length(ifa) > 0 AND lower(ifa) <> 'null'),
ci AS (SELECT rid, lower(trim(m.city)) AS city FROM (SELECT rid, unnest(maxmind) AS m FROM r)
       WHERE lower(trim(m.city)) NOT IN ('', 'null')),
ca AS (SELECT rid, lower(trim(c.req_carrier_name)) AS carrier FROM (SELECT rid, unnest(connection) AS c FROM r)
       WHERE lower(trim(c.req_carrier_name)) NOT IN ('', 'null', 'unknown'))
SELECT r.period, ci.city, ca.carrier, count(DISTINCT r.ifa) AS reach
FROM r JOIN ci USING (rid) JOIN ca USING (rid) GROUP BY 1, 2, 3
