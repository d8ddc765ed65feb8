-- Per declared carrier: connection elements and their request count statistics.
SELECT lower(trim(c.req_carrier_name)) AS carrier, count(*) AS elements, sum(c.brq_count) AS total,
       min(c.brq_count) AS min_requests, max(c.brq_count) AS max_requests, avg(c.brq_count) AS mean
FROM (SELECT unnest(connection) AS c FROM device_months)
WHERE lower(trim(c.req_carrier_name)) NOT IN ('', 'null', 'unknown')
GROUP BY 1
