-- Tiers of connection request counts relative to their mean (10, 100, 1500), with distinct devices.
WITH x AS (
  SELECT ifa, c.brq_count AS x FROM (SELECT ifa, unnest(connection) AS c FROM device_months)
  WHERE c.brq_count IS NOT NULL
), m AS (SELECT avg(x) AS c FROM x)
SELECT CASE WHEN x > c + 1500 THEN 'ULTRA HIGH' WHEN x >= c + 100 THEN 'HIGH' WHEN x < c - 10 THEN 'LOW' ELSE 'MID' END AS tier,
       count(DISTINCT ifa) AS reach, any_value(c) AS mean
FROM x, m WHERE ifa IS NOT NULL AND length(ifa) > 0 AND lower(ifa) <> 'null' GROUP BY 1
