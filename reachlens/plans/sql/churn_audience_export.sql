-- Churners of Tarang: on it in 202401-02, on another carrier in 202405-06, never on it then.
WITH e AS (
  SELECT ifa, period, lower(trim(c.req_carrier_name)) AS carrier
  FROM (SELECT ifa, period, unnest(connection) AS c FROM device_months WHERE ifa IS NOT NULL AND length(ifa) > 0 AND lower(ifa) <> 'null')
  WHERE lower(trim(c.req_carrier_name)) NOT IN ('', 'null', 'unknown')
)
SELECT ifa FROM e GROUP BY ifa
HAVING bool_or(period IN ('202401', '202402') AND carrier = 'tarang')
   AND bool_or(period IN ('202405', '202406') AND carrier <> 'tarang')
   AND NOT bool_or(period IN ('202405', '202406') AND carrier = 'tarang')
