-- Devices that left declared carrier A after a month and joined carrier B in the next calendar month.
WITH u AS (
  SELECT DISTINCT ifa, period, lower(trim(c.req_carrier_name)) AS carrier
  FROM (SELECT ifa, period, unnest(connection) AS c FROM device_months
        WHERE ifa IS NOT NULL AND length(ifa) > 0 AND lower(ifa) <> 'null')
  WHERE lower(trim(c.req_carrier_name)) NOT IN ('', 'null', 'unknown')
)
SELECT a.period, b.period AS next_period, a.carrier AS from_carrier, b.carrier AS to_carrier,
       count(DISTINCT a.ifa) AS devices
FROM u a JOIN u b ON b.ifa = a.ifa
  AND b.period = strftime(CAST(strptime(a.period, '%Y%m') AS DATE) + INTERVAL 1 MONTH, '%Y%m')
WHERE NOT EXISTS (FROM u WHERE u.ifa = a.ifa AND u.period = b.period AND u.carrier = a.carrier)
  AND NOT EXISTS (FROM u WHERE u.ifa = a.ifa AND u.period = a.period AND u.carrier = b.carrier)
GROUP BY 1, 2, 3, 4
