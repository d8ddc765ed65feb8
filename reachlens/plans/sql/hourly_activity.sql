-- Summed app requests per local hour (UTC+06:00) of last_seen, plus the total with hour NULL.
WITH e AS (
  SELECT CAST(CAST(floor((epoch(a.last_seen) + 21600) / 3600) AS BIGINT) % 24 AS INTEGER) AS hour, a.brq_count
  FROM (SELECT unnest(app) AS a FROM device_days WHERE ifa IS NOT NULL AND length(ifa) > 0 AND lower(ifa) <> 'null')
  WHERE a.last_seen IS NOT NULL AND a.brq_count IS NOT NULL
)
SELECT hour, sum(brq_count) AS requests FROM e GROUP BY hour
UNION ALL SELECT NULL, sum(brq_count) FROM e
