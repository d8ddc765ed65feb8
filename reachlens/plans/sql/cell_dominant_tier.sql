-- Per 7-character cell, the fixed usage tier(s) with the most devices, beside the cell's reach.
WITH e AS (
  SELECT ifa, substr(g.geohash, 1, 7) AS cell,
         CASE WHEN g.brq_count IS NULL THEN NULL WHEN g.brq_count <= 50 THEN 'LOW' WHEN g.brq_count <= 100 THEN 'MID'
              WHEN g.brq_count <= 150 THEN 'HIGH' ELSE 'ULTRA HIGH' END AS tier
  FROM (SELECT ifa, unnest(gps) AS g FROM device_months
        WHERE ifa IS NOT NULL AND length(ifa) > 0 AND lower(ifa) <> 'null')
  WHERE g.geohash IS NOT NULL
), r AS (SELECT cell, count(DISTINCT ifa) AS reach FROM e GROUP BY cell),
t AS (SELECT cell, tier, count(DISTINCT ifa) AS devices FROM e WHERE tier IS NOT NULL GROUP BY 1, 2),
b AS (SELECT *, max(devices) OVER (PARTITION BY cell) AS best FROM t)
SELECT b.cell, b.tier, b.devices, r.reach FROM b JOIN r USING (cell) WHERE b.devices = b.best
