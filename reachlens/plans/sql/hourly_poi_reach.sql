-- Distinct devices per local hour (UTC+06:00) and top-level POI code, by 7-character cell match.
WITH s AS (
  SELECT DISTINCT ifa, CAST(floor((epoch(g.last_seen) + 21600) / 3600) AS BIGINT) % 24 AS hour,
         substr(g.geohash, 1, 7) AS cell
  FROM (SELECT ifa, unnest(gps) AS g FROM device_days
        WHERE ifa IS NOT NULL AND length(ifa) > 0 AND lower(ifa) <> 'null')
  WHERE g.geohash IS NOT NULL AND g.last_seen IS NOT NULL
), p AS (
  SELECT DISTINCT substr(geohash9, 1, 7) AS cell, substr(level_id, 1, 3) AS code
  FROM poi_master WHERE length(substr(geohash9, 1, 7)) = 7
)
SELECT CAST(s.hour AS INTEGER) AS hour, p.code, count(DISTINCT s.ifa) AS reach FROM s JOIN p USING (cell) GROUP BY 1, 2
