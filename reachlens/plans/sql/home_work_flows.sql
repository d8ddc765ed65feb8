WITH seen AS (
    SELECT DISTINCT ifa, e.last_seen AS sighted, e.geohash AS geohash
    FROM (SELECT ifa, unnest(gps) AS e FROM device_days WHERE ifa <> '' AND lower(ifa) <> 'null')),
placed AS (
    SELECT ifa, c.thana, hour(sighted::TIMESTAMP + INTERVAL 6 HOUR) AS h
    FROM seen JOIN area_cells c ON c.geohash = left(seen.geohash, 6) WHERE sighted IS NOT NULL),
ranked AS (
    SELECT ifa, part, thana, row_number() OVER (PARTITION BY ifa, part ORDER BY count(*) DESC, thana) AS r
    FROM (SELECT *, CASE WHEN h >= 20 OR h < 6 THEN 'home' WHEN h BETWEEN 9 AND 17 THEN 'work' END AS part FROM placed)
    WHERE part IS NOT NULL GROUP BY ifa, part, thana)
SELECT a.thana, b.thana, count(*)
FROM ranked a JOIN ranked b ON a.ifa = b.ifa AND a.part = 'home' AND b.part = 'work' AND a.r = 1 AND b.r = 1
GROUP BY a.thana, b.thana
