WITH schedule AS (
    SELECT unique_id AS poi_id, geohash9, d AS date
    FROM poi_master, (VALUES ('2024-03-29'), ('2024-04-05')) AS x(d)
    WHERE level_id LIKE 'ENT%' OR level_id LIKE 'SPT%'),
hit AS (
    SELECT DISTINCT h.dev_ifa AS ifa, s.poi_id, s.date
    FROM geofence_hits h JOIN schedule s ON h.poi_id = s.poi_id AND left(h.dev_datetime_local, 10) = s.date
    WHERE regexp_full_match(h.dev_datetime_local, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
      AND try_cast(h.dev_datetime_local AS TIMESTAMP) IS NOT NULL),
located AS (
    SELECT DISTINCT d.ifa, s.poi_id, s.date
    FROM (SELECT ifa, period, unnest(gps).geohash AS geohash FROM device_days) d
    JOIN schedule s ON d.period = replace(s.date, '-', '') AND left(d.geohash, 6) = left(s.geohash9, 6)),
both_ways AS (
    SELECT ifa, poi_id, date, max(h) AS h, max(l) AS l
    FROM (SELECT *, 1 AS h, 0 AS l FROM hit UNION ALL SELECT *, 0, 1 FROM located)
    WHERE ifa <> '' AND lower(ifa) <> 'null' GROUP BY ifa, poi_id, date)
SELECT ifa, sum(h)::BIGINT, sum(l)::BIGINT, count(*) FROM both_ways GROUP BY ifa
