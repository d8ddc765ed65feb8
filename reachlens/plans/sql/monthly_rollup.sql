WITH days AS (SELECT DISTINCT * FROM device_days WHERE ifa <> '' AND lower(ifa) <> 'null'),
seen AS (
    SELECT ifa, period, 'app' AS kind, e.bundle AS item, e.brq_count, e.first_seen, e.last_seen
    FROM (SELECT ifa, period, unnest(app) AS e FROM days)
    UNION ALL
    SELECT ifa, period, 'carrier', e.req_carrier_name, e.brq_count, e.first_seen, e.last_seen
    FROM (SELECT ifa, period, unnest(connection) AS e FROM days)
    UNION ALL
    SELECT ifa, period, 'location', e.geohash, e.brq_count, e.first_seen, e.last_seen
    FROM (SELECT ifa, period, unnest(gps) AS e FROM days))
SELECT ifa, left(period, 6) AS month, kind, item, sum(coalesce(brq_count, 0))::BIGINT, min(first_seen), max(last_seen),
       count(DISTINCT period)
FROM seen WHERE item IS NOT NULL GROUP BY ifa, month, kind, item
