-- Devices that first use an app in a month, and those that use it in each later month.
WITH m AS (
  SELECT ifa, app, substr(period, 1, 4)::INT * 12 + substr(period, 5, 2)::INT - 1 AS month FROM device_months
  WHERE regexp_full_match(period, '[0-9]{4}(0[1-9]|1[0-2])')
),
u AS (
  SELECT DISTINCT ifa, month, a.bundle AS bundle
  FROM (SELECT ifa, month, unnest(app) AS a FROM m WHERE ifa IS NOT NULL AND length(ifa) > 0 AND lower(ifa) <> 'null')
  WHERE a.bundle IS NOT NULL
),
f AS (SELECT *, min(month) OVER (PARTITION BY ifa, bundle) AS first FROM u),
c AS (SELECT bundle, first, count(DISTINCT ifa) AS size FROM f GROUP BY ALL),
g AS (SELECT *, unnest(range(first, (SELECT max(month) FROM m) + 1)) AS month FROM c)
SELECT g.bundle, printf('%04d%02d', g.first // 12, g.first % 12 + 1) AS cohort, g.month - g.first AS months_after, size, count(DISTINCT ifa) AS retained
FROM g LEFT JOIN f ON f.bundle = g.bundle AND f.first = g.first AND f.month = g.month GROUP BY ALL
