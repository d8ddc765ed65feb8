-- The 10 bundles used by the most distinct devices, ties by bundle.
WITH b AS (
  SELECT DISTINCT ifa, a.bundle FROM (SELECT ifa, unnest(app) AS a FROM device_months WHERE ifa IS NOT NULL AND length(ifa) > 0 AND lower(ifa) <> 'null')
  WHERE a.bundle IS NOT NULL
), r AS (SELECT bundle, count(*) AS reach FROM b GROUP BY bundle)
SELECT CAST(row_number() OVER (ORDER BY reach DESC, bundle) AS INTEGER) AS rank, bundle, reach
FROM r ORDER BY reach DESC, bundle LIMIT 10
