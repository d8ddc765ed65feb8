-- The 20 bundles of highest reach inside each level-1 category.
WITH b AS (
  SELECT DISTINCT ifa, a.bundle FROM (SELECT ifa, unnest(app) AS a FROM device_months WHERE ifa IS NOT NULL AND length(ifa) > 0 AND lower(ifa) <> 'null')
  WHERE a.bundle IS NOT NULL
), r AS (SELECT bundle, count(*) AS reach FROM b GROUP BY bundle),
listed AS (
  SELECT DISTINCT l.app_l1_name AS category, m.bundle FROM app_master m JOIN app_levels l USING (app_level_id)
), k AS (
  SELECT category, bundle, reach,
         CAST(row_number() OVER (PARTITION BY category ORDER BY reach DESC, bundle) AS INTEGER) AS rank
  FROM listed JOIN r USING (bundle)
)
SELECT category, rank, bundle, reach FROM k WHERE rank <= 20
