-- One row per app element and catalogue row of its bundle, labelled; unlisted bundles keep NULL labels.
WITH c AS (
  SELECT m.bundle, l.app_l1_name, l.app_l2_name, l.app_l3_name, s.lifestage_name, s.lifestage_type
  FROM app_master m LEFT JOIN app_levels l USING (app_level_id) LEFT JOIN app_lifestages s USING (app_lifestage_id)
)
SELECT e.ifa, e.period, e.a.bundle, e.a.asn, e.a.brq_count, e.a.last_seen, c.app_l1_name, c.app_l2_name,
       c.app_l3_name, c.lifestage_name, c.lifestage_type
FROM (SELECT ifa, period, unnest(app) AS a FROM device_months) e LEFT JOIN c ON c.bundle = e.a.bundle
