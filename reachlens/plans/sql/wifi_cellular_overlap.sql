-- Wi-Fi, cellular and both, overall (state NULL) and per IP-located state.
WITH v AS (SELECT * FROM device_months WHERE ifa IS NOT NULL AND length(ifa) > 0 AND lower(ifa) <> 'null'),
f AS (
  SELECT ifa,
         bool_or(coalesce(list_bool_or(list_transform(connection, lambda c: lower(trim(c.req_con_type_desc)) = 'wifi')), false)) AS wifi,
         bool_or(coalesce(list_bool_or(list_transform(connection, lambda c: lower(trim(c.mm_con_type_desc)) = 'cellular')), false)) AS cellular
  FROM v GROUP BY ifa
), st AS (
  SELECT DISTINCT ifa, trim(m.state_name) AS state FROM (SELECT ifa, unnest(maxmind) AS m FROM v)
  WHERE trim(m.state_name) <> '' AND lower(trim(m.state_name)) <> 'null'
), k AS (SELECT ifa, NULL AS state FROM f UNION ALL SELECT ifa, state FROM st)
SELECT k.state, count(*) FILTER (WHERE f.wifi) AS wifi, count(*) FILTER (WHERE f.cellular) AS cellular,
       count(*) FILTER (WHERE f.wifi AND f.cellular) AS both
FROM k JOIN f USING (ifa) GROUP BY k.state
