-- Relative tiers (70, 130, 390) of monthly row totals against their mean, with distinct devices per age band.
WITH r AS (SELECT * FROM device_months WHERE brq_count IS NOT NULL), m AS (SELECT avg(brq_count) AS c FROM r)
SELECT CASE WHEN "user".age IS NULL OR "user".age <= 0 THEN 'unknown' WHEN "user".age < 18 THEN 'under 18'
            WHEN "user".age < 25 THEN '18-24' WHEN "user".age < 35 THEN '25-34'
            WHEN "user".age < 50 THEN '35-49' ELSE '50+' END AS band,
       CASE WHEN brq_count > c + 390 THEN 'ULTRA HIGH' WHEN brq_count >= c + 130 THEN 'HIGH'
            WHEN brq_count < c - 70 THEN 'LOW' ELSE 'MID' END AS tier,
       count(DISTINCT ifa) AS reach, any_value(c) AS mean
FROM r, m WHERE ifa IS NOT NULL AND length(ifa) > 0 AND lower(ifa) <> 'null' GROUP BY 1, 2
