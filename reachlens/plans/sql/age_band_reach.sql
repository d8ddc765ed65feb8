-- Distinct devices per period and band of the reported age.
SELECT period, CASE WHEN "user".age IS NULL OR "user".age <= 0 THEN 'unknown' WHEN "user".age < 18 THEN 'under 18'
                    WHEN "user".age < 25 THEN '18-24' WHEN "user".age < 35 THEN '25-34'
                    WHEN "user".age < 50 THEN '35-49' ELSE '50+' END AS band,
       count(DISTINCT ifa) AS reach
FROM device_months WHERE ifa IS NOT NULL AND length(ifa) > 0 AND lower(ifa) <> 'null' GROUP BY 1, 2
