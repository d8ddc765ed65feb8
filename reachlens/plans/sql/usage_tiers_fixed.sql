-- Distinct devices per month and fixed tier of the row request total (NULL tier included).
SELECT period, CASE WHEN brq_count IS NULL THEN NULL WHEN brq_count <= 50 THEN 'LOW' WHEN brq_count <= 100 THEN 'MID'
                    WHEN brq_count <= 150 THEN 'HIGH' ELSE 'ULTRA HIGH' END AS tier,
       count(DISTINCT ifa) AS reach
FROM device_months WHERE ifa IS NOT NULL AND length(ifa) > 0 AND lower(ifa) <> 'null' GROUP BY 1, 2
