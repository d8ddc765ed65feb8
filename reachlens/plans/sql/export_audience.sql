-- Distinct valid ids of the 202406 snapshot.
SELECT DISTINCT ifa FROM device_months WHERE ifa IS NOT NULL AND length(ifa) > 0 AND lower(ifa) <> 'null' AND period = '202406'
