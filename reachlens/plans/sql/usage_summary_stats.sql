-- Per period: statistics of row request totals with exact interpolated quartiles.
SELECT period, count(brq_count) AS n, avg(brq_count) AS mean, stddev_samp(brq_count) AS stddev,
       min(brq_count) AS min_value, quantile_cont(CAST(brq_count AS DOUBLE), 0.25) AS p25,
       quantile_cont(CAST(brq_count AS DOUBLE), 0.5) AS p50, quantile_cont(CAST(brq_count AS DOUBLE), 0.75) AS p75,
       max(brq_count) AS max_value
FROM device_months WHERE brq_count IS NOT NULL GROUP BY period
