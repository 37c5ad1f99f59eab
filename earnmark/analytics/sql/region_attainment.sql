SELECT region, count(attainment_tenths) AS rated_reps,
       count(*) FILTER (attainment_tenths >= 1000) AS reps_at_quota,
       round_even(sum(attainment_tenths) / count(attainment_tenths), 0) / 10 AS avg_quota_attainment,
       round_even((sum(total_sales) FILTER (attainment_tenths IS NOT NULL) * 1000)::HUGEINT
           / nullif(sum(quota) FILTER (attainment_tenths IS NOT NULL), 0), 0) / 10 AS pooled_attainment
FROM report
WHERE region IS NOT NULL
GROUP BY region
