SELECT region, count(*) AS reps, coalesce(sum(total_sales), 0)::DOUBLE AS total_sales,
       coalesce(sum(commission_cents), 0) / 100 AS total_commission,
       sum(num_transactions)::BIGINT AS num_transactions,
       round_even(sum(attainment_tenths) / count(attainment_tenths), 0) / 10 AS avg_quota_attainment,
       round_even(sum(margin_points) / count(margin_points), 0) / 10000 AS avg_margin
FROM report
WHERE region IS NOT NULL
GROUP BY region
