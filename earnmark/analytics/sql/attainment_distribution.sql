WITH roster AS (
    SELECT tier, quota, count(status) AS deals, coalesce(sum(amount), 0) AS sold
    FROM (SELECT DISTINCT rep_id, tier, quota FROM sales_reps WHERE quota > 0) LEFT JOIN sales USING (rep_id)
    GROUP BY rep_id, tier, quota
)
SELECT tier, count(*) AS reps, count(*) FILTER (deals = 0) AS without_sales,
       count(*) FILTER (sold >= quota) AS at_quota, quantile_cont(sold::DOUBLE / quota, 0.1) AS p10,
       quantile_cont(sold::DOUBLE / quota, 0.5) AS p50, quantile_cont(sold::DOUBLE / quota, 0.9) AS p90
FROM roster
GROUP BY tier
