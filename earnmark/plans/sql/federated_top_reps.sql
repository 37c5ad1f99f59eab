SELECT r.name AS rep_name, r.region, r.tier, r.quota, sum(amount)::DOUBLE AS total_sales,
       count(txn_id) AS num_transactions,
       round((sum(amount) * 1000)::HUGEINT / nullif(r.quota, 0)) / 10 AS quota_attainment_pct
FROM silver s JOIN sales_reps r ON s.rep_id = r.rep_id
GROUP BY r.name, r.region, r.tier, r.quota
ORDER BY sum(amount) DESC NULLS LAST, r.name, r.region, r.tier, r.quota
LIMIT 10
