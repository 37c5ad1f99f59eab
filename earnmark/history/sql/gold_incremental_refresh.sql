SELECT rep_id, name, region, tier, quota, sum(amount)::DOUBLE AS total_sales,
       sum(commission_amt)::DOUBLE AS total_commission, count(txn_id) AS num_transactions,
       avg(margin_pct) AS avg_margin, sum(amount)::DOUBLE / nullif(quota, 0) AS quota_attainment
FROM merged_silver
GROUP BY rep_id, name, region, tier, quota
