SELECT grouping(region, tier, category)::INT AS total_level, region, tier, category,
       sum(amount)::DOUBLE AS total_sales, sum(commission_amt)::DOUBLE AS total_commission,
       avg(margin_pct) AS avg_margin, count(txn_id) AS num_transactions, count(DISTINCT rep_id) AS reps
FROM silver
GROUP BY CUBE (region, tier, category)
HAVING count(*) > 0
