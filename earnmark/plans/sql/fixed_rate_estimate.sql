SELECT r.name, r.region, sum(amount)::DOUBLE AS total_sales,
       (sum(amount) * 0.06)::DOUBLE AS estimated_commission
FROM silver s JOIN sales_reps r ON s.rep_id = r.rep_id
GROUP BY r.name, r.region
ORDER BY sum(amount) DESC NULLS LAST, r.name, r.region
LIMIT 10
