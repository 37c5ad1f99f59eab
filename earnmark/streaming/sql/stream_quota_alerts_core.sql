SELECT rep_id, quota, threshold_pct
FROM (SELECT DISTINCT rep_id, quota, unnest([50, 100, 150]) AS threshold_pct FROM sales_reps)
JOIN (SELECT rep_id, sum(amount) AS booked FROM sales WHERE amount > 0 GROUP BY rep_id) USING (rep_id)
WHERE quota > 0 AND booked * 100 >= quota::DECIMAL(24, 0) * threshold_pct
