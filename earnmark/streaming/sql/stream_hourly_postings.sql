SELECT date_trunc('hour', changed_at) AS hour_start, region, count(*) AS postings,
       sum(amount::DECIMAL(12, 2))::DOUBLE AS posted_amount, max(amount) AS largest_amount
FROM feed LEFT JOIN (SELECT rep_id, min(region) AS region FROM sales_reps GROUP BY rep_id) USING (rep_id)
WHERE op <> 'delete' AND status = 'closed'
GROUP BY ALL
