WITH running AS (
    SELECT rep_id, date, amount, sum(amount) OVER (PARTITION BY rep_id ORDER BY date) AS so_far
    FROM sales WHERE date IS NOT NULL AND amount IS NOT NULL
)
SELECT rep_id, quota, min(date) FILTER (so_far >= quota) AS reached_on,
       (reached_on - min(date))::INT AS days_to_quota, coalesce(sum(amount), 0)::DOUBLE AS total_sales,
       greatest(quota - coalesce(sum(amount), 0), 0)::DOUBLE AS shortfall
FROM (SELECT DISTINCT rep_id, quota FROM sales_reps WHERE quota > 0) LEFT JOIN running USING (rep_id)
GROUP BY rep_id, quota
