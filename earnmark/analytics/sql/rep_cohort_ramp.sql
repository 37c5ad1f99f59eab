WITH kept AS (
    SELECT *, date_trunc('quarter', min(date) OVER (PARTITION BY rep_id))::DATE AS cohort
    FROM sales WHERE date IS NOT NULL AND rep_id IN (SELECT rep_id FROM sales_reps)
), sizes AS (
    SELECT cohort, count(DISTINCT rep_id) AS cohort_reps FROM kept GROUP BY cohort
), activity AS (
    SELECT cohort, (date_diff('month', cohort, date) // 3)::INT AS quarters_since,
           count(DISTINCT rep_id) AS active_reps, coalesce(sum(amount), 0)::DOUBLE AS total_sales
    FROM kept GROUP BY ALL
)
SELECT cohort, quarters_since, cohort_reps, active_reps, active_reps / cohort_reps AS active_share,
       total_sales, total_sales / active_reps AS sales_per_active_rep
FROM activity JOIN sizes USING (cohort)
