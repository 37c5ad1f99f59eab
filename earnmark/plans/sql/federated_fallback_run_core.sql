WITH best AS (
    SELECT sum(amount) AS sold
    FROM silver s JOIN sales_reps r ON s.rep_id = r.rep_id
    GROUP BY r.name, r.region, r.tier, r.quota
    ORDER BY sold DESC NULLS LAST
    LIMIT 10
), situations(situation, mode, success, fallback_used) AS (VALUES
    ('all_up', 'real-connector-federation', true, false),
    ('live_down', 'federation-style-staged-fallback', true, true),
    ('all_down', 'federation-failed', false, false)
)
SELECT *,
       CASE WHEN fallback_used THEN (SELECT count(*) FROM silver) END AS staged_sales,
       CASE WHEN fallback_used THEN (SELECT count(*) FROM sales_reps) END AS staged_reps,
       CASE WHEN success THEN (SELECT count(*)::INT FROM best) END AS result_rows,
       CASE WHEN success THEN (SELECT coalesce(sum(sold), 0)::DOUBLE FROM best) END AS result_sales
FROM situations
