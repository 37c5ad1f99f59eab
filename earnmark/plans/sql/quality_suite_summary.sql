WITH outcomes AS (
    SELECT check_id, NOT EXISTS (SELECT 1 FROM checked WHERE fails[check_id]) AS passed
    FROM generate_series(1, 10) checks(check_id)
)
SELECT (SELECT count(*) FROM silver) AS row_count, count(*) AS evaluated,
       count(*) FILTER (passed) AS successful, count(*) FILTER (NOT passed) AS unsuccessful,
       coalesce(string_agg(check_id, ',' ORDER BY check_id) FILTER (NOT passed), '') AS failed_checks,
       bool_and(passed) AS success
FROM outcomes
