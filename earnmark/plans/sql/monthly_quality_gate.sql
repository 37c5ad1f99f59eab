WITH outcomes AS (
    SELECT date_trunc('month', date)::DATE AS month, list_bool_or(fails) AS bad_row,
           unnest(range(1, 11)) AS id, unnest(fails) AS failed
    FROM checked
)
SELECT month, count(*) FILTER (id = 1) AS row_count,
       count(*) FILTER (id = 1 AND bad_row) AS failing_rows,
       (count(DISTINCT id) FILTER (failed))::INT AS failed_checks,
       month IS NOT NULL AND NOT bool_or(bad_row) AS published
FROM outcomes
GROUP BY month
