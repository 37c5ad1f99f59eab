WITH clean AS (
    SELECT count(*) AS row_count, count(DISTINCT (rep_id, name, region, tier, quota)) AS gold_rows,
           coalesce(sum(amount), 0)::DOUBLE AS gold_sales
    FROM checked WHERE NOT list_bool_or(fails)
), failures AS (
    SELECT count(DISTINCT id)::INT AS failed
    FROM (SELECT unnest(range(1, 11)) AS id, unnest(fails) AS bad FROM checked) WHERE bad
)
SELECT 1 AS attempt, row_count AS candidate_rows, 10 AS successful, 0 AS unsuccessful,
       true AS published, gold_rows, gold_sales
FROM clean
UNION ALL
-- All of Silver passes only if it is its own clean part, so Gold is the same either way.
SELECT 2, (SELECT count(*) FROM silver), 10 - failed, failed, failed = 0,
       (SELECT gold_rows FROM clean), (SELECT gold_sales FROM clean)
FROM failures
