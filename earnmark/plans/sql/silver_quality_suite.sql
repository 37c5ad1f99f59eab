WITH checks(check_id, check_name) AS (VALUES
    (1, 'rep_id is not null'),
    (2, 'product_id is not null'),
    (3, 'amount is not null'),
    (4, 'commission_amt is not null'),
    (5, 'commission_rate is between 0.04 and 0.08'),
    (6, 'amount is between 0 and 100000'),
    (7, 'tier is one of Junior, Mid, Senior'),
    (8, 'amount is above commission_amt'),
    (9, 'txn_id is unique'),
    (10, 'commission_amt is between 0 and 10000')
), outcomes AS (
    SELECT unnest(range(1, 11)) AS id, unnest(fails) AS failed FROM checked
)
SELECT check_id, check_name, count(id) AS element_count, count(id) - count(failed) AS missing_count,
       count(*) FILTER (failed) AS unexpected_count,
       100 * count(*) FILTER (failed) / nullif(count(failed), 0) AS unexpected_percent,
       count(*) FILTER (failed) = 0 AS success
FROM checks LEFT JOIN outcomes ON id = check_id
GROUP BY check_id, check_name
