WITH in_silver AS (
    SELECT txn_id, count(*) AS silver_rows, sum(amount)::DOUBLE AS silver_amount
    FROM silver GROUP BY txn_id HAVING count(*) > 1
), at_source AS (
    SELECT txn_id, count(*) AS source_rows,
           count(DISTINCT (rep_id, product_id, amount, date, status)) AS source_versions
    FROM sales GROUP BY txn_id
)
SELECT txn_id, silver_rows, source_rows, source_versions,
       CASE WHEN source_versions > 1 THEN 'conflicting' WHEN source_rows > 1 THEN 'repeated'
            ELSE 'master_key' END AS cause,
       silver_amount
FROM in_silver JOIN at_source USING (txn_id)
