WITH text_columns(table_name, column_name) AS (
    SELECT 'sales_transactions', unnest(['txn_id', 'rep_id', 'product_id', 'status'])
    UNION ALL SELECT 'sales_reps', unnest(['rep_id', 'name', 'region', 'tier'])
    UNION ALL SELECT 'products', unnest(['product_id', 'name', 'category'])
), cells(table_name, column_name, value) AS (
    SELECT 'sales_transactions', unnest(['txn_id', 'rep_id', 'product_id', 'status']),
           unnest([txn_id, rep_id, product_id, status]) FROM sales_transactions
    UNION ALL SELECT 'sales_reps', unnest(['rep_id', 'name', 'region', 'tier']),
           unnest([rep_id, name, region, tier]) FROM sales_reps
    UNION ALL SELECT 'products', unnest(['product_id', 'name', 'category']),
           unnest([product_id, name, category]) FROM products
), counted AS (
    SELECT *, trim(value, ' ') AS bare, count(value) OVER (PARTITION BY table_name, column_name, value) AS n
    FROM cells
)
SELECT table_name, column_name, count(n) - count(value) AS null_count,
       count(*) FILTER (bare = '') AS blank_count,
       count(*) FILTER (bare <> '' AND bare <> value) AS padded_count,
       count(DISTINCT value) AS distinct_count,
       count(DISTINCT translate(bare, 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'))
           AS folded_count,
       max(length(value))::INT AS max_length, first(value ORDER BY n DESC, value) AS top_value,
       coalesce(max(n), 0) AS top_count
FROM text_columns LEFT JOIN counted USING (table_name, column_name)
GROUP BY table_name, column_name
