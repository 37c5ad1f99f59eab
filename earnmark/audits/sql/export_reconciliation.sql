WITH sides AS (
    SELECT 'export' AS side, txn_id, rep_id, product_id, amount, date, status FROM records
    UNION ALL SELECT 'table', * FROM sales_transactions
), bags AS (
    SELECT side, txn_id, count(*) AS n, coalesce(sum(amount::DECIMAL(12, 2)), 0) AS total,
           list_sort(list((rep_id, product_id, amount, date, status))) AS all_rows,
           list_sort(list(DISTINCT (rep_id, product_id, amount, date, status))) AS distinct_rows
    FROM sides
    WHERE txn_id IS NOT NULL AND date BETWEEN DATE '2024-10-01' AND DATE '2024-12-31'
    GROUP BY side, txn_id
)
SELECT txn_id,
       CASE WHEN t.n IS NULL THEN 'only_export' WHEN e.n IS NULL THEN 'only_table'
            WHEN e.distinct_rows IS NOT DISTINCT FROM t.distinct_rows THEN 'copies'
            ELSE 'changed' END AS difference,
       coalesce(e.n, 0) AS export_rows, coalesce(t.n, 0) AS table_rows,
       (coalesce(e.total, 0) - coalesce(t.total, 0))::DOUBLE AS amount_gap
FROM (FROM bags WHERE side = 'export') e FULL JOIN (FROM bags WHERE side = 'table') t USING (txn_id)
WHERE e.all_rows IS DISTINCT FROM t.all_rows
