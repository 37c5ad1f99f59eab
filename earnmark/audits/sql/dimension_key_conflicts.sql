WITH repeated AS (
    SELECT 'rep' AS kind, rep_id AS key_value, count(*) AS copies,
           count(DISTINCT (rep_id, name, region, tier, quota)) AS versions,
           concat_ws(',', CASE WHEN count(DISTINCT [name]) > 1 THEN 'name' END,
                          CASE WHEN count(DISTINCT [region]) > 1 THEN 'region' END,
                          CASE WHEN count(DISTINCT [tier]) > 1 THEN 'tier' END,
                          CASE WHEN count(DISTINCT [quota]) > 1 THEN 'quota' END) AS differing_columns
    FROM sales_reps GROUP BY rep_id
    UNION ALL
    SELECT 'product', product_id, count(*), count(DISTINCT (product_id, name, category, margin_pct)),
           concat_ws(',', CASE WHEN count(DISTINCT [name]) > 1 THEN 'name' END,
                          CASE WHEN count(DISTINCT [category]) > 1 THEN 'category' END,
                          CASE WHEN count(DISTINCT [margin_pct]) > 1 THEN 'margin_pct' END)
    FROM catalog GROUP BY product_id
), used AS (
    SELECT 'rep' AS kind, rep_id AS key_value, count(*) AS n, sum(amount) AS sold FROM sales GROUP BY rep_id
    UNION ALL SELECT 'product', product_id, count(*), sum(amount) FROM sales GROUP BY product_id
)
SELECT repeated.*, coalesce(n, 0) AS sales,
       (coalesce(sold, 0) * (copies - 1))::DOUBLE AS overstated_amount
FROM repeated LEFT JOIN used USING (kind, key_value)
WHERE copies > 1
