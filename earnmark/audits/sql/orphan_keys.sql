WITH used AS (
    SELECT 'rep' AS kind, rep_id AS key_value, amount, date FROM sales
    UNION ALL SELECT 'product', product_id, amount, date FROM sales
), known AS (
    SELECT 'rep' AS kind, rep_id AS id FROM sales_reps
    UNION ALL SELECT 'product', product_id FROM products
), orphans AS (
    SELECT kind, key_value, count(*) AS sales, sum(amount)::DOUBLE AS total_amount,
           min(date) AS first_date, max(date) AS last_date
    FROM used u
    WHERE NOT EXISTS (SELECT 1 FROM known k WHERE k.kind = u.kind AND k.id = u.key_value)
    GROUP BY kind, key_value
)
SELECT *, (
    SELECT min(id) FROM known k
    WHERE k.kind = o.kind
      AND translate(trim(k.id, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')
        = translate(trim(o.key_value, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')
) AS suggested_id
FROM orphans o
