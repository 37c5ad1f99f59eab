SELECT product_id, name AS product_name, category, margin_pct
FROM products
ORDER BY product_id, name, category, margin_pct
LIMIT 50
