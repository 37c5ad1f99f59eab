WITH counts AS (
    SELECT (SELECT count(*) FROM sales_transactions) AS n_deals,
           (SELECT count(*) FROM sales_reps) AS n_reps,
           (SELECT count(*) FROM products) AS n_products,
           (SELECT count(*) FROM sales) AS n_closed,
           (SELECT count(*) FROM silver) AS n_silver,
           (SELECT count(*) FROM gold) AS n_gold
)
SELECT 'bronze_transactions' AS target, 'sales_transactions' AS inputs, n_deals AS rows_in,
       0 AS rows_dropped, 0 AS rows_added, n_deals AS rows_out FROM counts
UNION ALL SELECT 'bronze_sales_reps', 'sales_reps', n_reps, 0, 0, n_reps FROM counts
UNION ALL SELECT 'bronze_products', 'products', n_products, 0, 0, n_products FROM counts
UNION ALL SELECT 'silver', 'bronze_transactions,bronze_sales_reps,bronze_products',
                 n_deals, n_deals - n_closed, n_silver - n_closed, n_silver FROM counts
UNION ALL SELECT 'gold', 'silver', n_silver, n_silver - n_gold, 0, n_gold FROM counts
