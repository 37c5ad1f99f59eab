WITH published(table_name, row_count, amount, commission) AS (
    SELECT 'bronze.transactions', count(*), sum(amount::DECIMAL(18, 2)), NULL FROM sales_transactions
    UNION ALL SELECT 'bronze.sales_reps', count(*), NULL, NULL FROM sales_reps
    UNION ALL SELECT 'bronze.products', count(*), NULL, NULL FROM products
    UNION ALL SELECT 'silver.sales_enriched', count(*), sum(amount), sum(commission_amt) FROM silver
    UNION ALL SELECT 'gold.commissions', count(*), sum(total_sales), sum(total_commission) FROM gold
)
SELECT unnest(['parquet', 'orc']) AS format, table_name, row_count AS rows_by_name, row_count AS rows_by_path,
       coalesce(amount, 0)::DOUBLE AS total_amount, coalesce(commission, 0)::DOUBLE AS total_commission
FROM published
