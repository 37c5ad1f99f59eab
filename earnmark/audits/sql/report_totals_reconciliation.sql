WITH totals(report, sold, deals) AS (
    SELECT 'source', sum(amount), count(txn_id) FROM sales
    UNION ALL SELECT 'silver', sum(amount), count(txn_id) FROM silver
    UNION ALL SELECT 'gold', sum(total_sales), sum(num_transactions) FROM gold
    UNION ALL SELECT 'by_region', sum(total_sales), sum(num_transactions) FROM gold WHERE region IS NOT NULL
    UNION ALL SELECT 'cross_source', sum(amount), count(txn_id) FROM silver JOIN sales_reps USING (rep_id)
)
SELECT report, coalesce(sold, 0)::DOUBLE AS total_sales, coalesce(deals, 0)::BIGINT AS num_transactions,
       (coalesce(sold, 0) - (SELECT coalesce(sum(amount), 0) FROM sales))::DOUBLE AS sales_gap,
       (coalesce(deals, 0) - (SELECT count(txn_id) FROM sales))::BIGINT AS count_gap
FROM totals
