WITH totals AS (
    SELECT region, date_trunc('quarter', date)::DATE AS quarter, rep_id, sum(amount) AS sold
    FROM silver WHERE region IS NOT NULL AND date IS NOT NULL AND amount IS NOT NULL GROUP BY ALL
), ranked AS (
    SELECT *, rank() OVER (PARTITION BY region, quarter ORDER BY sold DESC) AS sales_rank,
           sum(sold) OVER (PARTITION BY region, quarter) AS all_sold
    FROM totals
)
SELECT a.region, a.quarter, a.rep_id, a.sold::DOUBLE AS total_sales, a.sales_rank,
       a.sold::DOUBLE / nullif(a.all_sold, 0) AS region_share, b.sales_rank AS previous_rank
FROM ranked a LEFT JOIN ranked b
  ON a.region = b.region AND a.rep_id = b.rep_id AND b.quarter = a.quarter - INTERVAL 3 MONTH
WHERE a.sales_rank <= 10
