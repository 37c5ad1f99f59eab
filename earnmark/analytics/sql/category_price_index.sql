WITH prices AS (
    SELECT product_id, date_trunc('month', date)::DATE AS month, count(*) AS deals,
           sum(amount)::DOUBLE / count(*) AS price
    FROM sales WHERE amount > 0 AND date IS NOT NULL GROUP BY 1, 2
), links AS (
    SELECT category, n.month, count(*) AS products, count(p.price) AS matched,
           coalesce(sqrt(sum(p.deals * n.price) / sum(p.deals * p.price)
                         * sum(n.deals * n.price) FILTER (p.price IS NOT NULL) / sum(n.deals * p.price)),
                    1) AS price_change
    FROM prices n
    JOIN (SELECT DISTINCT product_id, category FROM catalog) c ON c.product_id = n.product_id
    LEFT JOIN prices p ON p.product_id = n.product_id AND p.month + INTERVAL 1 MONTH = n.month
    GROUP BY 1, 2
)
SELECT *, product(price_change) OVER (PARTITION BY category ORDER BY month) AS price_index FROM links
