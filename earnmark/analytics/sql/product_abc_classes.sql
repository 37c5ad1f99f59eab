WITH nets AS (
    SELECT product_id, sum(amount::DECIMAL(24, 2) * margin_pct - commission_amt) AS net
    FROM silver WHERE commission_amt IS NOT NULL GROUP BY product_id
), ranked AS (
    SELECT *, row_number() OVER best AS position, sum(net) OVER best AS so_far,
           sum(greatest(net, 0)) OVER () AS profit
    FROM nets WINDOW best AS (ORDER BY net DESC, product_id)
)
SELECT product_id, net::DOUBLE AS net_margin, position,
       CASE WHEN net > 0 THEN so_far::DOUBLE / profit END AS cumulative_share,
       CASE WHEN net <= 0 THEN 'loss' WHEN so_far - net < 0.8 * profit THEN 'A'
            WHEN so_far - net < 0.95 * profit THEN 'B' ELSE 'C' END AS abc_class
FROM ranked
