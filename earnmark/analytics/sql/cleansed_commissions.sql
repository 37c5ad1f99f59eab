WITH letters(small, capital) AS (
    SELECT 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'
), tidy AS (
    SELECT nullif(translate(trim(txn_id, ' '), small, capital), '') AS deal,
           nullif(translate(trim(rep_id, ' '), small, capital), '') AS seller,
           nullif(translate(trim(product_id, ' '), small, capital), '') AS product,
           amount::DECIMAL(24, 2) AS amount, date
    FROM sales_transactions, letters WHERE translate(trim(status, ' '), small, capital) = 'CLOSED'
), kept AS (
    SELECT * FROM tidy WHERE deal IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY deal ORDER BY date DESC NULLS LAST,
        amount DESC NULLS LAST, seller DESC NULLS LAST, product DESC NULLS LAST) = 1
), rates AS (
    SELECT translate(trim(rep_id, ' '), small, capital) AS seller,
           max(CASE translate(trim(tier, ' '), small, capital)
               WHEN 'SENIOR' THEN 0.08 WHEN 'MID' THEN 0.06 ELSE 0.04 END) AS rate
    FROM sales_reps, letters GROUP BY ALL
), margins AS (
    SELECT translate(trim(product_id, ' '), small, capital) AS product, min(margin_pct) AS margin
    FROM catalog, letters GROUP BY ALL
)
SELECT seller AS rep_id, coalesce(rate, 0.04)::DOUBLE AS commission_rate, count(*) AS num_transactions,
       sum(amount)::DOUBLE AS total_sales,
       sum(amount * coalesce(rate, 0.04) * margin)::DOUBLE AS total_commission
FROM kept LEFT JOIN rates USING (seller) LEFT JOIN margins USING (product)
GROUP BY seller, rate
