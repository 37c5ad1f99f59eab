WITH open_deals AS (
    SELECT *, DATE '2024-12-31' - date AS age FROM sales_transactions t
    WHERE status = 'pending' AND NOT EXISTS (SELECT 1 FROM sales s WHERE s.txn_id = t.txn_id)
), priced AS (
    SELECT region, d.rep_id, amount::DECIMAL(24, 2) AS value,
           amount::DECIMAL(24, 2) * margin_pct * coalesce(rate, 0.04) AS commission,
           CASE WHEN age BETWEEN 0 AND 30 THEN '0-30' WHEN age BETWEEN 31 AND 90 THEN '31-90'
                WHEN age BETWEEN 91 AND 365 THEN '91-365' WHEN age > 365 THEN 'over_365'
                ELSE 'unknown' END AS age_band
    FROM open_deals d
    LEFT JOIN reps r ON d.rep_id = r.rep_id
    LEFT JOIN catalog p ON d.product_id = p.product_id
)
SELECT region, age_band, count(*) AS deals, count(DISTINCT rep_id) AS reps,
       count(*) - count(commission) AS unpriced_deals, coalesce(sum(value), 0)::DOUBLE AS pending_amount,
       coalesce(sum(commission), 0)::DOUBLE AS potential_commission
FROM priced
GROUP BY region, age_band
