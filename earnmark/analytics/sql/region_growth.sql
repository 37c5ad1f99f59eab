WITH monthly AS (
    SELECT region, date_trunc('month', date)::DATE AS month, sum(amount) AS sold,
           sum(commission_amt) AS earned
    FROM silver WHERE region IS NOT NULL AND date IS NOT NULL GROUP BY ALL
), calendar AS (
    SELECT unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH))::DATE AS month FROM monthly
), filled AS (
    SELECT region, month, coalesce(sold, 0) AS sold, coalesce(earned, 0) AS earned
    FROM (SELECT DISTINCT region FROM monthly) CROSS JOIN calendar LEFT JOIN monthly USING (region, month)
)
SELECT f.region, f.month, f.sold::DOUBLE AS total_sales, f.earned::DOUBLE AS total_commission,
       (f.sold - m.sold)::DOUBLE / m.sold AS monthly_growth,
       (f.sold - y.sold)::DOUBLE / y.sold AS yearly_growth
FROM filled f
LEFT JOIN filled m ON m.region = f.region AND m.month = f.month - INTERVAL 1 MONTH AND m.sold > 0
LEFT JOIN filled y ON y.region = f.region AND y.month = f.month - INTERVAL 12 MONTH AND y.sold > 0
