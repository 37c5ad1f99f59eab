WITH final AS (
    SELECT *, false AS restated FROM silver
    WHERE date IS NULL OR date NOT BETWEEN DATE '2024-10-01' AND DATE '2024-12-31'
    UNION ALL
    SELECT *, true FROM export_silver WHERE date BETWEEN DATE '2024-10-01' AND DATE '2024-12-31'
)
SELECT date_trunc('month', date)::DATE AS month, restated, count(*) AS row_count,
       sum(amount)::DOUBLE AS total_sales, sum(commission_amt)::DOUBLE AS total_commission
FROM final
GROUP BY ALL
