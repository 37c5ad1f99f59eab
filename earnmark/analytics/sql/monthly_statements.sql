WITH monthly AS (
    SELECT rep_id, date_trunc('month', date)::DATE AS month, count(txn_id) AS num_transactions,
           coalesce(sum(amount), 0)::DOUBLE AS total_sales,
           (coalesce(sum(commission_amt), 0) * 10000000)::HUGEINT AS earned
    FROM silver WHERE rep_id IS NOT NULL AND date IS NOT NULL GROUP BY ALL
), running AS (
    SELECT *, round_even(sum(earned) OVER (PARTITION BY rep_id, year(month) ORDER BY month) / 100000, 0)
        AS cents
    FROM monthly
)
SELECT rep_id, month, num_transactions, total_sales, cents / 100 AS ytd_commission,
       (cents - lag(cents, 1, 0) OVER (PARTITION BY rep_id, year(month) ORDER BY month)) / 100 AS payable
FROM running
