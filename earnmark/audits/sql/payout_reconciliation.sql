WITH monthly AS (
    SELECT rep_id, date_trunc('month', date)::DATE AS month,
           (coalesce(sum(commission_amt), 0) * 10000000)::HUGEINT AS earned
    FROM silver WHERE rep_id IS NOT NULL AND date IS NOT NULL GROUP BY ALL
), running AS (
    SELECT *, round_even(sum(earned) OVER (PARTITION BY rep_id, year(month) ORDER BY month) / 100000, 0) AS cents
    FROM monthly
), statements AS (
    SELECT rep_id, month, cents - lag(cents, 1, 0) OVER (PARTITION BY rep_id, year(month) ORDER BY month) AS due
    FROM running
), paid AS (
    SELECT rep_id, date_trunc('month', month)::DATE AS month, count(*) AS payments,
           sum(paid_amount::DECIMAL(18, 2)) * 100 AS cents
    FROM (SELECT DISTINCT * FROM payouts) GROUP BY 1, 2
), both_sides AS (
    SELECT rep_id, month, due, coalesce(payments, 0) AS payments, coalesce(cents, 0) AS cents,
           coalesce(cents, 0) - coalesce(due, 0) AS gap
    FROM statements FULL JOIN paid USING (rep_id, month)
)
SELECT rep_id, month, coalesce(due, 0) / 100 AS payable, payments, cents / 100 AS paid, gap / 100 AS difference,
       CASE WHEN abs(gap) < 100 THEN 'matched' WHEN due IS NULL THEN 'no_statement' WHEN gap > 0 THEN 'overpaid'
            WHEN payments = 0 THEN 'unpaid' ELSE 'underpaid' END AS finding
FROM both_sides
