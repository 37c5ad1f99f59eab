-- All money is in cents until the last step.
WITH RECURSIVE year_to_date AS (
    SELECT rep_id, date_trunc('month', date)::DATE AS month,
           sum(coalesce(sum(commission_amt), 0))
               OVER (PARTITION BY rep_id, year(month) ORDER BY month) AS commission
    FROM silver WHERE date IS NOT NULL AND rep_id IN (SELECT rep_id FROM sales_reps)
    GROUP BY rep_id, month
), statements AS MATERIALIZED (
    SELECT rep_id, month, round_even((commission * 10000000)::HUGEINT / 100000, 0)::BIGINT AS cents,
           cents - lag(cents, 1, 0) OVER (PARTITION BY rep_id, year(month) ORDER BY month) AS payable
    FROM year_to_date
), account(rep_id, month, last_month, earned, owed_before, owed) AS (
    SELECT rep_id, (min(month) - INTERVAL 1 MONTH)::DATE, max(month), NULL::BIGINT, 0::BIGINT, 0::BIGINT
    FROM statements GROUP BY rep_id
    UNION ALL
    SELECT a.rep_id, (a.month + INTERVAL 1 MONTH)::DATE, last_month, coalesce(payable, 0), owed,
           greatest(owed + 20000 - coalesce(payable, 0), 0)
    FROM account a
    LEFT JOIN statements s ON s.rep_id = a.rep_id AND s.month = a.month + INTERVAL 1 MONTH
    WHERE a.month < last_month
)
SELECT rep_id, month, earned / 100 AS earned, greatest(20000 - earned, 0) / 100 AS advance,
       least(greatest(earned - 20000, 0), owed_before) / 100 AS recovered,
       greatest(earned - owed_before, 20000) / 100 AS paid, owed / 100 AS balance
FROM account WHERE earned IS NOT NULL
