WITH states AS (
    SELECT txn_id, NULL::BIGINT AS change_id, NULL::DATE AS posted, rep_id, product_id, amount FROM sales
    UNION ALL
    SELECT txn_id, change_id, changed_at::DATE, rep_id, product_id,
           CASE WHEN op <> 'delete' AND status = 'closed' THEN amount::DECIMAL(24, 2) END
    FROM feed
), deltas AS (
    SELECT txn_id, posted, coalesce(sum(amount * margin_pct * coalesce(rate, 0.04)), 0) AS earned,
           earned - lag(earned, 1, 0) OVER (PARTITION BY txn_id ORDER BY change_id NULLS FIRST) AS delta
    FROM states s LEFT JOIN reps r ON s.rep_id = r.rep_id LEFT JOIN catalog p ON s.product_id = p.product_id
    GROUP BY txn_id, change_id, posted
), adjustments AS (
    SELECT month, greatest(datediff('month', month, posted), 0) AS months_later, delta
    FROM deltas
    JOIN (SELECT txn_id, date_trunc('month', min(date))::DATE AS month FROM sales GROUP BY 1) USING (txn_id)
    WHERE posted < '2025-01-01' AND month < '2025-01-01'
), months AS (
    SELECT date_trunc('month', date)::DATE AS month, datediff('month', month, DATE '2024-12-01') AS age,
           coalesce(sum(commission_amt), 0) AS booked
    FROM silver WHERE date < '2025-01-01' GROUP BY 1
), losses AS (
    SELECT months_later,
           -sum(delta)::DOUBLE / nullif((SELECT sum(booked) FROM months WHERE age >= months_later), 0)::DOUBLE
               AS share
    FROM adjustments WHERE months_later BETWEEN 1 AND 12 GROUP BY 1
)
SELECT month, booked::DOUBLE AS booked,
       (SELECT coalesce(sum(delta), 0) FROM adjustments a WHERE a.month = m.month)::DOUBLE AS adjusted,
       booked::DOUBLE * (SELECT coalesce(sum(share), 0) FROM losses WHERE months_later > age) AS reserve
FROM months m
