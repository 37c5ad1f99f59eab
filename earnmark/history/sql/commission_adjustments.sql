WITH states AS (
    SELECT txn_id, NULL::BIGINT AS version, rep_id, product_id, amount FROM sales
    UNION ALL
    SELECT txn_id, change_id, rep_id, product_id, amount::DECIMAL(24, 2)
    FROM feed WHERE op <> 'delete' AND status = 'closed'
), earnings AS (
    SELECT txn_id, version, s.rep_id, sum(amount * margin_pct * coalesce(rate, 0.04)) AS earned
    FROM states s LEFT JOIN reps r ON s.rep_id = r.rep_id JOIN catalog p ON s.product_id = p.product_id
    GROUP BY ALL
), steps AS (
    SELECT txn_id, change_id, date_trunc('month', changed_at)::DATE AS month,
           lag(change_id) OVER (PARTITION BY txn_id ORDER BY change_id) AS replaces
    FROM feed
), ledger AS (
    SELECT change_id, month, rep_id, sum(earned) AS delta
    FROM (
        SELECT change_id, month, rep_id, earned FROM steps JOIN earnings ON version = change_id
        UNION ALL
        SELECT change_id, month, rep_id, -earned
        FROM steps s JOIN earnings e ON s.txn_id = e.txn_id AND version IS NOT DISTINCT FROM replaces
    )
    GROUP BY ALL
)
SELECT rep_id, month, count(*) AS adjustments, sum(greatest(delta, 0))::DOUBLE AS credits,
       sum(least(delta, 0))::DOUBLE AS clawbacks, sum(delta)::DOUBLE AS net
FROM ledger
WHERE delta <> 0
GROUP BY rep_id, month
