WITH opened AS (
    SELECT txn_id, rep_id, date FROM (
        SELECT txn_id, rep_id, date, status FROM sales_transactions
        UNION ALL
        SELECT txn_id, rep_id, coalesce(date, changed_at::DATE), status FROM feed
        WHERE op = 'insert' AND changed_at < '2025-01-01'
    )
    WHERE status = 'pending' AND txn_id IS NOT NULL AND date <= '2024-12-31'
    QUALIFY row_number() OVER (PARTITION BY txn_id ORDER BY date, rep_id NULLS FIRST) = 1
), ended AS (
    SELECT txn_id, op, changed_at::DATE AS ended_on FROM feed
    WHERE (op = 'delete' OR status = 'closed') AND changed_at < '2025-01-01'
    QUALIFY change_id = min(change_id) OVER (PARTITION BY txn_id)
), weeks AS (
    SELECT (SELECT min(tier) FROM sales_reps r WHERE r.rep_id = opened.rep_id) AS tier,
           (greatest(coalesce(ended_on, DATE '2024-12-31') - date, 0) // 7 + 1)::INT AS week,
           count(*) AS deals, count(*) FILTER (op <> 'delete') AS won,
           count(*) FILTER (op = 'delete') AS lost
    FROM opened LEFT JOIN ended USING (txn_id) GROUP BY 1, 2
), watched AS (
    SELECT *, (SELECT sum(deals)::BIGINT FROM weeks l
               WHERE l.tier IS NOT DISTINCT FROM w.tier AND l.week >= w.week) AS at_risk
    FROM weeks w
), surviving AS (
    SELECT *, (SELECT coalesce(product((at_risk - won - lost) / at_risk), 1) FROM watched e
               WHERE e.tier IS NOT DISTINCT FROM w.tier AND e.week < w.week) AS open_before
    FROM watched w
)
SELECT tier, week, at_risk, won, lost, sum(open_before * won / at_risk) OVER so_far AS won_share,
       sum(open_before * lost / at_risk) OVER so_far AS lost_share,
       open_before * ((at_risk - won - lost) / at_risk) AS open_share
FROM surviving WINDOW so_far AS (PARTITION BY tier ORDER BY week)
