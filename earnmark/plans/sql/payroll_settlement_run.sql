WITH entries AS (
    SELECT rep_id, commission_amt, NULL AS paid FROM merged_silver
    UNION ALL
    SELECT rep_id, NULL, paid_amount::DECIMAL(18, 2) FROM (SELECT DISTINCT * FROM payouts)
), accounts AS (
    SELECT rep_id, round_even((coalesce(sum(commission_amt), 0) * 10000000)::HUGEINT / 100000, 0) AS earned_cents,
           coalesce(sum(paid), 0) * 100 AS paid_cents
    FROM entries GROUP BY rep_id
), decided AS (
    SELECT *, earned_cents - paid_cents AS open_cents,
           CASE WHEN (SELECT count(*) FROM sales_reps r WHERE r.rep_id = a.rep_id) <> 1 THEN 'hold'
                WHEN earned_cents > paid_cents THEN 'pay' ELSE 'none' END AS action
    FROM accounts a
)
SELECT rep_id, earned_cents / 100 AS earned, paid_cents / 100 AS paid_before, action,
       if(action = 'pay', open_cents, 0) / 100 AS payment, if(action = 'pay', 0, open_cents) / 100 AS balance
FROM decided
