WITH events AS (
    SELECT *, changed_at::DATE AS day, op <> 'delete' AND status IS NOT DISTINCT FROM 'closed' AS closed FROM feed
), undone AS (
    SELECT txn_id, change_id, day AS undone_on, if(op = 'delete', 'cancelled', 'reopened') AS reversal,
           date_trunc('quarter', day)::DATE AS first_day
    FROM events WHERE NOT closed AND day < first_day + 30
    QUALIFY change_id = min(change_id) OVER (PARTITION BY txn_id, first_day)
), standing AS (
    SELECT * FROM undone u
    WHERE coalesce((SELECT arg_max(closed, e.change_id) FROM events e WHERE e.txn_id = u.txn_id AND day < first_day), true)
), booked_late AS (
    SELECT txn_id, rep_id, product_id, amount::DOUBLE AS amount, date, change_id, undone_on, reversal
    FROM standing JOIN sales USING (txn_id) WHERE date BETWEEN first_day - 7 AND first_day - 1
)
SELECT * FROM booked_late
UNION ALL
SELECT u.txn_id, c.rep_id, c.product_id, c.amount, c.day, u.change_id, undone_on, reversal
FROM standing u JOIN events c ON c.txn_id = u.txn_id AND c.closed AND c.day BETWEEN first_day - 7 AND first_day - 1
WHERE u.change_id NOT IN (SELECT change_id FROM booked_late) AND NOT coalesce(
    (SELECT arg_max(e.closed, e.change_id) FROM events e WHERE e.txn_id = u.txn_id AND e.day < first_day - 7),
    EXISTS (SELECT 1 FROM sales s WHERE s.txn_id = u.txn_id AND (s.date IS NULL OR s.date < first_day))
)
QUALIFY c.change_id = min(c.change_id) OVER (PARTITION BY u.change_id)
