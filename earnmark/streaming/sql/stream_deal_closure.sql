SELECT o.change_id, o.txn_id, o.rep_id, o.changed_at AS opened_at,
       CASE WHEN r.op IS NULL THEN 'unresolved' WHEN r.op = 'delete' THEN 'lost' ELSE 'won' END AS outcome,
       r.changed_at AS resolved_at
FROM feed o LEFT JOIN feed r
  ON r.txn_id = o.txn_id AND r.change_id > o.change_id AND (r.op = 'delete' OR r.status = 'closed')
 AND r.changed_at BETWEEN o.changed_at AND o.changed_at + INTERVAL 720 HOUR
WHERE o.op = 'insert' AND o.status = 'pending'
QUALIFY row_number() OVER (PARTITION BY o.change_id ORDER BY r.change_id) = 1
