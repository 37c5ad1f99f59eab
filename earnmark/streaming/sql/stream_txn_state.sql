SELECT n.txn_id, n.change_id, n.changed_at, n.op = 'delete' AS is_deleted,
       live.rep_id, live.product_id, live.amount, live.date, live.status,
       (SELECT count(*) FROM feed f WHERE f.txn_id = n.txn_id) AS changes
FROM newest_changes n LEFT JOIN feed live ON live.change_id = n.change_id AND live.op <> 'delete'
