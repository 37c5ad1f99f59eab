SELECT txn_id, rep_id, product_id, amount, date, status, change_id FROM merged
