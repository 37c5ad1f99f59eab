SELECT txn_id, rep_id, product_id, date, tier, amount::DOUBLE AS amount,
       commission_amt::DOUBLE AS commission_amt,
       array_to_string([id FOR id IN range(1, 11) IF fails[id]], ',') AS failed_checks
FROM checked
WHERE list_bool_or(fails)
