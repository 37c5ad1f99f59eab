SELECT txn_id, rep_id, product_id, amount::DOUBLE AS amount, date, region, tier, category,
       margin_pct::DOUBLE AS margin_pct, commission_rate::DOUBLE AS commission_rate,
       commission_amt::DOUBLE AS commission_amt
FROM silver
