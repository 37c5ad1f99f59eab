SELECT * REPLACE (amount::DOUBLE AS amount, margin_pct::DOUBLE AS margin_pct,
                  commission_rate::DOUBLE AS commission_rate, commission_amt::DOUBLE AS commission_amt)
FROM silver
