WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY category, commission_rate ORDER BY commission_amt) AS place,
           count(*) OVER (PARTITION BY category, commission_rate) AS n
    FROM silver WHERE commission_amt IS NOT NULL
), fenced AS (
    SELECT *, max(CASE WHEN place = ceil(n / 4) THEN commission_amt END) OVER peers AS low,
           max(CASE WHEN place = ceil(3 * n / 4) THEN commission_amt END) OVER peers AS high
    FROM numbered WINDOW peers AS (PARTITION BY category, commission_rate)
)
SELECT txn_id, rep_id, product_id, category, commission_rate::DOUBLE AS commission_rate,
       commission_amt::DOUBLE AS commission_amt, low::DOUBLE AS q1, high::DOUBLE AS q3,
       CASE WHEN commission_amt > high THEN 'high' ELSE 'low' END AS side
FROM fenced
WHERE commission_amt > high + 3 * (high - low) OR commission_amt < low - 3 * (high - low)
