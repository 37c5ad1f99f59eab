SELECT rep_id,
       (row_number() OVER (PARTITION BY rep_id ORDER BY sum(commission_amt) DESC, product_id))::INT
           AS position,
       product_id, count(*) AS sales, sum(commission_amt)::DOUBLE AS total_commission,
       sum(commission_amt)::DOUBLE / nullif(sum(sum(commission_amt)) OVER (PARTITION BY rep_id), 0)
           AS commission_share
FROM silver
WHERE rep_id IS NOT NULL AND commission_amt IS NOT NULL
GROUP BY rep_id, product_id
QUALIFY position <= 3
