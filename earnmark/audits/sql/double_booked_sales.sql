WITH bookings AS (
    SELECT txn_id, rep_id, product_id, amount, min(date) AS date
    FROM sales_transactions
    WHERE status = 'closed' AND txn_id IS NOT NULL AND rep_id IS NOT NULL
      AND product_id IS NOT NULL AND amount IS NOT NULL AND date IS NOT NULL
    GROUP BY txn_id, rep_id, product_id, amount
)
SELECT *, lag(txn_id) OVER alike AS previous_txn_id, (date - lag(date) OVER alike)::INT AS days_apart
FROM bookings
WINDOW alike AS (PARTITION BY rep_id, product_id, amount ORDER BY date, txn_id)
QUALIFY days_apart <= 3
