WITH numbers AS (
    SELECT try_cast(txn_id[4:] AS BIGINT) AS number, min(date) AS earliest, max(date) AS latest
    FROM sales_transactions WHERE regexp_full_match(txn_id, 'TXN[0-9]{1,18}') GROUP BY ALL
)
SELECT lag(number) OVER upward + 1 AS first_missing, number - 1 AS last_missing,
       number - lag(number) OVER upward - 1 AS missing_count,
       lag(latest) OVER upward AS date_before, earliest AS date_after
FROM numbers
WINDOW upward AS (ORDER BY number)
QUALIFY missing_count > 0
