WITH entries AS (
    SELECT date, amount::DECIMAL(12, 2) AS amount,
           quantile_disc(date, 0.5) OVER (PARTITION BY txn_id[4:]::BIGINT // 50) AS entered,
           entered > last_day(date) + 5 AS late
    FROM sales_transactions WHERE regexp_full_match(txn_id, 'TXN[0-9]{1,18}') AND date IS NOT NULL
)
SELECT date_trunc('month', date)::DATE AS month, count(*) AS deals, count(*) FILTER (late) AS late_deals,
       coalesce(sum(amount) FILTER (late), 0)::DOUBLE AS late_amount,
       greatest(max(entered - date), 0)::INT AS longest_delay
FROM entries GROUP BY 1
