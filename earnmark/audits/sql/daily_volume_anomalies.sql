WITH calendar AS (
    SELECT unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS date
    FROM sales_transactions
), counts AS (
    SELECT c.date, count(t.date) AS row_count
    FROM calendar c LEFT JOIN sales_transactions t ON t.date = c.date GROUP BY c.date
), compared AS (
    SELECT *, (
        SELECT CASE WHEN count(*) = 4 THEN median(e.row_count) END FROM counts e
        WHERE c.date - e.date IN (7, 14, 21, 28)
    ) AS expected
    FROM counts c
)
SELECT *, CASE WHEN expected IS NULL THEN 'unknown' WHEN row_count < expected / 2 THEN 'low'
               WHEN row_count > expected * 2 THEN 'high' ELSE 'normal' END AS flag
FROM compared
