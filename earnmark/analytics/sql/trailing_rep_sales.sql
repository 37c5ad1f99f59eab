WITH daily AS (
    SELECT rep_id, date, coalesce(sum(amount), 0) AS sold, count(*) AS deals
    FROM sales WHERE rep_id IS NOT NULL AND date IS NOT NULL GROUP BY ALL
)
SELECT rep_id, date, sold::DOUBLE AS day_sales,
       (sum(sold) OVER (timeline RANGE INTERVAL 29 DAY PRECEDING))::DOUBLE AS sales_30d,
       (sum(sold) OVER (timeline RANGE INTERVAL 89 DAY PRECEDING))::DOUBLE AS sales_90d,
       (sum(deals) OVER (timeline RANGE INTERVAL 89 DAY PRECEDING))::BIGINT AS deals_90d,
       (date - lag(date) OVER timeline)::INT AS days_since_previous
FROM daily
WINDOW timeline AS (PARTITION BY rep_id ORDER BY date)
